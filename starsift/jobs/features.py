"""Jobs that fit the text feature model and export or compare its terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.ml.features import FeatureModel
from starsift.ml.selection import ChiSquareSelector
from starsift.ml.vocabulary import VocabularyLimits, to_feature_documents
from starsift.operators.ranking import rank_summary
from starsift.operators.vocabularies import compare_vocabularies
from starsift.sources.report_files import read_terms, write_terms
from starsift.sources.wordlist_files import read_wordlist

WIDE_VOCABULARY = VocabularyLimits(max_terms=262_144, min_reviews=1)
ACTIVE_TERM_COUNT = 75


def fit_feature_model(
    reviews: DataFrame, stopword_path: str, model_path: str, output_path: str
) -> FeatureModel:
    """Fit and save the feature model, and write the saved model's selected terms on one line."""
    spark = reviews.sparkSession
    stopwords = read_wordlist(spark, stopword_path)
    FeatureModel.fit(to_feature_documents(reviews), stopwords).save(model_path)
    model = FeatureModel.load(spark, model_path)
    write_terms(model.selected_terms(), output_path, order="feature_no")
    return model


def export_active_terms(
    reviews: DataFrame,
    stopword_path: str,
    output_path: str,
    count: int = ACTIVE_TERM_COUNT,
) -> DataFrame:
    """Select the top terms from a nearly unpruned vocabulary and write them alphabetically.

    Returns ``(term, term_no, review_count)``. The model already stores each term's document
    frequency, which avoids a second scan of the reviews.
    """
    stopwords = read_wordlist(reviews.sparkSession, stopword_path)
    model = FeatureModel.fit(
        to_feature_documents(reviews),
        stopwords,
        ChiSquareSelector(count),
        WIDE_VOCABULARY,
    )
    selected_df = model.terms.where("is_selected")
    write_terms(selected_df, output_path)
    return rank_summary(selected_df, ["term"], "term_no").select(
        "term", "term_no", "review_count"
    )


def compare_term_files(
    spark: SparkSession, report_path: str, selection_path: str
) -> DataFrame:
    """Compare a report's vocabulary with a selected-terms file and return ``(term, found_in)``."""
    report_df = read_terms(spark, report_path)
    selected_df = read_terms(spark, selection_path)
    return compare_vocabularies(report_df, selected_df, "report_only", "features_only")
