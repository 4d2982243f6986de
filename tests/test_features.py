"""Test the feature model against Spark ML's multi-pass estimators."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizerModel, StringIndexer
from pyspark.ml.stat import ChiSquareTest, Summarizer

from starsift.jobs.features import compare_term_files, fit_feature_model
from starsift.ml.features import FeatureModel
from starsift.ml.selection import ChiSquareSelector, VarianceSelector
from starsift.ml.vocabulary import VocabularyLimits, to_feature_documents
from tests.support import assert_same_rows, rows_of, make_df

# "always" is in every review, "alone" only in unlabelled ones, and "most" in all labelled ones.
REVIEWS = 3 * [
    ("a", "always most apple apple this x"),
    ("a", "always always most apple pear"),
    ("b", "always most most pear pear pear x"),
    ("b", "always most sky no\xa0break"),
    ("", "always most sky sky apple"),
    (None, "always alone apple no\xa0break"),
] + [("a", "always most rare x")]


@pytest.fixture(scope="module")
def reviews(spark):
    return make_df(spark, "category string, review_text string", REVIEWS).coalesce(2)


@pytest.fixture(scope="module")
def model(reviews, lists):
    selector = ChiSquareSelector(3)
    limits = VocabularyLimits(min_reviews=2)
    return FeatureModel.fit(
        to_feature_documents(reviews), lists.stopwords, selector, limits
    )


def collect_column(df, col_name):
    return [value for _, value in sorted(rows_of(df.select("term_index", col_name)))]


def test_vocabulary_ordering_and_filtering(model):
    expected = ["always", "most", "apple", "pear", "sky", "x", "no\xa0break", "alone"]
    assert collect_column(model.terms, "term") == expected
    assert_same_rows(model.labels, [("a", 0, 7), ("b", 1, 6), ("", 2, 3)])


def test_term_statistics_match_spark_ml(reviews, model):
    stages = [
        CountVectorizerModel.from_vocabulary(
            collect_column(model.terms, "term"), "tokens", "tf"
        ),
        IDF(inputCol="tf", outputCol="weights"),
    ]
    pipeline_model = Pipeline(stages=stages).fit(to_feature_documents(reviews))
    tfidf_df = pipeline_model.transform(to_feature_documents(reviews))
    indexer = StringIndexer(
        inputCol="category", outputCol="label", handleInvalid="skip"
    )
    labelled_df = indexer.fit(tfidf_df).transform(tfidf_df)
    chi_square = ChiSquareTest.test(labelled_df, "weights", "label").first()
    variances = tfidf_df.select(Summarizer.variance(tfidf_df.weights)).first()[0]

    assert collect_column(model.terms, "idf") == pytest.approx(
        pipeline_model.stages[1].idf.toArray()
    )
    assert collect_column(model.terms, "statistic") == pytest.approx(
        chi_square.statistics.toArray()
    )
    assert (
        collect_column(model.terms, "degrees_of_freedom") == chi_square.degreesOfFreedom
    )
    assert collect_column(model.terms, "p_value") == pytest.approx(
        chi_square.pValues.toArray()
    )
    top_indices = np.argsort(chi_square.pValues.toArray().round(12), kind="stable")[:3]
    assert collect_column(model.selected_terms(), "term_index") == sorted(top_indices)
    variance_df = model.with_selector(VarianceSelector()).terms
    assert collect_column(variance_df, "weight_variance") == pytest.approx(
        variances.toArray()
    )
    assert collect_column(variance_df, "is_selected") == [False] + 7 * [True]


def test_selector_can_rank_by_statistic(model):
    terms_df = model.with_selector(ChiSquareSelector(1, rank_by="statistic")).terms
    assert collect_column(terms_df.where("is_selected"), "statistic") == [
        max(collect_column(terms_df, "statistic"))
    ]


def test_loaded_model_produces_same_features_and_supports_changing_selector(
    spark, reviews, model, tmp_path
):
    def compute_features(feature_model):
        return feature_model.vectorizer.weights(
            to_feature_documents(reviews), "review_text"
        )

    model.save(str(tmp_path))
    loaded = FeatureModel.load(spark, str(tmp_path))
    assert_same_rows(compute_features(loaded), compute_features(model))
    assert_same_rows(
        *(m.with_selector(VarianceSelector()).terms for m in (loaded, model))
    )


def test_selected_terms_round_trip_through_file(spark, reviews, lists_dir, tmp_path):
    report_path = tmp_path / "report.txt"
    terms_path = tmp_path / "terms.txt"
    fit_feature_model(
        reviews, f"{lists_dir}/stopwords.txt", f"{tmp_path}/model", str(terms_path)
    )
    assert terms_path.read_text() == "always most apple pear sky x no\xa0break\n"

    report_path.write_text("a\tsky:1.0000 sun:0.5000\nno\xa0break sun\n")
    comparison_df = compare_term_files(spark, str(report_path), str(terms_path))
    features_only = [
        (term, "features_only") for term in "always most apple pear sky x".split()
    ]
    assert_same_rows(
        comparison_df, [("no\xa0break", "both"), ("sun", "report_only"), *features_only]
    )


def test_loading_missing_model_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="missing or unfinished"):
        FeatureModel.load(spark, str(tmp_path))
