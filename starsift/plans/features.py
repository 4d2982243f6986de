"""Text feature extraction for reviews, from vocabulary building to classifier input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starsift.jobs.features import (
    compare_term_files,
    export_active_terms,
    fit_feature_model,
)
from starsift.ml.features import DEFAULT_SELECTOR, FeatureModel
from starsift.ml.selection import Selector, VarianceSelector
from starsift.ml.vocabulary import (
    build_vocabulary,
    to_feature_documents,
    index_labels,
    compute_tf_idf,
)
from starsift.operators.parsing import good_reviews
from starsift.plans.inputs import JobRun
from starsift.plans.terms import top_terms
from starsift.sources.report_files import write_term_report, write_terms
from starsift.sources.tables import Tables


def _load_documents(tables: Tables) -> DataFrame:
    return to_feature_documents(tables.texts("reviews"))


def _fit_model(tables: Tables, selector: Selector = DEFAULT_SELECTOR) -> FeatureModel:
    return FeatureModel.fit(_load_documents(tables), tables.stopwords(), selector)


def _labelled_weights(model: FeatureModel, documents: DataFrame, key: str) -> DataFrame:
    weights = model.vectorizer.weights(model.with_labels(documents, key), key, "label")
    return weights.select(key, "term", "label", "weight")


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20,000 most frequent terms that appear in at least five reviews."""
    tables = Tables(spark, data_dir)
    return build_vocabulary(_load_documents(tables), tables.stopwords()).drop("idf")


def tf_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and TF-IDF weight of each vocabulary term in each review."""
    tables = Tables(spark, data_dir)
    documents = _load_documents(tables)
    return compute_tf_idf(
        documents, build_vocabulary(documents, tables.stopwords()), "review_no"
    )


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index categories as class labels in descending order of frequency."""
    categories = Tables(spark, data_dir).scan("reviews").groupBy("category")
    return index_labels(categories.agg(count("*").alias("review_count")))


def feature_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of each term's weight against the category and flag the top 2,000."""
    terms = _fit_model(Tables(spark, data_dir)).terms
    return terms.select(
        "term", "term_index", "statistic", "degrees_of_freedom", "is_selected"
    )


def variance_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's weight variance across reviews and flag non-constant terms as kept."""
    terms = _fit_model(Tables(spark, data_dir), VarianceSelector()).terms
    is_kept = col("is_selected").alias("is_kept")
    return terms.select("term", "term_index", "weight_variance", is_kept)


def normalized_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled review's unit-length feature vector, one row per selected feature."""
    tables = Tables(spark, data_dir)
    return _labelled_weights(_fit_model(tables), _load_documents(tables), "review_no")


def reuse_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize the dumps with a saved model fitted on the reviews, using variance selection."""
    run = JobRun(spark, data_dir)
    _fit_model(run.tables).save(run.path("model"))
    model = FeatureModel.load(spark, run.path("model")).with_selector(
        VarianceSelector()
    )
    reviews = good_reviews(run.tables.texts("review_lines"), "category", "review_text")
    return _labelled_weights(model, to_feature_documents(reviews), "line_id")


def feature_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the feature model, then return its selected terms."""
    run = JobRun(spark, data_dir)
    model = fit_feature_model(
        run.tables.texts("reviews"),
        run.stopword_path,
        run.path("model"),
        run.path("terms.txt"),
    )
    return model.selected_terms().select("term", "feature_no", "term_index", "idf")


def active_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top 75 features of a minimally pruned vocabulary in alphabetical order."""
    run = JobRun(spark, data_dir)
    reviews = run.tables.texts("reviews")
    return export_active_terms(reviews, run.stopword_path, run.path("terms.txt"))


def dump_active_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dump reviews that contain each selected feature, to check for feature drift."""
    tables = Tables(spark, data_dir)
    reviews = good_reviews(tables.texts("review_lines"), "review_text")
    return _fit_model(tables).active_terms(to_feature_documents(reviews))


def vocabulary_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each term as found in the term report, the feature model or both."""
    run = JobRun(spark, data_dir)
    report_path = run.path("report.txt")
    selection_path = run.path("terms.txt")
    write_term_report(top_terms(spark, data_dir), report_path)
    write_terms(
        _fit_model(run.tables).selected_terms(), selection_path, order="feature_no"
    )
    return compare_term_files(spark, report_path, selection_path)
