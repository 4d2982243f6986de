"""The fitted text feature model: vocabulary, IDF, labels and selected terms."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starsift.ml.selection import ChiSquareSelector, Selector
from starsift.ml.vectors import Vectorizer, collect_features
from starsift.ml.vocabulary import (
    DEFAULT_VOCABULARY,
    VocabularyLimits,
    category_counts,
    choose_vocabulary,
    frequency_histogram,
    term_usage_from_histogram,
    index_labels,
)
from starsift.operators.joins import join_lookup
from starsift.operators.ranking import rank_summary
from starsift.operators.term_counts import document_terms
from starsift.sources.model_files import read_bundle, write_bundle
from starsift.workspace import materialize

DEFAULT_SELECTOR = ChiSquareSelector()

_VOCABULARY_COLUMNS = ("term", "term_index", "occurrences", "review_count", "idf")


@dataclass(frozen=True)
class FeatureModel:
    """A fitted feature model stored as three small, queryable DataFrames.

    ``terms`` is the vocabulary with each term's ``idf``, selector scores and ``is_selected``.
    ``labels`` maps categories to label indices. ``histogram`` stores the counts used for feature
    selection, so that another selector can be applied without rereading the corpus.
    """

    terms: DataFrame
    labels: DataFrame
    histogram: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        stopwords: DataFrame,
        selector: Selector = DEFAULT_SELECTOR,
        limits: VocabularyLimits = DEFAULT_VOCABULARY,
    ) -> FeatureModel:
        """Fit the model in one pass.

        Unlabelled documents contribute to the vocabulary and IDF, but not to chi-square tests.
        """
        histogram = materialize(frequency_histogram(documents), "histogram")
        categories = category_counts(histogram)
        total_reviews = categories.agg(F.sum("review_count")).scalar()
        vocabulary = materialize(
            choose_vocabulary(
                term_usage_from_histogram(histogram), total_reviews, stopwords, limits
            ),
            "vocabulary",
        )
        terms = materialize(selector.judge(vocabulary, histogram), "terms")
        return cls(terms, index_labels(categories), histogram)

    def measured_on(self, documents: DataFrame) -> FeatureModel:
        """Return a copy that uses the histogram of ``documents`` for later feature selection."""
        histogram = materialize(frequency_histogram(documents), "histogram")
        return FeatureModel(self.terms, self.labels, histogram)

    def with_selector(self, selector: Selector) -> FeatureModel:
        """Return a copy with features reselected, keeping the vocabulary, IDF and labels."""
        scored_terms = selector.judge(
            self.terms.select(*_VOCABULARY_COLUMNS), self.histogram
        )
        return FeatureModel(
            materialize(scored_terms, "terms"), self.labels, self.histogram
        )

    def selected_terms(self) -> DataFrame:
        """Return the selected rows of ``terms`` with their vector index as ``feature_no``."""
        return rank_summary(
            self.terms.where("is_selected"), ["term_index"], "feature_no", start=0
        )

    def active_terms(self, documents: DataFrame) -> DataFrame:
        """Return ``(term, review_count)`` for the selected terms that occur in ``documents``."""
        counts = (
            document_terms(documents)
            .groupBy("term")
            .agg(count("*").alias("review_count"))
        )
        return counts.join(self.terms.where("is_selected"), "term", "left_semi")

    def with_labels(self, documents: DataFrame, key: str) -> DataFrame:
        """Add ``label``, dropping the documents whose category is null or unknown to the model."""
        labels = self.labels.select("category", "label")
        return join_lookup(
            documents, labels, ["category"], spread_by=[key], how="inner"
        )

    @cached_property
    def vectorizer(self) -> Vectorizer:
        """The vectorizer that produces L2-normalized TF-IDF vectors over the selected terms."""
        selected = self.terms.where("is_selected").select("term_index", "term", "idf")
        rows = sorted(collect_features(selected))
        return Vectorizer([row.term for row in rows], [row.idf for row in rows])

    def tables(self) -> dict[str, DataFrame]:
        """Return the model's tables by name, dropping out-of-vocabulary histogram terms."""
        vocabulary_counts = self.histogram.join(self.terms, "term", "left_semi")
        histogram = self.histogram.where(col("term").isNull()).unionByName(
            vocabulary_counts
        )
        return {"terms": self.terms, "labels": self.labels, "histogram": histogram}

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> FeatureModel:
        """Rebuild a model from the output of :meth:`tables`."""
        return cls(tables["terms"], tables["labels"], tables["histogram"])

    def save(self, path: str) -> None:
        """Save the model, overwriting any existing model at ``path``."""
        write_bundle(self.tables(), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureModel:
        """Load a saved feature model, or the features of a saved classifier."""
        return cls.from_tables(read_bundle(spark, path))
