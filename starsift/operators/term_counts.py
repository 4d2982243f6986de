"""Review counts by category and term.

Throughout this module, ``documents`` has one row per review with a non-null ``category`` and a
``tokens`` array. ``stopwords`` is a DataFrame with a ``word`` column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    explode_outer,
    lit,
    posexplode_outer,
    size,
)

from starsift.functions.text import null_to_empty, term_tokens
from starsift.operators.layout import union_tables
from starsift.workspace import materialize

UNUSED = "*"


def as_documents(
    df: DataFrame,
    text: Column | str = "review_text",
    category: Column | str = "category",
    tokenizer: Callable[[Column | str], Column] = term_tokens,
) -> DataFrame:
    """Add ``category`` and ``tokens`` to labelled text. Null labels become empty strings."""
    return df.withColumns(
        {"category": null_to_empty(category), "tokens": tokenizer(text)}
    )


def without_stopwords(terms: DataFrame, stopwords: DataFrame | None) -> DataFrame:
    """Drop rows whose ``term`` is a stopword.

    Apply this after aggregation to avoid skew on frequent terms. Catalyst pushes the join below
    the aggregation when the stopword list is small enough to broadcast.
    """
    if stopwords is None:
        return terms
    stopword_terms = stopwords.select(col("word").alias("term"))
    return terms.join(stopword_terms, "term", "left_anti").select(*terms.columns)


def document_terms(documents: DataFrame, *columns: str) -> DataFrame:
    """Explode each document into one row per distinct term, with ``columns`` and ``term``."""
    return documents.select(*columns, explode(array_distinct("tokens")).alias("term"))


def token_occurrences(documents: DataFrame, *columns: str) -> DataFrame:
    """Explode each document into one row per token, with ``columns`` and ``term``."""
    # With a plain explode, Catalyst would tokenize a second time to filter out empty arrays.
    tokens = documents.select(*columns, explode_outer("tokens").alias("term"))
    return tokens.where(col("term").isNotNull())


@dataclass(frozen=True)
class TermCounts:
    """Review counts per category and document frequencies per category and term.

    ``categories`` has ``(category, review_count)`` and ``pairs`` has ``(category, term,
    review_count)``. Both also have the grouping columns in ``within``, which split the rows into
    independently counted corpora. ``stored_terms`` optionally holds precomputed term totals.
    """

    categories: DataFrame
    pairs: DataFrame
    within: tuple[str, ...] = ()
    stored_terms: DataFrame | None = None

    @classmethod
    def from_tally(cls, counts: DataFrame, within: Sequence[str] = ()) -> TermCounts:
        """Split the output of :func:`aggregate_term_counts` into category and pair counts."""
        is_pair = col("term").isNotNull()
        return cls(
            counts.where(~is_pair).drop("term"), counts.where(is_pair), tuple(within)
        )

    @property
    def terms(self) -> DataFrame:
        """``(term, review_count)`` summed across categories; each review has only one category."""
        if self.stored_terms is not None:
            return self.stored_terms
        by_term = self.pairs.groupBy(*self.within, "term")
        return by_term.agg(F.sum("review_count").alias("review_count"))

    @property
    def total(self) -> DataFrame:
        """Total ``review_count`` of the corpus, including reviews with no terms."""
        count = coalesce(F.sum("review_count"), lit(0))
        return self.categories.groupBy(*self.within).agg(count.alias("review_count"))

    def tagged(self) -> DataFrame:
        """Union all counts as ``(kind, category, term, review_count)``; unused keys are ``*``."""

        def tag(kind: str, counts: DataFrame) -> DataFrame:
            keys = [
                key if key in counts.columns else lit(UNUSED).alias(key)
                for key in ("category", "term")
            ]
            return counts.select(
                *self.within, lit(kind).alias("kind"), *keys, "review_count"
            )

        return union_tables(
            tag("total", self.total),
            tag("category", self.categories),
            tag("term", self.terms),
            tag("pair", self.pairs),
        )


def count_terms(documents: DataFrame, stopwords: DataFrame | None = None) -> TermCounts:
    """Count terms lazily. Category counts require a second scan of only the category column.

    That scan is cheap on a columnar table. If the documents are expensive to compute, use
    :func:`count_terms_in_one_pass`.
    """
    review_count = F.count("*").alias("review_count")
    pairs = (
        document_terms(documents, "category")
        .groupBy("category", "term")
        .agg(review_count)
    )
    return TermCounts(
        categories=documents.groupBy("category").agg(review_count),
        pairs=without_stopwords(pairs, stopwords),
    )


def aggregate_term_counts(
    documents: DataFrame,
    stopwords: DataFrame | None = None,
    within: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``(category, term, review_count)`` in one pass; a null term marks a category total.

    Counts are additive, so results can be merged. A ``weight`` value of -1 retracts a document.
    """
    terms = concat(array_distinct("tokens"), array(lit(None).cast("string")))
    increment = lit(1) if weight is None else col(weight)
    counts = (
        documents.withColumn("term", explode(terms))
        .groupBy(*within, "category", "term")
        .agg(F.sum(increment).alias("review_count"))
    )
    return without_stopwords(counts, stopwords)


def count_terms_in_one_pass(
    documents: DataFrame, stopwords: DataFrame | None = None, within: Sequence[str] = ()
) -> TermCounts:
    """Count terms eagerly in a single scan and materialize the result in the shared directory."""
    counts = materialize(aggregate_term_counts(documents, stopwords, within), "tally")
    return TermCounts.from_tally(counts, within)


def count_occurrences(
    documents: DataFrame, stopwords: DataFrame | None = None
) -> DataFrame:
    """Return ``(category, term, observed)``, counting every occurrence of each term."""
    pairs = token_occurrences(documents, "category").groupBy("category", "term")
    return without_stopwords(pairs.agg(F.count("*").alias("observed")), stopwords)


def term_usage(documents: DataFrame, stopwords: DataFrame | None = None) -> DataFrame:
    """Return the ``review_count`` and total ``occurrences`` of each term in the corpus."""
    # Concatenate each document's distinct terms and all its tokens to get both counts in one pass.
    combined = documents.withColumn("distinct", array_distinct("tokens")).select(
        size("distinct").alias("distinct_count"),
        concat("distinct", "tokens").alias("terms"),
    )
    is_distinct = col("place") < col("distinct_count")
    usage = (
        combined.select(
            "distinct_count", posexplode_outer("terms").alias("place", "term")
        )
        .where(col("term").isNotNull())
        .groupBy("term")
        .agg(
            count_if(is_distinct).alias("review_count"),
            count_if(~is_distinct).alias("occurrences"),
        )
    )
    return without_stopwords(usage, stopwords)
