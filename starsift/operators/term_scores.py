"""Chi-square scoring and top-k selection of the terms that best distinguish categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from starsift.functions.statistics import cell_chi_square, chi_square
from starsift.operators.joins import join_lookup
from starsift.operators.ranking import rank_summary, top_k, top_k_per_group
from starsift.operators.term_counts import TermCounts
from starsift.workspace import materialize

TERMS_PER_CATEGORY = 75


def term_ranking_order(score: str = "chi2") -> list[Column]:
    """Return the sort order for term rankings: score descending, then term descending."""
    return [desc(score), desc("term")]


def _with_term_totals(counts: TermCounts) -> DataFrame:
    keys = [*counts.within, "term"]
    if counts.stored_terms is not None:
        totals = counts.stored_terms.withColumnRenamed("review_count", "term_total")
        return counts.pairs.join(totals, keys)
    # Window partitions stay small: a term has one row per category regardless of its frequency.
    total = F.sum("review_count").over(Window.partitionBy(*keys))
    return counts.pairs.withColumn("term_total", total)


def _category_totals(counts: TermCounts) -> DataFrame:
    if counts.within:
        corpus_total = F.sum("review_count").over(Window.partitionBy(*counts.within))
    else:
        corpus_total = counts.total.scalar()
    totals = counts.categories.withColumn("corpus_total", corpus_total)
    return totals.withColumnRenamed("review_count", "category_total")


def build_contingency_table(counts: TermCounts) -> DataFrame:
    """Build the 2x2 contingency table for each observed category and term pair.

    ``a`` and ``b`` count the reviews with the term inside and outside the category; ``c`` and
    ``d`` count those without it. The aggregated category totals are size-checked and broadcast to
    avoid shuffling the pairs on the low-cardinality category key.
    """
    a = col("review_count")
    b = col("term_total") - a
    c = col("category_total") - a
    d = col("corpus_total") - a - b - c
    keys = [*counts.within, "category"]
    pairs = join_lookup(
        _with_term_totals(counts),
        _category_totals(counts),
        keys,
        spread_by=["term"],
        how="inner",
    )
    return pairs.select(
        *keys, "term", a.alias("a"), b.alias("b"), c.alias("c"), d.alias("d")
    )


def score_terms(counts: TermCounts) -> DataFrame:
    """Add ``chi2`` to the output of :func:`build_contingency_table`.

    The statistic is unsigned, so underrepresented terms can also score high.
    """
    return build_contingency_table(counts).withColumn(
        "chi2", chi_square(*map(col, "abcd"))
    )


def score_occurrences(occurrences: DataFrame) -> DataFrame:
    """Score each ``(category, term, observed)`` row by its deviation from the expected count."""
    occurrences = materialize(occurrences, "occurrences")
    observed = col("observed")
    category_totals = occurrences.groupBy("category").agg(
        F.sum(observed).alias("category_total")
    )
    total = occurrences.agg(F.sum(observed)).scalar()
    expected = col("term_total").cast("double") * col("category_total") / total
    pairs = occurrences.withColumn(
        "term_total", F.sum(observed).over(Window.partitionBy("term"))
    )
    return (
        join_lookup(
            pairs, category_totals, ["category"], spread_by=["term"], how="inner"
        )
        .withColumn("expected", expected)
        .withColumn("score", cell_chi_square(observed, col("expected")))
    )


def select_top_terms(
    scores: DataFrame,
    k: int = TERMS_PER_CATEGORY,
    score: str = "chi2",
    groups: Sequence[str] = ("category",),
) -> DataFrame:
    """Return the top ``k`` rows of ``scores`` per group, with a 1-based ``term_rank``."""
    return top_k_per_group(scores, groups, term_ranking_order(score), k, "term_rank")


def rank_terms(counts: TermCounts, k: int = TERMS_PER_CATEGORY) -> DataFrame:
    """Return ``(category, term, term_rank, chi2)`` for the top ``k`` terms in each category."""
    groups = [*counts.within, "category"]
    top_terms = select_top_terms(score_terms(counts), k, groups=groups)
    return top_terms.select(*groups, "term", "term_rank", "chi2")


def select_category_top_terms(
    scores: DataFrame, category: str, k: int = 10
) -> DataFrame:
    """Return one category's top ``k`` terms. ``scores`` must be based on full-corpus totals."""
    filtered = scores.where(col("category") == category)
    return top_k(filtered, term_ranking_order(), k, "term_rank").select(
        "term", "term_rank", "chi2"
    )


def merge_dictionary(ranked: DataFrame) -> DataFrame:
    """Return the distinct top terms across all categories, numbered in code-point order."""
    terms = ranked.groupBy("term").agg(
        count("*").cast("int").alias("category_count"), F.max("chi2").alias("best_chi2")
    )
    numbered = rank_summary(terms, ["term"], "term_no")
    return numbered.select("term", "term_no", "category_count", "best_chi2")
