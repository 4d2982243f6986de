"""Approximate aggregations that shuffle one mergeable sketch per task and category, not terms."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode_outer,
    struct,
)

from starsift.operators.term_counts import UNUSED, token_occurrences

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A frequent-items sketch has an error below 4 / capacity times the total occurrence count.
_ITEMS_TRACKED_PER_SHARE = 20


def estimate_vocabulary_sizes(documents: DataFrame) -> DataFrame:
    """Return exact review counts and approximate distinct term counts, per category and overall."""
    is_first_row = coalesce("place", lit(0)) == 0
    sketches = (
        documents.select("category", posexplode_outer("tokens").alias("place", "term"))
        .groupBy("category")
        .agg(
            count_if(is_first_row).alias("review_count"),
            hll_sketch_agg("term", _HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    category_key = struct(lit("category").alias("scope"), col("category"))
    corpus_key = struct(lit("corpus").alias("scope"), lit(UNUSED).alias("category"))
    empty_corpus = documents.sparkSession.range(1).select(inline(array(corpus_key)))
    return (
        sketches.select(
            inline(array(category_key, corpus_key)), "review_count", "sketch"
        )
        .unionByName(empty_corpus, allowMissingColumns=True)
        .groupBy("scope", "category")
        .agg(
            coalesce(F.sum("review_count"), lit(0)).alias("review_count"),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias("term_estimate"),
        )
    )


def estimate_frequent_terms(
    documents: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Estimate counts for terms that make up at least ``min_share`` of their category's tokens.

    There are no false negatives, and no term below half of ``min_share`` is returned. The error
    of each estimate is less than a quarter of ``min_share`` times the category's token count.
    """
    cutoff = 0.75 * min_share
    capacity = math.ceil(_ITEMS_TRACKED_PER_SHARE / min_share)
    frequent_terms = call_function(
        "approx_top_k", col("term"), lit(math.ceil(2 / min_share)), lit(capacity)
    )
    return (
        token_occurrences(documents, "category")
        .groupBy("category")
        .agg(count("*").alias("category_total"), frequent_terms.alias("frequent"))
        .select(
            "category", "category_total", inline("frequent").alias("term", "estimate")
        )
        .where(col("estimate") >= col("category_total") * cutoff)
        .select(
            "category",
            "term",
            "category_total",
            col("estimate").alias("occurrence_estimate"),
        )
    )


def estimate_percentiles(
    df: DataFrame, column: str, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of ``column`` to 0.01% rank error, one row per category and ``pct``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summary = df.groupBy("category").agg(
        count("*").alias("review_count"),
        percentile_approx(column, quantiles).alias("values"),
    )
    estimates = inline(arrays_zip(lit(list(percentiles)), "values")).alias(
        "pct", column
    )
    return summary.select("*", estimates).select(
        "category", "pct", "review_count", column
    )
