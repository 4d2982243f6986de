"""Rank, number and slice rows without shuffling a whole table or skewed group to one task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from starsift.workspace import materialize

Order = Sequence[Column | str]

_QUANTILE_ERROR = 1e-4
_LARGEST_LONG = 2**63 - 1


def _rank_and_limit(
    rows: DataFrame, group_by: Order, order_by: Order, k: int, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def top_k_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``, numbered from 1 in ``rank_col``.

    Each partition is limited to ``k`` rows per group before the final shuffle, so a skewed group
    costs no more than any other. Spark does this automatically up to a configured ``k``.
    """
    group_limit_threshold = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if k > int(group_limit_threshold):
        salt_count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salt = pmod(xxhash64(*rows.columns), lit(salt_count))
        rows = _rank_and_limit(rows, [*group_by, salt], order_by, k, rank_col).drop(
            rank_col
        )
    return _rank_and_limit(rows, group_by, order_by, k, rank_col)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``version`` columns, treating nulls as oldest."""
    newest_first = [desc(column) for column in version]
    return top_k_per_group(rows, keys, newest_first, 1, "_recency").drop("_recency")


def rank_summary(
    rows: DataFrame, order_by: Order, rank_col: str, start: int = 1
) -> DataFrame:
    """Number a small result, such as a top-k list or one row per label, in a single task.

    For anything that grows with the data, use :func:`number_rows`.
    """
    return rows.withColumn(
        rank_col, F.row_number().over(Window.orderBy(*order_by)) + (start - 1)
    )


def top_k(
    rows: DataFrame, order_by: Order, k: int, rank_col: str, start: int = 1
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, numbered from ``start`` in ``rank_col``."""
    return rank_summary(rows.orderBy(*order_by).limit(k), order_by, rank_col, start)


def number_rows(
    rows: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers by ``order_by``, distributing the work across all executors.

    Rows are range-partitioned, then sorted and numbered within each partition. Only per-partition
    statistics are collected to compute the offsets. The partitions are materialized first, because
    their boundaries are sampled and could differ between evaluations.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        ),
        "ranges",
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_place"), count("*")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1][0] + 1 if partition_stats else 0, dtype=np.int64
    )
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = start - first_row_id
        start += row_count
    offset = get(lit(offsets), col("_range"))
    return partitioned.withColumn(output_col, col("_place") + offset).drop(
        "_range", "_place"
    )


def slice_rows(rows: DataFrame, key_col: str, slices: Mapping[str, range]) -> DataFrame:
    """Select rows by zero-based position when ordered by the unique integer column ``key_col``.

    Adds ``slice_name`` and ``row_index``. An approximate quantile, padded by its error bound,
    gives an upper bound on the required keys, so only the head of the table is sorted.
    """
    required_rows = max(positions.stop for positions in slices.values())
    quantile = required_rows / max(rows.count(), 1) + 2 * _QUANTILE_ERROR
    if quantile < 1:
        (approx_bound,) = rows.approxQuantile(key_col, [quantile], _QUANTILE_ERROR)
        max_key = min(math.ceil(math.nextafter(approx_bound, math.inf)), _LARGEST_LONG)
        rows = rows.where(col(key_col) <= max_key)

    index = col("row_index")
    slice_names = [
        when(index.between(positions.start, positions.stop - 1), name)
        for name, positions in slices.items()
    ]
    numbered = number_rows(rows, [key_col], "row_index", start=0)
    return numbered.withColumn(
        "slice_name", explode(array_compact(array(*slice_names)))
    )
