"""Helpers for unions, batching, repartitioning and avoiding repeated expression evaluation."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, spark_partition_id


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def with_computed(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating an expensive ``expr`` once even if filtered on.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    re-evaluate it for every reference. Wrapping it in a generator blocks that predicate pushdown.
    """
    return df.withColumn(output_col, explode(array(expr)))


def group_batches_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group a task's consecutive batches, ending each group once it reaches ``target_bytes``."""
    group, group_bytes = [], 0
    for batch in batches:
        group.append(batch)
        group_bytes += batch.nbytes
        if group_bytes >= target_bytes:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan evenly if it would leave at least half of the cores idle.

    Text processing costs far more than shuffling a small input. Large inputs are left unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if cores / 2 < num_partitions <= 2 * cores:
        # A Parquet row group maps to one partition, so few row groups leave most partitions empty.
        num_partitions = df.select(spark_partition_id()).distinct().count()
    return df if num_partitions > cores / 2 else df.repartition(cores)
