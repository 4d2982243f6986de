"""Intermediate tables on shared storage, for jobs whose shuffles are as large as their input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.filesystem import join_path
from starsift.workspace import scratch_folder, scratch_scope

# Keep row groups small: a row can be several megabytes, and readers buffer a whole row group.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def _write(df: DataFrame, output_dir: str) -> DataFrame:
    spark = df.sparkSession
    path = join_path(output_dir, "rows")
    df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table that survives executor loss, and return that table."""
    return _write(df, scratch_folder(df.sparkSession, label))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize ``compute()`` like :func:`stored`, then delete its intermediate tables."""
    output_dir = scratch_folder(spark, label)
    with scratch_scope(spark):
        return _write(compute(), output_dir)
