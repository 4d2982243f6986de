"""Rebucket and compact stores with oversized buckets or long histories into a new folder.

Each table is resolved within its existing buckets, so only its current rows are shuffled into the
new ones. The source store is not modified. Stop its writers first: an interrupted copy resumes on
the next run, but is rejected if the source has changed in the meantime.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starsift.filesystem import join_path
from starsift.jobs.maintenance import recount_strikes
from starsift.sources.change_log import BucketedLog, ChangeLog
from starsift.sources.result_stores import ResultStores
from starsift.sources.review_stores import ObjectTable

BUCKET_BYTES = 512 * 2**20
MIN_BUCKETS = 8

_REPORT_SCHEMA = (
    "table_name string, bucket_count int, folders_before int, bytes_before bigint,"
    " bytes_after bigint"
)


def bucket_count(size_bytes: int, bucket_bytes: int, min_buckets: int) -> int:
    """Return the smallest power of two >= ``min_buckets`` with buckets within ``bucket_bytes``."""
    if bucket_bytes < 1 or min_buckets < 1:
        raise ValueError("bucket_bytes and min_buckets must be at least 1")
    return (
        2 ** (max(math.ceil(size_bytes / bucket_bytes), min_buckets) - 1).bit_length()
    )


def _copy_tables(
    spark: SparkSession,
    copy_plan: Mapping[str, tuple[ChangeLog, str]],
    bucket_bytes: int,
    min_buckets: int,
) -> DataFrame:
    """Copy each table to its target folder. Tables that share a key get the same bucket count."""
    sizes = {name: table.bytes_in_use() for name, (table, _) in copy_plan.items()}
    if not any(sizes.values()):
        raise FileNotFoundError("there is no store to resize in that folder")
    keys = {
        name: src.key
        for name, (src, _) in copy_plan.items()
        if isinstance(src, BucketedLog)
    }
    bucket_counts = defaultdict(int)
    for name, key in keys.items():
        bucket_counts[key] = max(
            bucket_counts[key], bucket_count(sizes[name], bucket_bytes, min_buckets)
        )

    for table, folder in copy_plan.values():
        table.check_copy_target(folder)
    report = []
    for name, (table, folder) in copy_plan.items():
        num_buckets = bucket_counts[keys[name]] if name in keys else None
        copy = (
            table.copy_to(folder, num_buckets) if num_buckets else table.copy_to(folder)
        )
        report.append(
            (
                name,
                num_buckets,
                len(table.folders_in_use()),
                sizes[name],
                copy.bytes_in_use(),
            )
        )
    return spark.createDataFrame(report, _REPORT_SCHEMA)


def resize_review_store(
    spark: SparkSession,
    review_folder: str,
    new_folder: str,
    bucket_bytes: int = BUCKET_BYTES,
    min_buckets: int = MIN_BUCKETS,
) -> DataFrame:
    """Copy a review table's current objects to a new folder, rebucketed for the table's size."""
    copy_plan = {"reviews": (ObjectTable(spark, review_folder).table, new_folder)}
    return _copy_tables(spark, copy_plan, bucket_bytes, min_buckets)


def resize_result_stores(
    spark: SparkSession,
    output_folder: str,
    new_folder: str,
    bucket_bytes: int = BUCKET_BYTES,
    min_buckets: int = MIN_BUCKETS,
) -> DataFrame:
    """Copy the current results, rebucketed for their size, and return one report row per table.

    Tables that share a key still join without a shuffle, and pending strikes are counted. As after
    a bulk load, a service needs a new progress folder to run against the copy.
    """
    stores = ResultStores(spark, output_folder)
    tables = {**stores.tables(), "strikes": stores.strikes}
    copy_plan = {
        name: (table, join_path(new_folder, name)) for name, table in tables.items()
    }
    report = _copy_tables(spark, copy_plan, bucket_bytes, min_buckets)
    recount_strikes(spark, new_folder)
    return report
