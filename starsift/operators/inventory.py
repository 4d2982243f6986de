"""List store contents, summarize their sizes and look up entries by key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    size,
    split,
    when,
)

from starsift.functions.formats import format_iso_utc
from starsift.operators.joins import join_lookup
from starsift.operators.layout import union_tables
from starsift.operators.ranking import number_rows

REVIEW_STORE = "reviews"
PROCESSED_STORE = "processed"
SENTIMENT_STORE = "sentiment"
REVIEWER_STORE = "profanity"
WHOLE_STORE = "*"


def list_objects_newest_first(objects: DataFrame) -> DataFrame:
    """Return ``(object_name, listing_no, modified, size_bytes)`` for each object.

    Rows are numbered by descending modification time, at second precision, and then by name.
    """
    listing = objects.select(
        "object_name", format_iso_utc("modified_at").alias("modified"), "size_bytes"
    )
    numbered = number_rows(
        listing, [desc("modified"), asc("object_name")], "listing_no"
    )
    return numbered.select("object_name", "listing_no", "modified", "size_bytes")


def summarize_stores(objects: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(store_name, entry_count, total_bytes)``; only the review store has a byte size."""
    entry_count = count("*").alias("entry_count")
    total_bytes = coalesce(F.sum("size_bytes"), lit(0)).alias("total_bytes")
    summaries = [
        objects.agg(lit(REVIEW_STORE).alias("store_name"), entry_count, total_bytes)
    ]
    for store_name, df in tables.items():
        summaries.append(df.agg(lit(store_name).alias("store_name"), entry_count))
    return union_tables(*summaries)


def folder_totals(listing: DataFrame) -> DataFrame:
    """Aggregate a recursive listing by folder, including empty folders.

    The root is ``*``, at ``depth`` 0. ``own_files`` and ``own_bytes`` cover only the files directly
    in a folder, so they sum to the root's totals. ``entry_count``, ``total_bytes`` and
    ``checksum_files`` are recursive. Files are pre-aggregated per folder, so only the subtotals
    are rolled up to ancestor folders.
    """
    is_folder = col("is_folder")
    depth = col("depth")
    segments = split("object_name", "/")
    by_folder = listing.groupBy(
        F.slice(segments, 1, size(segments) - (~is_folder).cast("int")).alias("steps")
    )
    subtotals = by_folder.agg(
        count_if(~is_folder).alias("files"),
        coalesce(F.sum("size_bytes"), lit(0)).alias("bytes"),
        count_if("is_checksum").alias("checksums"),
    )
    is_direct = (depth == size("steps")).cast("int")
    folder = when(depth > 0, array_join(F.slice("steps", 1, depth), "/")).otherwise(
        WHOLE_STORE
    )
    return (
        subtotals.withColumn("depth", explode(sequence(lit(0), size("steps"))))
        .groupBy(folder.alias("folder"), depth)
        .agg(
            F.sum(col("files") * is_direct).alias("own_files"),
            F.sum(col("bytes") * is_direct).alias("own_bytes"),
            F.sum("files").alias("entry_count"),
            F.sum("bytes").alias("total_bytes"),
            F.sum("checksums").alias("checksum_files"),
        )
    )


def build_inventory(listing: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union subfolder totals with :func:`summarize_stores`, whose rows get ``*`` as ``folder``."""
    subfolders = folder_totals(listing).where(col("depth") > 0)
    subfolder_totals = subfolders.select(
        lit(REVIEW_STORE).alias("store_name"), "folder", "entry_count", "total_bytes"
    )
    store_totals = summarize_stores(listing.where(~col("is_folder")), tables)
    return subfolder_totals.unionByName(
        store_totals.withColumn("folder", lit(WHOLE_STORE))
    )


def requested_keys(requests: DataFrame, *store_names: str) -> DataFrame:
    """Return the ``lookup_key`` of each request to one of the given stores."""
    return requests.where(col("store_name").isin(*store_names)).select("lookup_key")


def answer_requests(
    requests: DataFrame, objects: DataFrame, sentiment: DataFrame, reviewers: DataFrame
) -> DataFrame:
    """Look up each ``(request_id, store_name, lookup_key)`` request in its target store.

    The answer is an object's body, a review's sentiment, or a reviewer's status and strike count.
    The three tables only need to contain the entries for :func:`requested_keys`.
    """

    def to_lookup(
        store_name: str, df: DataFrame, key_col: str, answer_col: str, *extra_cols: str
    ) -> DataFrame:
        return df.select(
            lit(store_name).alias("store_name"),
            col(key_col).alias("lookup_key"),
            col(answer_col).alias("answer"),
            lit(True).alias("is_found"),
            *extra_cols,
        )

    join_keys = ["store_name", "lookup_key"]
    lookup = union_tables(
        to_lookup(REVIEW_STORE, objects, "object_name", "body"),
        to_lookup(SENTIMENT_STORE, sentiment, "review_id", "sentiment"),
        to_lookup(REVIEWER_STORE, reviewers, "reviewer_id", "status", "unpolite_count"),
    )
    return join_lookup(requests, lookup, join_keys, spread_by=["request_id"]).select(
        "request_id",
        col("is_found").isNotNull().alias("is_found"),
        "answer",
        "unpolite_count",
    )
