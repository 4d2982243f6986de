"""Maintenance jobs for existing stores: inventory reports and result repair."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from starsift.jobs.moderation import moderate_uploads
from starsift.operators.inventory import (
    PROCESSED_STORE,
    REVIEWER_STORE,
    SENTIMENT_STORE,
    folder_totals,
    build_inventory,
)
from starsift.operators.layout import union_tables
from starsift.operators.strikes import UPLOAD_ORDER, build_reviewer_table
from starsift.operators.uploads import latest_versions, parse_uploads
from starsift.operators.wordlists import WordLists
from starsift.sources.change_log import BucketedLog
from starsift.sources.inbox import read_document_folder, record_inbox
from starsift.sources.listing import list_tree
from starsift.sources.result_stores import ResultStores
from starsift.sources.review_stores import ObjectTable, review_store
from starsift.workspace import materialize

UNREADABLE = "unreadable"
MISSING = "missing"
STALE = "stale"
CURRENT = "current"


def read_result_tables(stores: ResultStores) -> dict[str, DataFrame]:
    """Read the current rows of the result tables used in summaries, keyed by store name."""
    return {
        PROCESSED_STORE: stores.processed.read(),
        SENTIMENT_STORE: stores.sentiment.read(),
        REVIEWER_STORE: stores.reviewers.read(),
    }


def inventory_stores(
    spark: SparkSession,
    review_folder: str,
    output_folder: str,
    skip_checksums: bool = False,
) -> DataFrame:
    """Count the files and bytes in a review folder, and the entries in each result store.

    Each subfolder gets one row of recursive totals. All files are counted unless
    ``skip_checksums`` excludes Hadoop checksum files. This job is read-only.
    """
    tree = list_tree(spark, review_folder).where(~(col("is_checksum") & skip_checksums))
    return build_inventory(tree, read_result_tables(ResultStores(spark, output_folder)))


def measure_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Report direct and recursive file counts and sizes for each folder in a store."""
    return folder_totals(list_tree(spark, folder))


def recount_strikes(spark: SparkSession, output_folder: str) -> DataFrame:
    """Recompute all strike counts and return the reviewers whose rows were corrected.

    Only needed if a service stopped with uncounted strikes and will not be restarted.
    """
    stores = ResultStores(spark, output_folder)
    recomputed = build_reviewer_table(stores.strikes.read())
    corrected = materialize(recomputed.subtract(stores.reviewers.read()), "corrected")
    stores.reviewers.write(corrected, stores.reviewers.next_batch("recount"))
    return corrected


def _with_findings(objects: DataFrame, tables: Sequence[DataFrame]) -> DataFrame:
    """Add each object's ``finding`` and its latest upload in any result table (``newest``)."""
    results = (
        union_tables(*(table.select("review_id", *UPLOAD_ORDER) for table in tables))
        .groupBy("review_id")
        .agg(
            collect_list("upload_id").alias("sources"),
            F.max(struct(*UPLOAD_ORDER)).alias("newest"),
        )
    )
    finding = (
        when(~col("is_good"), UNREADABLE)
        .when(col("sources").isNull() | (size("sources") < len(tables)), MISSING)
        .when(exists("sources", lambda source_id: source_id != col("upload_id")), STALE)
        .otherwise(CURRENT)
    )
    return objects.join(results, "review_id", "left").withColumn("finding", finding)


def repair_results(
    spark: SparkSession,
    review_folder: str,
    lists: WordLists,
    output_folder: str,
    one_document_per_file: bool = False,
) -> DataFrame:
    """Reprocess only the stored reviews whose results are missing or stale (from another upload).

    Returns ``(review_id, upload_id, finding)`` for every stored object. Unreadable objects are
    reported and keep any previous result. The job is idempotent: existing strikes are preserved
    and never duplicated. ``review_folder`` is an object table, an inbox or a folder of documents.
    """
    table = ObjectTable(spark, review_folder).table
    if one_document_per_file:
        uploads = read_document_folder(spark, review_folder)
    elif table.next_batch().number:
        uploads = table.read()
    else:
        uploads = record_inbox(spark, review_folder).read()
    return _repair(uploads, lists, ResultStores(spark, output_folder), BucketedLog.read)


def repair_reviews(
    keys: DataFrame,
    review_folder: str,
    lists: WordLists,
    output_folder: str,
    layout: str = "table",
) -> DataFrame:
    """Repair the results of the stored reviews with the given keys, without scanning any store.

    Returns ``(review_id, upload_id, finding)`` for each key that has a stored object.
    """
    spark, keys = keys.sparkSession, materialize(keys.toDF("key").distinct(), "keys")
    uploads = review_store(spark, review_folder, layout).fetch(keys)
    return _repair(
        uploads,
        lists,
        ResultStores(spark, output_folder),
        lambda table: table.fetch(keys),
    )


def _repair(
    uploads: DataFrame,
    lists: WordLists,
    stores: ResultStores,
    read_table: Callable[[BucketedLog], DataFrame],
) -> DataFrame:
    objects = latest_versions(parse_uploads(uploads, "reviewer_id"))
    needs_repair = col("finding").isin(MISSING, STALE)
    results = [
        read_table(table)
        for table in (stores.processed, stores.sentiment, stores.flags)
    ]
    checked = _with_findings(objects, results)
    pruned = checked.withColumn("body", when(needs_repair, col("body")))
    findings = materialize(pruned, "findings")

    # If the review store was rolled back, the repair must still supersede the newer result.
    has_newer_result = col("newest") > struct(*UPLOAD_ORDER)
    bumped_timestamp = timestamp_micros(unix_micros("newest.uploaded_at") + 1)
    to_reprocess = findings.where(needs_repair).select(
        "upload_id",
        col("review_id").alias("object_key"),
        when(has_newer_result, bumped_timestamp)
        .otherwise(col("uploaded_at"))
        .alias("uploaded_at"),
        "body",
    )
    moderate_uploads(to_reprocess, lists, stores.folder)
    return findings.select("review_id", "upload_id", "finding")
