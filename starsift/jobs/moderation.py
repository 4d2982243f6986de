"""Jobs that populate and inspect the moderation stores."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, collect_list, lit, when

from starsift.filesystem import join_path
from starsift.operators.inventory import list_objects_newest_first
from starsift.operators.moderation import Moderator, joined_token_columns
from starsift.operators.parsing import REVIEW_FIELDS
from starsift.operators.strikes import (
    has_reviewer,
    build_reviewer_table,
    with_reviewer_state,
)
from starsift.operators.uploads import (
    PROFANITY,
    STAGES,
    lines_as_uploads,
    resolve_reviews,
)
from starsift.operators.wordlists import WordLists
from starsift.sources.inbox import (
    DocumentInbox,
    Inbox,
    journal_inbox,
    read_document_folder,
    record_inbox,
)
from starsift.sources.listing import list_files
from starsift.sources.result_stores import ResultStores
from starsift.sources.review_stores import review_store
from starsift.sources.wordlist_files import read_wordlist
from starsift.streaming.moderation import moderation_service
from starsift.streaming.notifications import NotifiedInbox, notification_feed, notify
from starsift.streaming.stages import BatchModerator, unnest_processed
from starsift.streaming.stopword_refresh import StopwordVersions
from starsift.workspace import materialize


def _run_service(
    inbox: Inbox,
    lists: WordLists,
    stores: ResultStores,
    progress_folder: str,
    keep_running: bool,
    stopword_folder: str,
) -> None:
    versions = (
        StopwordVersions(stores.spark, stopword_folder) if stopword_folder else None
    )
    service = moderation_service(
        inbox, lists, stores, progress_folder, STAGES, versions
    )
    if keep_running:
        service.start()
        stores.spark.streams.awaitAnyTermination()
    else:
        service.catch_up()


def moderate_inbox(
    spark: SparkSession,
    inbox_folder: str,
    lists: WordLists,
    output_folder: str,
    progress_folder: str,
    one_document_per_file: bool = False,
    keep_running: bool = False,
    stopword_folder: str = "",
    numbered_batches: bool = False,
) -> None:
    """Moderate the uploads that arrived since the last run, and optionally keep streaming.

    Stopword lists published to ``stopword_folder`` apply to later uploads without a restart. With
    ``numbered_batches``, the inbox is tracked by offset; otherwise it is listed on every trigger.
    """
    if one_document_per_file:
        inbox = DocumentInbox(
            spark, inbox_folder, join_path(progress_folder, "documents")
        )
    elif numbered_batches:
        inbox = journal_inbox(spark, inbox_folder)
    else:
        inbox = record_inbox(spark, inbox_folder)
    stores = ResultStores(spark, output_folder)
    _run_service(inbox, lists, stores, progress_folder, keep_running, stopword_folder)


def moderate_notified(
    spark: SparkSession,
    feed_folder: str,
    review_folder: str,
    lists: WordLists,
    output_folder: str,
    progress_folder: str,
    layout: str = "table",
    keep_running: bool = False,
    stopword_folder: str = "",
) -> None:
    """Moderate the current version of each stored review referenced by a new notification.

    Neither the store nor previously processed notifications are scanned. A key with no object is
    recorded as a reject. ``layout`` is ``table``, ``documents`` or ``hashed``.
    """
    stores = ResultStores(spark, output_folder)
    inbox = NotifiedInbox(
        notification_feed(spark, feed_folder),
        review_store(spark, review_folder, layout),
        join_path(progress_folder, "fetched"),
        stores.receipts,
    )
    _run_service(inbox, lists, stores, progress_folder, keep_running, stopword_folder)


def notified_outcomes(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return each notified key's latest results and whether its last object was a valid review."""
    stores = ResultStores(spark, output_folder)
    processed = unnest_processed(stores.processed.read())
    outcomes = stores.receipts.read().select("review_id", "is_readable")
    for results in (
        processed.select("review_id", "reviewer_id", *joined_token_columns()),
        stores.sentiment.read().select("review_id", "sentiment"),
        stores.flags.read().select("review_id", "is_profane"),
    ):
        outcomes = outcomes.join(results, "review_id", "left")
    with_state = with_reviewer_state(outcomes, stores.reviewers.read(), key="review_id")
    return with_state.select(*outcomes.columns, "unpolite_count", "status")


def _count_bulk_strikes(stores: ResultStores) -> None:
    """Recompute strike counts for the reviewers in each pending bulk batch.

    Strikes and their counts share a batch number, so batches left by an interrupted run are
    recovered here. Each count covers all of the reviewer's strikes, regardless of the writer.
    """
    while (batch := stores.reviewers.next_batch()) < stores.strikes.next_batch():
        affected = materialize(
            stores.strikes.read_batch(batch).select("reviewer_id").distinct(),
            "affected",
        )
        recomputed = build_reviewer_table(stores.strikes.read_around(affected))
        stores.reviewers.write(
            recomputed.join(affected, "reviewer_id", "left_semi"), batch
        )


def moderate_uploads(
    uploads: DataFrame,
    lists: WordLists,
    output_folder: str,
    stages: Collection[str] = STAGES,
) -> ResultStores:
    """Upsert the results of ``uploads`` in one batch, keeping all other results and strikes.

    The job is idempotent and recovers strikes left uncounted by an interrupted run.
    The only existing results it reads are the strikes of reviewers who receive a new one.
    """
    stores = ResultStores(uploads.sparkSession, output_folder)
    BatchModerator(Moderator(lists), stores, stages)(uploads)
    if PROFANITY in stages:
        _count_bulk_strikes(stores)
    return stores


def publish_stopwords(
    spark: SparkSession, stopword_path: str, stopword_folder: str
) -> None:
    """Publish a file as the stopword list for all future uploads, even in a running service."""
    version = read_wordlist(spark, stopword_path).agg(
        lit(None).cast("bigint").alias("version_id"),
        lit(None).cast("timestamp").alias("uploaded_at"),
        array_join(collect_list("word"), "\n").alias("file_text"),
    )
    StopwordVersions(spark, stopword_folder).publish(version)


def upload_dump(
    lines: DataFrame, review_folder: str, feed_folder: str, layout: str = "table"
) -> None:
    """Write a dump's numbered lines to a review store, then publish a notification per key."""
    uploads = lines_as_uploads(lines)
    review_store(lines.sparkSession, review_folder, layout).put(uploads)
    notify(uploads.select("object_key"), feed_folder)


def stage_dump(lines: DataFrame, inbox_folder: str) -> None:
    """Append a dump's numbered lines to the inbox, skipping any that are already staged."""
    inbox = record_inbox(lines.sparkSession, inbox_folder)
    uploads = lines_as_uploads(lines)
    inbox.append(
        uploads.join(inbox.read(), "object_key", "left_anti").select(*uploads.columns)
    )


def backfill(lines: DataFrame, lists: WordLists, output_folder: str) -> DataFrame:
    """Stage a dump's numbered lines, moderate them, and return the outcome of each line.

    The inbox and checkpoints are stored under ``output_folder``, so an interrupted run resumes
    where it stopped and reruns are idempotent.
    """
    spark = lines.sparkSession
    inbox_folder = join_path(output_folder, "inbox")
    stage_dump(lines, inbox_folder)
    moderate_inbox(
        spark, inbox_folder, lists, output_folder, join_path(output_folder, "progress")
    )
    staged = record_inbox(spark, inbox_folder).read()
    return _get_line_outcomes(staged, ResultStores(spark, output_folder))


def _get_line_outcomes(staged: DataFrame, stores: ResultStores) -> DataFrame:
    flagged = with_reviewer_state(
        stores.flags.read(), stores.reviewers.read(), key="review_id"
    )
    outcome = (
        when(col("sentiment").isNull(), "rejected")
        .when(has_reviewer(), "moderated")
        .otherwise("no_reviewer")
    )
    return (
        staged.select(
            col("upload_id").alias("line_id"), col("object_key").alias("review_id")
        )
        .join(
            stores.sentiment.read().select("review_id", "sentiment"),
            "review_id",
            "left",
        )
        .join(flagged, "review_id", "left")
        .select(
            "review_id",
            "line_id",
            outcome.alias("outcome"),
            "reviewer_id",
            "sentiment",
            "is_profane",
            "unpolite_count",
            "status",
        )
    )


def list_store(
    spark: SparkSession, folder: str, skip_checksums: bool = False
) -> DataFrame:
    """List the name, modification time and size of every file in a folder, newest first.

    ``skip_checksums`` excludes Hadoop checksum files, which are detected by content.
    """
    return list_objects_newest_first(list_files(spark, folder, skip_checksums))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read reviews from a folder with one JSON document per file, keyed by file name."""
    uploads = materialize(read_document_folder(spark, folder), "documents")
    return resolve_reviews(uploads, *REVIEW_FIELDS)


def scan_table(
    spark: SparkSession, output_folder: str, table: str, where: str = "true"
) -> DataFrame:
    """Return the current rows of a result table that match a SQL predicate."""
    tables = ResultStores(spark, output_folder).tables()
    if table not in tables:
        raise ValueError(
            f"there is no table {table!r}; choose from {', '.join(tables)}"
        )
    return tables[table].read().where(where)


def list_folders_in_use(spark: SparkSession, output_folder: str) -> DataFrame:
    """List the active folders of each result table. Older folders are safe to delete."""
    tables = ResultStores(spark, output_folder).tables()
    rows = [
        (name, folder)
        for name, table in tables.items()
        for folder in table.folders_in_use()
    ]
    return spark.createDataFrame(rows, "table_name string, folder string")
