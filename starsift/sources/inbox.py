"""Landing folders for incoming reviews, readable as a table or as a stream of uploads."""

from __future__ import annotations

from dataclasses import dataclass
from threading import Lock
from typing import Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from starsift.filesystem import make_folder
from starsift.sources.journal import MAX_BATCH_BYTES, Batch, Journal
from starsift.sources.listing import list_files
from starsift.sources.object_files import fetch_files
from starsift.sources.tables import SCHEMAS
from starsift.workspace import materialize, scratch_scope

# By default, a file stream ignores files more than a week older than the latest one it has seen.
_ANY_FILE_AGE = {"maxFileAge": "36500d"}


class Inbox(Protocol):
    """A source of ``(upload_id, object_key, uploaded_at, body)`` records."""

    def stream(self) -> DataFrame:
        """Return a stream of all existing and future uploads."""


@runtime_checkable
class PolledInbox(Inbox, Protocol):
    """An inbox that must be polled before new uploads appear in its stream."""

    def poll(self) -> None:
        """Check for new uploads."""


@runtime_checkable
class FetchingInbox(Inbox, Protocol):
    """An inbox that streams upload notifications, with the content fetched separately."""

    def fetch(self, notifications_df: DataFrame, batch: Batch) -> DataFrame:
        """Fetch the uploads referenced by a micro-batch. A replay returns the same uploads."""


@dataclass(frozen=True)
class Feed:
    """An append-only folder of Parquet files with a fixed schema."""

    spark: SparkSession
    folder: str
    schema: str
    max_batch_bytes: int = MAX_BATCH_BYTES

    def append(self, df: DataFrame) -> None:
        """Append rows. Files are never overwritten, so the folder is safe to stream from."""
        df.write.mode("append").parquet(self.folder)

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        make_folder(self.spark, self.folder)
        return self.spark.read.schema(self.schema).parquet(self.folder)

    def stream(self) -> DataFrame:
        """Return a stream of all existing and future rows."""
        make_folder(self.spark, self.folder)
        reader = self.spark.readStream.options(**_ANY_FILE_AGE).schema(self.schema)
        return reader.option("maxBytesPerTrigger", self.max_batch_bytes).parquet(
            self.folder
        )


def record_inbox(spark: SparkSession, folder: str) -> Feed:
    """Return a bulk ingestion inbox: many uploads per file, each with its own key and timestamp."""
    return Feed(spark, folder, SCHEMAS["review_uploads"])


def journal_inbox(spark: SparkSession, folder: str) -> Journal:
    """Return an inbox of numbered batches, so that triggers need not list earlier batches."""
    return Journal(spark, folder, SCHEMAS["review_uploads"])


def document_version() -> Column:
    """Return the ``upload_id`` of a listed or fetched file, which changes when it is rewritten."""
    return xxhash64("object_name", "modified_at", "size_bytes")


def _document_versions(spark: SparkSession, folder: str) -> DataFrame:
    files_df = list_files(spark, folder, skip_checksums=True)
    return files_df.select(document_version().alias("upload_id"), "object_name")


def _as_uploads(versions_df: DataFrame, folder: str) -> DataFrame:
    return fetch_files(versions_df.select("object_name"), folder).select(
        document_version().alias("upload_id"),
        col("object_name").alias("object_key"),
        col("modified_at").alias("uploaded_at"),
        col("content").cast("string").alias("body"),
    )


def read_document_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under ``folder`` as an upload keyed by name, including empty or hidden ones."""
    return _as_uploads(_document_versions(spark, folder), folder)


class DocumentInbox:
    """A folder with one JSON document per file. A rewritten file counts as a new upload.

    New files are staged in a :func:`record_inbox` at ``journal_folder``, which the stream reads.
    This bounds the micro-batch size and ensures that a replayed batch sees the same content.
    Each poll lists the whole folder, so prefer notifications if the producers can send them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        journal_folder: str,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._journal = Feed(
            spark, journal_folder, SCHEMAS["review_uploads"], max_batch_bytes
        )
        self._polling = Lock()

    def read(self) -> DataFrame:
        """Return the documents currently in the folder as uploads."""
        return read_document_folder(self.spark, self.folder)

    def stream(self) -> DataFrame:
        """Return a stream of the uploads discovered by :meth:`poll`."""
        return self._journal.stream()

    def poll(self) -> None:
        """List the folder and ingest the files added or modified since the last poll."""
        with self._polling, scratch_scope(self.spark):
            seen_df = self._journal.read().withColumnRenamed(
                "object_key", "object_name"
            )
            versions_df = _document_versions(self.spark, self.folder)
            new_df = materialize(
                versions_df.join(seen_df, ["upload_id", "object_name"], "left_anti"),
                "new",
            )
            if not new_df.isEmpty():
                self._journal.append(_as_uploads(new_df, self.folder).hint("rebalance"))
