"""Review stores that hold the current object per key and support lookups without a full scan."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, regexp_replace, sha2

from starsift.operators.ranking import latest_per_key
from starsift.operators.strikes import UPLOAD_ORDER
from starsift.sources.change_log import upsert_table
from starsift.sources.inbox import document_version
from starsift.sources.object_files import fetch_files, write_files
from starsift.sources.tables import SCHEMAS
from starsift.sources.text_files import read_lines


class ReviewStore(Protocol):
    """An object store using the upload schema ``(upload_id, object_key, uploaded_at, body)``."""

    def put(self, uploads: DataFrame) -> None:
        """Store the latest upload for each key in ``uploads``."""

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Fetch one object per distinct key in a single-column DataFrame, by exact match."""


class ObjectTable:
    """A bucketed object table for bulk workloads. An older upload never overwrites a newer one."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = SCHEMAS["review_uploads"]
        self.table = upsert_table(spark, folder, schema, ["object_key"], UPLOAD_ORDER)

    def put(self, uploads: DataFrame) -> None:
        """Upsert the uploads as one batch."""
        self.table.write(uploads)

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Read only the matching pages for a few keys, or scan once without a shuffle for many."""
        return self.table.fetch(keys)


class DocumentFolder:
    """A store with one file per object, using the key as its relative path."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder

    def file_of(self, key: Column) -> Column:
        """Return the relative file path for a key."""
        return key

    def put(self, uploads: DataFrame) -> None:
        """Overwrite each key's file with its latest upload."""
        latest = latest_per_key(uploads, ["object_key"], UPLOAD_ORDER)
        name = self.file_of(col("object_key"))
        content = col("body").cast("binary")
        write_files(
            latest.select(name, content).toDF("object_name", "content"), self._folder
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Open one file per key without listing any folder, regardless of the number of keys.

        File modification times can tie or go backwards, so ``uploaded_at`` is the fetch time.
        """
        distinct_keys = keys.toDF("object_key").dropna().distinct()
        key_paths = distinct_keys.withColumn(
            "object_name", self.file_of(col("object_key"))
        )
        return fetch_files(key_paths, self._folder).select(
            document_version().alias("upload_id"),
            "object_key",
            current_timestamp().alias("uploaded_at"),
            col("content").cast("string").alias("body"),
        )


class HashedDocumentFolder(DocumentFolder):
    """A store that names files by key hash, to support arbitrary keys and keep folders small."""

    def file_of(self, key: Column) -> Column:
        """Return the key's SHA-256 as a path, sharded into folders by its first two hex digits."""
        return regexp_replace(sha2(key, 256), r"\A..", "$0/$0")


LAYOUTS = {
    "table": ObjectTable,
    "documents": DocumentFolder,
    "hashed": HashedDocumentFolder,
}


def review_store(
    spark: SparkSession, folder: str, layout: str = "table"
) -> ReviewStore:
    """Open the store in ``folder`` using one of the ``LAYOUTS``."""
    if layout not in LAYOUTS:
        raise ValueError(
            f"there is no layout {layout!r}; choose from {', '.join(LAYOUTS)}"
        )
    return LAYOUTS[layout](spark, folder)


def read_keys(spark: SparkSession, source: str) -> DataFrame:
    """Read one key per line if ``source`` is ``@<path>``; otherwise treat it as a single key."""
    if source.startswith("@"):
        return read_lines(spark, source[1:]).toDF("key")
    return spark.range(0, 1, 1, 1).select(lit(source).alias("key"))
