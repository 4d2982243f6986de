"""Recursively list a folder on the executors and return the result as a DataFrame.

Spark's built-in file sources skip empty files and names that start with ``.`` or ``_``, and collect
the whole listing on the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from importlib.util import find_spec
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, rtrim, when

from starsift.filesystem import (
    CHECKSUM_MAGIC,
    exists,
    folder_uri,
    has_checksum_name,
    resolve_folder_uri,
)
from starsift.operators.layout import union_tables
from starsift.sources.object_files import Batches, repartition_for_io
from starsift.sources.object_pages import Pager, S3Pager, list_pages
from starsift.workspace import materialize

PAGE_ENTRIES = 10_000

_NAME_SCHEMA = "object_name string, is_folder boolean"
_ENTRY_SCHEMA = (
    f"{_NAME_SCHEMA}, modified_at timestamp, size_bytes bigint, is_checksum boolean"
)


def _entries(file_system: fs.FileSystem, folder: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(path, is_folder)`` for each entry. Locally mounted folders are scanned lazily."""
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from ((entry.path, entry.is_dir()) for entry in entries)
    else:
        for info in file_system.get_file_info(fs.FileSelector(folder)):
            yield info.path, info.type == fs.FileType.Directory


def name_pages(uri: str, folders: Batches) -> Batches:
    """Yield the entries of the given subfolders in batches of at most ``PAGE_ENTRIES``."""
    file_system, prefix = resolve_folder_uri(uri)
    for folder in (
        name for batch in folders for name in batch["object_name"].to_pylist()
    ):
        entries = _entries(file_system, prefix + folder)
        while page := list(islice(entries, PAGE_ENTRIES)):
            paths, is_folder = zip(*page)
            names = [path.removeprefix(prefix) for path in paths]
            yield pa.record_batch({"object_name": names, "is_folder": is_folder})


def _is_checksum(file_system: fs.FileSystem, info: fs.FileInfo) -> bool:
    if not (info.is_file and has_checksum_name(info.base_name)):
        return False
    try:
        with file_system.open_input_stream(info.path, compression=None) as stream:
            return stream.read(len(CHECKSUM_MAGIC)) == CHECKSUM_MAGIC
    except FileNotFoundError:
        return False


def _stat_entries(uri: str, entries: Batches) -> Batches:
    file_system, prefix = resolve_folder_uri(uri)
    for batch in entries:
        names = batch["object_name"].to_pylist()
        infos = file_system.get_file_info([prefix + name for name in names])
        mtimes_us = [(info.mtime_ns or 0) // 1_000 for info in infos]
        yield (
            batch.append_column(
                "modified_at", pa.array(mtimes_us, pa.timestamp("us", "UTC"))
            )
            .append_column(
                "size_bytes", pa.array([info.size for info in infos], pa.int64())
            )
            .append_column(
                "is_checksum",
                pa.array(_is_checksum(file_system, info) for info in infos),
            )
        )


def _get_pager(folder: str) -> Pager | None:
    """Return a pager if the folder is on S3 and ``boto3`` is installed, otherwise ``None``."""
    scheme, _, location = folder.partition("://")
    if scheme not in ("s3", "s3a") or find_spec("boto3") is None:
        return None
    bucket, _, prefix = (location.rstrip("/") + "/").partition("/")
    return S3Pager(bucket, prefix)


def _list_tree_paginated(spark: SparkSession, pager: Pager) -> DataFrame:
    # Object stores have no real folders, but some tools write zero-byte directory markers.
    is_folder = col("object_name").endswith("/") & (col("size_bytes") == 0)
    name = when(is_folder, rtrim("object_name", lit("/"))).otherwise(col("object_name"))
    return list_pages(spark, pager).select(
        name.alias("object_name"),
        is_folder.alias("is_folder"),
        "modified_at",
        when(~is_folder, col("size_bytes")).alias("size_bytes"),
        lit(False).alias("is_checksum"),
    )


def list_tree(spark: SparkSession, folder: str | Pager) -> DataFrame:
    """Recursively list all files and subfolders under ``folder``.

    Returns ``(object_name, is_folder, modified_at, size_bytes, is_checksum)``.

    File systems are listed breadth-first and object stores by key range; pass a :data:`Pager` for
    stores other than S3. ``is_checksum`` flags the sidecar checksum files Hadoop writes locally.
    They are detected by their magic bytes, and only files named like a checksum file are opened.
    """
    if callable(folder):
        return _list_tree_paginated(spark, folder)
    if not exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    uri, level_dfs = folder_uri(spark, folder), []
    if pager := _get_pager(unquote(uri)):
        return _list_tree_paginated(spark, pager)

    folders_df = spark.range(0, 1, 1, 1).select(lit("").alias("object_name"))
    while not folders_df.isEmpty():
        children_df = folders_df.mapInArrow(partial(name_pages, uri), _NAME_SCHEMA)
        level_dfs.append(materialize(children_df, "names"))
        folders_df = repartition_for_io(level_dfs[-1].where("is_folder"))
    entries_df = repartition_for_io(union_tables(*level_dfs)).mapInArrow(
        partial(_stat_entries, uri), _ENTRY_SCHEMA
    )
    still_exists = col("is_folder") | col("size_bytes").isNotNull()
    return materialize(entries_df.where(still_exists), "listing")


def list_files(
    spark: SparkSession, folder: str | Pager, skip_checksums: bool = False
) -> DataFrame:
    """Return ``(object_name, modified_at, size_bytes)`` for each file in :func:`list_tree`."""
    is_skipped = col("is_folder") | (col("is_checksum") & skip_checksums)
    return list_tree(spark, folder).where(~is_skipped).drop("is_folder", "is_checksum")
