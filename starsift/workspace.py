"""Shared storage for intermediate results that survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starsift.filesystem import (
    join_path,
    make_temp_folder,
    make_unique_folder,
    temporary_folder,
)
from starsift.session import runs_locally

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder.

    It may be unset only in local mode, in which case a temporary folder is used.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not runs_locally(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starsift-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared folder.

    It is removed when the enclosing :func:`scratch_scope` exits, or else when the application ends.
    """
    scope = _scope_folder.get()
    if scope is None:
        return make_temp_folder(spark, shared_folder(spark), label)
    return make_unique_folder(spark, scope, label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Write any results before the block ends."""
    with temporary_folder(spark, shared_folder(spark), "scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, and readers scan only the columns they need.
    ``compression`` defaults to the session's codec.
    """
    spark = df.sparkSession
    path = join_path(scratch_folder(spark, label), "rows")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
