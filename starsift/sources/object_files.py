"""Read and write whole files by name on the executors, without listing any folders."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, is_valid_utf8

from starsift.filesystem import folder_uri, make_folder, resolve_folder_uri

PAGE_BYTES = 16 * 2**20

_MAX_LOCAL_NAME_LENGTH = 255
_FETCHED_SCHEMA = pa.schema(
    {
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "content": pa.binary(),
    }
)

Batches = Iterator[pa.RecordBatch]


def repartition_for_io(df: DataFrame) -> DataFrame:
    """Repartition by ``object_name`` across all cores, as each row needs a file system request."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "object_name"
    )


def _is_path_within(file_system: fs.FileSystem, name: str | None) -> bool:
    """Return whether ``name`` is a valid relative file path that stays inside the folder."""
    parts = (name or "").split("/")
    if isinstance(file_system, fs.LocalFileSystem):
        if any(len(part.encode()) > _MAX_LOCAL_NAME_LENGTH for part in parts):
            return False
    return all(part not in ("", ".", "..") and "\0" not in part for part in parts)


def _fetch(uri: str, files: Batches) -> Batches:
    file_system, prefix = resolve_folder_uri(uri)

    def fetch_file(name: str) -> dict[str, int | bytes]:
        if not _is_path_within(file_system, name):
            return {}
        info = file_system.get_file_info(prefix + name)
        if not info.is_file:
            return {}
        try:
            with file_system.open_input_stream(info.path, compression=None) as stream:
                content = stream.read()
        except FileNotFoundError:
            return {}
        modified_at = (info.mtime_ns or 0) // 1_000
        return {"modified_at": modified_at, "size_bytes": info.size, "content": content}

    for batch in files:
        buffer, buffer_bytes = [], 0
        for end, name in enumerate(batch["object_name"].to_pylist(), start=1):
            buffer.append(fetch_file(name))
            buffer_bytes += buffer[-1].get("size_bytes", 0)
            if buffer_bytes >= PAGE_BYTES or end == len(batch):
                input_rows = batch[end - len(buffer) : end]
                fetched = pa.RecordBatch.from_pylist(buffer, _FETCHED_SCHEMA)
                column_names = input_rows.column_names + fetched.column_names
                yield pa.RecordBatch.from_arrays(
                    input_rows.columns + fetched.columns, column_names
                )
                buffer, buffer_bytes = [], 0


def fetch_files(files: DataFrame, folder: str) -> DataFrame:
    """Fetch each ``object_name``, adding ``modified_at``, ``size_bytes`` and ``content`` columns.

    Rows that do not refer to a file under ``folder`` are dropped.
    """
    fetch = partial(_fetch, folder_uri(files.sparkSession, folder))
    schema = f"{files.schema.toDDL()}, modified_at timestamp, size_bytes bigint, content binary"
    valid_df = repartition_for_io(files.where(is_valid_utf8("object_name")))
    return valid_df.mapInArrow(fetch, schema).where(col("content").isNotNull())


def _write(uri: str, files: Batches) -> Batches:
    file_system, prefix = resolve_folder_uri(uri)
    for batch in files:
        for name, content in zip(
            batch["object_name"].to_pylist(), batch["content"].to_pylist()
        ):
            if not _is_path_within(file_system, name):
                raise ValueError(f"{name!r} cannot name a file within {uri}")
            if isinstance(file_system, fs.LocalFileSystem):
                file_system.create_dir(posixpath.dirname(prefix + name))
            with file_system.open_output_stream(
                prefix + name, compression=None
            ) as stream:
                stream.write(content or b"")
        yield batch.select(["object_name"])


def write_files(files: DataFrame, folder: str) -> None:
    """Write each ``content`` to ``object_name`` under ``folder``, overwriting existing files."""
    make_folder(files.sparkSession, folder)
    write = partial(_write, folder_uri(files.sparkSession, folder))
    files.mapInArrow(write, "object_name string").write.format("noop").mode(
        "overwrite"
    ).save()
