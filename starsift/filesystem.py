"""File system operations that Spark's readers and writers do not provide.

These use the session's Hadoop file systems, so they support any path that Spark accepts.
Executor tasks have no session and use PyArrow instead.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
TEMPORARY_FOLDER = "_temporary"
# Magic bytes of the ``.name.crc`` checksum file that Hadoop writes alongside each local file.
CHECKSUM_MAGIC = b"crc\0"

# Non-data job artifacts: markers, metadata logs and uncommitted writes.
_JOB_ARTIFACT_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.(spark-)?staging-[0-9a-f-]+|.*\._COPYING_",
    re.DOTALL,
)


def join_path(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a slash-separated path."""
    return "/".join([folder.rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, matching how Spark reports input files."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return a URI for ``folder`` that :func:`resolve_folder_uri` accepts on any node."""
    return quote(qualify_path(spark, folder).replace("s3a://", "s3://", 1), safe=":/@")


def resolve_folder_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a folder URI to its PyArrow file system and path prefix."""
    file_system, root = fs.FileSystem.from_uri(uri)
    return file_system, root.rstrip("/") + "/"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_empty_path(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is missing or empty, ignoring uncommitted ``_temporary`` output."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return all(
        s.isDirectory() and s.getPath().getName() == TEMPORARY_FOLDER for s in statuses
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of immediate subfolders, or ``[]`` if ``folder`` does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def get_total_bytes(spark: SparkSession, *folders: str) -> int:
    """Return the total size in bytes of all files under ``folders`` without opening them."""
    fs_paths = (_get_fs_and_path(spark, folder) for folder in folders)
    return sum(
        file_system.getContentSummary(path).getLength()
        for file_system, path in fs_paths
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def has_checksum_name(name: str) -> bool:
    """Return whether ``name`` looks like a Hadoop checksum file. Only its content can confirm."""
    return name.startswith(".") and name.endswith(".crc")


def _is_hidden_from_spark(name: str, is_folder: bool) -> bool:
    if is_folder and name.startswith(("_metadata", "_common_metadata")):
        return False
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _iter_hidden_files(
    file_system: JavaObject, entry: JavaObject, is_hidden: bool
) -> Iterator[str]:
    hadoop_path = entry.getPath()
    is_folder = entry.isDirectory()
    name = hadoop_path.getName()
    if _JOB_ARTIFACT_PATTERN.fullmatch(name):
        return
    is_hidden = is_hidden or _is_hidden_from_spark(name, is_folder)
    if is_folder:
        for child in file_system.listStatus(hadoop_path):
            yield from _iter_hidden_files(file_system, child, is_hidden)
    elif is_hidden and entry.getLen():
        if has_checksum_name(name):
            with closing(file_system.open(hadoop_path)) as stream:
                if stream.readNBytes(len(CHECKSUM_MAGIC)) == CHECKSUM_MAGIC:
                    return
        yield hadoop_path.toString()


def list_hidden_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the non-empty files under a path or glob that Spark's readers skip as hidden.

    Hidden names start with ``.`` or ``_``. Checksum files and job artifacts are excluded.
    """
    file_system, _ = _get_fs_and_path(spark, path)
    if file_system.getUri().getScheme() == "file":
        file_system = file_system.getLocal(file_system.getConf()).getRaw()

    def glob_status(pattern: str) -> Sequence[JavaObject]:
        return file_system.globStatus(_get_fs_and_path(spark, pattern)[1]) or []

    parent, _, name = qualify_path(spark, path).rpartition("/")
    may_be_hidden = not name[:1].isalnum()
    entries = (
        [entry for entry in glob_status(path) if entry.isFile()]
        if may_be_hidden
        else []
    )
    level_glob = f"{parent}/{name}"
    while glob_status(level_glob):
        entries += glob_status(f"{level_glob}/[._]*")
        level_glob += "/[^._]*"
    return [
        file
        for entry in entries
        for file in _iter_hidden_files(file_system, entry, False)
    ]


def make_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def make_unique_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder under ``parent`` and return its path."""
    path = join_path(parent, f"{label}-{uuid.uuid4().hex}")
    make_folder(spark, path)
    return path


def make_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted when the application exits."""
    path = make_unique_folder(spark, parent, label)
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a temporary folder under ``parent`` that is deleted when the context exits."""
    path = make_unique_folder(spark, parent, label)
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def published_as_file(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder for a single part file, then rename that file to ``path``.

    An existing file at ``path`` remains readable until the completed file overwrites it.
    """
    file_system, target = _get_fs_and_path(spark, qualify_path(spark, path))
    if file_system.isDirectory(target):
        raise IsADirectoryError(f"{path} is a folder, but the output is a single file")
    hadoop = spark._jvm.org.apache.hadoop.fs
    with temporary_folder(
        spark, target.getParent().toString(), ".staging"
    ) as staging_path:
        yield staging_path
        (part_file,) = file_system.globStatus(hadoop.Path(staging_path, "part-*"))
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            target.toUri(), file_system.getConf()
        )
        file_context.rename(part_file.getPath(), target, rename_options)
