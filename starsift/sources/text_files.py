"""UTF-8 text file I/O. LF is the only line separator, so other characters are preserved."""

from __future__ import annotations

import codecs
import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    split,
    url_decode,
)

from starsift.filesystem import folder_uri, list_hidden_data_files, published_as_file
from starsift.sources.outputs import replacing_output

_PAGE_BYTES = 2**22
_POSITIONED_LINE_SCHEMA = (
    "file_path string, split_start bigint, place bigint, line binary"
)


def _stream_lines(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (row for batch in files for row in batch.to_pylist()):
        file_system, path = fs.FileSystem.from_uri(file["uri"])
        with io.BufferedReader(file_system.open_input_stream(path)) as stream:
            line_offset = 0
            while chunk := stream.readlines(_PAGE_BYTES):
                if line_offset == 0:
                    chunk[0] = chunk[0].removeprefix(codecs.BOM_UTF8)
                yield pa.record_batch(
                    {
                        "file_path": pa.repeat(file["file_path"], len(chunk)),
                        "split_start": pa.repeat(0, len(chunk)),
                        "place": range(line_offset, line_offset + len(chunk)),
                        "line": [line.removesuffix(b"\n") for line in chunk],
                    }
                )
                line_offset += len(chunk)


def read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like :func:`read_lines`, adding ``file_path``, ``split_start`` and ``place``.

    Within a file split, ``place`` values are consecutive and follow line order.
    """
    encoded_path = replace("_metadata.file_path", lit("+"), lit("%2B"))
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        url_decode(encoded_path).alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    hidden = list_hidden_data_files(spark, path)
    if not hidden:
        return lines
    files = pa.table(
        {"file_path": hidden, "uri": [folder_uri(spark, file) for file in hidden]}
    )
    partitioned_files = spark.createDataFrame(files).repartition(len(hidden))
    hidden_lines = partitioned_files.mapInArrow(_stream_lines, _POSITIONED_LINE_SCHEMA)
    return lines.unionByName(
        hidden_lines.withColumn("line", col("line").cast("string"))
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of a file, glob or folder (recursively), in no particular order.

    Hidden files are included. Spark's reader skips names that start with ``.`` or ``_``, so each
    such file is streamed in a separate task.
    """
    return read_lines_with_position(spark, path).select("line")


def write_lines(lines: DataFrame, folder: str, kind: str) -> None:
    """Write a single string column as text files, overwriting output of the same ``kind``."""
    with replacing_output(lines, folder, kind) as writer:
        writer.text(folder, compression="none")


def read_small_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole report or word list at once as ``(line_no, line)``, numbered from 1."""
    text = regexp_replace("value", r"\n\z", "")
    lines = spark.read.text(path, wholetext=True).select(posexplode(split(text, "\n")))
    return lines.select(col("pos").cast("bigint") + 1, "col").toDF("line_no", "line")


def write_small_file(lines: DataFrame, path: str, order: Column | str = "line") -> None:
    """Write the ``line`` column of a report or word list, sorted by ``order``, as one file."""
    with published_as_file(lines.sparkSession, path) as staging_folder:
        sorted_lines = lines.repartition(1).sortWithinPartitions(order)
        write_lines(sorted_lines.select("line"), staging_folder, "text")
