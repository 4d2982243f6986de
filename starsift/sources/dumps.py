"""Review dumps: text files with one JSON review per line, plain or compressed."""

from __future__ import annotations

import re
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, regexp_replace, xxhash64

from starsift.filesystem import is_file, qualify_path
from starsift.operators.inference import SchemaNode, count_kinds, read_records
from starsift.operators.joins import join_lookup
from starsift.operators.layout import spread
from starsift.operators.parsing import good_reviews
from starsift.sources.text_files import (
    read_lines,
    read_lines_with_position,
    write_lines,
)
from starsift.workspace import materialize


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump file, folder or glob into a ``raw_line`` column."""
    return spread(read_lines(spark, path).withColumnRenamed("line", "raw_line"))


def _relative_dump_path(spark: SparkSession, path: str) -> Column:
    """Return each file's path relative to the dump root: its folder or literal glob prefix."""
    parts = re.split("/+", qualify_path(spark, path).rstrip("/"))
    if is_file(spark, path):
        depth = len(parts) - 1
    else:
        depth = len(
            list(takewhile(lambda part: not re.search(r"[*?\[{]", part), parts))
        )
    return regexp_replace("file_path", rf"\A(?:[^/]*/+){{{depth}}}", "")


def read_numbered_dump(spark: SparkSession, path: str, dump_id: str = "") -> DataFrame:
    """Read a dump as ``(line_id, file_name, raw_line)``, with a 1-based ``line_id`` per file.

    ``file_name`` is relative to the dump root, so it is stable when the dump is moved. Dumps that
    share file names each need a ``dump_id``, which is added as a prefix.

    Large files are still read in parallel: lines are numbered within each split, then offset by
    the number of lines in the preceding splits.
    """
    split_keys = ["file_name", "split_start"]
    prefix = f"{dump_id}/" if dump_id else ""
    lines_df = materialize(
        read_lines_with_position(spark, path).select(
            concat(lit(prefix), _relative_dump_path(spark, path)).alias("file_name"),
            "split_start",
            "place",
            col("line").alias("raw_line"),
        ),
        "dump-lines",
        # This materializes the whole dump, so stronger compression than Spark's default pays off.
        compression="zstd",
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(*split_keys, (running_total - col("last_place")).alias("shift"))
    )
    return join_lookup(
        spread(lines_df), offsets_df, split_keys, spread_by=["place"], how="inner"
    ).select((col("place") + col("shift")).alias("line_id"), "file_name", "raw_line")


def read_reviews(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """Read the given columns of the review schema from a dump, skipping invalid lines."""
    return good_reviews(read_dump(spark, path), *columns)


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read every field of a dump's valid lines, using a schema inferred from all of them."""
    lines_df = read_dump(spark, path)
    return read_records(lines_df, SchemaNode.from_counts(count_kinds(lines_df)))


def read_corpus(spark: SparkSession, path: str, dump_id: str = "") -> DataFrame:
    """Read reviews with a ``review_no`` from a ``*.parquet`` table, or otherwise from a dump.

    A dump is parsed once and materialized because training scans it several times. ``review_no``
    is a hash of the file name and line number, so moving a dump does not change the dataset splits.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spread(spark.read.parquet(path))
    reviews_df = good_reviews(read_numbered_dump(spark, path, dump_id))
    corpus_df = reviews_df.withColumn("review_no", xxhash64("file_name", "line_id"))
    return materialize(corpus_df, "corpus")


def write_dump(lines_df: DataFrame, folder: str) -> None:
    """Write each ``raw_line`` unchanged into a folder of dump files."""
    write_lines(lines_df.select("raw_line"), folder, "dump")
