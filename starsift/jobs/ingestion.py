"""Load a review dump into a typed table, using the review schema or an inferred schema."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starsift.filesystem import is_complete, join_path
from starsift.operators import parsing
from starsift.operators.inference import (
    SchemaNode,
    count_kinds,
    read_records,
    explode_scalars,
    schema_report,
)
from starsift.sources.dumps import read_numbered_dump
from starsift.sources.outputs import replacing_output

# Columns that identify the source file and line of each loaded record.
LINEAGE_COLUMNS = ("_file_name", "_line_id")


class IngestedDump(NamedTuple):
    """A dump split into typed reviews and unmodified malformed lines."""

    reviews: DataFrame
    bad_lines: DataFrame


def ingest_dump(lines: DataFrame, output_folder: str) -> IngestedDump:
    """Parse each line once and write Parquet partitions ``outcome=good`` and ``outcome=bad``."""
    is_good = col("is_good")
    outcome = col("outcome")
    classified = (
        parsing.parse_reviews(lines, "raw_line")
        .withColumn("raw_line", when(~is_good, col("raw_line")))
        .withColumn("outcome", when(is_good, "good").otherwise("bad"))
        .drop("is_good")
    )
    with replacing_output(classified, output_folder, "ingestion") as writer:
        writer.partitionBy("outcome").parquet(output_folder)
    stored = lines.sparkSession.read.schema(classified.schema).parquet(output_folder)
    return IngestedDump(
        reviews=stored.where(outcome == "good").drop("outcome", "raw_line"),
        bad_lines=stored.where(outcome == "bad").select(*lines.columns),
    )


class LoadedDump(NamedTuple):
    """The tables written by :func:`load_dump`."""

    records: DataFrame
    bad_lines: DataFrame
    schema_report: DataFrame
    kind_counts: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> LoadedDump:
        """Read the tables of a completed load."""
        paths = [join_path(folder, name) for name in cls._fields]
        if not all(is_complete(spark, path) for path in paths):
            raise FileNotFoundError(f"the load at {folder} is missing or unfinished")
        return cls(*map(spark.read.parquet, paths))

    def values(self) -> DataFrame:
        """Explode the records into one row per scalar, with its lineage, pointer and type."""
        return explode_scalars(
            self.records, SchemaNode.from_counts(self.kind_counts), LINEAGE_COLUMNS
        )


def load_dump(
    spark: SparkSession, dump_path: str, output_folder: str, dump_id: str = ""
) -> LoadedDump:
    """Load a JSON Lines dump into a typed table with an inferred schema, preserving every field.

    ``records`` has one row per valid line, with lineage columns and one column per field, keeping
    the source nesting. ``schema_report`` describes the fields. ``bad_lines`` holds the unmodified
    malformed lines, which are excluded from schema inference. A rerun overwrites all outputs.
    """
    lines = read_numbered_dump(spark, dump_path, dump_id)
    counts = count_kinds(lines)
    schema_tree = SchemaNode.from_counts(counts)
    with_lineage = lines.select("file_name", "line_id", "raw_line").toDF(
        *LINEAGE_COLUMNS, "raw_line"
    )
    tables = LoadedDump(
        records=read_records(with_lineage, schema_tree, LINEAGE_COLUMNS),
        bad_lines=parsing.bad_lines(lines),
        schema_report=schema_report(spark, schema_tree, LINEAGE_COLUMNS),
        kind_counts=counts,
    )
    for name, df in tables._asdict().items():
        folder = join_path(output_folder, name)
        with replacing_output(df, folder, name) as writer:
            writer.parquet(folder)
    return LoadedDump.open(spark, output_folder)


def describe_dump(lines: DataFrame) -> DataFrame:
    """Report a dump's inferred schema: every field, including nested ones, with its type."""
    return schema_report(
        lines.sparkSession, SchemaNode.from_counts(count_kinds(lines)), LINEAGE_COLUMNS
    )
