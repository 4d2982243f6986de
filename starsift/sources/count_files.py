"""Read and write term counts as three TSV folders: per category, per term and per pair.

Fields are never quoted. Characters that would break parsing are percent-encoded instead, so any
category value round-trips and large files remain splittable.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, replace, split

from starsift.concurrency import run_concurrently
from starsift.filesystem import is_complete, join_path
from starsift.operators.term_counts import TermCounts
from starsift.sources.text_files import read_lines, write_lines

# String key columns of each output. Every line ends with an additional bigint ``review_count``.
KEY_COLUMNS = {
    "categories": ("category",),
    "terms": ("term",),
    "pairs": ("category", "term"),
}
# The byte order mark is escaped because readers strip it from the start of a file.
_ESCAPES = (
    ("%", "%25"),
    ("\t", "%09"),
    ("\n", "%0A"),
    ("\r", "%0D"),
    ("\ufeff", "%EF%BB%BF"),
)


def _encode(field: Column) -> Column:
    for character, escape in _ESCAPES:
        field = replace(field, lit(character), lit(escape))
    return field


def _decode(field: Column) -> Column:
    for character, escape in reversed(_ESCAPES):
        field = replace(field, lit(escape), lit(character))
    return field


def write_counts(counts: TermCounts, folder: str) -> None:
    """Write the three outputs under ``folder``, overwriting existing ones."""

    def write_output(output: str, df: DataFrame) -> None:
        keys = [_encode(col(key)) for key in KEY_COLUMNS[output]]
        line = concat_ws("\t", *keys, "review_count")
        write_lines(df.select(line), join_path(folder, output), "counts")

    outputs = {
        "categories": counts.categories,
        "terms": counts.terms,
        "pairs": counts.pairs,
    }
    writes = [partial(write_output, output, df) for output, df in outputs.items()]
    run_concurrently(counts.pairs.sparkSession, writes)


def read_counts(spark: SparkSession, folder: str) -> TermCounts:
    """Read the term counts written by :func:`write_counts`."""

    def read_output(output: str) -> DataFrame:
        path = join_path(folder, output)
        keys = KEY_COLUMNS[output]
        if not is_complete(spark, path):
            raise FileNotFoundError(f"the counts at {path} are missing or unfinished")
        fields = col("fields")
        return (
            read_lines(spark, path)
            .select(split("line", "\t").alias("fields"))
            .select(
                *(_decode(fields[index]).alias(key) for index, key in enumerate(keys)),
                fields[len(keys)].cast("bigint").alias("review_count"),
            )
        )

    return TermCounts(
        read_output("categories"),
        read_output("pairs"),
        stored_terms=read_output("terms"),
    )
