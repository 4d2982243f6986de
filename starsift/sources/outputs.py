"""Output writers that overwrite on rerun and mark completed folders for readers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter

from starsift.filesystem import exists, is_empty_path, join_path, make_empty_file


def overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a static-overwrite writer that emits ``_SUCCESS``, regardless of session defaults."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


@contextmanager
def replacing_output(
    rows: DataFrame, folder: str, kind: str
) -> Iterator[DataFrameWriter]:
    """Yield an overwrite writer for a user-supplied folder, then write a ``kind`` marker file.

    The folder must have the same marker or no committed files. This prevents a mistyped path from
    overwriting a user's table or another job's output, while allowing a killed job to be rerun.
    """
    spark = rows.sparkSession
    marker = join_path(folder, f"_starsift-{kind}")
    if not is_empty_path(spark, folder) and not exists(spark, marker):
        raise FileExistsError(
            f"{folder} exists and is not the {kind} output of an earlier run"
        )
    yield overwrite_writer(rows)
    make_empty_file(spark, marker)
