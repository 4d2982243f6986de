"""Persist a model as a bundle of small named tables in one Parquet folder.

All tables are saved in a single write, so readers never see a mix of tables from different model
versions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from starsift.filesystem import is_complete
from starsift.operators.layout import union_tables
from starsift.sources.outputs import replacing_output


def write_bundle(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write each table as a struct column of the same name, overwriting any existing bundle."""
    struct_dfs = [
        df.select(struct(*df.columns).alias(name)) for name, df in tables.items()
    ]
    with replacing_output(union_tables(*struct_dfs), folder, "model") as writer:
        writer.parquet(folder)


def read_bundle(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return the tables of a committed bundle, keyed by name."""
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"the model at {folder} is missing or unfinished")
    df = spark.read.parquet(folder)
    return {
        name: df.where(col(name).isNotNull()).select(f"{name}.*") for name in df.columns
    }
