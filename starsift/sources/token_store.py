"""Tokenized reviews stored as JSON Lines with ``reviewID``, ``category`` and ``tokens``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.filesystem import is_complete
from starsift.sources.outputs import replacing_output

TOKEN_STORE_SCHEMA = "reviewID string, category string, tokens array<string>"


def write_token_store(documents: DataFrame, folder: str) -> None:
    """Write ``(review_key, category, tokens)``, overwriting any existing token store."""
    records = documents.select(
        col("review_key").alias("reviewID"), "category", "tokens"
    )
    with replacing_output(records, folder, "tokens") as writer:
        writer.json(folder)


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(review_key, category, tokens)`` from a fully written token store."""
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"the token store at {folder} is missing or unfinished")
    records = spark.read.json(folder, schema=TOKEN_STORE_SCHEMA, mode="FAILFAST")
    return records.withColumnRenamed("reviewID", "review_key")
