"""Output tables of the moderation pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.filesystem import join_path
from starsift.operators.strikes import UPLOAD_ORDER
from starsift.sources.change_log import BucketedLog, ChangeLog, upsert_table

PROCESSED_COLUMNS = (
    "reviewer_id string, original_review string,"
    " processed struct<summary_tokens: array<string>, reviewText_tokens: array<string>>,"
    " version_id bigint"
)
SENTIMENT_COLUMNS = (
    "reviewer_id string, sentiment string, compound double,"
    " negative_share double, neutral_share double, positive_share double"
)


def review_table(spark: SparkSession, folder: str, columns: str) -> BucketedLog:
    """Return an upsert table with the ``columns`` of the latest upload per ``review_id``."""
    schema = f"review_id string, upload_id bigint, uploaded_at timestamp, {columns}"
    return upsert_table(spark, folder, schema, ["review_id"], UPLOAD_ORDER)


def _deduplicate_strikes(strikes: DataFrame) -> DataFrame:
    # Repartition to avoid skew: otherwise one task would read a shared account's entire bucket.
    return strikes.repartition("reviewer_id", "review_id").distinct()


class ResultStores:
    """The result tables stored under one output folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.processed = review_table(
            spark, join_path(folder, "processed"), PROCESSED_COLUMNS
        )
        self.sentiment = review_table(
            spark, join_path(folder, "sentiment"), SENTIMENT_COLUMNS
        )
        self.flags = review_table(
            spark, join_path(folder, "flags"), "reviewer_id string, is_profane boolean"
        )
        # Latest fetch result per key, written by notification-driven services.
        self.receipts = upsert_table(
            spark,
            join_path(folder, "receipts"),
            "review_id string, upload_id bigint, fetched_at timestamp, is_readable boolean",
            keys=["review_id"],
            version=["fetched_at"],
        )
        # Strikes never expire, so a reviewer's highest count is their current one.
        self.reviewers = upsert_table(
            spark,
            join_path(folder, "reviewers"),
            "reviewer_id string, unpolite_count bigint, status string",
            keys=["reviewer_id"],
            version=["unpolite_count"],
        )
        self.rejects = ChangeLog(
            spark,
            join_path(folder, "rejects"),
            "upload_id bigint, stage string, review_id string, reason string",
            fold=DataFrame.distinct,
        )
        # Strikes from all writers, possibly with duplicates. The reviewer table aggregates these.
        self.strikes = BucketedLog(
            spark,
            join_path(folder, "strikes"),
            "reviewer_id string, review_id string",
            _deduplicate_strikes,
            key="reviewer_id",
            many_rows_per_key=True,
        )

    def tables(self) -> dict[str, ChangeLog]:
        """Return the tables by name, except strikes: a new service reads every strike batch."""
        names = ("processed", "sentiment", "flags", "receipts", "reviewers", "rejects")
        return {name: getattr(self, name) for name in names}
