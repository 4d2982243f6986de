"""Hourly metrics for the moderation stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starsift.filesystem import join_path
from starsift.operators.moderation import Moderator
from starsift.operators.summaries import summarize_hours
from starsift.operators.uploads import MODERATED_FIELDS, parse_uploads
from starsift.operators.wordlists import WordLists
from starsift.sources.change_log import ChangeLog, upsert_table
from starsift.sources.inbox import Inbox
from starsift.sources.journal import Batch, Journal
from starsift.streaming.service import Service, Step

_OUTCOME_SCHEMA = (
    "review_id string, upload_id bigint, uploaded_at timestamp,"
    " sentiment string, is_profane boolean"
)
_HOUR_SCHEMA = (
    "hour_start timestamp, upload_count bigint, bad_count bigint, positive_count bigint,"
    " neutral_count bigint, negative_count bigint, profane_count bigint"
)


def hourly_table(spark: SparkSession, output_folder: str) -> ChangeLog:
    """Return the metrics table, keyed by hour and versioned by upload count, which only grows."""
    folder = join_path(output_folder, "hours")
    return upsert_table(
        spark, folder, _HOUR_SCHEMA, keys=["hour_start"], version=["upload_count"]
    )


def monitoring_service(
    spark: SparkSession,
    inbox: Inbox,
    lists: WordLists,
    output_folder: str,
    checkpoint_folder: str,
) -> Service:
    """Build the service that maintains the :func:`hourly_table` under ``output_folder``.

    Each upload is counted once in its event-time hour, even if it arrives late or is redelivered.
    """
    moderator = Moderator(lists)
    journal = Journal(spark, join_path(output_folder, "outcomes"), _OUTCOME_SCHEMA)

    def emit_outcomes(uploads: DataFrame, batch: Batch) -> None:
        parsed = parse_uploads(uploads, *MODERATED_FIELDS)
        moderated = moderator.score_sentiment(moderator.flag_profanity(parsed))
        outcome_columns = [
            when(col("is_good"), col(name)).alias(name)
            for name in ("sentiment", "is_profane")
        ]
        outcomes = moderated.select(
            "review_id", "upload_id", "uploaded_at", *outcome_columns
        )
        journal.append(outcomes.distinct(), batch)

    def stream_hourly_metrics() -> DataFrame:
        return summarize_hours(
            journal.stream().dropDuplicates(["review_id", "upload_id"])
        )

    metrics_step = Step(
        "hours", stream_hourly_metrics, hourly_table(spark, output_folder).write
    )
    return Service(inbox, emit_outcomes, checkpoint_folder, metrics_step)
