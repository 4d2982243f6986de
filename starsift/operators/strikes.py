"""Strike counts for profane reviews and the resulting reviewer bans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from starsift.functions.text import null_to_empty
from starsift.operators.joins import join_lookup
from starsift.operators.ranking import top_k_per_group
from starsift.workspace import materialize

MAX_STRIKES = 3
BANNED, OK = "banned", "ok"
UPLOAD_ORDER = ("uploaded_at", "upload_id")


def has_reviewer() -> Column:
    """Return whether ``reviewer_id`` is neither null nor empty. The result is never null."""
    return null_to_empty("reviewer_id") != ""


def reviewer_status_expr(strikes: Column, max_strikes: int = MAX_STRIKES) -> Column:
    """Return ``banned`` if ``strikes`` exceeds ``max_strikes``, otherwise ``ok``."""
    return when(strikes > max_strikes, BANNED).otherwise(OK)


def review_strikes(flagged: DataFrame) -> DataFrame:
    """Return the rows that count as strikes: profane reviews with a known reviewer."""
    return flagged.where(col("is_profane") & has_reviewer())


def upload_strikes(flagged: DataFrame) -> DataFrame:
    """Deduplicate strikes by reviewer and ``review_id``, keeping the earliest profane upload.

    A redelivery or further profane edit adds no strike, and a clean edit does not remove one.
    """
    return (
        review_strikes(flagged)
        .groupBy("reviewer_id", "review_id")
        .agg(F.min(struct(*UPLOAD_ORDER)).alias("earliest"))
        .select("reviewer_id", "review_id", "earliest.*")
    )


def build_reviewer_table(
    strikes: DataFrame, max_strikes: int = MAX_STRIKES
) -> DataFrame:
    """Aggregate batch or streaming strikes into ``(reviewer_id, unpolite_count, status)``."""
    counts = strikes.groupBy("reviewer_id").agg(count("*").alias("unpolite_count"))
    return counts.withColumn(
        "status", reviewer_status_expr(col("unpolite_count"), max_strikes)
    )


def strikes_until_ban(strikes: DataFrame, max_strikes: int = MAX_STRIKES) -> DataFrame:
    """Return each reviewer's strikes up to and including the ban, numbered by ``strike_no``."""
    return top_k_per_group(
        strikes, ["reviewer_id"], UPLOAD_ORDER, max_strikes + 1, "strike_no"
    )


def ban_events(strikes: DataFrame, max_strikes: int = MAX_STRIKES) -> DataFrame:
    """Return ``(reviewer_id, upload_id, review_id, banned_at)`` for uploads that trigger a ban."""
    ban_strikes = strikes_until_ban(strikes, max_strikes).where(
        col("strike_no") > max_strikes
    )
    banned_at = col("uploaded_at").alias("banned_at")
    return ban_strikes.select("reviewer_id", "upload_id", "review_id", banned_at)


def filter_uploads_after_ban(
    flagged: DataFrame, max_strikes: int = MAX_STRIKES
) -> DataFrame:
    """Return uploads made after their reviewer's ban, with the triggering ``ban_upload_id``."""
    uploads = materialize(
        flagged.where(has_reviewer()).select(
            *UPLOAD_ORDER, "review_id", "reviewer_id", "is_profane"
        ),
        "flagged-uploads",
    )
    bans = ban_events(upload_strikes(uploads), max_strikes).select(
        "reviewer_id", "banned_at", col("upload_id").alias("ban_upload_id")
    )
    return (
        join_lookup(uploads.distinct(), bans, ["reviewer_id"], ["upload_id"], "inner")
        .where(struct(*UPLOAD_ORDER) > struct("banned_at", "ban_upload_id"))
        .select("upload_id", "review_id", "reviewer_id", "ban_upload_id", "is_profane")
    )


def with_reviewer_state(df: DataFrame, reviewers: DataFrame, key: str) -> DataFrame:
    """Add the reviewer's ``unpolite_count`` and ``status``, if any. ``key`` must be unique."""
    return join_lookup(df, reviewers, ["reviewer_id"], spread_by=[key])


def exclude_banned_reviewers(
    df: DataFrame, reviewers: DataFrame, key: str
) -> DataFrame:
    """Drop rows from banned reviewers. ``key`` must be unique."""
    banned = reviewers.where(col("status") == BANNED).select("reviewer_id")
    return join_lookup(df, banned, ["reviewer_id"], spread_by=[key], how="left_anti")
