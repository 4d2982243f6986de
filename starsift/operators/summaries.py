"""Moderation results aggregated by category, product, profanity entry and hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    size,
    struct,
    when,
)

from starsift.functions.formats import truncate_to_utc_hour
from starsift.functions.sentiment import LABELS, NEGATIVE, POSITIVE, is_rating
from starsift.functions.text import null_to_empty
from starsift.operators.strikes import BANNED, has_reviewer, reviewer_status_expr


def _label_counts(labels: Sequence[str] = LABELS) -> list[Column]:
    return [
        count_if(col("sentiment") == label).alias(f"{label}_count") for label in labels
    ]


def summarize_categories(moderated: DataFrame) -> DataFrame:
    """Aggregate sentiment, profane reviews and reviews by banned reviewers for each category.

    Pre-aggregating by reviewer and category leaves only a few rows per reviewer regardless of
    review volume, so strikes can be summed without a second scan or a skewed join.
    """
    subtotals = moderated.groupBy(
        "reviewer_id", null_to_empty("category").alias("category")
    ).agg(
        count("*").alias("review_count"),
        *_label_counts(),
        F.sum("compound").alias("compound_total"),
        count_if("is_profane").alias("profane_count"),
    )
    strike_count = F.sum("profane_count").over(Window.partitionBy("reviewer_id"))
    is_banned = has_reviewer() & (reviewer_status_expr(strike_count) == BANNED)
    banned_review_count = when(col("is_banned"), col("review_count")).otherwise(0)
    count_columns = ["review_count", *(f"{label}_count" for label in LABELS)]
    return (
        subtotals.withColumn("is_banned", is_banned)
        .groupBy("category")
        .agg(
            *(F.sum(column).alias(column) for column in count_columns),
            (F.sum("compound_total") / F.sum("review_count")).alias("mean_compound"),
            F.sum("profane_count").alias("profane_count"),
            F.sum(banned_review_count).alias("banned_author_count"),
        )
    )


def summarize_products(scored: DataFrame) -> DataFrame:
    """Return each product's sentiment counts, mean star rating and most negative review."""
    most_negative = F.min(struct("compound", "review_no"))
    rating = col("overall")
    return (
        scored.where(col("asin").isNotNull())
        .groupBy("asin")
        .agg(
            count("*").alias("review_count"),
            *_label_counts([POSITIVE, NEGATIVE]),
            avg(when(is_rating(rating), rating)).alias("mean_overall"),
            most_negative["compound"].alias("lowest_compound"),
            most_negative["review_no"].alias("lowest_review_no"),
        )
    )


def summarize_entries(flagged: DataFrame, entries: DataFrame) -> DataFrame:
    """Count each profanity entry's matching reviews, distinct reviewers and exclusive matches."""
    matches = (
        flagged.select(
            when(has_reviewer(), col("reviewer_id")).alias("author"),
            (size("matched_entries") == 1).alias("is_sole"),
            explode("matched_entries").alias("entry"),
        )
        # Add a placeholder row per entry so that unmatched entries appear with zero counts.
        .unionByName(
            entries.select(col("word").alias("entry")), allowMissingColumns=True
        )
    )
    return matches.groupBy("entry").agg(
        count("is_sole").alias("review_count"),
        count_distinct("author").alias("reviewer_count"),
        count_if("is_sole").alias("sole_count"),
    )


def summarize_hours(outcomes: DataFrame) -> DataFrame:
    """Aggregate batch or streaming uploads by UTC hour. A null ``sentiment`` marks a bad upload."""
    return outcomes.groupBy(
        truncate_to_utc_hour("uploaded_at").alias("hour_start")
    ).agg(
        count("*").alias("upload_count"),
        count_if(col("sentiment").isNull()).alias("bad_count"),
        *_label_counts(),
        count_if("is_profane").alias("profane_count"),
    )
