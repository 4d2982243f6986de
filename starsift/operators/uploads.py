"""Uploaded review documents: ``(upload_id, object_key, uploaded_at, body)``, one row per delivery.

Deliveries may be duplicated and keys may be overwritten. Uploads are ordered by ``uploaded_at``
and then ``upload_id``, never by arrival order.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    current_timestamp,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from starsift.functions.json_objects import is_object
from starsift.functions.keys import line_key
from starsift.operators.parsing import parse_reviews
from starsift.operators.ranking import latest_per_key
from starsift.operators.strikes import UPLOAD_ORDER, has_reviewer

PREPROCESSING = "preprocessing"
SENTIMENT = "sentiment"
PROFANITY = "profanity"
STAGES = (PREPROCESSING, SENTIMENT, PROFANITY)
MODERATED_FIELDS = ("reviewer_id", "summary", "review_text")


def lines_as_uploads(lines: DataFrame) -> DataFrame:
    """Convert each dump line, valid or not, to an upload with a unique key and the current time."""
    return lines.select(
        col("line_id").alias("upload_id"),
        line_key("file_name", "line_id", "raw_line").alias("object_key"),
        current_timestamp().alias("uploaded_at"),
        col("raw_line").alias("body"),
    )


def parse_uploads(uploads: DataFrame, *columns: str) -> DataFrame:
    """Parse ``columns`` from each body, add ``is_good`` and rename the key to ``review_id``."""
    return parse_reviews(
        uploads.withColumnRenamed("object_key", "review_id"), "body", *columns
    )


def good_uploads(uploads: DataFrame, *columns: str) -> DataFrame:
    """Apply :func:`parse_uploads` and keep only the valid reviews."""
    return parse_uploads(uploads, *columns).where("is_good").drop("is_good")


def latest_versions(parsed: DataFrame) -> DataFrame:
    """Return the latest row for each ``review_id``."""
    return latest_per_key(parsed, ["review_id"], UPLOAD_ORDER)


def resolve_reviews(uploads: DataFrame, *columns: str) -> DataFrame:
    """Return each review's ``version_count`` and the ID and ``columns`` of its latest valid upload.

    A later invalid upload does not delete a review, and fields are not merged across versions.
    Versions are counted in a separate pass so that the review text is shuffled only once.
    """
    latest = latest_versions(good_uploads(uploads, *columns))
    version_counts = (
        uploads.where(is_object("body"))
        .groupBy(col("object_key").alias("review_id"))
        .agg(count_distinct("upload_id").alias("version_count"))
    )
    joined = latest.join(version_counts, "review_id")
    return joined.select("review_id", "upload_id", "version_count", *columns)


def stored_objects(uploads: DataFrame) -> DataFrame:
    """Return the latest object per key as ``(object_name, modified_at, size_bytes, body)``."""
    with_size = uploads.withColumn("size_bytes", octet_length("body").cast("bigint"))
    return latest_per_key(with_size, ["object_key"], UPLOAD_ORDER).select(
        col("object_key").alias("object_name"),
        col("uploaded_at").alias("modified_at"),
        "size_bytes",
        "body",
    )


def upload_rejects(parsed: DataFrame, stages: Collection[str] = STAGES) -> DataFrame:
    """Return ``(upload_id, stage, review_id, reason)`` for each of ``stages`` an upload fails.

    A missing or malformed body fails the preprocessing and sentiment stages. A review without a
    reviewer ID fails the profanity stage because a strike could not be attributed to anyone.
    """
    is_valid = col("is_good")
    missing_body_error = when(col("body").isNull(), "there is no object under this key")
    body_error = missing_body_error.when(
        ~is_valid, "the body is not exactly one JSON object"
    )
    reasons = {
        PREPROCESSING: body_error,
        SENTIMENT: body_error,
        PROFANITY: when(is_valid & ~has_reviewer(), "the review has no reviewerID"),
    }
    outcomes = [
        struct(lit(stage).alias("stage"), reasons[stage].alias("reason"))
        for stage in stages
    ]
    return (
        parsed.select("upload_id", "review_id", inline(array(*outcomes)))
        .where(col("reason").isNotNull())
        .select("upload_id", "stage", "review_id", "reason")
    )
