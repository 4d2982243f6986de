"""Read-only key lookups against existing stores.

Small lookups read only the pages or files that contain the keys. Large lookups partition the keys
to match the stores' buckets, which avoids shuffling the stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from starsift.filesystem import exists
from starsift.operators.inventory import (
    REVIEW_STORE,
    REVIEWER_STORE,
    SENTIMENT_STORE,
    answer_requests,
    requested_keys,
)
from starsift.operators.moderation import TOKEN_COLUMNS, joined_token_columns
from starsift.operators.strikes import UPLOAD_ORDER, with_reviewer_state
from starsift.sources.result_stores import ResultStores
from starsift.sources.review_stores import ReviewStore, review_store
from starsift.streaming.stages import unnest_processed
from starsift.workspace import materialize

MODERATED = "moderated"
UNPROCESSED = "unprocessed"
ABSENT = "absent"


def _open_existing_stores(
    spark: SparkSession, review_folder: str, output_folder: str, layout: str
) -> tuple[ReviewStore, ResultStores]:
    """Open both stores, failing fast so that a mistyped path doesn't report every key as absent."""
    for folder in (review_folder, output_folder):
        if not exists(spark, folder):
            raise FileNotFoundError(f"there is no store {folder}")
    return review_store(spark, review_folder, layout), ResultStores(
        spark, output_folder
    )


def look_up(
    requests: DataFrame, review_folder: str, output_folder: str, layout: str = "table"
) -> DataFrame:
    """Look up stored reviews, review sentiment or reviewer status by key.

    Returns one row per ``(request_id, store_name, lookup_key)``, with ``is_found`` false if no
    entry matches. ``store_name`` is ``reviews``, ``sentiment`` or ``profanity``.
    """
    reviews, stores = _open_existing_stores(
        requests.sparkSession, review_folder, output_folder, layout
    )
    objects = reviews.fetch(requested_keys(requests, REVIEW_STORE))
    return answer_requests(
        requests,
        objects.withColumnRenamed("object_key", "object_name"),
        stores.sentiment.fetch(requested_keys(requests, SENTIMENT_STORE)),
        stores.reviewers.fetch(requested_keys(requests, REVIEWER_STORE)),
    )


def trace_reviews(
    keys: DataFrame, review_folder: str, output_folder: str, layout: str = "table"
) -> DataFrame:
    """Look up each review's stored object, tokens, scores and reviewer status by key.

    Returns one row per distinct non-null key. ``finding`` is ``moderated`` if the key has a
    processed review, ``unprocessed`` if it has only an object, and ``absent`` otherwise. Results
    reflect the latest valid upload, even if a malformed one has since overwritten ``body``.
    """
    reviews, stores = _open_existing_stores(
        keys.sparkSession, review_folder, output_folder, layout
    )
    keys = materialize(keys.toDF("review_id").dropna().distinct(), "keys")
    objects = reviews.fetch(keys).select(
        col("object_key").alias("review_id"),
        "body",
        lit(UNPROCESSED).alias("if_stored"),
    )
    processed = unnest_processed(stores.processed.fetch(keys)).select(
        "review_id", *joined_token_columns(), lit(MODERATED).alias("if_processed")
    )
    scores = materialize(stores.sentiment.fetch(keys).drop(*UPLOAD_ORDER), "scores")
    reviewers = stores.reviewers.fetch(scores.select("reviewer_id"))
    enriched_scores = with_reviewer_state(scores, reviewers, key="review_id")

    is_moderated = col("if_processed").isNotNull()
    result_columns = [*scores.drop("review_id").columns, "unpolite_count", "status"]
    joined = keys.join(objects, "review_id", "left").join(
        processed, "review_id", "left"
    )
    return joined.join(enriched_scores, "review_id", "left").select(
        "review_id",
        coalesce("if_processed", "if_stored", lit(ABSENT)).alias("finding"),
        "body",
        *TOKEN_COLUMNS,
        *(when(is_moderated, col(name)).alias(name) for name in result_columns),
    )
