"""Run the streaming services against a replay of ``review_uploads``.

Uploads are replayed in batches, with the service stopped and restarted between them. Each function
returns the final contents of its service's output tables.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starsift.jobs.classification import train_classifier
from starsift.jobs.moderation import moderate_uploads
from starsift.operators.moderation import joined_token_columns
from starsift.operators.strikes import with_reviewer_state
from starsift.operators.term_scores import rank_terms
from starsift.operators.uploads import (
    PREPROCESSING,
    PROFANITY,
    SENTIMENT,
    STAGES,
    lines_as_uploads,
)
from starsift.plans.inputs import JobRun
from starsift.sources.result_stores import ResultStores
from starsift.streaming.ban_events import ban_event_service, ban_table
from starsift.streaming.moderation import moderation_service, validation_service
from starsift.streaming.monitoring import hourly_table, monitoring_service
from starsift.streaming.predictions import prediction_service, prediction_table
from starsift.streaming.replay import split_into_replay_batches
from starsift.streaming.stages import unnest_processed
from starsift.streaming.stopword_refresh import StopwordVersions
from starsift.streaming.term_counts import LiveTermCounts


def _moderate(
    spark: SparkSession, data_dir: str, stages: Collection[str]
) -> ResultStores:
    run = JobRun(spark, data_dir)
    stores = ResultStores(spark, run.path("results"))
    word_lists = run.tables.word_lists()
    run.replay_uploads(
        moderation_service(run.inbox, word_lists, stores, run.path("progress"), stages)
    )
    return stores


def _moderate_with_stopword_updates(
    spark: SparkSession, data_dir: str, stages: Collection[str]
) -> ResultStores:
    """Replay uploads with one restart, publishing stopword versions as event time advances."""
    run = JobRun(spark, data_dir)
    stores = ResultStores(spark, run.path("results"))
    word_lists = run.tables.word_lists()
    versions = StopwordVersions(spark, run.path("stopword-versions"))
    version_history = run.tables.scan("stopword_versions")
    service = moderation_service(
        run.inbox, word_lists, stores, run.path("progress"), stages, versions
    )
    batches = split_into_replay_batches(run.tables.scan("review_uploads"), waves=4)
    for batch_group in (batches[:2], batches[2:]):
        with service.running() as wait_until_idle:
            for batch in batch_group:
                max_event_time = batch.agg(F.max("uploaded_at")).scalar()
                due_versions = version_history.where(
                    col("uploaded_at") <= max_event_time
                )
                versions.publish(
                    due_versions.join(versions.read(), "version_id", "left_anti")
                )
                run.inbox.append(batch)
                wait_until_idle()
    return stores


def _moderated_reviews(stores: ResultStores, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from each current review's results and add reviewer strikes and status."""
    reviews = (
        unnest_processed(stores.processed.read())
        .join(
            stores.sentiment.read().select("review_id", "sentiment", "compound"),
            "review_id",
        )
        .join(stores.flags.read().select("review_id", "is_profane"), "review_id")
        .select("review_id", "upload_id", "reviewer_id", *columns, "is_profane")
    )
    with_state = with_reviewer_state(reviews, stores.reviewers.read(), key="review_id")
    return with_state.select(*reviews.columns, "unpolite_count", "status")


def moderation_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current review's lemmas, sentiment, profanity flag and reviewer status."""
    stores = _moderate(spark, data_dir, STAGES)
    return _moderated_reviews(stores, *joined_token_columns(), "sentiment", "compound")


def moderation_live_stopwords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moderation results with live stopword updates affecting flags, strikes and bans."""
    stores = _moderate_with_stopword_updates(spark, data_dir, STAGES)
    return _moderated_reviews(
        stores, "version_id", *joined_token_columns(), "sentiment"
    )


def backfill_handover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stores from the dumps, then stream uploads and return the combined results."""
    run = JobRun(spark, data_dir)
    word_lists = run.tables.word_lists()
    dump_uploads = lines_as_uploads(run.tables.texts("review_lines"))
    stores = moderate_uploads(dump_uploads, word_lists, run.path("results"))
    run.replay_uploads(
        moderation_service(run.inbox, word_lists, stores, run.path("progress"))
    )

    reviews = _moderated_reviews(stores, *joined_token_columns(), "sentiment")
    uploaded_keys = run.inbox.read().select("object_key").distinct()
    return reviews.join(
        uploaded_keys, col("review_id") == col("object_key"), "left"
    ).select(
        when(col("object_key").isNull(), "dump").otherwise("upload").alias("source"),
        col("upload_id").alias("source_id"),
        *reviews.drop("review_id", "upload_id").columns,
    )


def stream_preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current review's lemmas and original document from the processed store."""
    processed = unnest_processed(
        _moderate(spark, data_dir, [PREPROCESSING]).processed.read()
    )
    return processed.select(
        "review_id", "upload_id", "original_review", *joined_token_columns()
    )


def stream_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current review's scores from the sentiment table."""
    return (
        _moderate(spark, data_dir, [SENTIMENT])
        .sentiment.read()
        .drop("upload_id", "uploaded_at")
    )


def stream_bans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strike count and status of each reviewer with at least one strike."""
    return _moderate(spark, data_dir, [PROFANITY]).reviewers.read()


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected uploads with the failed stage and rejection reason."""
    run = JobRun(spark, data_dir)
    stores = ResultStores(spark, run.path("results"))
    run.replay_uploads(validation_service(run.inbox, stores, run.path("progress")))
    return stores.rejects.read()


def stream_stopword_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current review's lemmas using the stopword version active at upload time."""
    stores = _moderate_with_stopword_updates(spark, data_dir, [PREPROCESSING])
    processed = unnest_processed(stores.processed.read())
    return processed.select("review_id", "version_id", *joined_token_columns())


def stream_ban_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upload that triggered each reviewer's ban, with its timestamp."""
    run = JobRun(spark, data_dir)
    results_dir = run.path("results")
    word_lists = run.tables.word_lists()
    run.replay_uploads(
        ban_event_service(
            spark, run.inbox, word_lists, results_dir, run.path("progress")
        )
    )
    return ban_table(spark, results_dir).read()


def stream_hourly_moderation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upload, failure, sentiment and profanity counts per UTC hour."""
    run = JobRun(spark, data_dir)
    results_dir = run.path("results")
    word_lists = run.tables.word_lists()
    run.replay_uploads(
        monitoring_service(
            spark, run.inbox, word_lists, results_dir, run.path("progress")
        )
    )
    return hourly_table(spark, results_dir).read()


def stream_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top terms per category from counts updated for every upload and correction."""
    run = JobRun(spark, data_dir)
    live_counts = LiveTermCounts(spark, run.path("results"))
    run.replay_uploads(
        live_counts.service(run.inbox, run.tables.stopwords(), run.path("progress"))
    )
    return rank_terms(live_counts.counts())


def stream_category_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the corpus and return each current review's claimed and predicted categories."""
    run = JobRun(spark, data_dir)
    model_dir = run.path("model")
    results_dir = run.path("results")
    train_classifier(run.tables.texts("reviews"), run.stopword_path, model_dir)
    run.replay_uploads(
        prediction_service(
            spark, run.inbox, model_dir, results_dir, run.path("progress")
        )
    )
    return prediction_table(spark, results_dir).read().drop("upload_id", "uploaded_at")
