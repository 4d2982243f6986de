"""Bulk loads and queries for the moderation stores."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.functions.sentiment import NEUTRAL
from starsift.jobs.increments import ReviewerStore
from starsift.jobs.lookups import look_up, trace_reviews
from starsift.jobs.maintenance import read_result_tables
from starsift.jobs.moderation import backfill, moderate_uploads, stage_dump
from starsift.jobs.resizing import resize_result_stores
from starsift.operators.inventory import (
    REVIEW_STORE,
    SENTIMENT_STORE,
    list_objects_newest_first,
    requested_keys,
    summarize_stores,
)
from starsift.operators.strikes import with_reviewer_state
from starsift.operators.uploads import PROFANITY, SENTIMENT, STAGES, stored_objects
from starsift.plans.inputs import JobRun
from starsift.sources.result_stores import ResultStores
from starsift.sources.review_stores import review_store
from starsift.sources.tables import Tables
from starsift.streaming.replay import split_into_replay_batches


def stage_dump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the dump lines in the inbox and read them back with their assigned keys."""
    run = JobRun(spark, data_dir)
    stage_dump(run.tables.scan("review_lines"), run.inbox.folder)
    staged = run.inbox.read().select("upload_id", "object_key", "body")
    return staged.toDF("line_id", "review_id", "body")


def moderation_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill moderation results from the dumps and return the outcome for each line."""
    run = JobRun(spark, data_dir)
    lines = run.tables.texts("review_lines")
    return backfill(lines, run.tables.word_lists(), run.path("results")).drop(
        "review_id"
    )


def list_stored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name, modification time and size of every stored object, newest first."""
    return list_objects_newest_first(
        stored_objects(Tables(spark, data_dir).scan("review_uploads"))
    )


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderate all uploads and count the entries in each store for reconciliation."""
    run = JobRun(spark, data_dir)
    uploads = run.tables.texts("review_uploads")
    stores = moderate_uploads(uploads, run.tables.word_lists(), run.path("results"))
    return summarize_stores(stored_objects(uploads), read_result_tables(stores))


def non_neutral_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive and negative reviews from the sentiment store."""
    run = JobRun(spark, data_dir)
    uploads = run.tables.texts("review_uploads")
    stores = moderate_uploads(
        uploads, run.tables.word_lists(), run.path("results"), [SENTIMENT]
    )
    non_neutral = stores.sentiment.read().where(col("sentiment") != NEUTRAL)
    return non_neutral.select("review_id", "reviewer_id", "sentiment", "compound")


def _populate_stores(run: JobRun, stages: Collection[str]) -> tuple[str, str]:
    """Populate the review store and result stores from all uploads and return their paths."""
    uploads = run.tables.texts("review_uploads")
    review_store(uploads.sparkSession, run.path("reviews")).put(uploads)
    moderate_uploads(uploads, run.tables.word_lists(), run.path("results"), stages)
    return run.path("reviews"), run.path("results")


def lookup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored review, sentiment or reviewer for each request."""
    run = JobRun(spark, data_dir)
    return look_up(
        run.tables.scan("lookup_requests"),
        *_populate_stores(run, [SENTIMENT, PROFANITY]),
    )


def trace_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data from all stores for each requested review."""
    run = JobRun(spark, data_dir)
    keys = requested_keys(
        run.tables.scan("lookup_requests"), REVIEW_STORE, SENTIMENT_STORE
    )
    return trace_reviews(keys, *_populate_stores(run, STAGES))


def resized_stores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebucket the stores and return each review's moderation results and reviewer status."""
    run = JobRun(spark, data_dir)
    uploads = run.tables.texts("review_uploads")
    moderate_uploads(uploads, run.tables.word_lists(), run.path("results"))
    resize_result_stores(spark, run.path("results"), run.path("resized"))
    stores = ResultStores(spark, run.path("resized"))
    scores = stores.sentiment.read().select("review_id", "reviewer_id", "sentiment")
    results = scores.join(
        stores.flags.read().select("review_id", "is_profane"), "review_id"
    )
    enriched = with_reviewer_state(results, stores.reviewers.read(), key="review_id")
    return enriched.select(*results.columns, "unpolite_count", "status")


def merge_reviewer_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reviewer table from the corpus, then incrementally merge strikes from uploads."""
    run = JobRun(spark, data_dir)
    store = ReviewerStore(spark, run.path("store"), run.tables.word_lists())
    store.start_with(run.tables.texts("reviews"))
    for batch in split_into_replay_batches(run.tables.scan("review_uploads"), waves=2):
        store.merge(batch)
    return store.reviewers()
