"""Review ingestion, validation, deduplication, sampling and splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from starsift.functions.keys import review_key
from starsift.jobs.ingestion import describe_dump, ingest_dump
from starsift.operators.inference import SchemaNode, count_kinds, read_records
from starsift.operators.parsing import bad_lines, error_counts, profile_fields
from starsift.operators.ranking import slice_rows
from starsift.operators.sampling import sample_rows, split_rows
from starsift.operators.uploads import resolve_reviews
from starsift.plans.inputs import JobRun
from starsift.sources.tables import Tables

REVIEW_SLICES = {"preview": range(10), "replay": range(1_000, 10_001)}


def parse_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid dump lines into typed reviews, quarantining malformed lines."""
    run = JobRun(spark, data_dir)
    ingested = ingest_dump(run.tables.texts("review_lines"), run.path("ingested"))
    return ingested.reviews.drop("file_name")


def rejected_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed dump lines unchanged so they can be reported to the producer."""
    return bad_lines(Tables(spark, data_dir).texts("review_lines"))


def dump_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and malformed lines per dump file, as a preflight check for a long run."""
    return error_counts(Tables(spark, data_dir).texts("review_lines"))


def infer_dump_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields found in the dumps, with their JSON types and missing counts."""
    return profile_fields(Tables(spark, data_dir).texts("review_lines"))


def inferred_dump_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump field's inferred type and observed types, including nested fields."""
    return describe_dump(Tables(spark, data_dir).texts("review_lines"))


def inferred_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid dump lines with an inferred schema, including undeclared and nested fields."""
    lines = Tables(spark, data_dir).texts("review_lines")
    return read_records(
        lines, SchemaNode.from_counts(count_kinds(lines)), keep=["line_id"]
    )


def current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current review for each upload key, resolving overwrites and redeliveries."""
    columns = ("reviewer_id", "asin", "category", "overall", "summary", "review_text")
    return resolve_reviews(Tables(spark, data_dir).texts("review_uploads"), *columns)


def latest_review_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review and the review count for each reviewer and product."""
    latest_review = F.max(
        struct("unix_review_time", "review_no", "category", "overall")
    )
    return (
        Tables(spark, data_dir)
        .scan("reviews")
        .groupBy(review_key().alias("review_key"))
        .agg(count("*").alias("review_count"), latest_review.alias("newest"))
        .select("review_key", "review_count", "newest.*")
        .drop("unix_review_time")
    )


def slice_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first ten reviews for a preview and row indexes 1,000 to 10,000 for a replay."""
    columns = ("reviewer_id", "asin", "category", "review_text")
    reviews = Tables(spark, data_dir).scan("reviews").select("review_no", *columns)
    slices = slice_rows(reviews, "review_no", REVIEW_SLICES)
    return slices.select("review_no", "slice_name", "row_index", *columns)


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of the reviews."""
    sample = sample_rows(Tables(spark, data_dir).scan("reviews"), "review_no")
    return sample.select("review_no", "category", "review_text")


def split_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each review to the train, validation or test split."""
    splits = split_rows(Tables(spark, data_dir).scan("reviews"), "review_no")
    return splits.select("review_no", "category", "split_name")
