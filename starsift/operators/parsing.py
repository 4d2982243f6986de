"""Parse JSON review documents into typed rows and report malformed records."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    lit,
    struct,
    when,
)

from starsift.functions.json_objects import (
    as_array,
    as_double,
    as_long,
    as_string,
    field_types,
    is_object,
    parse_object,
)
from starsift.operators.layout import with_computed
from starsift.workspace import materialize

# The review schema: maps each column to its JSON field and the parser for that field's type.
REVIEW_FIELDS = {
    "reviewer_id": ("reviewerID", as_string),
    "asin": ("asin", as_string),
    "reviewer_name": ("reviewerName", as_string),
    "helpful_votes": ("helpful", lambda value: as_long(get(as_array(value), 0))),
    "total_votes": ("helpful", lambda value: as_long(get(as_array(value), 1))),
    "review_text": ("reviewText", as_string),
    "overall": ("overall", as_double),
    "summary": ("summary", as_string),
    "unix_review_time": ("unixReviewTime", as_long),
    "review_time": ("reviewTime", as_string),
    "category": ("category", as_string),
}


class LineCounts(NamedTuple):
    """Counts of successfully parsed and malformed lines in a dump."""

    processed: int
    failed: int


def parse_reviews(df: DataFrame, json_col: str, *columns: str) -> DataFrame:
    """Parse ``json_col`` and add ``is_good`` and the review ``columns`` (default: all).

    A document is valid if it is exactly one standard JSON object. Missing, null or wrongly typed
    fields become null without invalidating the document. Malformed input never raises an error.
    """
    fields = {column: REVIEW_FIELDS[column] for column in columns or REVIEW_FIELDS}

    def build_review(values: dict[str, Column]) -> Column:
        return struct(
            *(
                parse(values[name]).alias(column)
                for column, (name, parse) in fields.items()
            )
        )

    field_names = sorted({name for name, _ in fields.values()})
    parsed = with_computed(
        df, "_review", parse_object(json_col, field_names, build_review)
    )
    return parsed.select(
        *df.columns, col("_review").isNotNull().alias("is_good"), "_review.*"
    )


def good_reviews(lines: DataFrame, *columns: str) -> DataFrame:
    """Return the valid lines, with the parsed review ``columns`` in place of ``raw_line``."""
    return (
        parse_reviews(lines, "raw_line", *columns)
        .where("is_good")
        .drop("is_good", "raw_line")
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """The lines that are not exactly one JSON object, unchanged."""
    return lines.where(~is_object("raw_line"))


def error_counts(lines: DataFrame) -> DataFrame:
    """Return total, valid and malformed line counts and the first malformed line ID per file."""
    is_good = col("is_good")
    return (
        with_computed(lines, "is_good", is_object("raw_line"))
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count_if(is_good).alias("processed_count"),
            count_if(~is_good).alias("error_count"),
            F.min(when(~is_good, col("line_id"))).alias("first_error_line"),
        )
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count valid lines per top-level field and JSON type, and those missing each field."""
    # Each valid line also emits one null field, so the lines are counted in the same pass.
    fields = concat(field_types("raw_line"), array(lit(None)))
    counts = materialize(
        lines.select(inline(fields))
        .groupBy("field_name", "json_type")
        .agg(count("*").alias("line_count")),
        "field-counts",
    )
    is_field = col("field_name").isNotNull()
    valid_count = counts.where(~is_field).agg(F.sum("line_count")).scalar()
    present_count = F.sum("line_count").over(Window.partitionBy("field_name"))
    return counts.where(is_field).withColumn(
        "missing_count", valid_count - present_count
    )
