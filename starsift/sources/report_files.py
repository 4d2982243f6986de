"""Readers and writers for the term report and selected terms, each a single text file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, explode, max_by, split

from starsift.operators.reports import parse_term_report, term_report_lines, terms_line
from starsift.sources.text_files import read_small_file, write_small_file


def write_term_report(ranked_terms: DataFrame, path: str, decimals: int = 4) -> None:
    """Write one line of scored terms per category, followed by the merged dictionary."""
    write_small_file(
        term_report_lines(ranked_terms, decimals),
        path,
        order=asc_nulls_last("category"),
    )


def load_term_report(spark: SparkSession, path: str) -> DataFrame:
    """Load a term report as ``(section, category, term, term_no, score)``."""
    return parse_term_report(read_small_file(spark, path))


def write_terms(terms: DataFrame, path: str, order: str = "term") -> None:
    """Write selected terms on one line, separated by spaces and sorted by the column ``order``."""
    write_small_file(terms_line(terms, order), path)


def read_terms(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``term`` from a file's last line (a report's dictionary or the selected terms)."""
    last_line = read_small_file(spark, path).agg(
        max_by("line", "line_no").alias("line")
    )
    terms = last_line.select(explode(split("line", " ")).alias("term"))
    return terms.where(col("term") != "")
