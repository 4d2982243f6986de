"""Run the file-based term jobs end to end on the input tables and return their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starsift.filesystem import join_path
from starsift.functions.text import join_tokens
from starsift.jobs.increments import TermCountStore
from starsift.jobs.term_selection import (
    TOP_TERMS_OUTPUT,
    VOCABULARY_OUTPUT,
    build_occurrence_report,
    build_term_report,
    count_dump,
    score_count_files,
    score_through_token_store,
    tokenize_dump,
)
from starsift.operators.layout import union_tables
from starsift.operators.term_counts import as_documents, count_terms_in_one_pass
from starsift.plans.inputs import JobRun
from starsift.plans.terms import top_terms
from starsift.sources.count_files import read_counts, write_counts
from starsift.sources.report_files import load_term_report, write_term_report
from starsift.sources.text_files import read_lines, read_small_file
from starsift.sources.token_store import read_token_store

# Placeholder category for the full-vocabulary rows output alongside the top terms.
DICTIONARY_CATEGORY = "MERGED_DICT"


def term_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the term report from the dumps and return its numbered lines."""
    run = JobRun(spark, data_dir)
    build_term_report(spark, run.dump_path, run.stopword_path, run.path("report.txt"))
    return read_small_file(spark, run.path("report.txt"))


def corpus_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dumps' review counts to count files and read them back."""
    run = JobRun(spark, data_dir)
    count_dump(spark, run.dump_path, run.stopword_path, run.path("counts"))
    return read_counts(spark, run.path("counts")).tagged()


def score_count_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews' count files and score each category's terms using only those files."""
    run = JobRun(spark, data_dir)
    documents = as_documents(run.tables.texts("reviews"))
    write_counts(
        count_terms_in_one_pass(documents, run.tables.stopwords()), run.path("counts")
    )
    return score_count_files(spark, run.path("counts"), run.path("scores.txt"))


def tokenize_dump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the dumps and read each review's key, category and tokens from the token store."""
    run = JobRun(spark, data_dir)
    tokenize_dump(spark, run.dump_path, run.stopword_path, run.path("tokens"))
    return read_token_store(spark, run.path("tokens")).withColumn(
        "tokens", join_tokens("tokens")
    )


def resumable_term_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dumps' top terms and vocabulary from a run resumed after tokenization."""
    run = JobRun(spark, data_dir)
    paths = (run.dump_path, run.stopword_path, run.path("tokens"))
    output_dir = run.path("scores")
    tokenize_dump(spark, *paths)
    score_through_token_store(spark, *paths, output_dir, skip_tokenizing=True)

    ranked_terms = spark.read.parquet(join_path(output_dir, TOP_TERMS_OUTPUT))
    dictionary = spark.read.parquet(join_path(output_dir, VOCABULARY_OUTPUT)).select(
        lit("dictionary").alias("section"),
        lit(DICTIONARY_CATEGORY).alias("category"),
        "term",
    )
    return union_tables(
        ranked_terms.select(lit("top").alias("section"), "*"), dictionary
    )


def occurrence_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranked occurrence report from the dumps and return its lines."""
    run = JobRun(spark, data_dir)
    build_occurrence_report(spark, run.dump_path, run.stopword_path, run.path("report"))
    return read_lines(spark, run.path("report"))


def read_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews' term report and parse it back into scores and dictionary terms."""
    path = JobRun(spark, data_dir).path("report.txt")
    write_term_report(top_terms(spark, data_dir), path)
    return load_term_report(spark, path)


def merge_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the dump files into the review counts and return the totals.

    The first file is merged alone. A second merge receives all files and skips that one.
    """
    run = JobRun(spark, data_dir)
    store = TermCountStore(spark, run.path("store"), run.tables.stopwords())
    store.start_with(run.tables.texts("reviews"))
    lines = run.tables.texts("review_lines")
    (first_file,) = run.tables.scan("review_lines").agg(F.min("file_name")).first()
    store.merge(lines.where(col("file_name") == first_file))
    store.merge(lines)
    return store.counts().tagged()
