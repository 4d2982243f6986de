"""Jobs that select each category's most discriminative terms from a review dump."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from starsift.filesystem import join_path
from starsift.functions.keys import review_key
from starsift.functions.text import occurrence_tokens
from starsift.jobs.increments import TermCountStore
from starsift.operators.layout import spread
from starsift.operators.parsing import LineCounts, parse_reviews
from starsift.operators.reports import (
    category_lines,
    format_term_scores,
    ranked_report_lines,
)
from starsift.operators.term_counts import (
    TermCounts,
    as_documents,
    count_occurrences,
    count_terms_in_one_pass,
    aggregate_term_counts,
)
from starsift.operators.term_scores import (
    TERMS_PER_CATEGORY,
    select_top_terms,
    rank_terms,
    score_occurrences,
)
from starsift.operators.tokens import remove_stopwords
from starsift.sources.count_files import read_counts, write_counts
from starsift.sources.dumps import read_dump, read_reviews
from starsift.sources.outputs import replacing_output
from starsift.sources.report_files import write_term_report
from starsift.sources.text_files import write_lines, write_small_file
from starsift.sources.token_store import read_token_store, write_token_store
from starsift.sources.wordlist_files import read_wordlist
from starsift.workspace import materialize

TOP_TERMS_OUTPUT = "top_terms"
VOCABULARY_OUTPUT = "vocabulary"

log = logging.getLogger(__name__)


def _report_line_counts(lines: LineCounts, dump_path: str) -> LineCounts:
    log.info(
        "%s: %d lines processed, %d failed", dump_path, lines.processed, lines.failed
    )
    return lines


def _count(
    spark: SparkSession, dump_path: str, stopword_path: str
) -> tuple[TermCounts, LineCounts]:
    """Compute term counts and processed/failed line counts in a single pass over the dump."""
    stopwords = read_wordlist(spark, stopword_path)
    lines = parse_reviews(
        read_dump(spark, dump_path), "raw_line", "category", "review_text"
    )
    aggregated = materialize(
        aggregate_term_counts(as_documents(lines), stopwords, within=["is_good"]),
        "tally",
    )
    totals = dict(TermCounts.from_tally(aggregated, within=["is_good"]).total.collect())
    line_counts = LineCounts(processed=totals.get(True, 0), failed=totals.get(False, 0))
    counts = TermCounts.from_tally(aggregated.where("is_good").drop("is_good"))
    return counts, _report_line_counts(line_counts, dump_path)


def count_dump(
    spark: SparkSession, dump_path: str, stopword_path: str, output_folder: str
) -> LineCounts:
    """Write a dump's review counts per category, term and category-term pair for later scoring."""
    counts, line_counts = _count(spark, dump_path, stopword_path)
    write_counts(counts, output_folder)
    return line_counts


def merge_dump_counts(
    lines: DataFrame, stopword_path: str, store_folder: str, output_folder: str
) -> None:
    """Merge a dump's new files into a count store, and write the store's counts for scoring.

    Files are identified by name within the dump, so dumps that reuse names each need a dump ID.
    """
    spark = lines.sparkSession
    store = TermCountStore(spark, store_folder, read_wordlist(spark, stopword_path))
    store.merge(lines)
    write_counts(store.counts(), output_folder)


def score_count_files(
    spark: SparkSession,
    counts_folder: str,
    output_path: str,
    k: int = TERMS_PER_CATEGORY,
) -> DataFrame:
    """Score terms using only stored counts, and write one line per category.

    Also returns the results as ``(category, term_count, term_scores)``.
    """
    ranked = rank_terms(read_counts(spark, counts_folder), k)
    term_scores = materialize(format_term_scores(ranked), "term-scores")
    write_small_file(category_lines(term_scores), output_path, order="category")
    return term_scores


def build_term_report(
    spark: SparkSession,
    dump_path: str,
    stopword_path: str,
    output_path: str,
    k: int = TERMS_PER_CATEGORY,
) -> LineCounts:
    """Write a dump's term report to a single file, and its counts to ``<output>.counts``."""
    counts, line_counts = _count(spark, dump_path, stopword_path)
    write_counts(counts, f"{output_path}.counts")
    write_term_report(rank_terms(counts, k), output_path)
    return line_counts


def build_occurrence_report(
    spark: SparkSession,
    dump_path: str,
    stopword_path: str,
    output_folder: str,
    k: int = TERMS_PER_CATEGORY,
) -> None:
    """Write the ranked report, which scores by term frequency rather than document frequency."""
    reviews = read_reviews(spark, dump_path, "category", "review_text")
    documents = as_documents(reviews, tokenizer=occurrence_tokens)
    scores = score_occurrences(
        count_occurrences(documents, read_wordlist(spark, stopword_path))
    )
    lines = ranked_report_lines(select_top_terms(scores, k, score="score"))
    write_lines(lines, output_folder, "occurrence-report")


def tokenize_dump(
    spark: SparkSession, dump_path: str, stopword_path: str, store_path: str
) -> LineCounts:
    """Write the key, category and terms of each review in a dump as JSON Lines."""
    stopwords = read_wordlist(spark, stopword_path)
    fields = ("reviewer_id", "asin", "category", "review_text")
    is_good = col("is_good")
    observation = Observation()
    lines = parse_reviews(read_dump(spark, dump_path), "raw_line", *fields).observe(
        observation,
        count_if(is_good).alias("processed"),
        count_if(~is_good).alias("failed"),
    )
    documents = as_documents(lines.where(is_good)).withColumn(
        "review_key", review_key()
    )
    write_token_store(remove_stopwords(documents, stopwords), store_path)
    return _report_line_counts(LineCounts(**observation.get), dump_path)


def score_through_token_store(
    spark: SparkSession,
    dump_path: str,
    stopword_path: str,
    store_path: str,
    output_folder: str,
    skip_tokenizing: bool = False,
    k: int = TERMS_PER_CATEGORY,
) -> None:
    """Tokenize a dump into a store, then write its top terms and full vocabulary as Parquet.

    With ``skip_tokenizing``, an interrupted run resumes from the store without reading the dump.
    """
    if not skip_tokenizing:
        tokenize_dump(spark, dump_path, stopword_path, store_path)
    counts = count_terms_in_one_pass(spread(read_token_store(spark, store_path)))
    outputs = {
        TOP_TERMS_OUTPUT: rank_terms(counts, k),
        VOCABULARY_OUTPUT: counts.terms.orderBy("term"),
    }
    for name, df in outputs.items():
        folder = join_path(output_folder, name)
        with replacing_output(df, folder, name) as writer:
            writer.parquet(folder)
