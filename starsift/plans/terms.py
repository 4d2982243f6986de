"""Select each category's most discriminative terms and analyze the effect of stopwords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from starsift.functions.text import join_tokens, occurrence_tokens
from starsift.operators.lemmas import build_lemma_table
from starsift.operators.ranking import number_rows
from starsift.operators.sampling import sample_rows
from starsift.operators.sketches import (
    estimate_frequent_terms,
    estimate_vocabulary_sizes,
)
from starsift.operators.term_counts import (
    TermCounts,
    as_documents,
    count_occurrences,
    count_terms,
    count_terms_in_one_pass,
    term_usage,
)
from starsift.operators.term_scores import (
    select_top_terms,
    select_category_top_terms,
    merge_dictionary,
    rank_terms,
    score_occurrences,
    score_terms,
)
from starsift.operators.tokens import TokenRewriter, remove_stopwords
from starsift.operators.vocabularies import (
    compare_stopword_lists,
    measure_coverage,
    suggest_stopwords,
)
from starsift.operators.wordlists import get_latest_stopwords
from starsift.sources.tables import Tables


def _documents(tables: Tables) -> DataFrame:
    return as_documents(tables.texts("reviews"))


def _filtered_documents(tables: Tables) -> DataFrame:
    return remove_stopwords(_documents(tables), tables.stopwords())


def _counts(tables: Tables) -> TermCounts:
    return count_terms(_documents(tables), tables.stopwords())


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's tokens in order, excluding stopwords and single-character tokens."""
    return _filtered_documents(Tables(spark, data_dir)).select(
        "review_no",
        join_tokens("tokens").alias("tokens"),
        size("tokens").alias("token_count"),
    )


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews overall, per category, per term and per (category, term) pair."""
    tables = Tables(spark, data_dir)
    return count_terms_in_one_pass(_documents(tables), tables.stopwords()).tagged()


def chi_square_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chi-square score and 2x2 contingency counts for each (category, term) pair."""
    return score_terms(_counts(Tables(spark, data_dir)))


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 75 terms per category by chi-square score."""
    return rank_terms(_counts(Tables(spark, data_dir)))


def top_terms_in_category(
    spark: SparkSession, data_dir: str, category: str = "Yard_and_Orchard"
) -> DataFrame:
    """Return the top 10 terms in ``category`` by chi-square score."""
    return select_category_top_terms(chi_square_scores(spark, data_dir), category)


def merged_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the top terms of all categories into one sorted dictionary."""
    return merge_dictionary(top_terms(spark, data_dir))


def full_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all corpus terms, numbered in sorted order, with review and occurrence counts."""
    tables = Tables(spark, data_dir)
    numbered = number_rows(
        term_usage(_documents(tables), tables.stopwords()), ["term"], "term_no"
    )
    return numbered.select("term", "term_no", "review_count", "occurrences")


def occurrence_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each (category, term) pair by comparing observed and expected occurrence counts."""
    tables = Tables(spark, data_dir)
    documents = as_documents(tables.texts("reviews"), tokenizer=occurrence_tokens)
    return score_occurrences(count_occurrences(documents, tables.stopwords()))


def document_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 75 terms per language in the ``documents`` table by chi-square score."""
    documents = as_documents(Tables(spark, data_dir).texts("documents"), "text", "lang")
    return rank_terms(count_terms(documents))


def top_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top terms per category after lemmatizing plural nouns to their singular form."""
    tables = Tables(spark, data_dir)
    word_lists = tables.word_lists()
    rewriter = TokenRewriter(
        word_lists.stopwords,
        build_lemma_table(word_lists.nouns, word_lists.noun_exceptions),
    )
    documents = rewriter.apply(_documents(tables), "tokens")
    return rank_terms(count_terms(documents)).withColumnRenamed("term", "lemma")


def sampled_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the top terms per category using a 5% sample of the reviews."""
    tables = Tables(spark, data_dir)
    documents = as_documents(sample_rows(tables.scan("reviews"), "review_no"))
    return select_top_terms(
        score_terms(count_terms(documents, tables.stopwords()))
    ).select("category", "term", "term_rank", col("a").alias("sample_count"), "chi2")


def stopword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest frequent terms with low chi-square scores in every category as stopwords."""
    return suggest_stopwords(chi_square_scores(spark, data_dir))


def stopword_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which top terms would be added, removed or retained with the latest stopword list."""
    tables = Tables(spark, data_dir)
    latest_stopwords = get_latest_stopwords(
        tables.stopwords(), tables.scan("stopword_versions")
    )
    scores = score_terms(count_terms(_documents(tables)))
    return compare_stopword_lists(scores, tables.stopwords(), latest_stopwords)


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each category's reviews covered by its own top terms and by the merged dictionary."""
    documents = _filtered_documents(Tables(spark, data_dir))
    return measure_coverage(documents, top_terms(spark, data_dir))


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term counts per category and overall, to size a term-selection run."""
    return estimate_vocabulary_sizes(_filtered_documents(Tables(spark, data_dir)))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms that make up at least 0.2% of a category's tokens, with estimated counts."""
    return estimate_frequent_terms(_filtered_documents(Tables(spark, data_dir)))
