"""Lemmatization, profanity detection and reviewer bans for the review corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, explode, when

from starsift.operators.lemmas import build_lemma_table, with_lemma
from starsift.operators.moderation import (
    TOKEN_COLUMNS,
    Moderator,
    joined_token_columns,
    tokenize_reviews,
)
from starsift.operators.strikes import (
    filter_uploads_after_ban,
    review_strikes,
    build_reviewer_table,
    exclude_banned_reviewers,
)
from starsift.operators.summaries import summarize_categories, summarize_entries
from starsift.operators.term_counts import (
    as_documents,
    count_terms,
    count_terms_in_one_pass,
)
from starsift.operators.term_scores import rank_terms, score_terms
from starsift.operators.uploads import MODERATED_FIELDS, good_uploads
from starsift.operators.vocabularies import overrepresented_terms
from starsift.sources.tables import Tables


def _flagged_reviews(tables: Tables) -> DataFrame:
    return Moderator(tables.word_lists()).flag_profanity(tables.texts("reviews"))


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each review's summary and body, keeping numbers and punctuation."""
    tokenized = tokenize_reviews(Tables(spark, data_dir).texts("reviews"))
    return tokenized.select("review_no", *joined_token_columns())


def token_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct token in the corpus with its noun lemma and occurrence count."""
    tables = Tables(spark, data_dir)
    word_lists = tables.word_lists()
    token_counts = (
        tokenize_reviews(tables.texts("reviews"))
        .select(explode(concat(*TOKEN_COLUMNS)).alias("token"))
        .groupBy("token")
        .agg(count("*").alias("occurrences"))
    )
    lemmas = build_lemma_table(word_lists.nouns, word_lists.noun_exceptions)
    return with_lemma(token_counts, lemmas, "token").select(
        "token", "lemma", "occurrences"
    )


def preprocess_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stopwords and lemmatize each review's summary and body."""
    tables = Tables(spark, data_dir)
    preprocessed = Moderator(tables.word_lists()).preprocess(tables.texts("reviews"))
    return preprocessed.select("review_no", *joined_token_columns())


def profanity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reviews whose preprocessed summary or body contains a profanity list entry."""
    flagged = _flagged_reviews(Tables(spark, data_dir))
    return flagged.select("review_no", "in_summary", "in_text", "is_profane")


def reviewer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profane reviews per offending reviewer; mark those with more than three as banned."""
    return build_reviewer_table(
        review_strikes(_flagged_reviews(Tables(spark, data_dir)))
    )


def profanity_entry_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged reviews and reviewers per profanity list entry, including unmatched entries."""
    tables = Tables(spark, data_dir)
    return summarize_entries(_flagged_reviews(tables), tables.word_lists().profanity)


def profanity_term_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the terms most overrepresented in profane reviews that are not on the profanity list."""
    tables = Tables(spark, data_dir)
    word_lists = tables.word_lists()
    label = when(col("is_profane"), "profane").otherwise("clean")
    documents = as_documents(_flagged_reviews(tables), category=label)
    scores = score_terms(count_terms_in_one_pass(documents, word_lists.stopwords))
    unlisted_terms = (
        with_lemma(
            scores,
            build_lemma_table(word_lists.nouns, word_lists.noun_exceptions),
            "term",
        )
        .join(word_lists.profanity.toDF("term"), "term", "left_anti")
        .join(word_lists.profanity.toDF("lemma"), "lemma", "left_anti")
    )
    profane_count = col("a").alias("profane_count")
    clean_count = col("b").alias("clean_count")
    candidates = overrepresented_terms(unlisted_terms, "profane")
    return candidates.select("term", "term_rank", profane_count, clean_count, "chi2")


def top_terms_without_banned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top terms, excluding all reviews by banned reviewers."""
    tables = Tables(spark, data_dir)
    reviews = tables.texts("reviews")
    filtered = exclude_banned_reviewers(
        reviews, reviewer_status(spark, data_dir), key="review_no"
    )
    return rank_terms(count_terms(as_documents(filtered), tables.stopwords()))


def category_moderation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sentiment, profane reviews and reviews by banned reviewers per category."""
    tables = Tables(spark, data_dir)
    moderator = Moderator(tables.word_lists())
    flagged = moderator.flag_profanity(tables.texts("reviews"))
    return summarize_categories(moderator.score_sentiment(flagged))


def uploads_after_ban(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploads made after the reviewer was banned. A ban alone does not block uploads."""
    tables = Tables(spark, data_dir)
    uploads = good_uploads(tables.texts("review_uploads"), *MODERATED_FIELDS)
    return filter_uploads_after_ban(
        Moderator(tables.word_lists()).flag_profanity(uploads)
    )
