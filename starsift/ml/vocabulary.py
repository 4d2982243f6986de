"""Build the vocabulary, inverse document frequencies and label indices for text features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, inline, lower, when

from starsift.functions.arrays import term_frequencies
from starsift.functions.statistics import inverse_document_frequency
from starsift.functions.text import feature_tokens, null_to_empty
from starsift.ml.token_batches import count_per_row, flatten_tokens
from starsift.operators.joins import join_lookup
from starsift.operators.layout import group_batches_by_size, with_computed
from starsift.operators.ranking import rank_summary, top_k
from starsift.operators.term_counts import term_usage, without_stopwords
from starsift.operators.wordlists import lowercase_words

# Bytes of per-batch histograms that a task buffers and merges before returning them to Spark.
_MERGE_BUFFER_BYTES = 64 * 2**20


@dataclass(frozen=True)
class VocabularyLimits:
    """Keeps the ``max_terms`` most frequent terms found in at least ``min_reviews`` reviews."""

    max_terms: int = 20_000
    min_reviews: int = 5


DEFAULT_VOCABULARY = VocabularyLimits()


def to_feature_documents(
    df: DataFrame, text: Column | str = "review_text"
) -> DataFrame:
    """Add ``tokens`` for feature extraction. A null ``category`` (unlabelled) stays null."""
    return df.withColumn("tokens", feature_tokens(text))


def to_untokenized_documents(
    df: DataFrame, text: Column | str = "review_text"
) -> DataFrame:
    """Like :func:`to_feature_documents`, but leave ``tokens`` as a single lowercase string.

    :func:`frequency_histogram` and ``Vectorizer`` tokenize it while counting, with identical
    results. On a large corpus this is several times cheaper than passing them token arrays.
    """
    return df.withColumn("tokens", lower(null_to_empty(text)))


def choose_vocabulary(
    term_stats: DataFrame,
    total_reviews: Column,
    stopwords: DataFrame,
    limits: VocabularyLimits,
) -> DataFrame:
    """Select the vocabulary as ``(term, term_index, occurrences, review_count, idf)``.

    Frequency ties are broken by code-point order, so the indices never depend on partitioning.
    Stopword matching here is case-insensitive.
    """
    frequent_terms = term_stats.where(col("review_count") >= limits.min_reviews)
    sort_keys = [desc("occurrences"), asc("term")]
    candidates = without_stopwords(frequent_terms, lowercase_words(stopwords))
    idf = inverse_document_frequency(col("review_count"), total_reviews)
    return top_k(candidates, sort_keys, limits.max_terms, "term_index", start=0).select(
        "term", "term_index", "occurrences", "review_count", idf.alias("idf")
    )


def build_vocabulary(
    documents: DataFrame,
    stopwords: DataFrame,
    limits: VocabularyLimits = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Lazily build a vocabulary directly from documents using :func:`choose_vocabulary`."""
    total_reviews = documents.agg(count("*")).scalar()
    return choose_vocabulary(term_usage(documents), total_reviews, stopwords, limits)


def compute_tf_idf(documents: DataFrame, vocabulary: DataFrame, key: str) -> DataFrame:
    """Compute TF-IDF for each document's vocabulary terms as ``(key, term, tf, weight)``."""
    counts = documents.select(key, inline(term_frequencies(col("tokens"))))
    matched = join_lookup(
        counts, vocabulary.select("term", "idf"), ["term"], [key], "inner"
    )
    return matched.select(key, "term", "tf", (col("tf") * col("idf")).alias("weight"))


def index_labels(category_counts: DataFrame) -> DataFrame:
    """Return ``(category, label, review_count)``, indexed from 0 by descending frequency."""
    labelled = category_counts.where(col("category").isNotNull())
    indexed = rank_summary(
        labelled, [desc("review_count"), "category"], "label", start=0
    )
    return indexed.select("category", "label", "review_count")


def _batch_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's histogram, aggregating on dictionary-encoded terms and categories."""
    for batch in batches:
        tokens, row_ids = flatten_tokens(batch["tokens"])
        terms = tokens.dictionary_encode("encode")
        categories = batch["category"].dictionary_encode("encode")
        row_ids, term_ids, tf = count_per_row(
            row_ids, terms.indices.to_numpy(), len(terms.dictionary)
        )
        key_columns = {
            "term": term_ids,
            "category": categories.indices.take(row_ids),
            "tf": tf.astype(np.int32),
        }
        grouped = pa.table(key_columns).group_by(list(key_columns), use_threads=False)
        for counts in grouped.aggregate([([], "count_all")]).to_batches():
            yield pa.record_batch(
                {
                    "term": terms.dictionary.take(counts["term"]).cast(pa.string()),
                    "category": categories.dictionary.take(counts["category"]),
                    "tf": counts["tf"],
                    "review_count": counts["count_all"],
                }
            )
        yield pa.record_batch(
            {
                "term": pa.nulls(len(categories.dictionary), pa.string()),
                "category": categories.dictionary,
                "tf": pa.nulls(len(categories.dictionary), pa.int32()),
                "review_count": np.bincount(categories.indices.to_numpy()),
            }
        )


def _merge_batch_histograms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    keys = ["term", "category", "tf"]
    for batch_group in group_batches_by_size(
        _batch_histograms(batches), _MERGE_BUFFER_BYTES
    ):
        grouped = pa.Table.from_batches(batch_group).group_by(keys, use_threads=False)
        sums = grouped.aggregate([("review_count", "sum")])
        yield from sums.rename_columns(
            {"review_count_sum": "review_count"}
        ).to_batches()


def frequency_histogram(documents: DataFrame) -> DataFrame:
    """Count the reviews in each category that contain a term exactly ``tf`` times.

    Returns ``(term, category, tf, review_count)``. Rows with a null term hold category totals.
    The vocabulary, IDF, labels and all selectors use this one aggregate, so fitting reads the text
    only once. Tasks aggregate Arrow batches, which is cheaper than sorting each review's tokens.
    """
    category_type = documents.schema["category"].dataType.simpleString()
    schema = f"term string, category {category_type}, tf int, review_count bigint"
    return (
        with_computed(documents.select("category", "tokens"), "tokens", col("tokens"))
        .where(col("tokens").isNotNull())
        .mapInArrow(_merge_batch_histograms, schema)
        .groupBy(
            "term", "category", when(col("term").isNotNull(), col("tf")).alias("tf")
        )
        .agg(F.sum("review_count").alias("review_count"))
    )


def category_counts(histogram: DataFrame) -> DataFrame:
    """Return ``(category, review_count)`` from a histogram, including unlabelled reviews."""
    return histogram.where(col("term").isNull()).select("category", "review_count")


def term_usage_from_histogram(histogram: DataFrame) -> DataFrame:
    """Aggregate ``review_count``, ``occurrences`` and the sum of squared counts per term."""
    tf = col("tf").cast("bigint")
    review_count = col("review_count")
    return (
        histogram.where(col("term").isNotNull())
        .groupBy("term")
        .agg(
            F.sum(review_count).alias("review_count"),
            F.sum(tf * review_count).alias("occurrences"),
            F.sum(tf * tf * review_count).alias("squares"),
        )
    )
