"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last preserve their input columns. Every stage returns an empty DataFrame for empty input and
processes long texts without truncation. Stages can run as standalone jobs, so each one applies any
``CORPUS_SETTINGS`` missing from the session.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from starsift.llm.jaccard_join import drop_near_duplicates
from starsift.llm.mixing import mix_documents
from starsift.llm.quality import filter_by_policy
from starsift.llm.queries import TRAINING_MIX, encoded_with_digests, read_table
from starsift.llm.settings import apply_settings
from starsift.llm.storage import materialize_result
from starsift.llm.substring_dedup import remove_repeated_passages

# Limit mixing to one epoch so that it does not reintroduce duplicates after deduplication.
SINGLE_PASS_MIX = replace(TRAINING_MIX, corpus_share=0.8, max_epochs=1)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty texts.

    Rows are evaluated independently, including ties and duplicates.
    """
    apply_settings(spark)
    return filter_by_policy(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates, plus all rows with a null id."""
    apply_settings(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and update ``n_chars`` to the remaining length.

    Documents that lose all their words are dropped. Null and empty texts are unchanged. Rows that
    share an id, including exact duplicates, are not deduplicated against each other.
    """
    apply_settings(spark)
    metadata = struct("*").withField("text", lit("")).alias("row")
    deduped_df = remove_repeated_passages(docs.select("doc_id", "text", metadata))
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", length("text").cast("bigint"))
    should_keep = (col("n_removed_chars") == 0) | col("text").rlike(r"\S")
    return (
        deduped_df.where(should_keep).select(updated_row.alias("row")).select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source weights, excluding those with no words.

    Ties and duplicate rows are handled as in :func:`starsift.llm.mixing.sample_mix`.
    """
    apply_settings(spark)
    return mix_documents(docs, SINGLE_PASS_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and the decoded text.

    Null text is treated as empty. Rows are encoded independently, including ties and duplicates.
    """
    apply_settings(spark)
    return encoded_with_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
