"""Ready-made analyses of a folder that holds ``documents.parquet`` and ``pages.parquet``.

The tokenizer files are taken from the folder that the environment variable TOKENIZER_DIR names.
These are whole jobs, so they fill in the session's missing ``CORPUS_SETTINGS`` when they start.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from starsift.filesystem import join_path
from starsift.llm import quality
from starsift.llm.bpe import encode_documents
from starsift.llm.byte_bpe import decode_to_bytes, encode_corpus
from starsift.llm.fingerprints import align_documents
from starsift.llm.html_extraction import extract_main_text, fit_weights
from starsift.llm.jaccard_join import similarity_components
from starsift.llm.language_model import score_documents
from starsift.llm.license_templates import BASE_PHRASES
from starsift.llm.licenses import scan_licenses
from starsift.llm.merge_replay import Ranks
from starsift.llm.mixing import LEVELS, MixConfig, sample_mix
from starsift.llm.settings import apply_settings
from starsift.llm.storage import stored
from starsift.llm.substring_dedup import remove_repeated_passages
from starsift.llm.token_counts import count_tokens

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 512

TRAINING_MIX = MixConfig(
    domain_of_source={
        **{f"src{number}": "reference" for number in range(1, 4)},
        **{f"src{number}": "news" for number in range(4, 10)},
    },
    domain_weights={"web": 50, "news": 30, "reference": 20},
    lang_weights={"en": 50, "de": 18, "fr": 18, "es": 14},
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Apply any unset corpus settings, then read the named Parquet table from ``data_dir``."""
    apply_settings(spark)
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def tokenizer_path(filename: str) -> str:
    """Return the path of a tokenizer file in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with passages that occur earlier in the corpus removed."""
    return remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "text",
        size("removed_spans").cast("bigint").alias("n_removed_spans"),
        "n_removed_chars",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license matches, for the base phrases alone and for all templates.

    ``score`` is the document's highest coverage of any template.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span["template_no"] < len(BASE_PHRASES))
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("bigint").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["coverage"]), lit(0.0)).alias("score"),
    )


def encoded_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's token IDs, with SHA-256 digests of the IDs and the decoded text."""
    return encode_documents(
        docs, tokenizer_path(TRAINING_TOKENIZER), decode=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests, to compare runs without the token IDs."""
    return encoded_with_digests(read_table(spark, data_dir)).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_weights(pages)).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on 6/7 of the documents."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, data_dir), held_out)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mix."""
    sampled = sample_mix(read_table(spark, data_dir), TRAINING_MIX)
    return sampled.select("document.doc_id", *LEVELS, "epoch", "n_tokens", "budget")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, identified by its smallest ``doc_id``."""
    return similarity_components(read_table(spark, data_dir))


def near_duplicate_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each near duplicate with the first document in its group and score the alignment."""
    docs = read_table(spark, data_dir)
    duplicates = similarity_components(docs).where(col("doc_id") != col("component_id"))
    return align_documents(
        duplicates.select("doc_id", col("component_id").alias("other_id")), docs
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key metrics and results under the minimal and standard policies."""
    return quality.compute_quality_metrics(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.MINIMAL.keeps()).alias("base_failed"),
        quality.STANDARD.keeps().alias("kept"),
        "failures",
        quality.failed_rules().alias("failed_rules"),
        lit(quality.STANDARD.version).alias("policy_version"),
    )


def quality_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize quality metrics, then report each rule's failures and retention if toggled."""
    metrics = stored(
        quality.compute_quality_metrics(read_table(spark, data_dir)), "ledger"
    )
    return quality.ablate_rules(metrics)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        read_table(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count, with digests of the IDs and decoded bytes."""
    ranks = Ranks.load(tokenizer_path(MULTILINGUAL_RANKS))
    return encode_corpus(read_table(spark, data_dir), ranks).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(decode_to_bytes("ids", ranks), 256).alias("decoded_sha256"),
    )
