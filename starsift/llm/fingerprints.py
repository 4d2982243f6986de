"""Document fingerprinting with closed syncmers, using only native Spark expressions.

Based on Edgar, *Syncmers are more sensitive than minimizers* (2021), applied to words instead of
letters. A k-gram is an anchor if its first or last s-gram has the minimum hash among its s-grams.
Selection is context-independent, so the same k-gram is an anchor wherever it occurs. About 2 in
k - s + 1 k-grams are anchors, and every span of 2k - s - 1 words contains at least one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    max_by,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from starsift.functions.arrays import let
from starsift.llm.batches import text_or_empty
from starsift.llm.storage import stored
from starsift.operators.joins import join_lookup

# Chinese and Japanese are written without spaces, so each of their characters counts as a word.
_WORD_PATTERN = r"[^\s\u2e80-\u9fff]+|[\u2e80-\u9fff]"


@dataclass(frozen=True)
class SyncmerConfig:
    """Syncmer parameters: anchor length ``k`` and inner s-gram length ``s``, both in words."""

    k: int = 8
    s: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.s <= self.k - 3:
            raise ValueError("s must be from 1 to k - 3")

    def anchors(self, text: Column) -> Column:
        """Return a text's anchors as an array of ``(position, hash)``, with 0-based word positions.

        If there are no syncmers, the whole word sequence becomes a single anchor. Text that is null
        or contains no words has no anchors.
        """

        def get_ngram_starts(words: Column, length: int) -> Column:
            last_start = size(words) - length
            return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
                array()
            )

        def get_window(values: Column, start: Column, length: int) -> list[Column]:
            return [
                get(values, start + offset if offset else start)
                for offset in range(length)
            ]

        def is_closed_syncmer(hashes: Column, start: Column) -> Column:
            first, *middle, last = get_window(hashes, start, self.k - self.s + 1)
            return least(first, last) <= least(*middle)

        def hash_sgrams(words: Column) -> Column:
            return transform(
                get_ngram_starts(words, self.s),
                lambda i: xxhash64(*get_window(words, i, self.s)),
            )

        def find_syncmers(words: Column) -> Column:
            starts = get_ngram_starts(words, self.k)
            return let(
                hash_sgrams(words),
                lambda hashes: F.filter(starts, lambda i: is_closed_syncmer(hashes, i)),
            )

        def to_anchor(position: Column, words: Column) -> Column:
            return struct(position.alias("position"), xxhash64(words).alias("hash"))

        def build_anchors(words: Column, positions: Column) -> Column:
            syncmers = transform(
                positions, lambda i: to_anchor(i, F.slice(words, i + 1, self.k))
            )
            needs_fallback = (size(positions) == 0) & (size(words) > 0)
            return when(needs_fallback, array(to_anchor(lit(0), words))).otherwise(
                syncmers
            )

        return let(
            regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0),
            lambda words: let(
                find_syncmers(words), lambda positions: build_anchors(words, positions)
            ),
        )


WORD_SYNCMERS = SyncmerConfig()


def format_anchors(anchors: Column) -> Column:
    """Format anchors as space-separated ``position:hash`` entries with hexadecimal hashes."""

    def format_anchor(anchor: Column) -> Column:
        return concat(
            anchor["position"].cast("string"), lit(":"), F.hex(anchor["hash"])
        )

    return array_join(transform(anchors, format_anchor), " ")


def jaccard_similarity(hashes: Column, other_hashes: Column) -> Column:
    """Return the Jaccard similarity of two arrays of anchor hashes, or 1 if both are empty."""
    intersection = array_intersect(hashes, other_hashes)
    union = array_union(hashes, other_hashes)
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def fingerprint_documents(
    docs_df: DataFrame, config: SyncmerConfig = WORD_SYNCMERS
) -> DataFrame:
    """Return ``doc_id``, ``anchors`` and the formatted ``fingerprint`` per row, without a shuffle.

    Null or empty text has no anchors and an empty fingerprint. A k-gram also qualifies if its first
    or last s-gram ties for the minimum hash. Rows are processed independently, so null ids and
    duplicate rows need no special handling. Other columns are ignored, and empty input gives empty
    output. Anchors are not truncated for very long texts.
    """
    anchors_df = docs_df.select(
        "doc_id", config.anchors(text_or_empty("text")).alias("anchors")
    )
    return anchors_df.withColumn("fingerprint", format_anchors(col("anchors")))


def align_pairs(pairs_df: DataFrame, fingerprints_df: DataFrame) -> DataFrame:
    """Find the word ``shift`` that aligns the most anchors for each ``(doc_id, other_id)`` pair.

    ``n_aligned`` counts those anchors, which span ``first_position`` to ``last_position`` in the
    first document. Only the first occurrence of an anchor in each text is used. Ties are broken by
    the smallest shift, and pairs with no common anchor or a null id are dropped. Duplicate pairs
    count once, and the pairs of a heavily skewed document are distributed across tasks.
    """
    pairs_df = pairs_df.select("doc_id", "other_id")

    def get_anchor_positions(id_col: str, position_col: str) -> DataFrame:
        anchors_df = fingerprints_df.select(col("doc_id").alias(id_col), "anchors")
        joined_df = join_lookup(
            pairs_df, anchors_df, [id_col], spread_by=pairs_df.columns, how="inner"
        )
        return (
            joined_df.select("doc_id", "other_id", inline("anchors"))
            .groupBy("doc_id", "other_id", "hash")
            .agg(F.min("position").alias(position_col))
        )

    shifts_df = (
        get_anchor_positions("doc_id", "here")
        .join(get_anchor_positions("other_id", "there"), ["doc_id", "other_id", "hash"])
        .groupBy("doc_id", "other_id", (col("there") - col("here")).alias("shift"))
        .agg(
            count("*").alias("n_aligned"),
            F.min("here").alias("first_position"),
            F.max("here").alias("last_position"),
        )
    )
    best_alignment = max_by(
        struct("shift", "n_aligned", "first_position", "last_position"),
        struct("n_aligned", -col("shift")),
    )
    alignments_df = shifts_df.groupBy("doc_id", "other_id").agg(
        best_alignment.alias("best")
    )
    return alignments_df.select("doc_id", "other_id", "best.*")


def align_documents(
    pairs_df: DataFrame, docs_df: DataFrame, config: SyncmerConfig = WORD_SYNCMERS
) -> DataFrame:
    """Fingerprint only the documents in ``pairs_df`` and align them with :func:`align_pairs`.

    Returns one row per distinct pair. A pair with no common anchor (e.g. null or empty text, or an
    unknown or null id) has ``n_aligned`` 0 and null shift and positions. Very long texts are
    aligned in full. Other columns are ignored, and an empty ``pairs_df`` gives empty output.
    """
    pairs_df = stored(pairs_df.select("doc_id", "other_id").distinct(), "pairs")
    paired_ids_df = pairs_df.select(
        explode(array(*pairs_df.columns)).alias("doc_id")
    ).distinct()
    paired_docs_df = docs_df.select("doc_id", "text").join(
        paired_ids_df, "doc_id", "left_semi"
    )
    anchors_df = stored(
        fingerprint_documents(paired_docs_df, config).drop("fingerprint"), "anchors"
    )
    return pairs_df.join(
        align_pairs(pairs_df, anchors_df), pairs_df.columns, "left"
    ).fillna(0, ["n_aligned"])
