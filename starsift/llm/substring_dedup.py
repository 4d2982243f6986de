"""Passage-level deduplication using content-defined chunking.

A rolling gear hash (Xia et al., *Ddelta*, 2014) is computed over the bytes of each text. A chunk
starts at every word that has the minimum hash in some run of ``window`` consecutive words.
Boundaries therefore depend only on nearby bytes: an insertion does not affect distant boundaries,
and no chunk exceeds ``window`` words. Short phrases repeat by chance, so each chunk is hashed with
enough following chunks to reach ``min_words`` words. These passages are compared by digest across
the corpus. The first occurrence is kept and later ones are removed, so text is only removed if it
occurs contiguously elsewhere.

With the defaults, every duplicate longer than 50 words is detected and removed, except for the few
words at each end that share a chunk with the surrounding text.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    length,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from starsift.llm.batches import (
    Columns,
    select_id_and_bytes,
    map_batches,
    to_utf8_bytes,
)
from starsift.llm.groups import find_duplicates_by_key
from starsift.llm.storage import stored, materialize_result
from starsift.llm.words import Words, ranges, mix64

WINDOW = 8
MIN_WORDS = 28

# Each step shifts the hash by one bit, so a 16-bit hash depends on the last 16 bytes.
_HASHED_BYTES = 16
_GEAR_TABLE = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint16)
_CHARACTERS_PER_PSEUDO_WORD = 8

_CHUNK_SCHEMA = (
    "doc_id bigint, text_hash int, start int, n_bytes int, n_words int, digest bigint,"
    " repeats_own_text boolean"
)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return ``hash = (hash << 1) + gear[byte]`` after each byte, computed by doubling."""
    hashes, span = _GEAR_TABLE.take(data), 1
    while span < _HASHED_BYTES:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    return hashes


def _find_candidate_boundaries(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return word start offsets, plus hash-based splits of long unspaced runs into pseudo-words."""
    long_words = np.flatnonzero(words.ends - words.starts > 2 * _HASHED_BYTES)
    scan_starts = words.starts[long_words] + _HASHED_BYTES
    splits = ranges(scan_starts, words.ends[long_words] - scan_starts)
    is_char_start = words.data[splits] & 0xC0 != 0x80
    splits = splits[
        is_char_start & ((hashes[splits - 1] >> 8) % _CHARACTERS_PER_PSEUDO_WORD == 0)
    ]
    return np.insert(words.starts, np.searchsorted(words.starts, splits), splits)


def _combine_digests(
    digests: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return an order-sensitive digest for each chunk range ``first`` to ``last``, inclusive."""
    combined = digests[first]
    active = np.arange(len(first))
    for step in count(1):
        active = active[first[active] + step <= last[active]]
        if not len(active):
            return combined
        combined[active] = mix64(combined[active]) + digests[first[active] + step]


def _chunk(window: int, min_words: int, docs: pa.RecordBatch) -> Columns:
    words = Words(docs["text"].to_pylist())
    hashes = gear_hashes(words.data)
    candidates = _find_candidate_boundaries(words, hashes)
    candidate_doc_idx = np.searchsorted(words.text_starts, candidates, "right") - 1
    is_doc_start = np.diff(candidate_doc_idx, prepend=-1) != 0

    n_windows = max(len(candidates) - window + 1, 0)
    sort_keys = hashes[candidates - 1].astype(np.int64) << 32 | np.arange(
        len(candidates)
    )
    minima = reduce(
        np.minimum, (sort_keys[lag : lag + n_windows] for lag in range(window))
    )
    in_same_doc = candidate_doc_idx[:n_windows] == candidate_doc_idx[window - 1 :]
    is_boundary = is_doc_start.copy()
    is_boundary[minima[in_same_doc] & 0xFFFFFFFF] = True

    boundaries = np.flatnonzero(is_boundary)
    doc_idx = candidate_doc_idx[boundaries]
    is_first = is_doc_start[boundaries]
    text_start = words.text_starts[doc_idx]
    starts = np.where(is_first, text_start, candidates[boundaries])
    ends = np.where(
        np.roll(is_first, -1),
        text_start + words.text_sizes[doc_idx],
        np.roll(starts, -1),
    )
    word_ends = np.append(boundaries[1:], len(candidates))
    text_ends = np.searchsorted(candidate_doc_idx, doc_idx, "right")
    first = np.flatnonzero(boundaries + min_words <= text_ends)
    last = np.searchsorted(word_ends, boundaries[first] + min_words)

    doc_idx = doc_idx[first]
    digests = _combine_digests(words.hash_ranges(starts, ends), first, last)
    is_repeat = np.ones(len(first), bool)
    is_repeat[
        np.unique(digests + mix64(doc_idx.view(np.uint64)), return_index=True)[1]
    ] = False
    return {
        "doc_id": docs["doc_id"].take(doc_idx),
        "text_hash": docs["text_hash"].take(doc_idx),
        "start": (starts - text_start)[first],
        "n_bytes": ends[last] - starts[first],
        "n_words": word_ends[last] - boundaries[first],
        "digest": digests.view(np.int64),
        "repeats_own_text": is_repeat,
    }


def chunk_documents(
    docs: DataFrame, window: int = WINDOW, min_words: int = 1
) -> DataFrame:
    """Return one row per chunk, with its ``start`` and size in UTF-8 bytes and 64-bit ``digest``.

    Chunks cover each text exactly; a text with no words has no chunks. With ``min_words``, each row
    extends over the following chunks until it has that many words, and is dropped if the text ends
    first. ``text_hash`` distinguishes different texts that share a ``doc_id``.
    """
    if min(window, min_words) < 1:
        raise ValueError(
            f"window and min_words must be at least 1, not {window} and {min_words}"
        )
    hashed_docs = select_id_and_bytes(docs).withColumn("text_hash", F.hash("text"))
    return map_batches(hashed_docs, partial(_chunk, window, min_words), _CHUNK_SCHEMA)


def _repeated_spans(docs: DataFrame, window: int, min_words: int) -> DataFrame:
    """Return merged, sorted byte ranges of duplicate passages for each document that has any."""
    doc_key = ["doc_id", "text_hash"]
    span_cols = [*doc_key, "start", (col("start") + col("n_bytes")).alias("end")]
    passages = stored(
        chunk_documents(docs, window, min_words).drop("n_words"), "passages"
    )
    cross_doc_duplicates = find_duplicates_by_key(
        passages.where(~col("repeats_own_text")), "digest"
    )
    duplicates = (
        passages.where("repeats_own_text")
        .select(span_cols)
        .union(cross_doc_duplicates.select(span_cols))
    )
    # A passage that starts later never ends earlier, so only check the previous one for overlap.
    doc_window = Window.partitionBy(doc_key).orderBy("start")
    starts_new_span = col("start") > F.lag("end", default=-1).over(doc_window)
    return (
        duplicates.withColumn("is_apart", starts_new_span)
        .withColumn("span_no", count_if("is_apart").over(doc_window))
        .groupBy(*doc_key, "span_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(doc_key)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    keep_starts = concat(array(lit(0)), spans["end"])
    keep_ends = concat(spans["start"], array(length(data)))
    fragments = zip_with(
        keep_starts,
        keep_ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    return array_join(fragments, "")


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return every row of ``docs`` with duplicate passages removed from its ``text``.

    A passage is a duplicate if it occurs in a document with a smaller ``doc_id`` or earlier in the
    same text. Adds ``removed_spans`` (end-exclusive UTF-8 byte ranges in the original text) and
    ``n_removed_chars``, overwriting any columns with those names. Other columns pass through.

    Null and empty texts are unchanged, and very long texts are chunked in full. A null ``doc_id``
    sorts last. Rows with the same ``doc_id``, including identical rows, are not deduplicated
    against each other. Empty input produces empty output.
    """
    spans = materialize_result(
        docs.sparkSession,
        partial(_repeated_spans, docs, window, min_words),
        "repeated-spans",
    )
    nested_docs = docs.select(struct("*").alias("row"))
    join_condition = col("row.doc_id").cast("bigint").eqNullSafe(col("doc_id")) & (
        F.hash(to_utf8_bytes("row.text")) == col("text_hash")
    )
    text = col("row.text").cast("string")
    cleaned = when(col("spans").isNull(), text).otherwise(
        _remove_spans(text.cast("binary"), col("spans"))
    )
    result = (
        col("row")
        .withField("text", col("cleaned"))
        .withField("removed_spans", coalesce("spans", array()))
        .withField(
            "n_removed_chars",
            coalesce(length(text) - length("cleaned"), lit(0)).cast("bigint"),
        )
    )
    joined = nested_docs.join(spans, join_condition, "left").withColumn(
        "cleaned", cleaned
    )
    return joined.select(result.alias("row")).select("row.*")
