"""Encode and decode a corpus with a byte-level BPE rank file, matching the tiktoken library.

Each task deduplicates the words in a large shard of its texts, applies the merges to all of them
in one pass (:mod:`starsift.llm.merge_replay`), and encodes the texts from the resulting lookup
table. A frequent word is therefore encoded once per shard, and no texts or words are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from starsift.llm.batches import select_id_and_bytes, slice_by_bytes
from starsift.llm.merge_replay import Ranks, encode_words

# Pre-tokenization pattern for the common rank files. Each match is encoded independently.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A shard is flushed once either its text or its distinct words reach the respective byte limit.
SHARD_TEXT_BYTES = 64 * 2**20
SHARD_WORD_BYTES = 3 * 2**20

# Code points of letters and numbers added after Unicode 16, which tiktoken does not recognize.
_NEWER_CODE_POINTS = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D"
    " 107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F"
    " 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA"
    " 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24"
    " 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED"
    " 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)
_NEWER_CHARACTERS = regex.sub(
    " ?([0-9A-F]+)", lambda match: chr(int(match[1], 16)), f"[{_NEWER_CODE_POINTS}]"
)
_UNASSIGNED = "\U0010ffff"


def split_texts(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return the matches of ``pattern`` in each UTF-8 text, as bytes."""
    compiled = regex.compile(pattern)
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    has_newer_chars = pc.match_substring_regex(
        pa.array(decoded, pa.string()), _NEWER_CHARACTERS
    )

    def split_words(text: str, needs_mask: bool) -> list[str]:
        if not needs_mask and not compiled.groups:
            return compiled.findall(text, concurrent=False)
        matches = compiled.finditer(regex.sub(_NEWER_CHARACTERS, _UNASSIGNED, text))
        return [text[match.start() : match.end()] for match in matches]

    return pa.array(
        map(split_words, decoded, has_newer_chars.to_pylist()), pa.list_(pa.binary())
    )


class _Shard:
    """A buffer of texts, dictionary-encoded against a shared table of distinct words."""

    def __init__(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._batches: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        self.text_bytes = self.word_bytes = 0

    def add(self, doc_ids: pa.Array, texts: pa.ListArray) -> None:
        """Add a batch of pre-tokenized documents."""
        encoded = texts.values.dictionary_encode()
        word_to_id = self._numbers
        n_known = len(word_to_id)
        distinct_words = encoded.dictionary.to_pylist()
        shard_word_ids = np.array(
            [word_to_id.setdefault(word, len(word_to_id)) for word in distinct_words],
            np.int32,
        )
        # Copy the ids so they do not keep the source batch's text buffers in memory.
        doc_ids_copy = pa.array(doc_ids.to_pylist(), doc_ids.type)
        offsets = texts.offsets.to_numpy()
        word_ids = shard_word_ids[encoded.indices.to_numpy()]
        self._batches.append((doc_ids_copy, offsets, word_ids))
        self.text_bytes += texts.values.total_values_length
        word_lengths = pc.binary_length(encoded.dictionary).to_numpy()
        self.word_bytes += word_lengths[shard_word_ids >= n_known].sum()

    def encode(self, ranks: Ranks) -> Iterator[pa.RecordBatch]:
        """Yield one batch of ``doc_id`` and token ``ids`` for each input batch."""
        tokens_by_word = encode_words(ranks, list(self._numbers))
        for doc_ids, offsets, word_ids in self._batches:
            tokens = tokens_by_word.take(word_ids)
            ids = pa.ListArray.from_arrays(tokens.offsets.take(offsets), tokens.values)
            yield pa.record_batch({"doc_id": doc_ids, "ids": ids})


def encode_corpus(
    docs_df: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    shard_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Encode each row's full ``text`` without a shuffle, returning ``doc_id`` and token ``ids``.

    Special token strings are treated as ordinary text. Null or empty text produces no tokens, and
    invalid UTF-8 is replaced with U+FFFD. A very long text is encoded in full and may exceed
    ``shard_bytes``, which does not affect the output. Rows are encoded independently, so null ids,
    ties and duplicate rows need no special handling. Other columns are ignored, and empty input
    gives empty output.
    """

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard()
        for chunk in (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        ):
            if shard.text_bytes >= shard_bytes or shard.word_bytes >= SHARD_WORD_BYTES:
                yield from shard.encode(ranks)
                shard = _Shard()
            shard.add(chunk["doc_id"], split_texts(chunk["text"], pattern))
        yield from shard.encode(ranks)

    return select_id_and_bytes(docs_df).mapInArrow(
        encode_partition, "doc_id bigint, ids array<int>"
    )


def decode_to_bytes(ids: Column | str, ranks: Ranks) -> Column:
    """Decode token ids to bytes. Return null for a null array or any null or unknown id.

    A slice of a text's ids may end mid-character, so the result is not cast to a string.
    """
    vocab = ranks.spellings()

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        in_vocab = pc.and_(
            pc.greater_equal(id_lists.values, 0), pc.less(id_lists.values, len(vocab))
        )
        tokens = vocab.take(pc.if_else(in_vocab, id_lists.values, None))
        joined = pc.binary_join(pa.ListArray.from_arrays(id_lists.offsets, tokens), b"")
        return pc.if_else(id_lists.is_valid(), joined, None)

    return decode(ids)
