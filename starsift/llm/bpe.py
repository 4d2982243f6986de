"""BPE encoding and decoding of whole documents using streaming transducers.

The encoder buffers a bounded window of bytes and emits each token as soon as the merge list's
lookahead guarantees it is final, so a word of any length takes linear time and constant state. The
decoder maps ids to bytes and emits text as soon as those bytes form a complete character.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, filterfalse, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, col

from starsift.llm.batches import Columns, select_id_and_bytes, map_batches
from starsift.llm.merges import MergeList, broadcast_tokenizer, symbol_bytes
from starsift.llm.pretokenizer import Pretokenizer
from starsift.llm.words import group_offsets

REMEMBERED_WORDS = 120_000

_SHORT_WORD_LENGTH = 20
_WORDS_PER_BATCH = 50_000
_TOKENS_PER_BATCH = 4_096


class Encoder(dict):
    """Encode text as token ids. The underlying dict caches packed token ids by word."""

    def __init__(self, merges: MergeList):
        self.merges = merges
        self.lookahead = merges.lookahead()
        self.window = 2 * (self.lookahead + max(merges.n_bytes.values()))
        self._pretokenizer = Pretokenizer(merges.settings)
        special_tokens = sorted(merges.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

    def stream_word(self, word: bytes) -> Iterator[int]:
        """Yield the token ids of a word, with at most ``window`` bytes pending at any time."""
        start = 0
        while (end := start + self.window) < len(word):
            for token in self.merges.merge(word[start:end]):
                if start + self.merges.n_bytes[token] + self.lookahead > end:
                    break
                start += self.merges.n_bytes[token]
                yield token
        yield from self.merges.merge(word[start:], ends_word=True)

    def __missing__(self, word: str) -> bytes:
        return array("i", self.stream_word(word.encode())).tobytes()

    def _remember(self, words: Iterable[str]) -> None:
        """Batch-encode and cache new short words. Longer words are streamed on demand."""
        while len(self) > REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so evict the newest entries.
            self.popitem()
        uncached = [
            word
            for word in set(filterfalse(self.__contains__, words))
            if len(word) <= _SHORT_WORD_LENGTH
        ]
        tokens, offsets = self.merges.merge_words([word.encode() for word in uncached])
        packed = tokens.astype(np.int32).tobytes()
        self.update(
            zip(
                uncached,
                (packed[start:end] for start, end in pairwise((4 * offsets).tolist())),
            )
        )

    def _stretches(
        self, texts: Iterable[str]
    ) -> Iterator[tuple[int, list[str], bytes]]:
        """Yield ``(text index, words, packed special token or empty bytes)`` for each segment."""
        for text_idx, text in enumerate(texts):
            for part in self._special.split(text):
                if part in self.merges.special_ids:
                    yield text_idx, [], array(
                        "i", [self.merges.special_ids[part]]
                    ).tobytes()
                else:
                    yield from (
                        (text_idx, words, b"")
                        for words in self._pretokenizer.stream(part)
                    )

    def stream(self, texts: Iterable[str]) -> Iterator[tuple[int, bytes]]:
        """Yield ``(text index, packed int32 token ids)`` chunks in input order."""
        pending, n_words = [], 0
        for segment in chain(self._stretches(texts), [None]):
            if segment:
                pending.append(segment)
                n_words += len(segment[1]) + 1
            if n_words >= _WORDS_PER_BATCH or not segment:
                self._remember(chain.from_iterable(words for _, words, _ in pending))
                for text_idx, words, special_token in pending:
                    yield text_idx, b"".join(
                        map(self.__getitem__, words)
                    ) + special_token
                pending, n_words = [], 0

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text. Special tokens are recognized but never added."""
        chunks: list[list[bytes]] = [[] for _ in texts]
        for text_idx, chunk in self.stream(texts):
            chunks[text_idx].append(chunk)
        return [
            np.frombuffer(b"".join(text_chunks), np.int32) for text_chunks in chunks
        ]


class Decoder:
    """Decode token ids to text, buffering only an incomplete trailing character between chunks.

    Follows the tokenizer file, as the ``tokenizers`` library does: if no decoder is configured,
    the output is the raw token strings joined by spaces. Set ``readable`` to decode to the
    underlying text regardless, with each end-of-word suffix replaced by a space.
    """

    def __init__(self, merges: MergeList, readable: bool = False):
        decoder_config = merges.settings["decoder"]
        if decoder_config and decoder_config["type"] != "ByteLevel" and not readable:
            raise ValueError(f"the decoder {decoder_config['type']} is not supported")

        def decode_token(token: str) -> bytes:
            stem = token.removesuffix(merges.word_end)
            return symbol_bytes(stem) + b" " * (stem != token)

        to_bytes = decode_token if decoder_config or readable else str.encode
        self._separator = b"" if decoder_config or readable else b" "
        self._bytes = {
            token_id: to_bytes(token) for token, token_id in merges.ids.items()
        }
        self._bytes |= {
            token_id: token.encode() for token, token_id in merges.special_ids.items()
        }

    def stream(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Decode chunks incrementally. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        prefix = b""
        for chunk in chunks:
            if tokens := list(filter(None, map(self._bytes.get, chunk))):
                yield utf8_decoder.decode(prefix + self._separator.join(tokens))
                prefix = self._separator
        yield utf8_decoder.decode(b"", final=True)

    def decode(self, ids: np.ndarray) -> str:
        """Decode ``ids`` into a single string."""
        starts = range(0, len(ids), _TOKENS_PER_BATCH)
        return "".join(
            self.stream(ids[i : i + _TOKENS_PER_BATCH].tolist() for i in starts)
        )


@lru_cache(maxsize=1)
def _get_codec(definition: str, readable: bool) -> tuple[Encoder, Decoder]:
    merges = MergeList(definition)
    return Encoder(merges), Decoder(merges, readable)


def encode_documents(
    docs_df: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, plus ``decoded`` text if ``decode`` is set.

    Null or empty text produces no tokens. Rows are encoded independently, so null ids and duplicate
    rows need no special handling. Other columns are ignored, and empty input gives empty output.
    """
    tokenizer = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        encoder, decoder = _get_codec(tokenizer.value, not decode)
        ids = encoder.encode(
            [text.decode(errors="replace") for text in batch["text"].to_pylist()]
        )
        offsets = group_offsets(np.array([len(token_ids) for token_ids in ids]))
        columns = {
            "doc_id": batch["doc_id"],
            "ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
        }
        if decode:
            columns["decoded"] = [decoder.decode(token_ids) for token_ids in ids]
        return columns

    schema = "doc_id bigint, ids array<int>" + (", decoded string" if decode else "")
    return map_batches(select_id_and_bytes(docs_df), encode_batch, schema)


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Decode each row's ``ids`` with :class:`Decoder` and return ``doc_id`` and ``decoded``.

    A null array decodes to an empty string, and null or unknown token ids are skipped.
    """
    tokenizer = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        _, decoder = _get_codec(tokenizer.value, readable)
        texts = [decoder.decode(ids.values.to_numpy()) for ids in batch["ids"]]
        return {"doc_id": batch["doc_id"], "decoded": texts}

    ids = array_compact(coalesce(col("ids").cast("array<int>"), F.array()))
    input_df = encoded_df.select(
        col("doc_id").cast("bigint").alias("doc_id"), ids.alias("ids")
    )
    return map_batches(
        input_df, decode_batch, "doc_id bigint, decoded string", sized_by="ids"
    )
