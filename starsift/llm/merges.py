"""Broadcast a byte-level BPE tokenizer file to the executors and apply its merge list."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import SparkSession

from starsift.llm.words import group_offsets

MAX_TOKENIZER_BYTES = 64 * 2**20

_NO_MERGE = 2**30 - 1


def _byte_symbols() -> list[str]:
    """Return each byte's symbol. Space and non-printable bytes are remapped above U+00FF."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


_BYTE_OF_SYMBOL = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}


def symbol_bytes(token: str) -> bytes:
    """Decode a token's byte-level symbols to raw bytes."""
    return bytes(map(_BYTE_OF_SYMBOL.__getitem__, token))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Check a tokenizer file's size and broadcast it. The driver must be able to read ``path``."""
    file = Path(path)
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


class MergeList:
    """The vocabulary and ranked merges parsed from a ``tokenizers`` JSON file.

    Each merged token must come from exactly one merge of earlier tokens, as in BPE training.
    """

    def __init__(self, tokenizer_json: str):
        self.settings = json.loads(tokenizer_json)
        model = self.settings.pop("model")
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(model.get(name) for name in unsupported):
            raise ValueError("only plain byte-level BPE models are supported")
        added_tokens = self.settings["added_tokens"]
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[flag] for token in added_tokens for flag in flags) or any(
            token["content"].split() != [token["content"]] for token in added_tokens
        ):
            raise ValueError(
                "added tokens must match literally and hold no white space"
            )

        self.ids: dict[str, int] = model["vocab"]
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        self.word_end = model.get("end_of_word_suffix") or ""
        self.byte_ids = [self.ids[symbol] for symbol in _BYTE_OF_SYMBOL]
        self.last_byte_ids = [
            self.ids[symbol + self.word_end] for symbol in _BYTE_OF_SYMBOL
        ]
        self.n_bytes = dict.fromkeys(self.byte_ids + self.last_byte_ids, 1)
        self.ranks: dict[tuple[int, int], int] = {}
        self.products: list[int] = []
        for merge in model["merges"]:
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left, right, merged_id = (
                self.ids[token] for token in (*parts, "".join(parts))
            )
            if (
                merged_id in self.n_bytes
                or left not in self.n_bytes
                or right not in self.n_bytes
            ):
                raise ValueError(
                    f"the merge {parts} repeats a token or precedes its parts"
                )
            self.n_bytes[merged_id] = self.n_bytes[left] + self.n_bytes[right]
            self.ranks[left, right] = len(self.products)
            self.products.append(merged_id)

    def merge(self, data: bytes, ends_word: bool = False) -> list[int]:
        """Apply the lowest-rank merge at its leftmost position, repeating until none applies."""
        byte_ids = self.byte_ids
        get_rank = self.ranks.get
        merged_ids = self.products
        tokens = [byte_ids[byte] for byte in data]
        if ends_word:
            tokens[-1] = self.last_byte_ids[data[-1]]
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(min_rank)
            tokens[pos] = merged_id = merged_ids[min_rank]
            del tokens[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], merged_id), _NO_MERGE)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged_id, tokens[pos + 1]), _NO_MERGE)
        return tokens

    @cached_property
    def _pairs_by_rank(self) -> pd.Index:
        return pd.Index(
            [left << 32 | right for left, right in self.ranks], dtype=np.int64
        )

    def merge_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Vectorised :meth:`merge` for short, complete words. Return token ids and word offsets."""

        def get_ranks(positions: np.ndarray) -> np.ndarray:
            pairs = tokens[positions] << 32 | tokens.take(positions + 1, mode="clip")
            return self._pairs_by_rank.get_indexer(pairs) & _NO_MERGE

        data = np.frombuffer(b"".join(words), np.uint8)
        offsets = group_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        tokens, merged_ids = np.array(self.byte_ids)[data], np.array(
            self.products, np.int64
        )
        tokens[offsets[1:] - 1] = np.array(self.last_byte_ids)[data[offsets[1:] - 1]]
        ranks = get_ranks(np.arange(len(tokens)))
        while True:
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best_merges >> 32 != _NO_MERGE
            if not has_merge.any():
                return tokens, offsets
            pos = best_merges[has_merge] & 0xFFFFFFFF
            tokens[pos] = merged_ids[ranks[pos]]
            tokens, ranks = np.delete(tokens, pos + 1), np.delete(ranks, pos + 1)
            offsets -= group_offsets(has_merge)
            pos -= np.arange(len(pos))
            ranks[pos], ranks[pos - 1] = get_ranks(pos), get_ranks(pos - 1)

    def lookahead(self) -> int:
        """Return a lookahead, in bytes, that is sufficient to guarantee a token is final.

        Further input can change a token only through a chain of merges of increasing rank. Each
        merge extends the chain leftwards by its left part, and its right part starts with the left
        part of the previous merge. The result is the byte length of the longest such chain, plus
        one for a byte that may turn out to end the word. See Berglund and van der Merwe,
        *Formalizing BPE Tokenization* (2023).
        """
        left_part = {
            self.products[rank]: left for (left, _), rank in self.ranks.items()
        }
        max_chain_bytes: dict[int, int] = {}
        for left, right in reversed(self.ranks):
            chain_bytes = self.n_bytes[left] + max_chain_bytes.get(left, 0)
            prefix: int | None = right
            while prefix is not None:
                max_chain_bytes[prefix] = max(
                    chain_bytes, max_chain_bytes.get(prefix, 0)
                )
                prefix = left_part.get(prefix)
        return max(max_chain_bytes.values(), default=0) + 1
