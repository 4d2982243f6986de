"""Vectorised byte-pair encoding that replays merges in rank order over a batch of words.

The distinct words are stored in one token array, organised as a doubly linked list. An inverted
index maps each mergeable token pair to its positions. Each merge is applied at all its positions at
once, and only the adjacent pairs are reindexed.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

_NO_MERGE = np.iinfo(np.int32).max


class Ranks:
    """A vocabulary in which a token's id is also the rank of the merge that produces it.

    Any two tokens that concatenate to a third can merge, so pairs of equal rank share an index
    entry.
    """

    def __init__(self, ids: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ids for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ids = dict(ids)
        self.boundary = max(ids.values()) + 1
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)

        merges = sorted(
            (ids[token[:split]], ids[token[split:]], rank)
            for token, rank in ids.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        )
        left, right, merged = np.array(
            [*merges, (self.boundary, self.boundary, _NO_MERGE)]
        ).T
        self._pairs = left << 32 | right
        self._merged = merged.astype(np.int32)
        out_of_order_ids = np.concatenate([left[left > merged], right[right > merged]])
        self.feeds_earlier_merge = frozenset(out_of_order_ids.tolist())

    @classmethod
    def load(cls, path: str) -> Ranks:
        """Load a file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each token pair's merge rank, or ``_NO_MERGE`` (above every rank) if none."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_MERGE)

    def spellings(self) -> pa.Array:
        """Return the bytes for each token id, with null for ids missing from the vocabulary."""
        tokens = {rank: token for token, rank in self.ids.items()}
        return pa.array(map(tokens.get, range(self.boundary)), pa.binary())


class _MergeState:
    """A linked list of tokens, with boundary sentinels around each word, and its pair index.

    Index entries made stale by later merges are kept, and filtered out lazily using ``_pair_rank``.
    """

    def __init__(self, ranks: Ranks, words: Sequence[bytes]) -> None:
        self._ranks = ranks
        self._bounds = np.cumsum([0, *(len(word) + 1 for word in words)])
        self._tokens = ranks.byte_ids[
            np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        ]
        self._tokens[self._bounds] = ranks.boundary
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._pair_rank = np.full(len(positions), _NO_MERGE, np.int32)
        self._index: dict[int, bytearray] = {}
        self._queue: list[int] = []
        self._enter(positions[:-1])

    def run(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each word."""
        while self._queue:
            rank = heapq.heappop(self._queue)
            candidates = np.frombuffer(self._index.pop(rank), np.int32)
            positions = candidates[self._pair_rank[candidates] == rank]
            if len(positions):
                self._apply(rank, np.sort(positions))
        is_token = self._tokens != self._ranks.boundary
        offsets = np.cumsum(is_token, dtype=np.int32)[self._bounds]
        return pa.ListArray.from_arrays(offsets, self._tokens[is_token])

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs that start at ``positions``."""
        ranks = self._ranks.merged(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        self._pair_rank[positions] = ranks
        order = ranks.argsort()
        ranks = ranks[order]
        entries = memoryview(positions[order])
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank in self._index:
                self._index[rank] += entries[start:end]
            elif rank != _NO_MERGE:
                self._index[rank] = bytearray(entries[start:end])
                heapq.heappush(self._queue, rank)

    def _apply(self, rank: int, positions: np.ndarray) -> None:
        left_pos = self._without_overlaps(positions)
        if rank in self._ranks.feeds_earlier_merge:
            left_pos = self._until_overtaken(rank, left_pos)
        right_pos = self._after[left_pos]
        next_pos = self._after[right_pos]
        self._tokens[left_pos], self._tokens[right_pos] = rank, self._ranks.boundary
        self._after[left_pos], self._before[next_pos] = next_pos, left_pos

        prev_pos = self._before[left_pos]
        stale = np.concatenate(
            [prev_pos[:1], prev_pos[1:][prev_pos[1:] != left_pos[:-1]], left_pos]
        )
        self._pair_rank[right_pos] = self._pair_rank[stale] = _NO_MERGE
        self._enter(
            np.concatenate([stale, positions[self._pair_rank[positions] == rank]])
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair, from the left, in each overlapping run such as ``aaaa``."""
        overlaps = positions[1:] == self._after[positions[:-1]]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _until_overtaken(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Keep each word's merges up to and including the first that creates a lower-rank pair.

        That pair takes priority, and may consume a token needed by the word's remaining merges.
        """
        new_ids = np.full(len(positions), rank)
        next_pos = self._after[self._after[positions]]
        left = self._tokens[self._before[positions]]
        left[1:][next_pos[:-1] == positions[1:]] = rank
        get_ranks = self._ranks.merged
        preempts = (
            np.minimum(
                get_ranks(left, new_ids), get_ranks(new_ids, self._tokens[next_pos])
            )
            < rank
        )
        if not preempts.any():
            return positions
        word_indices = self._bounds.searchsorted(positions)
        last_preempted_word = np.maximum.accumulate(
            np.where(preempts, word_indices, -1)
        )
        return positions[word_indices != np.append(-1, last_preempted_word[:-1])]


def encode_words(ranks: Ranks, words: Sequence[bytes]) -> pa.ListArray:
    """Return the token ids of each word. Words already in the vocabulary skip merging."""
    in_vocab = np.array([word in ranks.ids for word in words], bool)
    whole_word_ids = [[ranks.ids[word]] for word in words if word in ranks.ids]
    merged = _MergeState(ranks, [word for word in words if word not in ranks.ids]).run()
    indices = (
        np.where(in_vocab, len(merged) + np.cumsum(in_vocab), np.cumsum(~in_vocab)) - 1
    )
    return pa.concat_arrays([merged, pa.array(whole_word_ids, merged.type)]).take(
        indices
    )
