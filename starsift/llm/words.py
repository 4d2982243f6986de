"""Vectorized word splitting and 64-bit hashing for batches of texts.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

GAP_BYTES = 16

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively so that every input bit affects every output bit."""
    mixed = values + _INCREMENT
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_ids_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the group ID of each element, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = group_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def group_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each contiguous group of integers. Empty groups sum to 0."""
    return np.diff(group_offsets(values)[group_offsets(sizes)])


def argsort_and_group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of uint64 keys and the start offset of each run of equal keys.

    Sorting values is several times faster than argsort, so each key's index is packed into its
    low bits. Keys that differ only in those overwritten bits are reordered in a second pass.
    """
    if not len(keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = keys - keys.min()
    packed <<= np.uint64(64 - max(int(packed.max()).bit_length(), 1))
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        correction = np.argsort(sorted_keys, kind="stable")
        order = order[correction]
        sorted_keys = sorted_keys[correction]
    return order, np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1]))


def inverse_indices(order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return each key's index among the distinct keys, given :func:`argsort_and_group` output."""
    inverse = np.empty_like(order)
    inverse[order] = group_ids_from_sizes(np.diff(starts, append=len(order)))
    return inverse


def occurrences_in_group(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the occurrences of each hash within its contiguous group."""
    keys = hashes + np.repeat(mix64(np.arange(len(sizes), dtype=np.uint64)), sizes)
    key_ids = inverse_indices(*argsort_and_group(keys))
    return np.bincount(key_ids)[key_ids]


def ngram_hashes(hashes: np.ndarray, sizes: np.ndarray, max_n: int) -> list[np.ndarray]:
    """Hash the n-gram ending at each token, for n from 1 to ``max_n``.

    ``sizes`` holds the token count of each text. N-grams are padded at the start of each text.
    """
    text_starts = group_offsets(sizes)[:-1][sizes > 0]
    ngrams = [hashes]
    while len(ngrams) < max_n:
        prefix_hashes = np.roll(ngrams[-1], 1)
        prefix_hashes[text_starts] = 0
        ngrams.append(mix64(prefix_hashes) + hashes)
    return ngrams


@dataclass(frozen=True)
class HashLists:
    """Lists of 64-bit hashes, stored as one flat array."""

    items: np.ndarray
    sizes: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> HashLists:
        """Build hash lists from an ``array<bigint>`` column without nulls."""
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy().view(np.uint64), sizes)

    @classmethod
    def collect(
        cls, items: np.ndarray, list_ids: np.ndarray, n_lists: int
    ) -> HashLists:
        """Group items into lists by ``list_ids``. The input need not be sorted."""
        return cls(
            items[np.argsort(list_ids, kind="stable")],
            np.bincount(list_ids, minlength=n_lists),
        )

    def where(self, mask: np.ndarray) -> HashLists:
        """Filter each list to the items where ``mask`` is true."""
        return HashLists(self.items[mask], group_sums(mask, self.sizes))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an ``array<bigint>`` column."""
        return pa.ListArray.from_arrays(
            group_offsets(self.sizes), self.items.view(np.int64)
        )


class Words:
    """Words in a batch of texts, stored as byte ranges into one whitespace-separated buffer."""

    def __init__(self, texts: Sequence[bytes], lower_case: bool = False):
        padding = b" " * GAP_BYTES
        joined = padding.join([b"", *texts, b""])
        self.data = np.frombuffer(joined.lower() if lower_case else joined, np.uint8)
        self.text_sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        text_offsets = group_offsets(self.text_sizes + GAP_BYTES) + GAP_BYTES
        self.text_starts = text_offsets[:-1]

        is_space = (self.data == 32) | ((self.data >= 9) & (self.data <= 13))
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.counts = np.diff(np.searchsorted(self.starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return the hash of every word."""
        return self.hash_ranges(self.starts, self.ends)

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash non-empty byte ranges, reading them in 8-byte lanes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def read_lanes(offsets: np.ndarray, range_ends: np.ndarray) -> np.ndarray:
            excess_bits = 8 * np.maximum(offsets + 8 - range_ends, 0)
            return uint64_view[offsets] << excess_bits.view(np.uint64)

        sizes = ends - starts
        hashes = read_lanes(starts, ends) + sizes.view(np.uint64) * _INCREMENT
        long_range_ids = np.flatnonzero(sizes > 8)
        n_lanes = (sizes[long_range_ids] - 1) // 8
        lane_indices = ranges(1, n_lanes)
        range_ids = np.repeat(long_range_ids, n_lanes)
        lanes = read_lanes(starts[range_ids] + 8 * lane_indices, ends[range_ids])
        mixed = mix64(lanes + lane_indices.view(np.uint64) * _INCREMENT)
        hashes[long_range_ids] += np.add.reduceat(mixed, group_offsets(n_lanes)[:-1])
        return mix64(hashes)
