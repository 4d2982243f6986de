"""Pigeonhole signatures of shingle sets, for one batch of documents.

Based on Deng, Li, Wen and Feng, *An Efficient Partition Based Method for Exact Set Similarity
Joins* (2015). Shingles are hashed into segments, and the segment count depends only on the size
band. Each segment of a set is allocated a budget of 0, 1 or 2, such that the total exceeds the
number of shingles by which a similar set can differ. Every similar set must then differ in some
segment by less than that segment's budget: the two subsets are either equal or differ by a single
deleted shingle.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from starsift.llm.words import (
    HashLists,
    Words,
    group_offsets,
    group_sums,
    ngram_hashes,
    group_ids_from_sizes,
    ranges,
    mix64,
)

# Use more segments than the pigeonhole principle requires, so a set can skip its most common ones.
_SEGMENT_COUNT_FACTOR = Fraction(13, 10)


def shingle_sets(texts: Sequence[bytes], width: int) -> HashLists:
    """Return sorted, distinct shingle hashes per text. Texts under ``width`` words yield one."""
    words = Words(texts, lower_case=True)
    ngrams = HashLists(
        ngram_hashes(words.hashes(), words.counts, width)[-1], words.counts
    )
    shingles = ngrams.where(
        ranges(1, words.counts)
        >= np.repeat(np.minimum(words.counts, width), words.counts)
    )
    for start, end in pairwise(group_offsets(shingles.sizes).tolist()):
        shingles.items[start:end].sort()
    is_first = ranges(0, shingles.sizes) == 0
    return shingles.where(is_first | (shingles.items != np.roll(shingles.items, 1)))


def _multiply_floor(values: np.ndarray, factor: Fraction) -> np.ndarray:
    return values * factor.numerator // factor.denominator


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, where band b covers the interval [2**(b-1), 2**b)."""
    return np.frexp(sizes)[1].astype(np.int64)


class Segments:
    """Segment signatures for a batch of shingle sets.

    A set has an entry in its own size band and in each lower band that could contain a similar
    set. Two sets are compared in the smaller set's band. A signature is a salt for the band and
    segment plus the sum of the subset's hashes, so deleting a shingle is a subtraction.
    """

    def __init__(self, sets: HashLists, threshold: Fraction):
        self.n_sets = len(sets.sizes)
        min_band = _size_band(-_multiply_floor(-sets.sizes, threshold))
        n_entries = np.where(sets.sizes > 0, _size_band(sets.sizes) - min_band + 1, 0)
        self._set_of_entry = group_ids_from_sizes(n_entries)
        band = ranges(min_band, n_entries)
        size = sets.sizes[self._set_of_entry]

        max_diff_ratio = (1 - threshold) / threshold
        self._differs_from_any = _multiply_floor(
            np.minimum(size, 1 << band), max_diff_ratio
        )
        self._differs_from_smaller = np.minimum(
            self._differs_from_any,
            _multiply_floor(size, 2 * (1 - threshold) / (1 + threshold)),
        )
        self._n_segments = (
            _multiply_floor(1 << band, _SEGMENT_COUNT_FACTOR * max_diff_ratio) + 2
        )
        self._entry_of_segment = group_ids_from_sizes(self._n_segments)

        shingles = sets.items[
            ranges(group_offsets(sets.sizes)[self._set_of_entry], size)
        ]
        top_bits = (shingles >> np.uint64(32)).view(np.int64)
        self._segment_of_shingle = np.repeat(
            group_offsets(self._n_segments)[:-1], size
        ) + (top_bits * np.repeat(self._n_segments, size) >> 32)
        self.subsets = mix64(ranges(band << 32, self._n_segments).view(np.uint64))
        np.add.at(self.subsets, self._segment_of_shingle, shingles)
        self.deletions = self.subsets[self._segment_of_shingle] - shingles

    def may_have_partner(self, subset_counts: np.ndarray) -> np.ndarray:
        """Flag the sets that could be similar to another, given the number of sets per subset.

        A set is pruned if its entire budget can be allocated to subsets unique to that set.
        """
        n_unique = group_sums(subset_counts == 1, self._n_segments)
        candidate_sets = self._set_of_entry[n_unique <= self._differs_from_any]
        return np.bincount(candidate_sets, minlength=self.n_sets) > 0

    def _by_set(
        self, keys: Sequence[np.ndarray], segments: Sequence[np.ndarray]
    ) -> HashLists:
        set_ids = self._set_of_entry[self._entry_of_segment[np.concatenate(segments)]]
        return HashLists.collect(np.concatenate(keys), set_ids, self.n_sets)

    def index_keys(self, is_shared: np.ndarray) -> HashLists:
        """Return each set's index keys: subset signatures and bit-inverted deletion signatures.

        ``is_shared`` flags the signatures (subsets, then deletions) that another set could probe.
        """
        keys = np.concatenate([self.subsets, ~self.deletions])
        segments = np.concatenate(
            [np.arange(len(self.subsets)), self._segment_of_shingle]
        )
        return self._by_set([keys[is_shared]], [segments[is_shared]])

    def probe_keys(
        self, subset_counts: np.ndarray, deletion_counts: np.ndarray
    ) -> HashLists:
        """Return low-cost probe keys per set that find all similar sets of equal or smaller size.

        For each signature (subsets, then deletions), the arguments give its frequency in the full
        index as a subset and as a deletion. Budget is allocated greedily to minimize candidates.
        """
        n = len(self.subsets)
        n_equal = subset_counts[:n] - 1
        n_longer = deletion_counts[:n]
        n_shorter = subset_counts[n:]
        n_near = n_longer + np.bincount(self._segment_of_shingle, n_shorter, n)
        # A segment's second unit never costs less than its first, so it is never allocated first.
        unit_costs = np.concatenate([n_equal, np.maximum(n_equal, n_near)])
        cost_order = np.lexsort((unit_costs, np.tile(self._entry_of_segment, 2)))
        n_units = 2 * self._n_segments
        is_allocated = np.empty(2 * n, bool)
        n_needed = np.repeat(self._differs_from_smaller + 1, n_units)
        is_allocated[cost_order] = ranges(0, n_units) < n_needed

        equal = np.flatnonzero(is_allocated[:n] & (n_equal > 0))
        longer = np.flatnonzero(is_allocated[n:] & (n_longer > 0))
        shorter = is_allocated[n:][self._segment_of_shingle] & (n_shorter > 0)
        return self._by_set(
            [self.subsets[equal], ~self.subsets[longer], self.deletions[shorter]],
            [equal, longer, self._segment_of_shingle[shorter]],
        )
