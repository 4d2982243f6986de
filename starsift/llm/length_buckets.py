"""Exact maximum inner product search within one tile of vectors, using coordinate pruning.

Based on Teflioudi, Gemulla and Mykytiuk, *LEMP: Fast Retrieval of Large Entries in a Matrix
Product* (2015). Vectors are bucketed by length, and each bucket keeps one sorted list per
coordinate of its unit vectors. A query's score threshold bounds its angle to any match in the
bucket, which gives a feasible range on each of the query's largest coordinates. Only vectors within
all these ranges are scored, and the threshold rises as better matches are found.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np

FOCUS_COORDINATES = 3
# A bucket ends when lengths drop below this fraction of its longest, subject to the row limits.
LENGTH_RATIO = 0.9
MIN_BUCKET_ROWS = 64
MAX_BUCKET_ROWS = 2_048

# Widen every bound by this much, so rounding errors can add a candidate but never prune one.
_TOLERANCE = 1e-6
# Unit vector coordinates lie in [-1, 1], so lists offset by this much can share one sorted array.
_LIST_SPACING = 4
# Above this candidate density, one matrix product is faster than per-pair dot products.
_DENSE_SHARE = 0.03
_MAX_EXACT_DOUBLE = 2.0**52


class Vectors:
    """Integer vectors, one per row, decomposed into length (L2 norm) and direction."""

    def __init__(self, components: np.ndarray) -> None:
        self.components = components.astype(np.float64)
        self.lengths = np.linalg.norm(self.components, axis=1)

    def directions(self) -> np.ndarray:
        """Return the vectors normalised to unit length. Zero vectors stay zero."""
        return self.components / np.maximum(self.lengths, 1)[:, None]

    @cached_property
    def focus(self) -> tuple[np.ndarray, np.ndarray]:
        """The axes of each vector's largest-magnitude coordinates, and its angles to those axes."""
        directions = self.directions()
        axes = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS_COORDINATES]
        return axes, np.arccos(np.take_along_axis(directions, axes, axis=1).clip(-1, 1))


class Bucket(Vectors):
    """Vectors of similar length, selected from a tile by the indices in ``rows``."""

    def __init__(self, components: np.ndarray, rows: np.ndarray) -> None:
        super().__init__(components[rows])
        self.rows = rows

    @cached_property
    def _lists(self) -> tuple[np.ndarray, np.ndarray]:
        """The concatenated sorted coordinate lists, and each vector's rank in each list."""
        values = np.ascontiguousarray(self.directions().T)
        order = np.argsort(values, axis=1)
        ranks = np.empty(order.shape, np.int16)
        np.put_along_axis(ranks, order, np.arange(len(self.rows)), axis=1)
        shifts = _LIST_SPACING * np.arange(len(values))[:, None]
        return (np.take_along_axis(values, order, axis=1) + shifts).ravel(), ranks

    def candidates(
        self, queries: Vectors, threshold: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the queries that may reach ``threshold`` here, with a candidate mask for each."""
        max_score = queries.lengths * self.lengths.max() * (1 + _TOLERANCE)
        active = np.flatnonzero(threshold <= max_score)
        mask = np.ones((len(active), len(self.rows)), bool)
        if not len(active):
            return active, mask

        cosine = np.where(
            threshold[active] > 0,
            threshold[active] / np.maximum(max_score[active], 1),
            -1,
        )
        max_angle = np.arccos(cosine)
        values, ranks = self._lists
        for axis, angle in zip(*(table[active].T for table in queries.focus)):
            lower = np.cos(np.minimum(angle + max_angle, np.pi)) - _TOLERANCE
            upper = np.cos(np.maximum(angle - max_angle, 0)) + _TOLERANCE
            bounds = np.searchsorted(
                values, np.stack([lower, upper]) + _LIST_SPACING * axis
            )
            start, end = (bounds - axis * len(self.rows)).astype(np.int16)[:, :, None]
            axis_ranks = ranks[axis]
            mask &= (start <= axis_ranks) & (axis_ranks < end)
        return active, mask

    def verify(
        self,
        queries: Vectors,
        active: np.ndarray,
        mask: np.ndarray,
        threshold: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, row and exact score of each candidate that meets ``threshold``."""
        left = queries.components[active]
        right = self.components
        if queries.lengths.max() * self.lengths.max() >= _MAX_EXACT_DOUBLE:
            left = left.astype(np.int64)
            right = right.astype(np.int64)
        if np.count_nonzero(mask) > _DENSE_SHARE * mask.size:
            products = left @ right.T
            query, candidate = np.nonzero(mask & (products >= threshold[active, None]))
            scores = products[query, candidate].astype(np.int64)
        else:
            query, candidate = np.nonzero(mask)
            scores = np.einsum("ij,ij->i", left[query], right[candidate]).astype(
                np.int64
            )
        is_match = scores >= threshold[active[query]]
        return active[query[is_match]], self.rows[candidate[is_match]], scores[is_match]


def build_length_buckets(components: np.ndarray) -> list[Bucket]:
    """Bucket the rows of an integer matrix by vector length, in descending order."""
    neg_lengths = -np.linalg.norm(components, axis=1)
    order = np.argsort(neg_lengths, kind="stable")
    neg_lengths = neg_lengths[order]
    buckets = []
    start = 0
    while start < len(order):
        n_similar = (
            np.searchsorted(neg_lengths, neg_lengths[start] * LENGTH_RATIO, "right")
            - start
        )
        end = start + min(max(n_similar, MIN_BUCKET_ROWS), MAX_BUCKET_ROWS)
        buckets.append(Bucket(components, order[start:end]))
        start = end
    return buckets


class Matches(NamedTuple):
    """Parallel arrays holding the query, band, row and score of each match."""

    query: np.ndarray
    band: np.ndarray
    row: np.ndarray
    score: np.ndarray


def top_k_per_band(
    buckets: list[Bucket],
    queries: Vectors,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
    k: int,
    is_allowed: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Matches:
    """Return the top ``k`` matches per query and score band, breaking ties by lowest row index.

    ``min_scores`` and ``max_scores`` are inclusive, with one row per query and one column per band.
    ``is_allowed`` takes a column vector of query indices and a row vector of row indices, and
    returns a mask of the eligible pairs.
    """
    min_scores, n_bands = min_scores.copy(), min_scores.shape[1]
    group = row = score = np.empty(0, np.int64)
    for bucket in buckets:
        threshold = min_scores.min(axis=1)
        active, mask = bucket.candidates(queries, threshold)
        if not len(active):
            break
        mask &= is_allowed(active[:, None], bucket.rows)
        query, new_row, new_score = bucket.verify(queries, active, mask, threshold)
        score_col = new_score[:, None]
        pair, band = np.nonzero(
            (min_scores[query] <= score_col) & (score_col <= max_scores[query])
        )

        group = np.concatenate([group, query[pair] * n_bands + band])
        row = np.concatenate([row, new_row[pair]])
        score = np.concatenate([score, new_score[pair]])
        order = np.lexsort((row, -score, group))
        counts = np.bincount(group)
        rank = np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)
        kth, top_k = order[rank == k - 1], order[rank < k]
        min_scores.flat[group[kth]] = score[kth]
        group = group[top_k]
        row = row[top_k]
        score = score[top_k]
    return Matches(*np.divmod(group, n_bands), row, score)
