"""Test hard negative mining and coordinate pruning against brute force on synthetic vectors."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starsift.llm.hard_negatives import MiningConfig, TileConfig, mine_hard_negatives
from starsift.llm.length_buckets import Vectors, top_k_per_band, build_length_buckets
from tests.support import assert_same_rows, rows_of, make_df

SCHEMA = "vec_id bigint, label string, embedding array<double>"
INTERNAL_COLUMNS = (
    "row_no vector is_anchor shard score rank band floors odd.name".split()
)


def brute_force_negatives(rows, is_anchor, config):
    valid_rows = [
        (vec_id, label, [math.floor(config.scale * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for index, (anchor_id, label, vector) in enumerate(valid_rows):
        if not is_anchor(anchor_id):
            continue
        ranked = sorted(
            (-sum(x * y for x, y in zip(vector, other)), vec_id, other_label == label)
            for vec_id, other_label, other in valid_rows[:index]
            + valid_rows[index + 1 :]
        )
        positives = [
            (-score, vec_id) for score, vec_id, same_label in ranked if same_label
        ]
        for positive_score, positive_id in positives[: config.n_positives]:
            negatives = [
                (-score, vec_id)
                for score, vec_id, same_label in ranked
                if not same_label
                and config.min_percent * positive_score
                <= -100 * score
                <= config.max_percent * positive_score
            ]
            for rank, (negative_score, negative_id) in enumerate(
                negatives[: config.n_negatives], start=1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


def random_vectors(seed, n, dim, scale=100):
    rng = np.random.default_rng(seed)
    lengths = scale * rng.choice([0, 0.1, 0.5, 1, 1, 1], (n, 1))
    return (rng.normal(size=(n, dim)) * lengths).astype(np.int64)


@pytest.mark.parametrize(
    "width, size", [(1, 5), (2, 3), (3, 100), (8, 100), (40, 9), (4, 2**28)]
)
def test_pruned_search_matches_brute_force(width, size):
    rows = random_vectors(1, 700, width, size)
    queries = random_vectors(2, 25, width, size)
    scores, k = queries @ rows.T, 4
    max_scores = scores.max(axis=1, keepdims=True)
    lower_bounds = np.hstack([max_scores // 2, max_scores // 4, -max_scores])[
        :, : 1 + width % 3
    ]
    upper_bounds = np.hstack([max_scores, max_scores // 2, 0 * max_scores])[
        :, : 1 + width % 3
    ]
    result = top_k_per_band(
        build_length_buckets(rows),
        Vectors(queries),
        lower_bounds,
        upper_bounds,
        k,
        lambda q, r: (q + r) % 3 > 0,
    )
    expected = []
    for query, band in np.ndindex(lower_bounds.shape):
        in_band = (lower_bounds[query, band] <= scores[query]) & (
            scores[query] <= upper_bounds[query, band]
        )
        allowed = [
            (-scores[query, r], r) for r in np.flatnonzero(in_band) if (query + r) % 3
        ]
        expected += [(query, band, row, -score) for score, row in sorted(allowed)[:k]]
    assert list(zip(*result)) == expected


def test_coordinate_pruning_drops_most_equal_norm_vectors_and_keeps_all_matches():
    directions = np.random.default_rng(3).normal(size=(2_000, 6))
    rows = (1_000 * directions / np.linalg.norm(directions, axis=1)[:, None]).astype(
        np.int64
    )
    (bucket,), thresholds = build_length_buckets(rows), np.full(50, 950_000)
    active, mask = bucket.candidates(Vectors(rows[:50]), thresholds)
    assert len(active) == 50 and mask.mean() < 0.05
    assert mask[rows[:50] @ rows[bucket.rows].T >= 950_000].all()
    assert len(bucket.candidates(Vectors(rows[:50] // 2), thresholds)[0]) == 0


@pytest.mark.parametrize(
    "mining, tiles",
    [
        (MiningConfig(), TileConfig()),
        (MiningConfig(2, 3, 0, 100, 4), TileConfig(100, block_components=120)),
    ],
)
def test_triplets_match_brute_force_with_edge_cases_and_skew(spark, mining, tiles):
    vectors = (random_vectors(4, 200, 5) / 100).tolist()
    rows = [(n, "abc"[n % 7 % 3], vectors[n if n % 3 else 1]) for n in range(200)]
    rows += [
        (None, "a", vectors[2]),
        (300, None, vectors[2]),
        (310, "a", None),
        (320, "a", [1.0, None]),
        (330, "b", [math.nan]),
        (340, "b", [-math.inf, 1.0]),
        (350, "c", []),
        (360, "c", [2.0, -0.001]),
        (370, "lonely", [1.0] * 9),
        (-380, "", vectors[5]),
        (-380, "", vectors[5]),
        (-380, "a", vectors[7]),
    ]
    df = make_df(spark, SCHEMA, rows).withColumns(
        {name: lit(1) for name in INTERNAL_COLUMNS}
    )
    expected = list(
        brute_force_negatives(rows, lambda vec_id: vec_id % 10 == 0, mining)
    )
    assert len(expected) > 100
    assert_same_rows(
        mine_hard_negatives(df, col("vec_id") % 10 == 0, mining, tiles), expected
    )


def test_empty_input_returns_no_triplets(spark):
    assert rows_of(mine_hard_negatives(make_df(spark, SCHEMA, []), lit(True))) == []


def test_rejects_scores_that_overflow_int64(spark):
    with pytest.raises(ValueError, match="need a scale below"):
        mine_hard_negatives(make_df(spark, SCHEMA, [(1, "a", [1e30])]), lit(True))
