"""Test hash grouping against NumPy's stable sort and ``np.unique``."""

import numpy as np
import pytest

from starsift.llm.words import argsort_and_group, inverse_indices, mix64

_rng = np.random.default_rng(0)
SMALL_KEYS = _rng.integers(0, 300, 2_000).astype(np.uint64)
BOUNDARY_KEYS = np.array([2**64 - 1, 0, 2**63, 2**64 - 2, 1, 0], np.uint64)
KEYS = {
    "none": SMALL_KEYS[:0],
    "one": SMALL_KEYS[:1],
    "all equal": np.full(8, 2**64 - 1, np.uint64),
    "well mixed": mix64(SMALL_KEYS),
    "narrow range": SMALL_KEYS + np.uint64(2**63),
    "apart only in their lowest bits": np.concatenate(
        [SMALL_KEYS, BOUNDARY_KEYS, ~SMALL_KEYS]
    ),
}


@pytest.mark.parametrize("keys", KEYS.values(), ids=KEYS)
def test_grouping_matches_stable_sort(keys):
    order, starts = argsort_and_group(keys)
    _, first_indices, group_ids = np.unique(
        keys, return_index=True, return_inverse=True
    )
    assert order.tolist() == np.argsort(keys, kind="stable").tolist()
    assert order[starts].tolist() == first_indices.tolist()
    assert inverse_indices(order, starts).tolist() == group_ids.tolist()
