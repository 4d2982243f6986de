"""Tests for the Jaccard similarity join and its stages against an all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from starsift.llm import groups, jaccard_join, tallies
from starsift.llm.groups import connected_components
from starsift.llm.jaccard_join import (
    SimilarityConfig,
    count_links,
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, split, words
from tests.support import assert_same_rows, rows_of, make_df


def generate_near_duplicates(seed, size, n_texts):
    """Generate texts by repeatedly applying a few random edits to an earlier variant."""
    rng = random.Random(seed)
    variants = [words(("base", seed), size)]
    while len(variants) < n_texts:
        edited = list(rng.choice(variants))
        for _ in range(rng.randint(0, 1 + size // 40)):
            pos = rng.choice([0, len(edited), rng.randint(0, len(edited))])
            edited[pos : pos + rng.randint(0, 2)] = words(
                rng.random(), rng.randint(0, 2)
            )
        variants.append(edited)
    return [" ".join(tokens) for tokens in variants]


TEXTS = [
    text
    for size in (3, 8, 12, 20, 35, 66, 130, 260)
    for text in generate_near_duplicates(size, size, 30)
]
TEXTS += [prose("edge", n) for n in (84, 104, 130)] + [
    prose("edge", 84).replace("a", "A")
]
random.Random(0).shuffle(TEXTS)
ROWS = [
    *enumerate(TEXTS),
    *EDGE_CASE_ROWS,
    (9100, ""),
    (9101, prose("most", 61)),
    (None, TEXTS[0]),
]


def shingles(text, width):
    tokens = split(text, lower_case=True)
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def brute_force_similar_pairs(sets, threshold):
    for (a, left), (b, right) in combinations(sets, 2):
        if (
            left
            and None not in (a, b)
            and len(left & right) >= threshold * len(left | right)
        ):
            yield min(a, b), max(a, b), len(left & right) / len(left | right)


def smallest_reached(links):
    components = {}
    for a, b, *_ in links:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


@pytest.mark.parametrize("tile_shingles", [1_000_000, 1_500])
def test_components_match_brute_force(spark, monkeypatch, tile_shingles):
    monkeypatch.setattr(tallies, "BLOCK_BYTES", 20_000)
    sets = [(doc_id, shingles(text, 5)) for doc_id, text in ROWS]
    component_ids = smallest_reached(brute_force_similar_pairs(sets, Fraction(4, 5)))
    assert_same_rows(
        similarity_components(
            documents(spark, ROWS), SimilarityConfig(tile_shingles=tile_shingles)
        ),
        [
            (doc_id, len(ngrams), component_ids.get(doc_id, doc_id))
            for doc_id, ngrams in sets
        ],
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(2, Fraction(2, 5), 2_000)]
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, similarity):
    first_id_by_set, duplicates = {}, []
    for doc_id, text in enumerate(TEXTS):
        first_id = first_id_by_set.setdefault(shingles(text, similarity.width), doc_id)
        if first_id != doc_id and text:
            duplicates.append((first_id, doc_id, 1.0))
    links = list(
        brute_force_similar_pairs(
            [(n, ngrams) for ngrams, n in first_id_by_set.items()], similarity.threshold
        )
    )
    assert len(links) > 100
    assert_same_rows(
        find_similar_pairs(documents(spark, enumerate(TEXTS)), similarity),
        links + duplicates,
    )


def test_every_link_is_counted_once_across_slices(spark):
    sets = [shingles(text, 5) for _, text in ROWS]
    n_links = Counter(
        idx
        for *pair, _ in brute_force_similar_pairs(enumerate(sets), Fraction(4, 5))
        for idx in pair
    )
    assert_same_rows(
        count_links(documents(spark, ROWS), SimilarityConfig(tile_shingles=1_500)),
        [
            (doc_id, len(sets[idx]), n_links[idx])
            for idx, (doc_id, _) in enumerate(ROWS)
        ],
    )


def test_template_only_overlap_skips_probes_without_missing_pairs(spark):
    rows = [(n, f"{prose('site', 200)} {prose(n, 40)}") for n in range(200)]
    rows += [
        (n, f"{prose('other site', 200)} {prose(n, n % 50)}") for n in range(200, 250)
    ]
    join = jaccard_join._JaccardJoin.prepare(documents(spark, rows), SimilarityConfig())
    assert join.sets.where("doc_id < 200 AND size(probes) > 0").isEmpty()
    sets = [(doc_id, shingles(text, 5)) for doc_id, text in rows]
    assert_same_rows(join.pairs(), brute_force_similar_pairs(sets, Fraction(4, 5)))


def test_pages_matching_only_their_template_are_not_compared_pairwise(spark):
    rows = [(n, f"{prose('site', 200)} {prose(n, 40)}") for n in range(300)]
    docs = documents(spark, [*rows, (300, prose("site", 200))])
    join = jaccard_join._JaccardJoin.prepare(
        docs, SimilarityConfig(tile_shingles=2_500)
    )
    links = join.links_within_slices().distinct()
    assert_same_rows(links, [(n, 300, 196 / 236) for n in range(300)])

    assignments = join._meetings(join.members.selectExpr("*", "doc_id AS class_id"))
    tiles_per_doc = Counter(
        n for n, _ in rows_of(assignments.select("doc_id", "tile").distinct())
    )
    assert [tiles_per_doc[n] for n in range(300)] == [1] * 300


def test_deduplication_keeps_one_row_per_group(spark):
    expected = [
        (1, prose(1, 100)),
        (4, "a"),
        (5, None),
        (6, None),
        (None, "b"),
        (None, "b"),
    ]
    duplicates = [(2, prose(1, 101)), (1, prose(1, 100)), (4, "c"), (7, "A"), (7, "A")]
    assert_same_rows(
        drop_near_duplicates(documents(spark, duplicates + expected)),
        documents(spark, expected),
    )


def test_connected_components_merges_chains_and_stars_across_tasks(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(groups, "HOT_KEY_ROWS", 10)
    chain = random.Random(1).sample(range(60), 60)
    links = [*pairwise(chain), *((999, n) for n in range(100, 300)), (7, 7), (500, 500)]
    assert_same_rows(
        connected_components(
            make_df(spark, "doc_id bigint, other_id bigint", links * 2)
        ),
        [pair for pair in smallest_reached(links).items() if pair[0] != pair[1]],
    )


@pytest.mark.parametrize("join", [similarity_components, count_links])
def test_empty_input_returns_no_rows(spark, join):
    assert rows_of(join(documents(spark, []))) == []
