"""Tests for token budgets against hand-computed values and sampling against a sequential scan."""

import random
from collections import defaultdict
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import array, lit, shiftrightunsigned, xxhash64

from starsift.llm.mixing import MixConfig, sample_mix, mix_documents, plan_budgets
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, split
from tests.support import assert_same_rows, physical_plan, rows_of, make_df

RECIPE = MixConfig(
    domain_of_source={"books": "print"},
    domain_weights={"print": 1, "web": 2},
    lang_weights={"de": 3},
    source_weights={"spam": 0},
    max_epochs=3,
    seed=5,
)
SOURCES = ["crawl", "crawl", "crawl", "blogs", "books", "spam", None]
ROWS = [
    (n, prose(n, n % 23), ["en", "en", "de", None][n % 4], SOURCES[n % 7])
    for n in range(700)
]
ROWS += [*ROWS[:40], (None, prose("no id", 9), "en", "crawl")]


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        (80, [10, 10, 20, 40]),
        (200, [10, 40, 50, 100]),
        (400, [10, 50, 140, 200]),
        (1_000, [10, 50, 200, 740]),
        (5_000, [10, 50, 200, 1_000]),
    ],
)
def test_unused_budget_is_redistributed_to_siblings_first(spark, total, budgets):
    leaves = [("a", "en", "s1", 10), ("a", "en", "s2", 50), ("a", "de", "s3", 200)]
    leaves += [("b", "en", "s4", 1_000)]
    supply_df = make_df(
        spark, "domain string, lang string, source string, supply bigint", leaves
    )
    assert_same_rows(
        plan_budgets(supply_df, MixConfig(token_budget=total, max_epochs=1)),
        [(*leaf, budget) for leaf, budget in zip(leaves, budgets)],
    )


def test_samples_each_leaf_in_seeded_epoch_order_until_budget_is_met(spark):
    docs = documents(spark, ROWS)
    sampled = sample_mix(docs.repartition(5), RECIPE)
    assert "Python" not in physical_plan(sampled)
    actual = rows_of(sampled["lang", "source", "budget", "epoch", "document.doc_id"])
    budgets = {(lang, source): budget for lang, source, budget, _, _ in actual}
    assert sum(budgets.values()) == sum(len(split(row[1])) for row in ROWS)
    assert {row[3] for row in actual} == {0, 1, 2} and "spam" not in {
        row[1] for row in actual
    }

    row_hash = xxhash64("doc_id", "text")
    hashes = (
        xxhash64(lit(5), lit(epoch).cast("bigint"), row_hash) for epoch in range(3)
    )
    ranks = array(*(shiftrightunsigned(value, 1) for value in hashes))
    queue = defaultdict(lambda: defaultdict(list))
    ranked = docs.select("lang", "source", "doc_id", "text", ranks)
    for lang, source, doc_id, text, epoch_ranks in rows_of(ranked):
        for sort_key in enumerate(epoch_ranks):
            queue[lang or "", source or ""][sort_key] += [
                (doc_id, len(split(text)))
            ] * bool(text)
    expected = []
    for leaf, budget in budgets.items():
        sampled_tokens = 0
        for (epoch, _), tied_docs in sorted(queue[leaf].items()):
            if sampled_tokens < budget:
                expected += [(*leaf, budget, epoch, doc_id) for doc_id, _ in tied_docs]
                sampled_tokens += sum(n_tokens for _, n_tokens in tied_docs)
    assert_same_rows(actual, expected)


def test_full_epoch_returns_all_non_blank_rows_unchanged(spark):
    mixed = mix_documents(documents(spark, EDGE_CASE_ROWS), MixConfig(max_epochs=1))
    assert_same_rows(
        mixed, documents(spark, [row for row in EDGE_CASE_ROWS if split(row[1])])
    )


def test_empty_input_returns_empty_mix(spark):
    assert rows_of(mix_documents(documents(spark, []), RECIPE)) == []


def test_negative_weight_raises_value_error():
    with pytest.raises(ValueError, match="negative"):
        replace(RECIPE, lang_weights={"en": -1})


def water_filling_budgets(supplies, weights, budget, path=()):
    """Return exact leaf budgets by capping children at capacity and redistributing the rest."""
    if path in supplies:
        return {path: budget}
    capacity, shares = defaultdict(int), {}
    for leaf, supply in supplies.items():
        if leaf[: len(path)] == path:
            capacity[leaf[len(path)]] += supply
    while names := capacity.keys() - shares.keys():
        level = (budget - sum(shares.values())) / sum(weights[name] for name in names)
        capped = {
            name: capacity[name]
            for name in names
            if weights[name] * level >= capacity[name]
        }
        shares |= capped or {name: weights[name] * level for name in names}
    subtrees = (
        water_filling_budgets(supplies, weights, shares[n], (*path, n)) for n in shares
    )
    return {leaf: share for subtree in subtrees for leaf, share in subtree.items()}


@pytest.mark.parametrize("share", [0.3, 0.8])
def test_weighted_budgets_match_water_filling(spark, share):
    levels = [
        {"a": 5, "b": 2, "c": 1},
        {"en": 7, "de": 2},
        {"s1": 1, "s2": 3, "s3": 0.5},
    ]
    rng = random.Random(share)
    supplies = {leaf: rng.choice([40, 900, 20_000]) for leaf in product(*levels)}
    schema = "domain string, lang string, source string, supply bigint"
    leaves = make_df(
        spark, schema, [(*leaf, supply) for leaf, supply in supplies.items()]
    )
    total = round(share * sum(supplies.values()))
    planned = plan_budgets(
        leaves, MixConfig({}, "a", *levels, token_budget=total, max_epochs=1)
    )
    actual = {tuple(leaf): budget for *leaf, _, budget in rows_of(planned)}
    expected = water_filling_budgets(supplies, levels[0] | levels[1] | levels[2], total)
    assert sum(actual.values()) == total and actual == pytest.approx(expected, abs=3)
