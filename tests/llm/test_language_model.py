"""Tests for the interpolated n-gram model against a Counter-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod

from starsift.llm import tallies
from starsift.llm.language_model import fit_mixture, score_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, split
from tests.support import assert_same_rows, rows_of

PHRASES = [
    "the cat sat ",
    "The dog ran ",
    "a cat ran\n",
    "on the mat ",
    "É ",
    "sat ",
    "é ",
]
ROWS = [
    (n, random_text(n, PHRASES, 30) + f"rare{n % 40}") for n in range(120)
] + EDGE_CASE_ROWS


def padded_ngrams(text, order):
    padded = [None] * (order - 1) + split(text, lower_case=True) + ["end"]
    return [
        tuple(padded[start : start + order]) for start in range(len(padded) - order + 1)
    ]


def count_ngrams(text, order):
    counts = Counter()
    for ngram in padded_ngrams(text, order):
        for start in range(order):
            counts.update([("gram", ngram[start:]), ("context", ngram[start:-1])])
    return counts


def brute_force_scores(rows, is_held_out, order):
    train_texts = [text for doc_id, text in rows if not is_held_out(doc_id)]
    counts = Counter()
    for text in train_texts:
        counts.update(count_ngrams(text, order))
    n_tokens = counts["context", ()]
    vocab_size = sum(role == "gram" and len(key) == 1 for role, key in counts)

    def predict(ngram, excluded):
        bucket, estimates = 0, [1 / (vocab_size + 1)]
        for start in reversed(range(order)):
            gram = ("gram", ngram[start:])
            context = ("context", ngram[start:-1])
            context_count = counts[context] - excluded[context]
            estimates.append((counts[gram] - excluded[gram]) / max(context_count, 1))
            if context_count and start < order - 1:
                bucket = start, context_count.bit_length()
        return bucket, estimates

    predictions = defaultdict(list)
    for text in train_texts:
        doc_counts = count_ngrams(text, order)
        for bucket, estimates in (
            predict(ngram, doc_counts) for ngram in padded_ngrams(text, order)
        ):
            predictions[bucket].append(estimates)
    weights = {
        bucket: fit_mixture(np.array(estimates).T, np.ones(len(estimates)))
        for bucket, estimates in predictions.items()
    }

    def probability(ngram, excluded):
        bucket, estimates = predict(ngram, excluded)
        n_usable = order - bucket[0] + 1 if bucket else 2
        return np.sum(weights.get(bucket, 1 / n_usable) * np.array(estimates))

    for doc_id, text in rows:
        freqs = [counts["gram", ngram[-1:]] for ngram in padded_ngrams(text, order)]
        baseline = sum(
            math.log10((count + 1) / (n_tokens + vocab_size + 1)) for count in freqs
        )
        doc_counts = Counter() if is_held_out(doc_id) else count_ngrams(text, order)
        scores = [
            sum(
                math.log10(probability(ngram, excluded))
                for ngram in padded_ngrams(text, order)
            )
            for excluded in (Counter(), doc_counts)
        ]
        yield doc_id, is_held_out(doc_id), len(freqs), sum(
            map(bool, freqs)
        ), n_tokens, baseline, *scores


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(tallies, "BLOCK_BYTES", 2_000)
    actual = rows_of(
        score_documents(documents(spark, ROWS), pmod("doc_id", lit(7)) == 2, order)
    )
    expected = list(
        brute_force_scores(ROWS, lambda doc_id: (doc_id or 0) % 7 == 2, order)
    )
    assert_same_rows([row[:6] for row in actual], [row[:6] for row in expected])

    # The weights are fitted to pooled predictions, so they differ slightly from the exact ones.
    actual, expected = (
        sorted(rows, key=lambda row: str(row[:4])) for rows in (actual, expected)
    )
    pairs = [
        (a[n], b[n])
        for a, b in zip(actual, expected)
        if a[0] in range(120)
        for n in (6, 7)
    ]
    assert [a for a, _ in pairs] == pytest.approx([b for _, b in pairs], rel=0.01)
    if order > 1:
        held_out = [row for row in actual if row[1] and row[0] in range(120)]
        assert sum(row[6] for row in held_out) > 0.5 * sum(row[5] for row in held_out)


def test_expectation_maximisation_recovers_mixture_weights():
    models = np.array([[0.9, 0.1], [0.2, 0.8], [0.0, 0.0]])
    n_events = 1e6 * (np.array([0.3, 0.7, 0.0]) @ models)
    assert fit_mixture(models, n_events) == pytest.approx([0.3, 0.7, 0.0], abs=1e-4)


def test_empty_training_set_gives_perplexity_of_one(spark):
    scores = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), lit(True), order=2
    )
    expected_stats = (0, 0, 0.0, 0.0, 0.0, 1.0)
    assert_same_rows(
        scores, [(1, True, 3, *expected_stats), (2, True, 1, *expected_stats)]
    )


def test_perplexity_is_low_for_duplicates_and_similar_across_splits(spark):
    vocabulary = [f"w{n}" for n in range(300)]
    rows = [
        (n, " ".join(random.Random(n % 95).choices(vocabulary, k=80)))
        for n in range(100)
    ]
    scores = score_documents(documents(spark, rows), col("doc_id").between(75, 94))
    perplexity = dict(rows_of(scores.select("doc_id", "perplexity")))
    duplicates, train, held_out = (
        [perplexity[n] for n in ids] for ids in (range(5), range(5, 75), range(75, 95))
    )
    assert np.mean(train) == pytest.approx(np.mean(held_out), rel=0.1)
    assert max(duplicates) < min(train) / 10


def test_empty_input_returns_no_scores(spark):
    assert rows_of(score_documents(documents(spark, []), lit(False), order=1)) == []
