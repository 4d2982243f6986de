"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from starsift.operators.sketches import estimate_vocabulary_sizes
from starsift.plans import sentiment, terms
from starsift.plans.shared_sql import REVIEWS, sentiment_scores_sql, tokenize_sql
from tests.support import assert_same_rows, rows_of, run_sql, make_df


@pytest.fixture(scope="module")
def documents(awkward_dir):
    return rows_of(
        run_sql(f"SELECT category, tokens FROM {tokenize_sql(REVIEWS)}", awkward_dir)
    )


@pytest.fixture(scope="module")
def usage(documents):
    term_counts_by_category = defaultdict(Counter)
    for category, tokens in documents:
        term_counts_by_category[category].update(tokens)
    return term_counts_by_category


def test_vocabulary_sizes(spark, awkward_dir, documents, usage):
    doc_counts = Counter(category for category, _ in documents)
    exact = {
        ("category", name): (doc_counts[name], len(counts))
        for name, counts in usage.items()
    }
    exact["corpus", "*"] = (len(documents), len(set().union(*usage.values())))
    actual = rows_of(terms.approx_vocabulary_sizes(spark, awkward_dir))
    assert sorted(row[:2] for row in actual) == sorted(exact)
    for scope, category, review_count, estimate in actual:
        assert review_count == exact[scope, category][0]
        assert estimate == pytest.approx(exact[scope, category][1], rel=0.05)


def test_empty_corpus_returns_zero_count_row(spark):
    empty_df = make_df(spark, "category string, tokens array<string>", [])
    assert_same_rows(estimate_vocabulary_sizes(empty_df), [("corpus", "*", 0, 0)])


def test_frequent_terms(spark, awkward_dir, usage):
    actual = rows_of(terms.approx_frequent_terms(spark, awkward_dir))
    totals = {category: term_counts.total() for category, term_counts in usage.items()}
    for category, term, total, estimate in actual:
        assert total == totals[category]
        assert usage[category][term] >= 0.001 * total
        assert abs(estimate - usage[category][term]) <= 0.0005 * total
    required_terms = {
        (category, term)
        for category, term_counts in usage.items()
        for term, count in term_counts.items()
        if count >= 0.002 * totals[category]
    }
    assert required_terms <= {row[:2] for row in actual}


def test_sentiment_quantiles(spark, awkward_dir):
    sql = f"SELECT coalesce(category, ''), list(compound) FROM {sentiment_scores_sql(REVIEWS)} GROUP BY 1"
    scores = dict(rows_of(run_sql(sql, awkward_dir)))
    actual = rows_of(sentiment.approx_sentiment_quantiles(spark, awkward_dir))
    assert len(actual) == 5 * len(scores)
    for category, percentile, count, value in actual:
        assert count == len(scores[category]) and value in scores[category]
        assert (
            sum(score < value for score in scores[category])
            <= (percentile + 1) / 100 * count
        )
        assert (
            sum(score <= value for score in scores[category])
            >= (percentile - 1) / 100 * count
        )
