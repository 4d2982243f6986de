"""Test classifier convergence, persistence and accuracy on held-out reviews."""

import numpy as np
import pytest
from starsift.ml.vectors import Vectorizer
from starsift.plans import ingestion_sql, streams
from tests import brute_force
from tests.support import assert_same_rows, rows_of, run_sql, make_df


def held_out_pairs(predictions):
    return [
        (label, prediction)
        for _, label, split, prediction in predictions
        if split == "test"
    ]


def dual_lower_bound(x, y, reg_param, steps=300):
    """Compute a lower bound on the SVM objective by projected gradient ascent on the dual."""
    n_samples, signed_x = len(y), x * y[:, None]
    gram = signed_x @ signed_x.T / (reg_param * n_samples)
    step_size = 1 / np.linalg.eigvalsh(gram)[-1]

    def project(point):
        low = -np.abs(point).max() - 1
        high = np.abs(point).max() + 1
        for _ in range(60):
            shift = (low + high) / 2
            low, high = (
                (shift, high)
                if np.clip(point - shift * y, 0, 1) @ y > 0
                else (low, shift)
            )
        return np.clip(point - shift * y, 0, 1)

    alpha = prev_alpha = np.zeros(n_samples)
    for iteration in range(steps):
        lookahead = alpha + iteration / (iteration + 3) * (alpha - prev_alpha)
        prev_alpha = alpha
        alpha = project(lookahead + step_size * (1 - gram @ lookahead))
    return (alpha.sum() - alpha @ gram @ alpha / 2) / n_samples


def optimality_gap_bound(x, is_positive, w, intercept, reg_param, feature_scale):
    """Return an upper bound on the gap between the SVM objective and its minimum."""
    y = np.where(is_positive, 1.0, -1.0)
    loss = np.maximum(0, 1 - y * (x @ w + intercept)).mean()
    objective = loss + reg_param / 2 * ((w * feature_scale) ** 2).sum()
    lower_bound = dual_lower_bound(x / feature_scale, y, reg_param)
    assert lower_bound <= objective + 1e-9
    return objective - lower_bound


@pytest.fixture(scope="module")
def three_classes(spark):
    rng = np.random.default_rng(5)
    labels = rng.choice(3, size=150, p=[0.5, 0.3, 0.2])
    x = rng.random((150, 6)) < np.where(np.arange(6) % 3 == labels[:, None], 0.7, 0.15)
    terms = np.array(list("abcdef"))
    rows = [(str(label), terms[mask].tolist()) for label, mask in zip(labels, x)]
    documents_df = make_df(
        spark, "category string, tokens array<string>", rows
    ).coalesce(1)
    return Vectorizer(terms.tolist(), rng.uniform(1, 2, 6).tolist()).transform(
        documents_df
    )


def test_stream_predicts_every_current_review(spark, medium_dir):
    predictions = rows_of(streams.stream_category_predictions(spark, medium_dir))
    expected = run_sql(ingestion_sql.CURRENT_REVIEWS, medium_dir).select(
        ["review_id", "category"]
    )
    assert_same_rows([row[:2] for row in predictions], rows_of(expected))
    assert (
        brute_force.weighted_f1([row[1:] for row in predictions if row[1] is not None])
        >= 0.45
    )


def assert_first_best_setting_wins(trials):
    scores = [row.validation_f1 for row in trials]
    (best_trial,) = [row for row in trials if row.is_best]
    assert best_trial.setting_no == scores.index(max(scores)) + 1
    assert best_trial.test_f1 >= 0.45
    assert all(row.test_f1 is None for row in trials if not row.is_best)
