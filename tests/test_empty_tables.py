"""Test analyses that must return well-defined results for empty input tables."""

import pytest

from starsift.plans import features, sentiment, stores, term_jobs, terms
from tests.awkward import write_emptied_tables
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_emptied_tables(
        small_dir, data_dir, {"reviews", "review_lines", "review_uploads"}
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "analysis, expected",
    [
        (term_jobs.term_report_job, [(1, "")]),
        (term_jobs.corpus_counts_job, [("total", "*", "*", 0)]),
        (term_jobs.tokenize_dump_job, []),
        (features.normalized_vectors, []),
        (
            sentiment.sentiment_rating_f1,
            [
                (label, 0, 0, 0, 0.0, 0.0)
                for label in ("positive", "neutral", "negative")
            ],
        ),
        (
            stores.store_summary,
            [("reviews", 0, 0)]
            + [(name, 0, None) for name in ("processed", "sentiment", "profanity")],
        ),
    ],
)
def test_analysis_handles_empty_reviews(spark, empty_dir, analysis, expected):
    assert_same_rows(analysis(spark, empty_dir), expected)


def test_terms_are_unchanged_without_new_stopword_versions(spark, small_dir, tmp_path):
    write_emptied_tables(small_dir, tmp_path, {"stopword_versions"})
    impact_df = terms.stopword_change_impact(spark, str(tmp_path))
    assert_same_rows(impact_df.select("movement").distinct(), [("stayed",)])
