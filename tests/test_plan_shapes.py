"""Tests for the physical plan properties that determine whether the analyses scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from starsift.operators.strikes import ban_events
from starsift.operators.uploads import latest_versions
from starsift.plans import features, ingestion, moderation, sentiment, terms
from tests.support import physical_plan, make_df


@pytest.fixture
def plan_of(spark, small_dir, monkeypatch):
    """Return a function that plans an analysis without repartitioning, as for a large table."""
    monkeypatch.setattr("starsift.sources.tables.spread", lambda df: df)
    return lambda analysis: physical_plan(analysis(spark, small_dir))


@pytest.mark.parametrize(
    "analysis, passes",
    [
        (terms.review_tokens, 1),
        (moderation.preprocess_reviews, 2),
        (moderation.profanity_flags, 3),
        (sentiment.sentiment_scores, 1),
        (sentiment.sentiment_word_valences, 1),
        (features.tf_idf_weights, 1),
        (features.normalized_vectors, 1),
    ],
)
def test_per_review_analyses_need_no_shuffle_or_python_udf(plan_of, analysis, passes):
    plan = plan_of(analysis)
    assert not re.search(r"\bExchange|Python|NestedLoop|Cartesian", plan)
    assert plan.count("regexp_extract_all(") == passes


@pytest.mark.parametrize(
    "analysis, passes",
    [
        (terms.top_terms, 1),
        (terms.top_lemmas, 1),
        (features.feature_vocabulary, 1),
        (terms.stopword_change_impact, 1),
        (terms.dictionary_coverage, 1),
        (terms.approx_frequent_terms, 1),
        (moderation.reviewer_status, 3),
        (moderation.profanity_entry_hits, 3),
        (moderation.category_moderation_summary, 4),
        (sentiment.sentiment_rating_f1, 1),
    ],
)
def test_filters_and_aggregations_do_not_repeat_text_processing(
    plan_of, analysis, passes
):
    plan = plan_of(analysis)
    assert not re.search("Python|NestedLoop|Cartesian", plan)
    assert plan.count("regexp_extract_all(") == passes


def test_top_terms_prunes_columns_and_limits_each_partition_before_ranking(plan_of):
    plan = plan_of(terms.top_terms)
    assert "ReadSchema: struct<review_text:string,category:string>" in plan
    assert re.search(r"WindowGroupLimit .* 75, Partial", plan)


@pytest.mark.parametrize("operator", [latest_versions, ban_events])
def test_hot_key_rows_are_limited_before_shuffle(spark, operator):
    schema = (
        "review_id string, reviewer_id string, upload_id bigint, uploaded_at timestamp"
    )
    plan = physical_plan(
        operator(make_df(spark, schema, 9 * [("key", "ann", 1, None)]))
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial", plan
    )


def test_word_lists_are_omitted_from_plan_string(plan_of):
    assert len(plan_of(moderation.preprocess_reviews)) < 20_000


def test_current_reviews_parses_and_shuffles_text_once(spark, small_dir, monkeypatch):
    monkeypatch.setattr("starsift.sources.tables.spread", lambda df: df)
    with redirect_stdout(StringIO()) as plan:
        ingestion.current_reviews(spark, small_dir).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan.getvalue())
    assert sum("review_text" in columns for columns in shuffle_inputs) == 1
    assert not any("body" in columns for columns in shuffle_inputs)
    assert plan.getvalue().count("StructField(sreviewText") == 1


@pytest.mark.parametrize("analysis", [terms.top_terms, terms.occurrence_chi_square])
def test_category_totals_stay_broadcast_with_many_map_tasks(
    spark, small_dir, configure, monkeypatch, analysis
):
    monkeypatch.setattr(
        "starsift.sources.tables.spread", lambda df: df.repartition(100)
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "10KB")
    result = analysis(spark, small_dir)
    assert result.collect()
    plan, is_final, _ = physical_plan(result).rpartition("== Initial Plan ==")
    assert is_final and "BroadcastHashJoin [category" in plan
    assert not re.search(r"(SortMerge|ShuffledHash)Join\S* \[category", plan)
    if analysis is terms.top_terms:
        assert re.search(r"WindowGroupLimit .* 75, Partial", plan)
