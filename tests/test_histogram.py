"""Test the term frequency histogram used to fit all text features."""

import random
from collections import Counter

from starsift.ml.vocabulary import to_feature_documents, frequency_histogram
from tests.support import assert_same_rows, physical_plan, make_df

DOCUMENT_SCHEMA = "category string, tokens array<string>"


def test_aggregates_counts_across_batches_with_empty_and_unlabelled_reviews(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(4)
    rows = [
        (rng.choice(["a", "", None]), rng.choices("xyé😀", k=n % 9)) for n in range(60)
    ]
    expected = Counter(
        (term, category, tf)
        for category, tokens in rows
        for term, tf in [*Counter(tokens).items(), (None, None)]
    )
    documents_df = make_df(spark, DOCUMENT_SCHEMA, [*rows, ("a", None)]).coalesce(2)
    assert_same_rows(
        frequency_histogram(documents_df), [(*key, n) for key, n in expected.items()]
    )
    assert frequency_histogram(documents_df.limit(0)).isEmpty()


def test_plan_tokenizes_once_without_sorting_tokens(spark):
    reviews_df = spark.range(3).selectExpr(
        "string(id) category", "string(id) review_text"
    )
    plan = physical_plan(frequency_histogram(to_feature_documents(reviews_df)))
    assert plan.count("regexp_extract_all(") == 1
    assert "sort_array" not in plan
