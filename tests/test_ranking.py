"""Tests for ranking, row numbering, slicing and sampling."""

import math
import random

import pytest
from pyspark.sql.functions import col, desc, least, lit

from starsift.operators.ranking import (
    latest_per_key,
    number_rows,
    slice_rows,
    top_k_per_group,
)
from tests.support import assert_same_rows, make_df


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    words = [f"{random.Random(seed).random()}é" for seed in range(2_000)] + [
        "\uffff",
        "\U00010000",
    ]
    numbered = number_rows(make_df(spark, "w string", zip(words)), [desc("w")], "place")
    assert_same_rows(
        numbered, zip(sorted(words, reverse=True), range(1, len(words) + 1))
    )


def test_number_rows_handles_empty_input(spark):
    assert number_rows(spark.range(0), ["id"], "place").count() == 0


def test_slices_are_exact_for_keys_beyond_double_precision(spark):
    min_key = 2**63 - 1 - 3 * 50_000
    df = (
        spark.range(50_000)
        .select((lit(min_key) + col("id") * 3).alias("key"))
        .repartition(5)
    )
    slices = {"head": range(4), "overlapping": range(2, 700)}
    expected = [
        (min_key + 3 * i, i, name) for name, span in slices.items() for i in span
    ]
    assert_same_rows(slice_rows(df, "key", slices), expected)


@pytest.mark.parametrize("k", [3, 1_500])
def test_top_k_per_group_with_skewed_groups(spark, k):
    df = spark.range(20_000).withColumn("group", least(col("id"), lit(2)))
    hot_key_rows = [(19_999 - i, 2, i + 1) for i in range(k)]
    top_k = top_k_per_group(df, ["group"], [desc("id")], k, "rank")
    assert_same_rows(top_k, [(0, 0, 1), (1, 1, 1), *hot_key_rows])


def test_null_version_is_treated_as_oldest(spark):
    df = make_df(
        spark, "key string, version int", [("a", None), ("a", -5), (None, None)]
    )
    assert_same_rows(
        latest_per_key(df, ["key"], ["version"]), [("a", -5), (None, None)]
    )


def assert_binomial(count, trials, p):
    assert abs(count - trials * p) <= 5 * math.sqrt(trials * p * (1 - p))
