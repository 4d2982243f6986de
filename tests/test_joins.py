"""Test that lookups return the same rows whether or not the table is small enough to broadcast."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from starsift.operators.as_of import with_version_as_of
from starsift.operators.joins import JoinLimits, join_lookup
from starsift.operators.lexicon import InlineLimits, Lexicon
from tests.support import assert_same_rows, at_minute, rows_of, make_df

NEVER_BROADCAST = JoinLimits(broadcast_bytes=0, rows_per_slice=50, sliced_keys=2)


@pytest.fixture(scope="module")
def facts(spark):
    """Build a fact table with hot keys 0, 1 and null, one more than ``NEVER_BROADCAST`` salts."""
    row_id = col("id")
    key = when(row_id < 3_000, 0).when(row_id < 3_200, 1).when(row_id < 4_000, row_id)
    return spark.range(6_000).withColumn("key", key)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(3_500).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, lookup, how):
    joined_df = join_lookup(facts, lookup, ["key"], ["id"], how, NEVER_BROADCAST)
    assert_same_rows(joined_df, facts.join(lookup, "key", how))


def test_hot_keys_are_distributed_across_partitions(facts, lookup, configure):
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = join_lookup(facts, lookup, ["key"], ["id"], "left", NEVER_BROADCAST)
    partition_sizes = rows_of(
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(count for _, count in partition_sizes) < 6_000 / 4


@pytest.mark.parametrize(
    "limits, is_inline",
    [
        (InlineLimits(), True),
        (InlineLimits(entries=2), False),
        (InlineLimits(bytes=9), False),
    ],
)
def test_lexicon_preserves_order_duplicates_and_empty_rows(spark, limits, is_inline):
    entries_df = make_df(
        spark, "word string, value int", [("a", 1), ('"\\é', 2), ("", 3)]
    )
    words = [(["a", "x", '"\\é', "a"],), ([],), ([],), ([""],), (None,)]
    lexicon = Lexicon(entries_df, limits)
    assert lexicon.is_inline == is_inline
    assert_same_rows(
        lexicon.look_up(make_df(spark, "words array<string>", words), "words", "found"),
        [
            (row[0], values)
            for row, values in zip(words, [[1, None, 2, 1], [], [], [3], None])
        ],
    )


def test_as_of_join_selects_effective_version_at_boundaries(spark):
    day = 24 * 60
    version_rows = zip([9, 2, 3, 1], map(at_minute, [10, 20, 20, 3 * day]))
    expected = {
        -day: None,
        9: None,
        10: 9,
        19: 9,
        20: 3,
        2 * day: 3,
        3 * day: 1,
        900 * day: 1,
    }
    uploads_df = make_df(
        spark, "id int, uploaded_at timestamp", [(m, at_minute(m)) for m in expected]
    )
    versions_df = make_df(
        spark, "version_id bigint, uploaded_at timestamp", version_rows
    )
    joined_df = with_version_as_of(uploads_df, versions_df, key="id")
    assert dict(rows_of(joined_df.select("id", "version_id"))) == expected
