"""Tests for reading and repairing stores by key, using synthetic reviews.

Some files are deliberately corrupted. Opening one fails the job, so success proves it was skipped.
"""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, md5, timestamp_seconds

from starsift.jobs.lookups import trace_reviews
from starsift.jobs.maintenance import recount_strikes, repair_reviews
from starsift.jobs.moderation import moderate_uploads
from starsift.sources import buckets
from starsift.sources.journal import Batch
from starsift.sources.result_stores import ResultStores, review_table
from starsift.sources.review_stores import LAYOUTS, review_store
from tests.support import (
    assert_same_rows,
    physical_plan,
    rows_of,
    make_df,
    make_uploads,
)

LARGE_ROW_COUNT = 500_000


def make_keys(spark, *keys):
    return make_df(spark, "key string", [(key,) for key in keys]).coalesce(1)


def versions(ids_df, upload_id):
    key = md5(col("id").cast("string"))
    df = ids_df.select(
        key, lit(upload_id).cast("bigint"), timestamp_seconds("id"), "id"
    )
    return df.toDF("review_id", "upload_id", "uploaded_at", "number")


@pytest.fixture(scope="module")
def large_table(spark, tmp_path_factory):
    table = review_table(spark, str(tmp_path_factory.mktemp("large")), "number bigint")
    table.write(versions(spark.range(LARGE_ROW_COUNT), 1))
    table.write(versions(spark.range(0, LARGE_ROW_COUNT, 100), 2), Batch("another", 0))
    return table


def count_scanned_rows(df):
    """Count the rows output by bucketed table scans in an executed plan, before any filter."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    store_scans = [scan for scan in scans if "starsift_" in scan.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in store_scans)


def corrupt_files_without_value(path, column, value):
    files = list(Path(path).rglob("*.parquet"))
    unmatched = [
        file for file in files if value not in pq.read_table(file)[column].to_pylist()
    ]
    assert unmatched
    for file in unmatched:
        file.write_bytes(b"damaged")


@pytest.mark.parametrize("n_keys", [10, 60])
def test_small_lookup_reads_one_page_per_key(spark, large_table, configure, n_keys):
    configure("spark.sql.adaptive.enabled", "false")
    df = large_table.fetch(
        versions(spark.range(95, 95 + n_keys), 0).select("review_id")
    )
    assert_same_rows(
        [(row.number, row.upload_id) for row in df.collect()],
        [(number, 2 if number == 100 else 1) for number in range(95, 95 + n_keys)],
    )
    assert (
        n_keys
        <= count_scanned_rows(df)
        <= n_keys * buckets.PAGE_ROWS + LARGE_ROW_COUNT / 100
    )


def test_lookup_split_across_filters_still_prunes_pages(
    spark, large_table, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(buckets, "MAX_FILTER_KEYS", 4)
    monkeypatch.setattr(buckets, "BYTES_PER_FETCH", 2**20)
    df = large_table.read_around(versions(spark.range(95, 109), 0).select("review_id"))
    assert_same_rows(
        [(row.number, row.upload_id) for row in df.collect()],
        [(number, 2 if number == 100 else 1) for number in range(95, 109)],
    )
    assert count_scanned_rows(df) <= 14 * buckets.PAGE_ROWS + 2 * LARGE_ROW_COUNT / 100

    plan = physical_plan(df)
    bucket_counts = [
        int(n) for n in re.findall(r"SelectedBucketsCount: (\d+) out of 8", plan)
    ]
    assert len(bucket_counts) == 4 and sum(bucket_counts) <= 8 + 3
    assert "Exchange" not in plan[plan.index("Union") :]


@pytest.mark.parametrize("bound", [{"BYTES_PER_FETCH": 2**22}, {"MAX_FILTERS": 3}])
def test_too_many_keys_for_table_or_driver_fall_back_to_one_full_scan(
    spark, large_table, configure, monkeypatch, bound
):
    configure("spark.sql.adaptive.enabled", "false")
    for name, value in {
        "MAX_FILTER_KEYS": 4,
        "BYTES_PER_FETCH": 2**20,
        **bound,
    }.items():
        monkeypatch.setattr(buckets, name, value)
    df = large_table.fetch(versions(spark.range(14), 0).select("review_id"))
    assert sorted(row.number for row in df.collect()) == list(range(14))
    assert count_scanned_rows(df) == LARGE_ROW_COUNT + LARGE_ROW_COUNT / 100


def test_max_size_filters_return_each_latest_row_once(spark, large_table, monkeypatch):
    monkeypatch.setattr(buckets, "BYTES_PER_FETCH", 1)
    keys = versions(spark.range(-5, 2_100), 0).select("review_id")
    df = large_table.read_around(
        keys.union(keys).union(make_keys(spark, None, "", "it's"))
    )
    assert_same_rows(
        df.select("number", "upload_id"),
        [(n, 1 if n % 100 else 2) for n in range(2_100)],
    )


def test_fetch_handles_any_key_count_and_edge_case_keys(spark, large_table):
    many_keys = versions(spark.range(-5, 2 * buckets.MAX_FILTER_KEYS), 0).select(
        "review_id"
    )
    assert (
        large_table.fetch(many_keys.union(many_keys)).count()
        == 2 * buckets.MAX_FILTER_KEYS
    )
    assert large_table.fetch(many_keys.limit(buckets.MAX_FILTER_KEYS)).count() == 995
    edge_keys = make_keys(spark, None, "x" * 2_000).union(
        versions(spark.range(1), 0).select("review_id")
    )
    assert rows_of(large_table.fetch(edge_keys).select("number")) == [(0,)]
    assert large_table.fetch(make_keys(spark)).count() == 0


def test_deduplication_and_join_need_no_shuffle(
    spark, large_table, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    other_table = review_table(spark, str(tmp_path), "number bigint")
    other_table.write(versions(spark.range(1_000), 1))
    joined = large_table.read().join(
        other_table.read().select("review_id"), "review_id"
    )
    assert len(joined.collect()) == 1_000
    assert "isFinalPlan=true" in physical_plan(
        joined
    ) and "Exchange" not in physical_plan(joined)


def test_batch_write_shuffles_once_and_deduplicates_hot_keys(
    spark, tmp_path, configure, monkeypatch
):
    plans, original_write = [], buckets.Buckets.write

    def spy_write(layout, df, path):
        plans.append(physical_plan(df))
        original_write(layout, df, path)

    monkeypatch.setattr(buckets.Buckets, "write", spy_write)
    table = review_table(spark, str(tmp_path), "number bigint")
    parity = expr("string(number % 2)")
    table.write(versions(spark.range(1_000), 1).withColumn("review_id", parity))
    assert (
        len(re.findall(r"\bExchange", plans[0])) == 1 and table.changes().count() == 2
    )

    configure("spark.sql.shuffle.partitions", "3")
    table.write(
        versions(spark.range(5_000, 5_001), 1).withColumn("review_id", lit("1"))
    )
    assert_same_rows(
        table.fetch(make_keys(spark, "0", "1")).select("number"), [(998,), (5_000,)]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_every_layout_fetches_latest_object_by_exact_key(spark, tmp_path, layout):
    (tmp_path / "outside").write_text("not in the store")
    store = review_store(spark, f"{tmp_path}/store", layout)
    uploads = [
        (1, "a/é 1%", 0, "old"),
        (2, "a/é 1%", 1, "new"),
        (3, "_b", 0, ""),
        (4, "c", 0, "c"),
    ]
    store.put(make_uploads(spark, *uploads))
    missing_keys = [
        None,
        "",
        "a",
        "C",
        " c",
        "./c",
        "c/d",
        "../outside",
        "\0",
        "x" * 300,
    ]
    df = store.fetch(make_keys(spark, "a/é 1%", "_b", "_b", *missing_keys))
    assert_same_rows(df.select("object_key", "body"), [("a/é 1%", "new"), ("_b", "")])


def make_profane_upload(number, reviewer_id):
    return (
        number,
        f"k{number}",
        number,
        {"reviewerID": reviewer_id, "reviewText": "darns"},
    )


def test_single_review_repair_and_trace_skip_other_buckets(spark, lists, tmp_path):
    reviews_dir = f"{tmp_path}/reviews"
    results_dir = f"{tmp_path}/results"
    received = [make_profane_upload(number, f"r{number % 10}") for number in range(30)]
    missed_upload = (99, "k1", 99, make_profane_upload(0, "r0")[3])
    review_store(spark, reviews_dir).put(make_uploads(spark, *received, missed_upload))
    stores = moderate_uploads(make_uploads(spark, *received), lists, results_dir)
    corrupt_files_without_value(reviews_dir, "object_key", "k1")
    for table in (stores.processed, stores.sentiment, stores.flags):
        corrupt_files_without_value(table.folder, "review_id", "k1")
    for table in (stores.strikes, stores.reviewers):
        corrupt_files_without_value(table.folder, "reviewer_id", "r0")

    keys = make_keys(spark, "k1", "k1", None)
    assert rows_of(repair_reviews(keys, reviews_dir, lists, results_dir)) == [
        ("k1", 99, "stale")
    ]
    paths_before = sorted(tmp_path.rglob("*"))
    (row,) = trace_reviews(keys, reviews_dir, results_dir).collect()
    assert (row.finding, row.text_tokens, row.sentiment) == (
        "moderated",
        "darn",
        "neutral",
    )
    assert (row.reviewer_id, row.unpolite_count, row.status) == ("r0", 4, "banned")
    assert sorted(tmp_path.rglob("*")) == paths_before
    with pytest.raises(FileNotFoundError, match="no store"):
        trace_reviews(keys, reviews_dir, f"{tmp_path}/mistyped")


def test_uncounted_strikes_are_recovered_after_crash(spark, lists, tmp_path):
    stores = ResultStores(spark, str(tmp_path))
    uncounted = [("ann", "x"), ("ann", "y"), ("bo", "k1")]
    stores.strikes.append(make_df(spark, stores.strikes.schema, uncounted))
    stores.strikes.append(
        make_df(spark, stores.strikes.schema, [("cy", "z")]), Batch("stream", 0)
    )

    moderate_uploads(
        make_uploads(spark, make_profane_upload(1, "bo")),
        lists,
        str(tmp_path),
        ["profanity"],
    )
    assert_same_rows(stores.reviewers.read(), [("ann", 2, "ok"), ("bo", 1, "ok")])
    assert rows_of(recount_strikes(spark, str(tmp_path))) == [("cy", 1, "ok")]
    assert stores.reviewers.read().count() == 3
