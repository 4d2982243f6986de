"""Tests that rebucketing a store preserves all results, using synthetic reviews."""

import re

import pytest
from pyspark.sql.functions import col

from starsift.jobs.moderation import moderate_uploads
from starsift.jobs.resizing import (
    bucket_count,
    resize_result_stores,
    resize_review_store,
)
from starsift.sources.buckets import Buckets
from starsift.sources.journal import Batch
from starsift.sources.result_stores import ResultStores
from starsift.sources.review_stores import ObjectTable
from tests.support import assert_same_rows, physical_plan, make_df, make_uploads


@pytest.mark.parametrize(
    "size, least, expected",
    [(0, 1, 1), (0, 5, 8), (400, 1, 4), (401, 1, 8), (10**8, 8, 2**20)],
)
def test_bucket_counts_are_powers_of_two(size, least, expected):
    assert bucket_count(size, 100, least) == expected


@pytest.fixture
def reviews(spark, tmp_path):
    store = ObjectTable(spark, f"{tmp_path}/old")
    store.put(make_uploads(spark, (1, "a", 0, "first"), (2, "b", 5, "only")))
    store.put(make_uploads(spark, (3, "a", 1, "second"), (4, "b", 0, "late")))
    return store


def test_resize_copies_only_latest_rows_in_one_shuffle(
    spark, reviews, tmp_path, monkeypatch
):
    plans, original_write = [], Buckets.write

    def spy_write(layout, df, path):
        plans.append(physical_plan(df))
        original_write(layout, df, path)

    monkeypatch.setattr(Buckets, "write", spy_write)
    paths_before = sorted(tmp_path.rglob("*"))
    size = reviews.table.bytes_in_use()
    report = resize_review_store(
        spark, f"{tmp_path}/old", f"{tmp_path}/new", size // 3, 1
    )
    assert report.first()[:4] == ("reviews", 4, 2, size)
    assert len(re.findall(r"\bExchange", plans[0])) == 1
    assert plans[0].index("Exchange") < plans[0].index("Window")

    resized_store = ObjectTable(spark, f"{tmp_path}/new")
    actual = resized_store.fetch(make_df(spark, "key string", [("a",), ("b",), ("c",)]))
    assert_same_rows(
        actual.select("object_key", "body"), [("a", "second"), ("b", "only")]
    )
    assert resized_store.table.changes().count() == 2
    assert [tmp_path / "old", *sorted((tmp_path / "old").rglob("*"))] == paths_before


def test_interrupted_resize_resumes_unless_source_changed(
    spark, reviews, tmp_path, monkeypatch
):
    source_dir = f"{tmp_path}/old"
    target_dir = f"{tmp_path}/new"

    def interrupt_write(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Buckets, "write", interrupt_write)
        resize_review_store(spark, source_dir, target_dir)
    resize_review_store(spark, source_dir, target_dir)
    assert_same_rows(
        ObjectTable(spark, target_dir).table.changes(), reviews.table.read()
    )

    with pytest.raises(FileExistsError):
        resize_review_store(spark, source_dir, target_dir, min_buckets=64)
    reviews.put(make_uploads(spark, (5, "c", 0, "more")))
    for existing_dir in (target_dir, source_dir):
        with pytest.raises(FileExistsError):
            resize_review_store(spark, source_dir, existing_dir)
    with pytest.raises(FileNotFoundError):
        resize_review_store(spark, f"{tmp_path}/mistyped", f"{tmp_path}/other")
    assert ObjectTable(spark, target_dir).table.read().count() == 2


def test_moderation_continues_in_resized_stores(spark, lists, tmp_path, configure):
    def make_profane_uploads(*upload_ids):
        review = {"reviewerID": "ann", "reviewText": "darn"}
        return make_uploads(spark, *((n, f"k{n}", n, review) for n in upload_ids))

    old = moderate_uploads(make_profane_uploads(1, 2), lists, f"{tmp_path}/old")
    old.strikes.append(
        make_df(spark, old.strikes.schema, [("ann", "k3")]), Batch("stream", 0)
    )
    report = resize_result_stores(spark, old.folder, f"{tmp_path}/new", min_buckets=2)
    assert_same_rows(report.select("bucket_count").distinct(), [(2,), (None,)])
    new = ResultStores(spark, f"{tmp_path}/new")
    assert_same_rows(new.sentiment.read(), old.sentiment.read())
    assert_same_rows(new.reviewers.read(), [("ann", 3, "ok")])

    moderate_uploads(make_profane_uploads(2, 4), lists, new.folder)
    assert_same_rows(new.reviewers.read(), [("ann", 4, "banned")])
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined = (
        new.processed.read()
        .join(new.flags.read(), "review_id")
        .where(col("is_profane"))
    )
    assert len(joined.collect()) == 3 and "Exchange" not in physical_plan(joined)
