"""Tests for ordering between stopword versions and the uploads they apply to, on synthetic data."""

import time
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest
from pyspark.sql.functions import timestamp_seconds, unix_micros

from starsift.sources.inbox import record_inbox
from starsift.sources.journal import Batch
from starsift.sources.result_stores import ResultStores
from starsift.sources.tables import SCHEMAS
from starsift.streaming.moderation import moderation_service
from starsift.streaming.stopword_refresh import StopwordVersions
from tests.support import assert_same_rows, at_minute, rows_of, make_df, make_uploads

BATCH = Batch("service", 0)


def version(spark, version_id, minute, text="is"):
    row = (version_id, minute and at_minute(minute), text)
    return make_df(spark, SCHEMAS["stopword_versions"], [row])


class SlowPublisher(StopwordVersions):
    """Publisher that blocks between timestamping a stopword version and writing it."""

    def __init__(self, spark, folder):
        super().__init__(spark, folder)
        self.has_dated, self.may_go_on = Event(), Event()

    def _dated(self, versions):
        timestamped_df = super()._dated(versions)
        self.has_dated.set()
        assert self.may_go_on.wait(120)
        return timestamped_df


def test_batch_waits_for_in_progress_publish(spark, lists, tmp_path):
    inbox = record_inbox(spark, f"{tmp_path}/inbox")
    stores = ResultStores(spark, f"{tmp_path}/o")
    review = {"reviewText": "dog is gone"}
    inbox.append(make_uploads(spark, (1, "before", 4, review), (2, "after", 6, review)))
    versions = StopwordVersions(spark, f"{tmp_path}/v")
    publisher = SlowPublisher(spark, f"{tmp_path}/v")
    service = moderation_service(
        inbox, lists, stores, f"{tmp_path}/p", ["preprocessing"], versions
    )
    with ThreadPoolExecutor() as pool:
        publish_future = pool.submit(publisher.publish, version(spark, 7, 5))
        assert publisher.has_dated.wait(120)
        service_future = pool.submit(service.catch_up)
        while not service_future.done() and not any(
            tmp_path.glob("v/settled/*/*/*/*/*/*/_SUCCESS")
        ):
            time.sleep(0.1)
        time.sleep(2)
        publisher.may_go_on.set()
        assert publish_future.result() is service_future.result() is None
    processed_df = stores.processed.read().select(
        "version_id", "processed.reviewText_tokens"
    )
    assert_same_rows(
        processed_df, [(None, ["dog", "is", "gone"]), (7, ["dog", "gone"])]
    )


def test_backdated_version_is_rejected_without_blocking_later_operations(
    spark, tmp_path
):
    versions = StopwordVersions(spark, str(tmp_path), patience=0)
    versions.settle(make_uploads(spark, (1, "a", 10, "{}")), BATCH)
    with pytest.raises(ValueError, match="list 1 is dated before"):
        versions.publish(version(spark, 1, 10).union(version(spark, 2, 20)))
    versions.settle(make_uploads(spark), Batch("service", 1))
    versions.publish(version(spark, 3, 11))
    assert rows_of(versions.read()) == [(3, at_minute(11), "is")]


def test_version_published_mid_batch_is_ordered_after_uploads_despite_clock_skew(
    spark, tmp_path
):
    versions = StopwordVersions(spark, str(tmp_path))
    future_seconds = int(time.time()) + 200
    times_df = make_df(
        spark, "second bigint", [(future_seconds,), (future_seconds + 10**9,)]
    )
    versions.settle(
        times_df.select(timestamp_seconds("second").alias("uploaded_at")), BATCH
    )
    versions.publish(version(spark, None, None))
    published_df = versions.read().select("version_id", unix_micros("uploaded_at"))
    assert rows_of(published_df) == [(future_seconds * 10**6 + 1,) * 2]


def test_crashed_publisher_blocks_service_until_next_publish(spark, tmp_path):
    versions = StopwordVersions(spark, str(tmp_path), patience=0)
    (tmp_path / "announced").mkdir()
    (tmp_path / "announced" / "0").touch()
    with pytest.raises(TimeoutError, match="publish again"):
        versions.settle(make_uploads(spark), BATCH)
    versions.publish(version(spark, None, None))
    versions.settle(make_uploads(spark), BATCH)
