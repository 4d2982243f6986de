"""Tests for moderation triggered by key-only notifications, using synthetic reviews."""

import json
import os

from starsift.jobs.moderation import moderate_notified, notified_outcomes
from starsift.sources.journal import Batch
from starsift.sources.result_stores import ResultStores
from starsift.sources.review_stores import review_store
from starsift.streaming.notifications import NotifiedInbox, notification_feed, notify
from tests.support import assert_same_rows, make_df, make_uploads
from tests.test_streaming import simulate_crash_before_commit, make_review


def make_keys(spark, *keys):
    return make_df(spark, "object_key string", [(key,) for key in keys]).coalesce(1)


def test_crash_recovery_with_rewritten_missing_unnotified_files(
    spark, lists, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "2")
    reviews_dir = tmp_path / "reviews"
    feed = f"{tmp_path}/feed"
    out = f"{tmp_path}/out"
    reviews_dir.mkdir()

    def write_review(key, body, mtime):
        (reviews_dir / key).write_text(
            body if body == "{" else json.dumps(make_review("ann", body))
        )
        os.utime(reviews_dir / key, (mtime, mtime))

    def run_service():
        moderate_notified(
            spark, feed, str(reviews_dir), lists, out, f"{tmp_path}/p", "documents"
        )

    for key in ("edited", "broken", "silently changed", "unannounced"):
        write_review(key, "darn", 100)
    notify(make_keys(spark, "edited", "broken", "edited", "absent", None), feed, "web")
    notify(make_keys(spark, "silently changed", "broken"), feed, "import")
    run_service()

    simulate_crash_before_commit(tmp_path / "p")
    write_review("edited", "good", 50)
    write_review("broken", "{", 200)
    write_review("silently changed", "good", 200)
    write_review("new", "darns", 200)
    notify(make_keys(spark, "new", "broken", "edited"), feed, "web")
    run_service()

    assert_same_rows(
        notified_outcomes(spark, out).drop(
            "reviewer_id", "summary_tokens", "sentiment"
        ),
        [
            ("absent", False, None, None, None, None),
            ("edited", True, "good", False, 4, "banned"),
            ("broken", False, "darn", True, 4, "banned"),
            ("silently changed", True, "darn", True, 4, "banned"),
            ("new", True, "darn", True, 4, "banned"),
        ],
    )
    rejects = ResultStores(spark, out).rejects.read().where("stage = 'sentiment'")
    assert_same_rows(
        rejects.select("review_id", "reason"),
        [
            ("absent", "there is no object under this key"),
            (None, "there is no object under this key"),
            ("broken", "the body is not exactly one JSON object"),
        ],
    )


def test_retried_batch_returns_objects_from_first_attempt(spark, tmp_path):
    store = review_store(spark, f"{tmp_path}/reviews")
    stores = ResultStores(spark, f"{tmp_path}/o")
    feed = notification_feed(spark, f"{tmp_path}/feed")
    inbox = NotifiedInbox(feed, store, f"{tmp_path}/fetched", stores.receipts)
    attempts = [("{", 0, "{"), ("1", 0, "{"), ("{}", 1, "{}")]
    for minute, (stored_body, batch_id, expected_body) in enumerate(attempts):
        store.put(make_uploads(spark, (minute, "key", minute, stored_body)))
        uploads = inbox.fetch(make_keys(spark, "key"), Batch("service", batch_id))
        assert_same_rows(uploads.select("body"), [(expected_body,)])
        assert stores.receipts.read().first().is_readable == (expected_body == "{}")
