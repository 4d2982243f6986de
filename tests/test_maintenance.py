"""Tests for store inventory and result repair, using synthetic reviews."""

from starsift.jobs.maintenance import inventory_stores, repair_results
from starsift.jobs.moderation import moderate_uploads
from starsift.sources.inbox import record_inbox
from tests.support import assert_same_rows, make_uploads


def test_inventory_counts_all_files_recursively_and_is_read_only(spark, tmp_path):
    (tmp_path / "reviews" / "a" / "b").mkdir(parents=True)
    for name, content in {
        "top": "é",
        "a/_one": "",
        "a/.two": "123",
        "a/b/three": "1",
    }.items():
        (tmp_path / "reviews" / name).write_text(content)
    assert_same_rows(
        inventory_stores(spark, f"{tmp_path}/reviews", f"{tmp_path}/results"),
        [
            ("reviews", "*", 4, 6),
            ("reviews", "a", 3, 4),
            ("reviews", "a/b", 1, 1),
            *((name, "*", 0, None) for name in ("processed", "sentiment", "profanity")),
        ],
    )
    assert not (tmp_path / "results").exists()


def test_repair_reprocesses_missing_or_stale_reviews_idempotently(
    spark, lists, tmp_path
):
    def make_review(text):
        return {"reviewerID": "ann", "reviewText": text}

    unchanged = (1, "same", 0, make_review("darn"))
    processed = [
        unchanged,
        (2, "edited", 0, make_review("darn")),
        (3, "broken", 0, make_review("good")),
    ]
    processed.append((8, "rolled back", 9, make_review("good")))
    stored = [unchanged, (4, "edited", 1, make_review("good")), (5, "broken", 1, "{")]
    stored += [
        (6, "lost", 1, make_review("darn")),
        (7, "rolled back", 1, make_review("bad")),
    ]
    stores = moderate_uploads(
        make_uploads(spark, *processed), lists, f"{tmp_path}/results"
    )
    record_inbox(spark, f"{tmp_path}/reviews").append(make_uploads(spark, *stored))

    for missing_status, stale_status in (("missing", "stale"), ("current", "current")):
        assert_same_rows(
            repair_results(spark, f"{tmp_path}/reviews", lists, stores.folder),
            [
                ("same", 1, "current"),
                ("edited", 4, stale_status),
                ("broken", 5, "unreadable"),
                ("lost", 6, missing_status),
                ("rolled back", 7, stale_status),
            ],
        )
        assert_same_rows(
            stores.sentiment.read().select("upload_id", "sentiment"),
            [
                (1, "negative"),
                (3, "positive"),
                (4, "positive"),
                (6, "negative"),
                (7, "negative"),
            ],
        )
        assert stores.sentiment.changes().count() == 7
        assert_same_rows(stores.reviewers.read(), [("ann", 3, "ok")])
