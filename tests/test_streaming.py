"""Streaming service tests for redelivery, late data, restarts and crashes, on synthetic uploads."""

import json

import pytest

from starsift.jobs.moderation import moderate_uploads
from starsift.operators.term_counts import as_documents, count_terms
from starsift.session import SERVICE_SETTINGS
from starsift.sources.inbox import DocumentInbox, record_inbox
from starsift.sources.result_stores import ResultStores
from starsift.sources.tables import SCHEMAS
from starsift.streaming.ban_events import ban_event_service, ban_table
from starsift.streaming.moderation import moderation_service
from starsift.streaming.replay import replay
from starsift.streaming.stopword_refresh import StopwordVersions
from starsift.streaming.term_counts import LiveTermCounts
from tests.support import assert_same_rows, at_minute, rows_of, make_df, make_uploads


@pytest.fixture
def inbox(spark, tmp_path):
    return record_inbox(spark, str(tmp_path / "inbox"))


def make_review(reviewer_id, text, summary=""):
    return {
        "reviewerID": reviewer_id,
        "reviewText": text,
        "summary": summary,
        "overall": 3,
    }


def simulate_crash_before_commit(checkpoint_dir):
    """Delete each query's latest commit so it replays an already written batch on restart."""
    for commits_dir in checkpoint_dir.glob("*/commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink()


def test_moderation_bans_on_fourth_strike_and_recovers_from_crash(
    spark, lists, inbox, tmp_path, configure
):
    for name, value in SERVICE_SETTINGS.items():
        configure(name, value)
    configure("spark.sql.shuffle.partitions", "2")
    stores = ResultStores(spark, str(tmp_path / "out"))
    profane = make_review("ann", "darn darns darn")
    service = moderation_service(inbox, lists, stores, str(tmp_path / "progress"))
    first = [
        (1, "a", 10, profane),
        (2, "b", 11, profane),
        (3, "c", 12, profane),
        (4, "d", 13, "{oops"),
    ]
    replay(
        [make_uploads(spark, *first, (5, "e", 14, make_review(None, "darn")))],
        inbox,
        service,
    )
    assert_same_rows(stores.reviewers.read(), [("ann", 3, "ok")])

    second = [
        (6, "a", 20, make_review("ann", "I absolutely love this!")),
        (
            7,
            "b",
            5,
            make_review("ann", "good, and older than the version that came first"),
        ),
        (8, "c", 21, "[]"),
        (9, "f", 22, profane),
        (10, "f", 23, make_review("ann", "This is terrible and awful, darn it.")),
    ]
    replay([make_uploads(spark, *first, *second)], inbox, service)
    before_crash = {
        name: rows_of(table.read()) for name, table in stores.tables().items()
    }
    assert before_crash["reviewers"] == [("ann", 4, "banned")]
    assert_same_rows(
        stores.sentiment.read().select("review_id", "upload_id", "sentiment"),
        [
            ("a", 6, "positive"),
            *((key, n, "negative") for key, n in zip("bcef", (2, 3, 5, 10))),
        ],
    )
    malformed = [(n, stage) for n in (4, 8) for stage in ("preprocessing", "sentiment")]
    assert_same_rows(
        [row[:2] for row in before_crash["rejects"]], [*malformed, (5, "profanity")]
    )

    simulate_crash_before_commit(tmp_path / "progress")
    service.catch_up()
    for name, table in stores.tables().items():
        assert_same_rows(table.read(), before_crash[name])


def test_running_service_processes_new_document_end_to_end(spark, lists, tmp_path):
    (tmp_path / "inbox").mkdir()
    inbox = DocumentInbox(spark, f"{tmp_path}/inbox", f"{tmp_path}/journal")
    stores = ResultStores(spark, f"{tmp_path}/out")
    document = json.dumps(
        {**make_review("bo", "Darn darn darns.", "Awesome"), "extra": 1}, indent=2
    )
    with moderation_service(
        inbox, lists, stores, f"{tmp_path}/progress"
    ).running() as wait:
        (tmp_path / "upload").write_text(document)
        (tmp_path / "upload").rename(tmp_path / "inbox" / "key.json")
        wait()
    processed_row = stores.processed.read().first()
    assert (processed_row.review_id, processed_row.original_review) == (
        "key.json",
        document,
    )
    assert processed_row.processed == (["awesome"], ["darn", "darn", "darn", "."])
    assert stores.sentiment.read().first().sentiment == "negative"
    assert_same_rows(stores.reviewers.read(), [("bo", 1, "ok")])


def test_hidden_and_empty_documents_are_moderated_in_bounded_batches(
    spark, lists, tmp_path
):
    (tmp_path / "inbox").mkdir()
    inbox = DocumentInbox(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/journal", max_batch_bytes=1
    )
    for name in ("_b.json", ".c.json"):
        (tmp_path / "inbox" / name).write_text(json.dumps(make_review("bo", "good")))
    inbox.poll()
    (tmp_path / "inbox" / "empty").touch()
    (tmp_path / "inbox" / ".c.json").write_text(json.dumps(make_review("bo", "bad")))

    stores = ResultStores(spark, f"{tmp_path}/out")
    stages = ["preprocessing", "sentiment"]
    moderation_service(inbox, lists, stores, f"{tmp_path}/progress", stages).catch_up()
    sentiments_df = stores.sentiment.read().select("review_id", "sentiment")
    assert_same_rows(sentiments_df, [("_b.json", "positive"), (".c.json", "negative")])
    rejects_df = stores.rejects.read().select("review_id", "stage")
    assert_same_rows(rejects_df, [("empty", stage) for stage in stages])
    assert len(stores.sentiment.folders_in_use()) == 2


def test_service_preserves_batch_and_streaming_results_after_checkpoint_loss(
    spark, lists, inbox, tmp_path
):
    profane_uploads = [(n, f"k{n}", n, make_review("ann", "darn")) for n in range(4)]
    stores = moderate_uploads(
        make_uploads(spark, *profane_uploads[:2]), lists, f"{tmp_path}/out"
    )
    for count, status in ((3, "ok"), (4, "banned")):
        service = moderation_service(
            inbox, lists, stores, f"{tmp_path}/progress-{count}"
        )
        replay([make_uploads(spark, profane_uploads[count - 1])], inbox, service)
        assert (
            stores.processed.read().count() == stores.sentiment.read().count() == count
        )
        assert_same_rows(stores.reviewers.read(), [("ann", count, status)])


def test_new_stopword_version_affects_only_later_phrase_matches(
    spark, lists, inbox, tmp_path
):
    stores = ResultStores(spark, f"{tmp_path}/out")
    versions = StopwordVersions(spark, f"{tmp_path}/v")
    service = moderation_service(
        inbox, lists, stores, f"{tmp_path}/p", ["profanity"], versions
    )
    review = make_review("ann", "dog is gone")
    with service.running() as wait:
        inbox.append(make_uploads(spark, (1, "before", 0, review)))
        wait()
        versions.publish(
            make_df(spark, SCHEMAS["stopword_versions"], [(1, at_minute(5), "is")])
        )
        inbox.append(
            make_uploads(spark, (2, "after", 5, review), (3, "late", 4, review))
        )
        wait()
    flags_df = stores.flags.read().select("review_id", "is_profane")
    assert_same_rows(flags_df, [("before", False), ("after", True), ("late", False)])
    assert_same_rows(stores.reviewers.read(), [("ann", 1, "ok")])


def test_unknown_stage_is_rejected(spark, lists, inbox, tmp_path):
    stores = ResultStores(spark, str(tmp_path))
    with pytest.raises(ValueError, match="stages must be"):
        moderation_service(inbox, lists, stores, "unused", ["spelling"])


def test_profanity_only_service_stores_all_rejects_but_no_text(
    spark, lists, inbox, tmp_path
):
    stores = ResultStores(spark, f"{tmp_path}/out")
    service = moderation_service(
        inbox, lists, stores, f"{tmp_path}/progress", ["profanity"]
    )
    uploads = [
        (1, "a", 0, make_review("ann", "darns")),
        (2, "b", 0, "{"),
        (3, "c", 0, "{}"),
    ]
    replay([make_uploads(spark, *uploads)], inbox, service)
    assert_same_rows(stores.reviewers.read(), [("ann", 1, "ok")])
    rejects_df = stores.rejects.read().select("review_id", "stage")
    assert_same_rows(rejects_df, [("b", "preprocessing"), ("c", "profanity")])
    assert stores.processed.read().count() == 0


def test_late_arriving_strikes_backdate_ban(spark, lists, inbox, tmp_path):
    base_id = 2**60

    def replay_strikes(*strikes):
        uploads = [
            (base_id + minute, key, minute, make_review("ann", "darn"))
            for key, minute in strikes
        ]
        replay([make_uploads(spark, *uploads)], inbox, service)
        return rows_of(ban_table(spark, f"{tmp_path}/out").read())

    service = ban_event_service(
        spark, inbox, lists, f"{tmp_path}/out", f"{tmp_path}/progress"
    )
    assert replay_strikes(("a", 11), ("a", 12), ("b", 21), ("c", 31)) == []
    assert replay_strikes(("d", 41), ("e", 51)) == [
        ("ann", base_id + 41, "d", at_minute(41))
    ]
    assert replay_strikes(("e", 1), ("a", 2)) == [
        ("ann", base_id + 31, "c", at_minute(31))
    ]


def test_corrections_retract_previous_terms_exactly_once(spark, lists, inbox, tmp_path):
    def make_body(category, text):
        return {"category": category, "reviewText": text}

    store = LiveTermCounts(spark, f"{tmp_path}/out")
    service = store.service(inbox, lists.stopwords, f"{tmp_path}/progress")
    first = [
        (1, "a", 10, make_body("gone", "old words")),
        (2, "b", 10, make_body("X", "the red words")),
    ]
    second = [
        (3, "a", 10, make_body(None, "new")),
        (4, "b", 5, make_body("X", "late")),
        (5, "b", 20, "{"),
    ]
    replay(
        [make_uploads(spark, *first), make_uploads(spark, *first, *second)],
        inbox,
        service,
    )
    simulate_crash_before_commit(tmp_path / "progress")
    service.catch_up()

    rows = [("", "new"), ("X", "red words")]
    latest_df = make_df(spark, "category string, review_text string", rows)
    assert_same_rows(
        store.counts().tagged(), count_terms(as_documents(latest_df)).tagged()
    )


def test_file_count_stays_bounded_across_correction_batches(
    spark, lists, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "1")
    inbox = record_inbox(spark, f"{tmp_path}/inbox")
    store = LiveTermCounts(spark, f"{tmp_path}/out")
    service = store.service(inbox, lists.stopwords, f"{tmp_path}/progress")
    reviews = [("XYZ"[n % 3], f"all {'ab' * (1 + n % 7)}") for n in range(20)]
    for upload_ids in (range(13), range(13, 20)):
        with service.running() as wait:
            wait()
            for upload_id in upload_ids:
                body = dict(zip(("category", "reviewText"), reviews[upload_id]))
                inbox.append(
                    make_uploads(
                        spark, (upload_id, f"k{upload_id % 5}", upload_id, body)
                    )
                )
                wait()
                assert len(store.tally.read().inputFiles()) <= 7
        simulate_crash_before_commit(tmp_path / "progress")

    latest_df = make_df(spark, "category string, review_text string", reviews[-5:])
    assert_same_rows(
        store.counts().tagged(), count_terms(as_documents(latest_df)).tagged()
    )
