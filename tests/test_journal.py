"""Tests for offset-based journal reads over any history length, using synthetic strikes."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs

from starsift.jobs.moderation import moderate_inbox
from starsift.sources.change_log import upsert_table
from starsift.sources.inbox import journal_inbox
from starsift.sources.journal import Batch, Journal
from starsift.sources.journal_source import JournalReader, batch_name
from starsift.sources.result_stores import ResultStores
from starsift.streaming.moderation import track_reviewer_status
from tests.support import assert_same_rows, at_minute, make_df, make_uploads

STRIKE_SCHEMA = "reviewer_id string, review_id string"
ARROW_STRIKE_SCHEMA = pa.schema({"reviewer_id": pa.string(), "review_id": pa.string()})


class CountingFileSystem:
    """Local file system wrapper that counts the entries returned by stat and list calls."""

    def __init__(self):
        self.local, self.entries = fs.LocalFileSystem(), 0
        self.open_input_file = self.local.open_input_file

    def get_file_info(self, paths_or_selector):
        file_info = self.local.get_file_info(paths_or_selector)
        self.entries += len(file_info) if isinstance(file_info, list) else 1
        return file_info


def add_strikes(journal_dir, writer, batch_ids, finished=True):
    for batch_id in batch_ids:
        batch_dir = journal_dir / batch_name(writer, batch_id)
        batch_dir.mkdir(parents=True, exist_ok=True)
        strikes = [
            [f"r{batch_id % 2}", "again"],
            [f"{writer}{batch_id}", "same review"],
        ]
        pq.write_table(
            pa.table(strikes, schema=ARROW_STRIKE_SCHEMA), batch_dir / "part.parquet"
        )
        if finished:
            (batch_dir / "_SUCCESS").touch()


def make_reader(path, max_bytes=2**30):
    file_system = CountingFileSystem()
    return (
        JournalReader(file_system, f"{path}/", ARROW_STRIKE_SCHEMA, max_bytes),
        file_system,
    )


def trigger(reader, start):
    end = reader.latestOffset()
    batches = [
        batch for part in reader.partitions(start, end) for batch in reader.read(part)
    ]
    return end, sorted(batch["review_id"][0].as_py() for batch in batches)


def test_listing_cost_per_trigger_is_constant_over_200_batches(tmp_path):
    (reader, file_system), offsets, entry_counts = make_reader(tmp_path), {}, []
    for batch_id in range(200):
        add_strikes(tmp_path, "w", [batch_id])
        file_system.entries = 0
        offsets, review_ids = trigger(reader, offsets)
        assert review_ids == [f"w{batch_id}"]
        entry_counts.append(file_system.entries)
    assert len(set(entry_counts[1:])) == 1 and entry_counts[-1] <= 7

    file_system.entries = 0
    assert trigger(reader, offsets) == ({"w": 200}, [])
    assert file_system.entries == 2


def test_backlog_is_rate_limited_and_resumes_after_restart(tmp_path):
    add_strikes(tmp_path, "a", range(3))
    add_strikes(tmp_path, "b", range(2))
    add_strikes(tmp_path, "b", [2], finished=False)
    two_batch_bytes = 2 * next(tmp_path.rglob("*.parquet")).stat().st_size
    offsets, review_ids = trigger(make_reader(tmp_path, two_batch_bytes)[0], {})
    assert review_ids == ["a0", "b0"]

    restarted_reader, _ = make_reader(tmp_path, two_batch_bytes)
    restarted_reader.partitions(offsets, offsets)
    offsets, review_ids = trigger(restarted_reader, offsets)
    assert review_ids == ["a1", "b1"]
    assert trigger(restarted_reader, offsets) == ({"a": 3, "b": 2}, ["a2"])


def test_missing_batch_raises_instead_of_waiting(tmp_path):
    add_strikes(tmp_path, "w", [0, 12])
    with pytest.raises(FileNotFoundError, match="lost its unread batch 1"):
        make_reader(tmp_path)[0].latestOffset()


def test_committed_batch_is_never_overwritten(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), STRIKE_SCHEMA)
    for review_id in ("first", "second"):
        journal.append(
            make_df(spark, STRIKE_SCHEMA, [("ann", review_id)]), Batch("w", 0)
        )
    assert_same_rows(journal.read_batch(Batch("w", 0)), [("ann", "first")])
    with pytest.raises(ValueError, match="name a writer"):
        journal.next_batch("../elsewhere")


def test_counts_recover_from_checkpoint_without_rereading_batches(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "2")
    schema = "reviewer_id string, unpolite_count bigint, status string"
    table = upsert_table(
        spark, f"{tmp_path}/out", schema, ["reviewer_id"], ["unpolite_count"]
    )
    counts = track_reviewer_status(
        Journal(spark, f"{tmp_path}/strikes", STRIKE_SCHEMA).stream()
    )
    sink = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, _: table.write(df)
    )
    for batch_ids in (range(200), range(200, 203)):
        for processed_file in (tmp_path / "strikes").rglob("*.parquet"):
            processed_file.write_bytes(b"damaged on purpose")
        add_strikes(tmp_path / "strikes", "w", batch_ids)
        query = sink.start(checkpointLocation=f"{tmp_path}/progress")
        query.processAllAvailable()
        query.stop()
    expected = [("r0", 102, "banned"), ("r1", 101, "banned"), ("again", 1, "ok")]
    assert_same_rows(table.read(), expected)


def test_service_streams_inbox_batches_and_strikes_beyond_snapshot(
    spark, lists, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "2")
    inbox = journal_inbox(spark, f"{tmp_path}/inbox")
    stores = ResultStores(spark, f"{tmp_path}/o")
    for i in range(5):
        stores.strikes.append(make_df(spark, STRIKE_SCHEMA, [("ann", f"k{i}")]))
    profane = {"reviewerID": "ann", "summary": "darn é"}
    for minute, writer in ((4, "web"), (5, "import")):
        inbox.append(
            make_uploads(spark, (minute, f"k{minute}", minute, profane)),
            Batch(writer, 0),
        )

    checkpoint = f"{tmp_path}/progress"
    moderate_inbox(
        spark, inbox.folder, lists, stores.folder, checkpoint, numbered_batches=True
    )
    processed = stores.processed.read().select(
        "uploaded_at", "processed.summary_tokens"
    )
    assert_same_rows(
        processed, [(at_minute(minute), ["darn", "é"]) for minute in (4, 5)]
    )
    assert_same_rows(stores.reviewers.read(), [("ann", 6, "banned")])
    assert stores.strikes.read().count() == 6
