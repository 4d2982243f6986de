"""Tests for change logs, file listings, staging and the shared folder, on synthetic reviews."""

import json
import os
import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from starsift.concurrency import run_concurrently
from starsift.jobs.increments import ReviewerStore, TermCountStore
from starsift.jobs.moderation import backfill, list_store, read_documents, stage_dump
from starsift.plans.stores import stage_dump_job
from starsift.sources import listing
from starsift.sources.change_log import counter_table, upsert_table
from starsift.sources.dumps import read_corpus, read_numbered_dump
from starsift.sources.inbox import record_inbox
from starsift.sources.journal import Batch
from starsift.sources.tables import SCHEMAS
from starsift.workspace import materialize, scratch_scope, shared_folder
from tests.support import assert_same_rows, rows_of, run_sql, make_df, make_uploads

PAIR_SCHEMA = "key string, number bigint"


def test_upsert_table_keeps_highest_version_and_ignores_uncommitted_batches(
    spark, tmp_path
):
    table = upsert_table(spark, str(tmp_path), PAIR_SCHEMA, ["key"], ["number"])
    assert table.read().count() == 0
    table.write(make_df(spark, PAIR_SCHEMA, [("a", 2), ("b", 1)]), Batch("another", 0))
    for rows in ([("a", 1), ("b", 3)], [("c", 1)]):
        table.write(make_df(spark, PAIR_SCHEMA, rows))
    max(tmp_path.rglob("_SUCCESS")).unlink()
    assert_same_rows(table.read(), [("a", 2), ("b", 3)])
    assert table.next_batch().number == 1


def test_snapshots_limit_folders_read_and_history_cannot_be_rewritten(spark, tmp_path):
    def make_delta(value):
        return make_df(
            spark, PAIR_SCHEMA, [("a", value), ("b", (-1) ** value)]
        ).coalesce(1)

    table = counter_table(spark, str(tmp_path), PAIR_SCHEMA, ["key"], "number")
    for batch_id in [*range(17), *range(16, 22)]:
        table.write(make_delta(batch_id), Batch("stream", batch_id))
        assert len(table.folders_in_use()) <= 7
    active_folders = set(map(Path, table.folders_in_use()))
    assert len(active_folders) == 4
    for folder in {
        marker.parent for marker in tmp_path.rglob("_SUCCESS")
    } - active_folders:
        shutil.rmtree(folder)

    for batch_id in (0, 20, 23):
        with pytest.raises(RuntimeError, match="expects batch 22"):
            table.write(make_delta(100), Batch("stream", batch_id))
    with pytest.raises(RuntimeError, match="belongs to another"):
        table.write(make_delta(100), Batch("restarted", 0))
    assert_same_rows(table.read(), [("a", sum(range(22)))])
    assert_same_rows(
        table.read(without=Batch("stream", 21)), [("a", sum(range(21))), ("b", 1)]
    )


def test_flat_folder_listing_is_paginated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "PAGE_ENTRIES", 4)
    for name in [*"abcdefghi", ".a.crc", ".alone.crc"]:
        (tmp_path / name).touch()
    root_batches = [pa.record_batch({"object_name": [""]})]
    pages = listing.name_pages(
        listing.folder_uri(spark, str(tmp_path)), iter(root_batches)
    )
    assert [len(page) for page in pages] == [4, 4, 3]


def test_folder_listing_includes_empty_hidden_and_nested_files(spark, tmp_path):
    folder = tmp_path / "a store 100%"
    (folder / "deep" / "empty").mkdir(parents=True)
    assert list_store(spark, str(folder)).count() == 0
    files = {"b é.json": ("é", 60.9), "_a": ("", 60.1), "deep/c": ("{}", 3_600)}
    for name, (content, mtime) in files.items():
        (folder / name).write_text(content)
        os.utime(folder / name, (mtime, mtime))
    assert_same_rows(
        list_store(spark, str(folder)),
        [
            ("deep/c", 1, "1970-01-01T01:00:00+00:00", 2),
            ("_a", 2, "1970-01-01T00:01:00+00:00", 0),
            ("b é.json", 3, "1970-01-01T00:01:00+00:00", 2),
        ],
    )


def test_documents_are_keyed_by_file_name(spark, tmp_path):
    (tmp_path / "one 100%.json").write_text(
        json.dumps({"summary": "é", "overall": 5}, indent=2)
    )
    (tmp_path / "two").write_text('{"summary": "a"}\n{"summary": "b"}')
    special_names = ["_b.json", ".c.json", "d.gz"]
    for name in special_names:
        (tmp_path / name).write_text("{}")
    df = read_documents(spark, str(tmp_path)).select("review_id", "summary", "overall")
    assert_same_rows(
        df, [("one 100%.json", "é", 5.0), *((n, None, None) for n in special_names)]
    )


def test_dump_identity_is_independent_of_location(spark, lists, tmp_path):
    names = ["2024/part+1 é.json", "2025/part+1 é.json"]
    for path in (
        tmp_path / root / name for root in ("here", "a b/there") for name in names
    ):
        path.parent.mkdir(parents=True)
        path.write_text('{"reviewText": "same"}')
    store = TermCountStore(spark, f"{tmp_path}/counts", lists.stopwords)
    for dump_path in ("here/", "a b/there", "here/20*/*.json"):
        lines_df = read_numbered_dump(spark, f"{tmp_path}/{dump_path}")
        stage_dump(lines_df, f"{tmp_path}/inbox")
        store.merge(lines_df)
    assert_same_rows(store.merged_files(), [(name,) for name in names])
    assert record_inbox(spark, f"{tmp_path}/inbox").read().count() == 2
    assert store.counts().total.first().review_count == 2
    assert (
        len(set(rows_of(read_corpus(spark, f"{tmp_path}/here").select("review_no"))))
        == 2
    )
    single_file_df = read_numbered_dump(
        spark, f"{tmp_path}/here/{names[0]}", dump_id="may"
    )
    assert single_file_df.first().file_name == "may/part+1 é.json"


def test_dump_lines_are_staged_unchanged_with_unique_keys(spark, awkward_dir):
    staged = rows_of(stage_dump_job(spark, awkward_dir))
    source_lines = run_sql("SELECT line_id, raw_line FROM review_lines", awkward_dir)
    assert_same_rows(
        [(line_id, body) for line_id, _, body in staged], rows_of(source_lines)
    )
    assert len({key for _, key, _ in staged if key}) == len(staged)


def test_restaging_adds_only_new_lines(spark, tmp_path):
    def stage_and_read(*rows):
        stage_dump(make_df(spark, SCHEMAS["review_lines"], rows), str(tmp_path))
        return rows_of(
            record_inbox(spark, str(tmp_path)).read().select("object_key", "body")
        )

    first = stage_and_read((1, "dump", "same"), (2, "dump", "same"), (3, "dump", ""))
    second = stage_and_read((1, "dump", "same"), (2, "dump", "another dump, same name"))
    assert set(first) < set(second)
    assert len(dict(second)) == len(second) == 4


def test_backfill_is_idempotent(spark, lists, tmp_path):
    profane_review = json.dumps({"reviewerID": "ann", "reviewText": "darn"})
    texts = [profane_review, profane_review, '{"summary": "good"}', "{oops"]
    df = make_df(
        spark, SCHEMAS["review_lines"], [(n, "dump", t) for n, t in enumerate(texts)]
    )
    expected = [
        (0, "moderated", "ann", "negative", True, 2, "ok"),
        (1, "moderated", "ann", "negative", True, 2, "ok"),
        (2, "no_reviewer", None, "positive", False, None, None),
        (3, "rejected", None, None, None, None, None),
    ]
    for _ in range(2):
        assert_same_rows(backfill(df, lists, str(tmp_path)).drop("review_id"), expected)


def test_strikes_are_deduplicated_across_increments(spark, lists, tmp_path):
    def make_profane(reviewer_id):
        return {"reviewerID": reviewer_id, "summary": "darn"}

    schema = "reviewer_id string, summary string, review_text string"
    store = ReviewerStore(spark, str(tmp_path), lists)
    store.start_with(
        make_df(spark, schema, 3 * [("ann", "darn", "")] + 4 * [("bo", "", "darn")])
    )
    first = make_uploads(
        spark, (1, "k1", 0, make_profane("ann")), (2, "k2", 1, make_profane("cy"))
    )
    second = make_uploads(
        spark, (3, "k1", 2, make_profane("ann")), (4, "k1", 3, make_profane("cy"))
    )
    for increment in (first, second, first):
        store.merge(increment)
    assert_same_rows(
        store.reviewers(),
        [
            ("ann", 3, 4, "banned", True),
            ("bo", 4, 4, "banned", False),
            ("cy", 0, 2, "ok", False),
        ],
    )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def materialize_range():
        return materialize(spark.range(3), "numbers")

    unscoped_df = materialize_range()
    with scratch_scope(spark):
        scoped_dfs = run_concurrently(spark, [materialize_range, materialize_range])
        files = [urlparse(file).path for df in scoped_dfs for file in df.inputFiles()]
        assert files and all(map(os.path.exists, files))
    assert not any(map(os.path.exists, files))
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
