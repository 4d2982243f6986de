"""Tests for term selection and its file-based jobs, on a corpus small enough to verify by hand."""

import json

import pytest

from starsift.jobs import term_selection as jobs
from starsift.jobs.increments import TermCountStore
from starsift.jobs.ingestion import ingest_dump
from starsift.operators.term_counts import (
    as_documents,
    count_terms,
    count_terms_in_one_pass,
)
from starsift.operators.term_scores import select_top_terms, rank_terms, score_terms
from starsift.sources.change_log import ChangeLog
from starsift.sources.count_files import read_counts, write_counts
from starsift.sources.report_files import load_term_report, write_term_report
from starsift.sources.tables import SCHEMAS
from starsift.sources.text_files import write_lines
from starsift.sources.token_store import read_token_store
from tests.awkward import CATEGORIES
from tests.support import assert_same_rows, make_df

CORPUS = [
    ("X", "Red apple, red!"),
    ("X", "red pear"),
    ("X", None),
    ("Y", "blue2pear"),
    ("Y", "the blue sky"),
    ("Z", "red sky w"),
]
CORPUS_LINES = [
    json.dumps({"category": name, "reviewText": text}) for name, text in CORPUS
]
CATEGORY_LINES = (
    "X\tapple:1.2000 red:0.6667\nY\tblue:6.0000 sky:0.3750\nZ\tsky:2.4000 red:1.2000\n"
)


def make_reviews(spark, rows):
    return make_df(spark, "category string, review_text string", rows)


@pytest.fixture
def inputs(tmp_path, lists_dir):
    """Return the dump and stopword paths. The dump ends with two deliberately malformed lines."""
    (tmp_path / "dump.json").write_text("\n".join([*CORPUS_LINES, "", "{oops"]))
    return str(tmp_path / "dump.json"), f"{lists_dir}/stopwords.txt"


@pytest.mark.parametrize("count", [count_terms, count_terms_in_one_pass])
def test_contingency_counts_scores_and_ranks(spark, lists, count):
    counts = count(as_documents(make_reviews(spark, CORPUS)), lists.stopwords)
    assert_same_rows(
        select_top_terms(score_terms(counts)),
        [
            ("X", "apple", 1, 0, 2, 3, 1.2, 1),
            ("X", "red", 2, 1, 1, 2, 2 / 3, 2),
            ("X", "pear", 1, 1, 2, 2, 0.0, 3),
            ("Y", "blue", 2, 0, 0, 4, 6.0, 1),
            ("Y", "sky", 1, 1, 1, 3, 0.375, 2),
            ("Y", "pear", 1, 1, 1, 3, 0.375, 3),
            ("Z", "sky", 1, 1, 0, 4, 2.4, 1),
            ("Z", "red", 1, 2, 0, 3, 1.2, 2),
        ],
    )


def test_term_report_is_single_file_overwritten_on_rerun(spark, inputs, tmp_path):
    report = tmp_path / "out" / "report.txt"
    jobs.build_term_report(spark, *inputs, str(report), k=3)
    assert jobs.build_term_report(spark, *inputs, str(report), k=2) == (6, 2)
    assert report.read_text() == CATEGORY_LINES + "apple blue red sky\n"
    assert [path.name for path in report.parent.iterdir() if path.is_dir()] == [
        "report.txt.counts"
    ]
    assert load_term_report(spark, str(report)).count() == 10

    jobs.score_count_files(spark, f"{report}.counts", str(tmp_path / "scores.txt"), k=2)
    assert (tmp_path / "scores.txt").read_text() == CATEGORY_LINES


def test_output_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    ranked_df = make_df(
        spark, "category string, term string, term_rank int, chi2 double", []
    )
    with pytest.raises(IsADirectoryError):
        write_term_report(ranked_df, str(tmp_path))
    for path in (tmp_path, tmp_path / "precious.txt"):
        with pytest.raises(FileExistsError):
            write_lines(ranked_df.select("term"), str(path), "terms")
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_overwrite_requires_matching_output_type(spark, tmp_path):
    lines_df = make_df(spark, SCHEMAS["review_lines"], [(1, "dump", "{}")])
    spark.range(3).write.parquet(f"{tmp_path}/foreign")
    for _ in range(2):
        write_lines(lines_df.select("raw_line"), f"{tmp_path}/dump", "dump")
    for folder in ("foreign", "dump"):
        with pytest.raises(FileExistsError, match="not the ingestion output"):
            ingest_dump(lines_df, f"{tmp_path}/{folder}")
    assert spark.read.parquet(f"{tmp_path}/foreign").count() == 3
    assert spark.read.text(f"{tmp_path}/dump").count() == 1


def test_rerun_succeeds_after_interrupted_write(spark, tmp_path):
    # Simulate the partial output left by an application that crashes before committing.
    attempt_dir = tmp_path / "_temporary" / "0" / "task_1"
    attempt_dir.mkdir(parents=True)
    (attempt_dir / "part-00000.txt").write_text("half a li")
    write_lines(make_df(spark, "line string", [("whole",)]), str(tmp_path), "terms")
    assert_same_rows(spark.read.text(str(tmp_path)), [("whole",)])


def test_occurrence_report_counts_repeats_and_single_letters(spark, inputs, tmp_path):
    jobs.build_occurrence_report(spark, *inputs, str(tmp_path / "out"), k=1)
    lines = [
        line
        for part in tmp_path.glob("out/part-*")
        for line in part.read_text().splitlines()
    ]
    score_lines = ["X\t1\tred\t1.066667", "Y\t1\tblue\t2.666667", "Z\t1\tw\t2.250000"]
    assert sorted(lines) == ["DICT\tblue", "DICT\tred", "DICT\tw", *score_lines]


def test_count_files_round_trip_special_categories_and_terms(spark, tmp_path):
    names = [*CATEGORIES, "line\nbreak\r", "back\\slash", "\x00", "\ufeffmark"]
    documents_df = as_documents(
        make_reviews(spark, [(name, "null \ufeffword nan") for name in names])
    )
    counts = count_terms_in_one_pass(documents_df)
    write_counts(counts, str(tmp_path))
    loaded_counts = read_counts(spark, str(tmp_path))
    assert_same_rows(loaded_counts.tagged(), counts.tagged())
    assert_same_rows(rank_terms(loaded_counts), rank_terms(counts))


def test_scoring_resumes_only_from_committed_token_store(spark, inputs, tmp_path):
    store, baseline, resumed = (
        str(tmp_path / name) for name in ("store", "whole", "resumed")
    )
    jobs.score_through_token_store(spark, *inputs, store, baseline)
    assert ("_", "X", []) in read_token_store(spark, store).collect()

    jobs.score_through_token_store(
        spark, "gone", "gone", store, resumed, skip_tokenizing=True
    )
    for output in (jobs.TOP_TERMS_OUTPUT, jobs.VOCABULARY_OUTPUT):
        assert_same_rows(
            *(spark.read.parquet(f"{run}/{output}") for run in (resumed, baseline))
        )

    (tmp_path / "store" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="missing or unfinished"):
        jobs.score_through_token_store(
            spark, *inputs, store, resumed, skip_tokenizing=True
        )


def test_count_merge_is_crash_safe_and_idempotent(spark, lists, tmp_path, monkeypatch):
    def make_dump_lines(*indices):
        rows = [(index, f"file-{index}", CORPUS_LINES[index]) for index in indices]
        return make_df(spark, SCHEMAS["review_lines"], rows)

    def fail_on_merged_files_write(log, changes, batch):
        if log.folder.endswith("merged_files"):
            raise InterruptedError
        original_write(log, changes, batch)

    store = TermCountStore(spark, str(tmp_path), lists.stopwords)
    original_write = ChangeLog.write
    store.start_with(make_reviews(spark, CORPUS[:3]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ChangeLog, "write", fail_on_merged_files_write)
        store.merge(make_dump_lines(5))
    assert store.counts().total.first().review_count == 3

    store.merge(make_dump_lines(3, 4))
    store.start_with(make_reviews(spark, CORPUS[:3]))
    store.merge(make_dump_lines(4, 5))
    store.merge(make_dump_lines(3))
    expected = count_terms(as_documents(make_reviews(spark, CORPUS)), lists.stopwords)
    assert_same_rows(store.counts().tagged(), expected.tagged())
    assert_same_rows(store.merged_files(), [("file-3",), ("file-4",), ("file-5",)])
