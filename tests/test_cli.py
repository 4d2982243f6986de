"""Test the CLI on a small synthetic dump."""

import json

import pytest

from starsift.cli import COMMANDS, build_parser, run
from starsift.jobs.moderation import scan_table
from tests.support import assert_same_rows


@pytest.fixture
def starsift(spark):
    return lambda *args: run(spark, build_parser().parse_args(map(str, args)))


@pytest.fixture
def dump(tmp_path):
    reviews = 6 * [("fruit", "darn apple pear"), ("weather", "good sky")]
    lines = [
        json.dumps({"category": c, "reviewText": t, "reviewerID": c})
        for c, t in reviews
    ]
    (tmp_path / "dump.json").write_text("\n".join(lines))
    return tmp_path / "dump.json"


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_merge_and_score_counts(starsift, dump, lists_dir, tmp_path):
    counts_path = tmp_path / "counts"
    scores_path = tmp_path / "scores.txt"
    starsift(
        "merge-counts",
        dump,
        f"{lists_dir}/stopwords.txt",
        tmp_path / "store",
        counts_path,
    )
    starsift("score-counts", counts_path, scores_path, "--k", 1)
    assert scores_path.read_text() == "fruit\tpear:12.0000\nweather\tsky:12.0000\n"


def test_train_and_predict(spark, starsift, dump, lists_dir, tmp_path):
    starsift(
        "train", dump, f"{lists_dir}/stopwords.txt", tmp_path / "model", "--sample", 1
    )
    starsift("predict", dump, tmp_path / "model", tmp_path / "out")
    assert (
        spark.read.parquet(f"{tmp_path}/out").where("category = prediction").count()
        == 12
    )


def test_stage_moderate_and_query_dump(spark, starsift, dump, lists_dir, tmp_path):
    inbox_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    banned_dir = tmp_path / "banned"
    (tmp_path / "edited.txt").write_text("darn\n")
    starsift("stage", dump, inbox_dir)
    starsift("publish-stopwords", tmp_path / "edited.txt", tmp_path / "v")
    starsift("stage", dump, inbox_dir, "--dump-id", "another")
    starsift(
        "moderate",
        inbox_dir,
        lists_dir,
        output_dir,
        tmp_path / "p",
        "--stopword-folder",
        tmp_path / "v",
    )
    starsift("folders-in-use", output_dir)
    starsift(
        "--save",
        banned_dir,
        "scan",
        output_dir,
        "reviewers",
        "--where",
        "status = 'banned'",
    )
    assert_same_rows(spark.read.parquet(str(banned_dir)), [("fruit", 6, "banned")])
    assert scan_table(spark, str(output_dir), "flags").count() == 24


def test_uploads_are_moderated_from_notifications_and_traced_by_key(
    spark, starsift, dump, lists_dir, tmp_path
):
    reviews_dir = tmp_path / "reviews"
    feed_dir = tmp_path / "feed"
    output_dir = tmp_path / "out"
    starsift("upload", dump, reviews_dir, feed_dir)
    starsift("notify", "unknown", feed_dir, "--producer", "by-hand")
    starsift(
        "moderate-notified",
        feed_dir,
        reviews_dir,
        lists_dir,
        output_dir,
        tmp_path / "progress",
    )
    key = scan_table(spark, str(output_dir), "flags", "is_profane").first().review_id
    (tmp_path / "keys").write_text(f"{key}\nunknown\n")
    starsift(
        "--save",
        tmp_path / "traced",
        "trace",
        f"@{tmp_path}/keys",
        reviews_dir,
        output_dir,
    )
    trace_df = spark.read.parquet(f"{tmp_path}/traced").select(
        "finding", "unpolite_count"
    )
    assert_same_rows(trace_df, [("moderated", 6), ("absent", None)])


@pytest.mark.parametrize("command", ["predict", "active-terms"])
def test_non_training_commands_reject_sample_option(command, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([command, "a", "b", "c", "--sample", "0.1"])
    assert "unrecognized arguments: --sample" in capsys.readouterr().err
