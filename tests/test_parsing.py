"""Tests for parsing valid and malformed JSON lines. The malformed lines are synthetic."""

import gzip
import json
import random

from starsift.jobs.ingestion import ingest_dump
from starsift.operators.parsing import error_counts, good_reviews, profile_fields
from starsift.sources.dumps import read_numbered_dump
from starsift.sources.tables import SCHEMAS
from tests import brute_force
from tests.awkward import JSON_LINES
from tests.support import assert_same_rows, rows_of, make_df


def make_review_lines(spark, lines):
    rows = [(line_no, "dump.json", line) for line_no, line in enumerate(lines)]
    return make_df(spark, SCHEMAS["review_lines"], rows)


def expected_reviews(lines):
    documents = enumerate(map(brute_force.json_object, lines))
    return [
        (line_no, "dump.json", *brute_force.review_fields(document))
        for line_no, document in documents
        if document is not None
    ]


def test_ingestion_parses_valid_lines_and_preserves_malformed_lines(spark, tmp_path):
    stored = ingest_dump(make_review_lines(spark, JSON_LINES), str(tmp_path / "out"))
    assert_same_rows(stored.reviews, expected_reviews(JSON_LINES))
    rows = rows_of(make_review_lines(spark, JSON_LINES))
    malformed = [row for row in rows if brute_force.json_object(row[-1]) is None]
    assert_same_rows(stored.bad_lines, malformed)


def test_parsing_fuzzed_lines_matches_strict_parser(spark):
    rng = random.Random(3)

    def mutate(line):
        pos = rng.randint(0, len(line))
        insertion = rng.choice(
            ['"', "\\", ",", "{", "}", "[", "]", ":", " ", "1", ".", "e", ""]
        )
        return line[:pos] + insertion + line[pos + rng.randint(0, 2) :]

    lines = [mutate(rng.choice(JSON_LINES)) for _ in range(20_000)]
    assert_same_rows(
        good_reviews(make_review_lines(spark, lines)), expected_reviews(lines)
    )
    ((_, total, processed, _, _),) = rows_of(
        error_counts(make_review_lines(spark, lines))
    )
    assert (total, processed) == (len(lines), len(expected_reviews(lines)))


def test_very_long_text_with_many_escapes_is_not_truncated(spark):
    body = 'line "one"\n' * 200_000
    reviews = good_reviews(
        make_review_lines(spark, [json.dumps({"reviewText": body})]), "review_text"
    )
    assert reviews.first().review_text == body


def test_deep_nesting_and_long_numbers_in_unknown_fields_are_valid(spark):
    extras = [
        "[" * 20_000 + "]" * 20_000,
        '{"a":' * 1_100 + "1" + "}" * 1_100,
        "9" * 1_200,
    ]
    lines = [f'{{"extra": {extra}, "summary": "s"}}' for extra in extras]
    reviews = good_reviews(make_review_lines(spark, lines), "summary")
    assert rows_of(reviews.select("summary")) == [("s",)] * 3


def test_field_profile_counts_last_value_of_duplicate_key(spark):
    lines = [
        '{"a": 1, "a": "1", "b": {"c": null}}',
        '{"a": null}',
        "{}",
        "{oops",
        '{"a": [1]}',
    ]
    assert_same_rows(
        profile_fields(make_review_lines(spark, lines)),
        [
            ("a", "string", 1, 1),
            ("a", "null", 1, 1),
            ("a", "array", 1, 1),
            ("b", "object", 1, 3),
        ],
    )


def test_lines_are_numbered_per_file_across_splits(spark, tmp_path, configure):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 400)]
    (tmp_path / "plain.json").write_text("\n".join(lines) + "\n")
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(b"one\rstill one\ntwo"))
    configure("spark.sql.files.maxPartitionBytes", "500")
    actual = [
        (name, line_no, line)
        for line_no, name, line in rows_of(read_numbered_dump(spark, str(tmp_path)))
    ]
    plain_rows = [
        ("plain.json", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    gzip_rows = [("packed.json.gz", 1, "one\rstill one"), ("packed.json.gz", 2, "two")]
    assert_same_rows(actual, plain_rows + gzip_rows)
