"""Synthetic edge-case inputs for the tests, many of them deliberately malformed."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starsift.sources.tables import SCHEMAS

FRAGMENTS = [
    *"abst 019 .,:-'_!?\"$%/\\(<^",
    *[
        "n't",
        "'s",
        "'ll",
        "...",
        "  ",
        "\t",
        "\n",
        "\r",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        "\u2028",
    ],
    *[
        "É",
        "e\u0301",
        "\u0663",
        "²",
        "ж",
        "語",
        "\U0001d400",
        "\U0001f600",
        "’",
        "€",
        "\ufeff",
    ],
    *[
        " good ",
        " GOOD ",
        " bad ",
        " not ",
        " very ",
        " barely ",
        " but ",
        " :) ",
        " null ",
    ],
    *[
        " darn ",
        " darns ",
        "darn",
        " dog gone ",
        " dog the gone ",
        " f*** ",
        "@!",
        " leaves ",
    ],
]

JSON_LINES = [
    "{}",
    ' \t{"reviewText": "padded"}\r',
    '{"reviewerID": 5, "asin": true, "summary": ["x"]}',
    '{"category": {"a": 1, "a": {"b": 1, "b": 2}}}',
    '{"overall": "5", "unixReviewTime": "7", "helpful": "[1, 2]", "reviewText": "5"}',
    '{"overall": 4, "unixReviewTime": 7.0, "helpful": [1.5, 2, 3]}',
    '{"overall": -1e-2, "unixReviewTime": 9223372036854775807}',
    '{"helpful": [9223372036854775808, -4]}',
    '{"overall": -1e999}',
    '{"helpful": [], "overall": null, "reviewTime": "true"}',
    '{"helpful": ["1", [2]], "reviewtext": "wrong case", "nested": {"summary": "hidden"}}',
    '{"summary": "first", "summary": "second", "asin": "kept?", "asin": null}',
    r'{"summary": "\"quoted\" \\ \n 😀 \/", "reviewText": "ends in \\", "": 1}',
    '{"end": true, "items": [], "damaged": "no", "category": ""}',
    "",
    "  ",
    "null",
    "7",
    '"text"',
    "[{}]",
    "{oops",
    '{"summary": "cut',
    '{"summary": "a"} trailing',
    '{"summary": "a"}{"summary": "b"}',
    '{"summary": "a"},{"summary": "b"}',
    '{"summary": "a"},{"end":true}]}',
    '{"summary": "a",}',
    "{'summary': 'a'}",
    '{"overall": NaN}',
    '{"overall": 01}',
    '{"other": [1,,2]}',
    r'{"summary": "bad \q escape"}',
    r'{"other": "bad \q escape", "summary": "x"}',
    '{"summary": "raw \t tab"}',
    '{"other": "raw \t tab"}',
    '{"summary": "a"} // note',
    '\xa0{"summary": "a"}',
]

CATEGORIES = [
    None,
    "",
    " pad ",
    "a.b",
    "tab\there",
    '"quoted"',
    "100%25",
    "null",
    "*",
    "#x",
    "語",
]
FIRST_ID = 2**62


def random_texts(count: int, seed: int = 7) -> list[str | None]:
    """Return null, empty and blank texts followed by random concatenations of ``FRAGMENTS``."""
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(count - 3)
    ]
    return [None, "", " \n", *texts]


def _edge_case_rows() -> dict[str, list[dict]]:
    rng = random.Random(11)
    texts = random_texts(240)
    reviews = [
        {
            "review_no": FIRST_ID + index,
            "reviewer_id": rng.choice([None, "", "ann", "Ann", "bo_b"]),
            "asin": rng.choice([None, "", "p1"]),
            "review_text": text,
            "summary": rng.choice(texts),
            "overall": rng.choice([None, 0.0, 1.0, 2.5, 3.0, 5.0, 7.0, float("nan")]),
            "unix_review_time": rng.choice([None, -1, 5]),
            "category": rng.choice(CATEGORIES),
        }
        for index, text in enumerate(texts)
    ]
    json_keys = {"reviewer_id": "reviewerID", "review_text": "reviewText"}
    body_fields = ("reviewer_id", "review_text", "summary", "category")
    bodies = JSON_LINES + [
        json.dumps({json_keys.get(name, name): review[name] for name in body_fields})
        for review in reviews
    ]
    # The uploads span a stopword list update and a daylight saving time transition.
    start = datetime(2025, 3, 8, 9, tzinfo=timezone.utc)
    uploads = [
        {
            "upload_id": FIRST_ID + index,
            "object_key": rng.choice(
                ["", " key", "KEY", f"key-{index % 90}", f"own-{index}"]
            ),
            "uploaded_at": start
            + timedelta(hours=index * 7 % 25, microseconds=-(index % 2)),
            "body": body,
        }
        for index, body in enumerate(bodies)
    ]
    return {
        "reviews": reviews,
        "review_lines": [
            {"line_id": FIRST_ID + index, "file_name": "odd file#1", "raw_line": body}
            for index, body in enumerate(bodies)
        ],
        "review_uploads": uploads + uploads[::5],
        "lookup_requests": [
            {"request_id": FIRST_ID + index, "store_name": store, "lookup_key": key}
            for index, (store, key) in enumerate(
                [
                    ("reviews", ""),
                    ("Reviews", "KEY"),
                    ("profanity", "ann"),
                    ("sentiment", None),
                ]
            )
        ],
        "profanity_words": [
            {"entry": entry} for entry in ("Darn", "dog gone", "f***", "@!", "\\")
        ],
    }


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Copy the tables, prepending and appending edge-case rows."""
    extra_rows = _edge_case_rows()
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(extra_rows.get(name, []), schema=table.schema)
        midpoint = edge_cases.num_rows // 2
        combined = pa.concat_tables(
            [edge_cases[:midpoint], table, edge_cases[midpoint:]]
        )
        pq.write_table(combined, target_dir / f"{name}.parquet")


def write_emptied_tables(
    source_dir: str, target_dir: Path, empty_tables: set[str]
) -> None:
    """Copy the tables, keeping only the schema of those named in ``empty_tables``."""
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table[:0] if name in empty_tables else table, target_dir / f"{name}.parquet"
        )
