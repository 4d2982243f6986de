"""Small synthetic test corpora, including deliberately malformed texts."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row spans cleaned text_hash digest n_words n_tokens failures component_id rank bin epoch"
    " budget domain identity document offset held_out score anchors ids goes _slice odd.name"
).split()

_SYLLABLES = "ka lo mi nu pe ra si to vé zu an ber ción dö".split()


def words(seed: object, n: int) -> list[str]:
    """Generate ``n`` synthetic words deterministically from ``seed``."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def prose(seed: object, n: int) -> str:
    """Return the output of :func:`words` joined with spaces."""
    return " ".join(words(seed, n))


def random_text(seed: object, pieces: list[str], max_pieces: int) -> str:
    """Concatenate up to ``max_pieces`` randomly sampled ``pieces``."""
    rng = random.Random(str(seed))
    return "".join(rng.choices(pieces, k=rng.randint(0, max_pieces)))


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "One"),
    (9005, "a\x00b c\xa0d É \U0001f600 中文 x\x1cy"),
    (9006, "x" * 5_000),
    (9007, prose("long", 30_000)),
    (9008, prose("twice", 70)),
    (9008, prose("twice", 70)),
    (9009, prose("tie a", 60)),
    (9009, prose("tie b", 60)),
    (None, prose("no id", 60)),
    (-(2**63), prose("least", 60)),
    (2**63 - 1, prose("most", 60)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(id, text[, lang[, source]])`` rows and add conflicting columns."""
    padded = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    df = make_df(spark, SCHEMA, padded).coalesce(3)
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def split(text: str | None, lower_case: bool = False) -> list[bytes]:
    """Encode the text as UTF-8 and split it on ASCII whitespace."""
    data = (text or "").encode()
    return (data.lower() if lower_case else data).split()
