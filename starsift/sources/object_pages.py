"""Paginated object store listing that runs in parallel even when all keys are in one folder.

An object store returns keys in sorted order, one page at a time, starting after any given key. Each
task lists one key range. If it reaches the page limit, it splits the remainder into smaller ranges
based on the keys seen so far and defers them to the next pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from importlib import import_module
from itertools import pairwise
from os.path import commonprefix
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starsift.operators.layout import union_tables
from starsift.sources.object_files import Batches, repartition_for_io
from starsift.workspace import materialize

PAGES_PER_RANGE = 100
MAX_SPLIT_POINTS = 1_000

_FIRST_SURROGATE = 0xD800
# Each row is either an object or a pending key range ``(object_name, until]``.
_ROW_SCHEMA = (
    "object_name string, modified_at timestamp, size_bytes bigint, until string"
)
_ARROW_ROW_SCHEMA = pa.schema(
    {
        "object_name": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "until": pa.string(),
    }
)


class StoredObject(NamedTuple):
    """Metadata for one object, with ``object_name`` relative to the folder being listed."""

    object_name: str
    modified_at: datetime
    size_bytes: int


Pager = Callable[[str], Iterator[Sequence[StoredObject]]]
"""Yields pages of all objects whose key sorts after the given key, in code-point order."""


def _s3_client() -> Any:
    return import_module("boto3").client("s3")


@dataclass(frozen=True)
class S3Pager:
    """A :data:`Pager` for an S3 folder. ``prefix`` must be empty or end with a slash."""

    bucket: str
    prefix: str
    connect: Callable[[], Any] = _s3_client

    def __call__(self, start_after: str) -> Iterator[list[StoredObject]]:
        client = self.connect()
        cursor = {"StartAfter": self.prefix + start_after}
        while cursor:
            page = client.list_objects_v2(
                Bucket=self.bucket, Prefix=self.prefix, **cursor
            )
            yield [
                StoredObject(
                    obj["Key"].removeprefix(self.prefix),
                    obj["LastModified"],
                    obj["Size"],
                )
                for obj in page.get("Contents", [])
            ]
            cursor = page["IsTruncated"] and {
                "ContinuationToken": page["NextContinuationToken"]
            }


def _choose_split_points(
    first: str, last: str, until: str | None, alphabet: Collection[str]
) -> list[str]:
    """Return split points for the remaining key range between ``last`` and ``until``.

    The keys already listed, ``first`` to ``last``, indicate the common prefix length of one task's
    keys. Each prefix of ``last`` up to that length is extended with every character in the observed
    ``alphabet``, and with a few exponentially spaced code points above it.
    """
    code_points = (ord(max(alphabet)) + 4**exponent for exponent in range(8))
    extra_chars = [
        chr(code_point) for code_point in code_points if code_point < _FIRST_SURROGATE
    ]
    lengths = range(len(commonprefix([first, last])) + 1)
    candidates = sorted(
        {last[:n] + char for n in lengths for char in (*alphabet, *extra_chars)}
    )
    in_range = [
        key for key in candidates if key > last and (until is None or key < until)
    ]
    return in_range[:: math.ceil(len(in_range) / MAX_SPLIT_POINTS) or 1]


def list_range(
    pager: Pager, start_after: str, until: str | None, max_pages: int
) -> Batches:
    """Yield objects in ``(start_after, until]``, then pending ranges if ``max_pages`` is hit."""
    first, alphabet = None, set()
    for n_pages, page in enumerate(filter(None, pager(start_after)), start=1):
        in_range = [obj for obj in page if until is None or obj.object_name <= until]
        yield pa.RecordBatch.from_pylist(
            [obj._asdict() for obj in in_range], _ARROW_ROW_SCHEMA
        )
        if len(in_range) < len(page):
            return
        first = first or page[0].object_name
        last = page[-1].object_name
        alphabet.update(*(obj.object_name for obj in page))
        if n_pages >= max_pages:
            ranges = pairwise(
                [last, *_choose_split_points(first, last, until, alphabet), until]
            )
            pending_ranges = [
                {"object_name": start, "until": end} for start, end in ranges
            ]
            yield pa.RecordBatch.from_pylist(pending_ranges, _ARROW_ROW_SCHEMA)
            return


def _list_ranges(pager: Pager, max_pages: int, ranges: Batches) -> Batches:
    for batch in ranges:
        for start_after, until in zip(
            batch["object_name"].to_pylist(), batch["until"].to_pylist()
        ):
            yield from list_range(pager, start_after, until, max_pages)


def list_pages(
    spark: SparkSession, pager: Pager, max_pages: int = PAGES_PER_RANGE
) -> DataFrame:
    """Return ``(object_name, modified_at, size_bytes)`` for every object.

    Each task holds at most one page in memory.
    """
    is_object = col("size_bytes").isNotNull()
    pass_dfs = []
    full_range = [lit("").alias("object_name"), lit(None).cast("string").alias("until")]
    ranges_df = spark.range(0, 1, 1, 1).select(full_range)
    while not ranges_df.isEmpty():
        listing_df = repartition_for_io(ranges_df).mapInArrow(
            partial(_list_ranges, pager, max_pages), _ROW_SCHEMA
        )
        pass_dfs.append(materialize(listing_df, "pages"))
        ranges_df = pass_dfs[-1].where(~is_object)
    return union_tables(*pass_dfs).where(is_object).drop("until")
