"""A journal of sequentially numbered batches, stored as plain Parquet folders.

Each writer, such as all bulk jobs together or one stream with one checkpoint location, numbers its
batches in its own folder. As a result, writers need no locking, incomplete batches are invisible,
and readers discover new batches without rescanning those already consumed.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.filesystem import (
    folder_uri,
    is_complete,
    join_path,
    make_folder,
    subfolders,
)
from starsift.sources.journal_source import (
    JournalSource,
    batch_name,
    is_writer,
    iter_batch_numbers_desc,
)
from starsift.sources.outputs import overwrite_writer

BULK_WRITER = "bulk"
# Cap the micro-batch size when processing a backlog to limit reprocessing after a failure.
MAX_BATCH_BYTES = 256 * 2**30


class Batch(NamedTuple):
    """A batch identifier: the writer and its 0-based batch number."""

    writer: str
    number: int


@dataclass(frozen=True)
class Journal:
    """Batches of rows with a fixed ``schema``. Only one job at a time may use a writer name."""

    spark: SparkSession
    folder: str
    schema: str

    @property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return StructType.fromDDL(self.schema).fieldNames()

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append a writer's next batch, defaulting to the next bulk batch.

        Replaying a committed batch is a no-op, because a stream may be reading it.
        """
        batch = self._in_turn(batch)
        if not is_complete(self.spark, self._path(batch_name(*batch))):
            self._store(df.select(self.columns), batch)

    def next_batch(self, writer: str = BULK_WRITER) -> Batch:
        """Return the batch that follows the writer's last committed batch."""
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", writer):
            raise ValueError(
                f"name a writer with letters, digits, - and _, not {writer!r}"
            )
        for number in iter_batch_numbers_desc(
            partial(subfolders, self.spark), self._path(writer)
        ):
            if is_complete(self.spark, self._path(batch_name(writer, number))):
                return Batch(writer, number + 1)
        return Batch(writer, 0)

    def writers(self) -> list[str]:
        """Return the names of all writers that have started a batch."""
        return list(filter(is_writer, subfolders(self.spark, self.folder)))

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read one committed batch, with input partitions determined only by size."""
        return self.spark.read.schema(self.schema).parquet(
            self._path(batch_name(*batch))
        )

    def stream(self, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Stream all existing and future rows. Triggers never rescan consumed batches."""
        make_folder(self.spark, self.folder)
        # A query mutates its source's registration without locking, so register one per stream.
        source = type(f"starsift_journal_{uuid.uuid4().hex}", (JournalSource,), {})
        self.spark.dataSource.register(source)
        reader = self.spark.readStream.format(source.name()).schema(self.schema)
        return reader.load(
            uri=folder_uri(self.spark, self.folder), max_bytes=max_batch_bytes
        )

    def _in_turn(self, batch: Batch | None) -> Batch:
        """Validate that ``batch`` is its writer's next or last; default to the next bulk batch."""
        if batch is None:
            return self.next_batch()
        (writer, number), expected = batch, self.next_batch(batch.writer).number
        if number not in (expected - 1, expected):
            raise RuntimeError(
                f"{self.folder} expects batch {expected} of {writer}, not {number}"
            )
        return batch

    def _path(self, name: str) -> str:
        return join_path(self.folder, name)

    def _store(self, df: DataFrame, batch: Batch) -> None:
        self._write(df, batch_name(*batch))

    def _write(self, df: DataFrame, name: str) -> None:
        overwrite_writer(df).parquet(self._path(name))
