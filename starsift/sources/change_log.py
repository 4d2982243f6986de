"""Incrementally updated tables backed by a merge-on-read change log.

Each batch writes only its own changes to a journal, and readers merge them, so replaying a batch is
idempotent. Every four batches are compacted into a snapshot, every four snapshots into a larger
one, and so on. The number of folders to read and the number of times a row is rewritten therefore
grow only logarithmically with the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass, replace
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsift.filesystem import (
    exists,
    is_complete,
    is_empty_path,
    join_path,
    make_folder,
    qualify_path,
    get_total_bytes,
    subfolders,
)
from starsift.operators.ranking import latest_per_key
from starsift.sources.buckets import Buckets
from starsift.sources.journal import BULK_WRITER, Batch, Journal
from starsift.sources.journal_source import batch_name

SNAPSHOT_FACTOR = 4

_SNAPSHOT = "snapshot"
_BUCKETS_MARK = "_buckets-"
_COPY_MARK = "_copy-of-"


def _snapshot_span(number: int) -> int:
    """Return how many batches the snapshot before batch ``number`` covers, or 1 if none is due."""
    span = 1
    while number and number % (span * SNAPSHOT_FACTOR) == 0:
        span *= SNAPSHOT_FACTOR
    return span


def _covering_folders(writer: str, end: int, start: int = 0) -> list[str]:
    """Return the batch and snapshot folders that cover the batch range ``[start, end)``."""
    number = end - 1
    names = [batch_name(writer, number)]
    while number > start:
        span = _snapshot_span(number)
        name_args = (number, _SNAPSHOT) if span > 1 else (number - 1,)
        names.append(batch_name(writer, *name_args))
        number -= span
    return names


@dataclass(frozen=True)
class ChangeLog(Journal):
    """A journal of changes that ``fold`` merges into the current table state.

    Set ``single_writer`` to reject a second writer where duplicate changes would be double-counted.
    """

    fold: Callable[[DataFrame], DataFrame] = lambda changes_df: changes_df
    single_writer: bool = False

    def write(self, changes_df: DataFrame, batch: Batch | None = None) -> None:
        """Write a batch like :meth:`append`, but overwrite a writer's last batch on replay."""
        self._store(changes_df.select(self.columns), self._in_turn(batch))

    def folders_in_use(self) -> list[str]:
        """Return the folders needed to read the table, without superseded batches and snapshots."""
        return list(map(self._path, self._names_in_use()))

    def bytes_in_use(self) -> int:
        """Return the total size of :meth:`folders_in_use` in bytes."""
        return get_total_bytes(self.spark, *self.folders_in_use())

    def changes(self, without: Batch | None = None) -> DataFrame:
        """Return the unmerged changes. Pass a writer's last batch as ``without`` to exclude it."""
        return self._read(self._names_in_use(without))

    def read(self, without: Batch | None = None) -> DataFrame:
        """Return the current table state."""
        return self.fold(self.changes(without))

    def check_copy_target(self, folder: str) -> None:
        """Raise unless ``folder`` is empty or is marked as a copy of the current table state."""
        if not (
            is_empty_path(self.spark, folder)
            or exists(self.spark, self._copy_mark(folder))
        ):
            raise FileExistsError(
                f"{folder} is not a copy of the present {self.folder}"
            )

    def copy_to(self, folder: str) -> ChangeLog:
        """Copy the current rows to a new table as one batch. A completed copy is not rewritten."""
        target = self._begin_copy(folder)
        if self._names_in_use():
            target.append(self.changes(), Batch(BULK_WRITER, 0))
        return target

    def _begin_copy(self, folder: str) -> ChangeLog:
        self.check_copy_target(folder)
        make_folder(self.spark, self._copy_mark(folder))
        return replace(self, folder=folder)

    def _copy_mark(self, folder: str) -> str:
        state = qualify_path(self.spark, self.folder), sorted(self._names_in_use())
        return join_path(
            folder, _COPY_MARK + sha256(repr(state).encode()).hexdigest()[:32]
        )

    def _names_in_use(self, without: Batch | None = None) -> list[str]:
        ends = map(self.next_batch, self.writers())
        excluded_name = without and batch_name(*without)
        names = (name for end in ends if end.number for name in _covering_folders(*end))
        return [name for name in names if name != excluded_name]

    def _read(self, names: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*map(self._path, names))

    def _store(self, df: DataFrame, batch: Batch) -> None:
        if self.single_writer and set(self.writers()) - {batch.writer}:
            raise RuntimeError(
                f"{self.folder} belongs to another job or progress folder"
            )
        span = _snapshot_span(batch.number)
        snapshot = batch_name(*batch, _SNAPSHOT)
        if span > 1 and not is_complete(self.spark, self._path(snapshot)):
            folders_to_compact = _covering_folders(*batch, start=batch.number - span)
            self._write(self.fold(self._read(folders_to_compact)), snapshot)
        super()._store(df, batch)


@dataclass(frozen=True)
class BucketedLog(ChangeLog):
    """A change log stored in :class:`Buckets` by ``key``, whose ``fold`` works per key.

    Each batch is merged before it is stored, so frequent updates to one key do not skew its bucket.
    Set ``many_rows_per_key`` if the merge keeps multiple rows per key, so that several tasks can
    write a hot bucket.

    The bucket count is fixed to the session's shuffle partition count at the first write.
    """

    _: KW_ONLY
    key: str
    many_rows_per_key: bool = False

    def read_around(self, keys: DataFrame, without: Batch | None = None) -> DataFrame:
        """Return the current rows, pruned to ``keys`` only if they are few for the table's size."""
        names = self._names_in_use(without)
        changes_df = self._read(names)
        if names:
            changes_df = self._buckets().narrow(changes_df, keys, self.bytes_in_use)
        return self.fold(changes_df)

    def fetch(self, keys: DataFrame, without: Batch | None = None) -> DataFrame:
        """Return the current rows for ``keys``, a single-column DataFrame that is evaluated twice.

        A small key set reads only the matching Parquet pages. A large one is shuffled to match the
        buckets, so the table itself is not shuffled.
        """
        df = self.read_around(keys, without)
        return df.join(keys.toDF(self.key).distinct(), self.key, "left_semi").select(
            df.columns
        )

    def copy_to(self, folder: str, bucket_count: int | None = None) -> ChangeLog:
        """Copy like :meth:`ChangeLog.copy_to`, optionally rebucketing to ``bucket_count``."""
        marker = f"{_BUCKETS_MARK}{bucket_count or self._buckets().count}"
        self._begin_copy(folder)
        other_folders = set(subfolders(self.spark, folder)) - {marker}
        if any(name.startswith(_BUCKETS_MARK) for name in other_folders):
            raise FileExistsError(f"{folder} was begun with another number of buckets")
        make_folder(self.spark, join_path(folder, marker))
        return super().copy_to(folder)

    def _buckets(self) -> Buckets:
        """Return the table's bucket layout, initializing it if the table is new."""
        names = subfolders(self.spark, self.folder)
        if not names:
            names = [
                _BUCKETS_MARK + self.spark.conf.get("spark.sql.shuffle.partitions")
            ]
            make_folder(self.spark, self._path(names[0]))
        markers = [name for name in names if name.startswith(_BUCKETS_MARK)]
        if len(markers) != 1:
            raise RuntimeError(
                f"{self.folder} is not a table with one number of buckets"
            )
        return Buckets(self.key, int(markers[0].removeprefix(_BUCKETS_MARK)))

    def _store(self, df: DataFrame, batch: Batch) -> None:
        super()._store(self.fold(df), batch)

    def _write(self, df: DataFrame, name: str) -> None:
        buckets = self._buckets()
        if self.many_rows_per_key:
            partitioned_df = df.hint("rebalance", buckets.count, self.key)
        else:
            # Spark skips this shuffle if the merge already produced the same partitioning.
            partitioned_df = df.repartition(buckets.count, self.key)
        buckets.write(partitioned_df, self._path(name))

    def _read(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return super()._read(names)
        return self._buckets().read(self.spark, self.schema, self.folder, names)


def upsert_table(
    spark: SparkSession,
    folder: str,
    schema: str,
    keys: Sequence[str],
    version: Sequence[str],
) -> BucketedLog:
    """Return an upsert table that keeps the row with the highest ``version`` for each key.

    Arrival order does not matter. The table is bucketed by the first column in ``keys``.
    """
    merge = partial(latest_per_key, keys=keys, version=version)
    return BucketedLog(
        spark, folder, schema, merge, key=keys[0], many_rows_per_key=len(keys) > 1
    )


def counter_table(
    spark: SparkSession, folder: str, schema: str, keys: Sequence[str], count_col: str
) -> ChangeLog:
    """Return a table that sums the signed deltas in ``count_col`` per key, dropping zero totals."""

    def sum_deltas(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.sum(count_col).alias(count_col))
            .where(col(count_col) != 0)
        )

    return ChangeLog(spark, folder, schema, sum_deltas, single_writer=True)


def term_count_table(spark: SparkSession, folder: str) -> ChangeLog:
    """Return a counter table for the output of ``aggregate_term_counts``."""
    schema = "category string, term string, review_count bigint"
    return counter_table(spark, folder, schema, ["category", "term"], "review_count")
