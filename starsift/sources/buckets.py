"""Read and write Parquet directories bucketed and sorted by a single key.

A key maps to the same bucket in every directory, so aggregations and joins on it avoid a shuffle,
and filters on it benefit from bucket pruning. Within each bucket, rows are sorted by a hash of the
key, so Parquet's page index can skip pages that cannot contain it.

Spark reads bucketing metadata only from its catalog. Each directory is registered there only while
it is being written or a read plan is being built, so no persistent metastore is required.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, when, xxhash64

from starsift.filesystem import join_path, qualify_path
from starsift.sources.outputs import overwrite_writer

# Limits on pushdown filters built on the driver: filter count, keys per filter and bytes per key.
MAX_FILTERS = 32
MAX_FILTER_KEYS = 1_000
MAX_FILTER_KEY_BYTES = 1_024
PAGE_ROWS = 1_000
# Estimated cost of one key lookup in equivalent bytes scanned, as the driver plans each key in turn.
BYTES_PER_FETCH = 16 * 2**20

_SLOT, _SLOT_BITS = "_slot", 40
_IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, keeping its data files."""
    table_name = f"starsift_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _chunked(items: Sequence, size: int) -> Iterator[Sequence]:
    return (items[start : start + size] for start in range(0, len(items), size))


@dataclass(frozen=True)
class Buckets:
    """Bucketing spec that hashes the ``key`` column into ``count`` buckets."""

    key: str
    count: int

    def write(self, rows: DataFrame, folder: str) -> None:
        """Write or overwrite ``folder``. Each task writes one file per bucket it has rows for."""
        spark = rows.sparkSession
        writer = overwrite_writer(rows.withColumn(_SLOT, self._slot())).format(
            "parquet"
        )
        writer.option("parquet.page.row.count.limit", PAGE_ROWS)
        with _temp_external_table(spark) as table_name:
            bucketed_writer = writer.bucketBy(self.count, self.key).sortBy(_SLOT)
            bucketed_writer.saveAsTable(table_name, path=qualify_path(spark, folder))

    def read(
        self, spark: SparkSession, schema: str, root: str, names: Sequence[str]
    ) -> DataFrame:
        """Read the subdirectories ``names`` (at least one) of ``root`` as one bucketed table."""
        location = join_path(qualify_path(spark, root), "{" + ",".join(names) + "}")
        with _temp_external_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}, {_SLOT} bigint) USING parquet"
                f" CLUSTERED BY ({self.key}) SORTED BY ({_SLOT}) INTO {self.count} BUCKETS"
                " LOCATION :location",
                {"location": location},
            )
            return spark.table(table_name).drop(_SLOT)

    def narrow(
        self, rows: DataFrame, keys: DataFrame, get_table_bytes: Callable[[], int]
    ) -> DataFrame:
        """Filter a :meth:`read` result to ``keys`` if predicate pushdown is cheaper than a scan.

        Otherwise all rows are returned, so the caller must still join with ``keys``, a DataFrame
        with one string column. ``get_table_bytes`` is called only if the keys need several filters.
        Each filter covers a contiguous bucket range, so extra filters add few file reads. The union
        of several filtered scans loses its bucketing and may require a shuffle downstream.
        """
        key = col(self.key)
        key_bytes = when(octet_length(key) <= MAX_FILTER_KEY_BYTES, key.cast("binary"))
        lookup_keys = (
            keys.toDF(self.key).dropna().select(self._slot(), key_bytes).distinct()
        )
        max_keys = MAX_FILTER_KEYS
        key_rows = lookup_keys.take(max_keys + 1)
        if (
            len(key_rows) > max_keys
            and (key_budget := get_table_bytes() // BYTES_PER_FETCH) > max_keys
        ):
            max_keys = min(key_budget, MAX_FILTERS * MAX_FILTER_KEYS)
            key_rows = lookup_keys.take(max_keys + 1)
        if not key_rows:
            return rows.limit(0)
        if len(key_rows) > max_keys or any(value is None for _, value in key_rows):
            return rows
        chunks = _chunked(sorted(key_rows), MAX_FILTER_KEYS)
        return reduce(DataFrame.union, (self._filter(rows, chunk) for chunk in chunks))

    def _filter(
        self, rows: DataFrame, key_rows: Sequence[tuple[int, bytes]]
    ) -> DataFrame:
        """Build one filtered scan that prunes buckets by key and Parquet pages by slot."""
        # Parquet prunes pages per value for short IN lists, but only by min/max for long ones.
        chunk_size = max(
            int(rows.sparkSession.conf.get(_IN_FILTER_THRESHOLD_SETTING)), 1
        )
        slot_lists = (
            ", ".join(str(slot) for slot, _ in chunk)
            for chunk in _chunked(key_rows, chunk_size)
        )
        key_literals = ", ".join(f"string(X'{value.hex()}')" for _, value in key_rows)
        slot_predicate = " OR ".join(
            f"{_SLOT} IN ({slot_list})" for slot_list in slot_lists
        )
        return rows.where(f"{self.key} IN ({key_literals}) AND ({slot_predicate})")

    def _slot(self) -> Column:
        """Pack the bucket ID and key hash into one sort key with a disjoint range per bucket."""
        bucket_id = pmod(F.hash(self.key), lit(self.count)).cast("bigint")
        return bucket_id * 2**_SLOT_BITS + pmod(xxhash64(self.key), lit(2**_SLOT_BITS))
