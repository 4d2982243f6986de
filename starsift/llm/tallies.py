"""Corpus-wide aggregation of hashed keys whose cardinality is close to the corpus's word count.

One Spark row per n-gram would shuffle many times the size of the corpus. Instead, rows are grouped
into blocks of a few megabytes. Each block pre-aggregates its keys and sends them as packed arrays,
one request per key range. The task for each range aggregates the requests and responds with only
the totals, in request order.

The numbers of blocks and ranges both grow with the corpus, so at scale a block cannot send to every
range. It sends to a few wide ranges instead. Each relay for a wide range aggregates a subset of the
senders, forwards requests to narrower ranges, and routes the responses back. A block or relay emits
each key once regardless of its frequency, so every task sends and receives a bounded number of
packets and there are no hot keys.

Blocks, ranges and relays have consecutive IDs and are assigned to shuffle partitions round-robin.
A task processes them one at a time, so its memory usage is bounded by their individual size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)

from starsift.llm.batches import Columns, arrow_schema, map_batches
from starsift.llm.storage import stored
from starsift.llm.words import group_offsets, argsort_and_group, inverse_indices

BLOCK_BYTES = 2 * 2**20
BYTES_PER_RANGE = 8 * 2**20
MAX_FAN_OUT = 1_024
SINGLE_RANGE_PARTITIONS = 1_024

_BLOCK_SCHEMA = "n_bytes bigint, rows binary"
_PACKET_SCHEMA = "sender int, key_range int, n_keys int, n_columns int, packed binary"
_RESPONSE_SCHEMA = f"{_PACKET_SCHEMA}, n_nonzero bigint"

KeyedValues = Callable[[pa.RecordBatch], tuple[np.ndarray, Sequence[np.ndarray]]]


def _pack(columns: np.ndarray) -> dict[str, object]:
    """Compress 64-bit columns, splitting them into byte planes so small values compress well."""
    planes = np.ascontiguousarray(columns).view(np.uint8).reshape(-1, 8).T.ravel()
    packed = pa.compress(planes, "zstd", asbytes=True)
    return {"n_columns": columns.shape[0], "n_keys": columns.shape[1], "packed": packed}


def _unpack(packet: dict) -> np.ndarray:
    shape = packet["n_columns"], packet["n_keys"]
    planes = pa.decompress(
        packet["packed"], 8 * shape[0] * shape[1], "zstd", asbytes=True
    )
    return (
        np.frombuffer(planes, np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.int64)
        .reshape(shape)
    )


def _serialize(batch: pa.RecordBatch) -> Columns:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return {"n_bytes": [batch.nbytes], "rows": [sink.getvalue().to_pybytes()]}


def _deserialize(rows: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(rows.as_py(), options=options).read_next_batch()


def _scatter_totals(
    totals: np.ndarray, order: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Map the totals of each distinct key back to every occurrence of that key."""
    return totals.take(inverse_indices(order, starts), axis=1)


def _build_requests(
    sender: int,
    keys: np.ndarray,
    values: Sequence[np.ndarray],
    combine: np.ufunc,
    n_ranges: int,
) -> Iterator[dict]:
    """Pre-aggregate ``values`` by key and yield one request packet per non-empty key range."""
    order, starts = argsort_and_group(keys)
    keys = keys[order[starts]]
    totals = [
        combine.reduceat(column[order], starts, dtype=np.int64) for column in values
    ]
    columns = np.stack([np.diff(keys, prepend=np.uint64(0)).view(np.int64), *totals])
    key_ranges = np.minimum(
        keys // np.uint64((2**64 - 1) // n_ranges), n_ranges - 1
    ).view(np.int64)
    range_starts = np.flatnonzero(np.diff(key_ranges, prepend=-1)).tolist()
    for start, end in pairwise([*range_starts, len(keys)]):
        columns[0, start] = keys.view(np.int64)[start]
        packet = _pack(columns[:, start:end])
        yield {"sender": sender, "key_range": int(key_ranges[start]), **packet}


def _packet_slices(packets: list[dict]) -> list[slice]:
    """Return each packet's slice of the concatenated keys."""
    bounds = group_offsets(np.array([packet["n_keys"] for packet in packets]))
    return [slice(*span) for span in pairwise(bounds.tolist())]


def _unpack_requests(packets: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Decode requests into their concatenated keys and an array with one row per value column."""
    spans = _packet_slices(packets)
    columns = np.empty((packets[0]["n_columns"], spans[-1].stop), np.int64)
    for packet, span in zip(packets, spans):
        columns[:, span] = _unpack(packet)
        np.cumsum(columns[0, span], out=columns[0, span])
    return columns[0].view(np.uint64), columns[1:]


def _build_responses(
    packets: list[dict], totals: np.ndarray, n_nonzero: int
) -> Iterator[dict]:
    """Yield each request's slice of ``totals``. Only the first response carries ``n_nonzero``."""
    for packet, span in zip(packets, _packet_slices(packets)):
        yield {
            **packet,
            **_pack(totals[:, span]),
            "n_nonzero": 0 if span.start else n_nonzero,
        }


def _emit_block_requests(
    keyed_values: KeyedValues,
    combine: np.ufunc,
    n_ranges: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, rows in zip(batch["block_id"].to_pylist(), batch["rows"]):
            packets = _build_requests(
                block_id, *keyed_values(_deserialize(rows)), combine, n_ranges
            )
            yield pa.RecordBatch.from_pylist(list(packets), schema)


def partition_count(n_ranges: int) -> int:
    """Return the number of shuffle partitions for ``n_ranges`` key ranges.

    Above ``SINGLE_RANGE_PARTITIONS``, partition count and size both grow with the square root of
    the data size: 100 TB yields about 110,000 partitions of 900 MB.
    """
    return min(n_ranges, math.isqrt(n_ranges * SINGLE_RANGE_PARTITIONS))


def _group_round_robin(rows: DataFrame, id_col: str, n_ranges: int) -> GroupedData:
    """Group by ``id_col``, assigning the groups to partitions round-robin."""
    return rows.repartitionById(partition_count(n_ranges), id_col).groupBy(id_col)


def _fan_out(n_ranges: int) -> int:
    """Return the lowest fan-out to reach ``n_ranges`` in as few levels as ``MAX_FAN_OUT`` allows."""
    n_levels = 1
    while MAX_FAN_OUT**n_levels < n_ranges:
        n_levels += 1
    return min(math.ceil(n_ranges ** (1 / n_levels)), MAX_FAN_OUT)


def _aggregate_requests(
    packets: DataFrame, combine: np.ufunc, n_ranges: int, n_leaf_ranges: int
) -> DataFrame:
    """Return responses to ``packets`` for ``n_ranges`` ranges, which split into ``n_leaf_ranges``.

    A relay reads its requests twice from the same shuffle, so each level stores the keys only once.
    """
    packet_schema = arrow_schema(_PACKET_SCHEMA)
    response_schema = arrow_schema(_RESPONSE_SCHEMA)
    relays_per_range = math.ceil(n_leaf_ranges / n_ranges)
    n_child_ranges = n_ranges * _fan_out(relays_per_range)

    def aggregate_range(request_table: pa.Table) -> pa.Table:
        requests = request_table.to_pylist()
        keys, values = _unpack_requests(requests)
        order, starts = argsort_and_group(keys)
        totals = np.stack(
            [combine.reduceat(column[order], starts) for column in values]
        )
        responses = _build_responses(
            requests,
            _scatter_totals(totals, order, starts),
            np.count_nonzero(totals[0]),
        )
        return pa.Table.from_pylist(list(responses), response_schema)

    def forward_requests(request_table: pa.Table) -> pa.Table:
        requests = request_table.to_pylist()
        child_requests = _build_requests(
            requests[0]["relay"], *_unpack_requests(requests), combine, n_child_ranges
        )
        return pa.Table.from_pylist(list(child_requests), packet_schema)

    def route_responses(request_table: pa.Table, response_table: pa.Table) -> pa.Table:
        requests = request_table.to_pylist()
        keys, values = _unpack_requests(requests)
        totals = BlockTotals(response_table.sort_by("key_range").to_pylist()).of(
            keys, len(values)
        )
        responses = _build_responses(
            requests, totals, sum(response_table["n_nonzero"].to_pylist())
        )
        return pa.Table.from_pylist(list(responses), response_schema)

    if relays_per_range == 1:
        return _group_round_robin(packets, "key_range", n_ranges).applyInArrow(
            aggregate_range, _RESPONSE_SCHEMA
        )
    relay_id = pmod(F.hash("sender"), lit(relays_per_range)) * n_ranges + col(
        "key_range"
    )
    n_relays = relays_per_range * n_ranges
    relays = _group_round_robin(
        packets.withColumn("relay", relay_id), "relay", n_relays
    )
    child_responses = _aggregate_requests(
        relays.applyInArrow(forward_requests, _PACKET_SCHEMA),
        combine,
        n_child_ranges,
        n_leaf_ranges,
    )
    return relays.cogroup(
        _group_round_robin(child_responses, "sender", n_relays)
    ).applyInArrow(route_responses, _RESPONSE_SCHEMA)


@dataclass(frozen=True)
class KeyAggregates:
    """Materialized response packets for all blocks."""

    packets: DataFrame

    def n_nonzero_keys(self) -> int:
        """Count the distinct keys with a nonzero total in the first value column."""
        return self.packets.agg(F.sum("n_nonzero")).first()[0] or 0


@dataclass(frozen=True)
class BlockTotals:
    """Response packets for a single block."""

    packets: list[dict]

    def of(self, keys: np.ndarray, n_columns: int = 1) -> np.ndarray:
        """Return one row of corpus-wide totals per value column.

        ``keys`` must be exactly the keys that the block sent.
        """
        parts = [np.empty((n_columns, 0), np.int64), *map(_unpack, self.packets)]
        return _scatter_totals(np.concatenate(parts, axis=1), *argsort_and_group(keys))


@dataclass(frozen=True)
class BlockStore:
    """Rows materialized in numbered blocks, so that every pass and retry sees the same blocks."""

    table: DataFrame
    n_ranges: int

    @classmethod
    def store(cls, rows: DataFrame, sized_by: str) -> BlockStore:
        """Materialize ``rows`` in blocks of bounded size, measured on the ``sized_by`` column."""
        return cls._numbered(
            map_batches(rows, _serialize, _BLOCK_SCHEMA, sized_by, BLOCK_BYTES)
        )

    @classmethod
    def _numbered(cls, blocks: DataFrame) -> BlockStore:
        """Materialize the blocks and assign them consecutive IDs.

        Only one row per non-empty partition is collected to the driver.
        """
        id_cols = {
            "writer": spark_partition_id(),
            "place": monotonically_increasing_id(),
        }
        table = stored(blocks.withColumns(id_cols), "blocks")
        partition_stats = table.groupBy("writer").agg(
            F.min("place"), F.count("*"), F.sum("n_bytes")
        )
        sorted_stats = sorted(partition_stats.collect())
        offsets = np.zeros(sorted_stats[-1].writer + 1 if sorted_stats else 1, np.int64)
        n_blocks = n_bytes = 0
        for partition_id, first_row_id, count, size in sorted_stats:
            offsets[partition_id] = n_blocks - first_row_id
            n_blocks = n_blocks + count
            n_bytes = n_bytes + size
        block_id = (col("place") + get(lit(offsets), col("writer"))).cast("int")
        n_cores = blocks.sparkSession.sparkContext.defaultParallelism
        n_ranges = max(n_cores, -(-n_bytes // BYTES_PER_RANGE))
        return cls(table.select(block_id.alias("block_id"), "rows"), n_ranges)

    def tally(
        self, keyed_values: KeyedValues, combine: np.ufunc = np.add
    ) -> KeyAggregates:
        """Aggregate the integer columns returned by ``keyed_values`` by key across all blocks.

        The keys must be uniformly distributed unsigned 64-bit hashes. Duplicates are allowed.
        """
        n_top_ranges = _fan_out(self.n_ranges)
        emit_requests = partial(
            _emit_block_requests,
            keyed_values,
            combine,
            n_top_ranges,
            arrow_schema(_PACKET_SCHEMA),
        )
        packets = self.table.mapInArrow(emit_requests, _PACKET_SCHEMA)
        return KeyAggregates(
            stored(
                _aggregate_requests(packets, combine, n_top_ranges, self.n_ranges),
                "tally",
            )
        )

    def map(
        self,
        func: Callable[..., Columns],
        aggregates: Sequence[KeyAggregates],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each block's rows and one :class:`BlockTotals` per aggregate."""
        result_schema = arrow_schema(schema)
        n_aggregates = len(aggregates)

        def process_block(block: pa.Table, response_table: pa.Table) -> pa.Table:
            totals = [BlockTotals([]) for _ in range(n_aggregates)]
            for packet in response_table.sort_by("key_range").to_pylist():
                totals[packet["tally_no"]].packets.append(packet)
            columns = func(_deserialize(block["rows"][0]), *totals)
            return pa.Table.from_pydict(columns, result_schema)

        tagged_packets = (
            aggregate.packets.withColumn("tally_no", lit(index))
            for index, aggregate in enumerate(aggregates)
        )
        blocks = _group_round_robin(self.table, "block_id", self.n_ranges)
        responses = _group_round_robin(
            reduce(DataFrame.unionByName, tagged_packets), "sender", self.n_ranges
        )
        return blocks.cogroup(responses).applyInArrow(process_block, schema)

    def rewrite(
        self,
        func: Callable[..., Columns],
        aggregates: Sequence[KeyAggregates],
        schema: str,
    ) -> BlockStore:
        """Apply ``func`` as in :meth:`map` and materialize each block's result as a new block.

        Both run in one Python UDF, since two chained UDFs would each hold a worker on every core.
        """
        row_schema = arrow_schema(schema)

        def rewrite_block(rows: pa.RecordBatch, *totals: BlockTotals) -> Columns:
            return _serialize(
                pa.RecordBatch.from_pydict(func(rows, *totals), row_schema)
            )

        return self._numbered(self.map(rewrite_block, aggregates, _BLOCK_SCHEMA))
