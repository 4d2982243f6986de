"""Test corpus-wide aggregation against an in-memory reference, with and without relays."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from starsift.llm import tallies
from starsift.llm.tallies import BlockStore, partition_count
from starsift.llm.words import HashLists
from tests.support import assert_same_rows, physical_plan, rows_of, make_df

SCHEMA = "amount bigint, keys array<bigint>"
TOTALS_SCHEMA = "key bigint, amount bigint, one bigint"
N_RANGES = 8

_rng = random.Random(0)
KEYS = [0, -1, -(2**63), 2**63 - 1, *(_rng.getrandbits(64) - 2**63 for _ in range(600))]
ROWS = [(n % 5 - 1, [7, *_rng.choices(KEYS, k=n % 30)]) for n in range(120)] + [(9, [])]


def make_blocks(spark, rows):
    return BlockStore(
        BlockStore.store(make_df(spark, SCHEMA, rows), "keys").table, N_RANGES
    )


def amounts_and_ones(rows):
    keys = HashLists.from_arrow(rows["keys"])
    amounts = np.repeat(rows["amount"].to_numpy(), keys.sizes)
    return keys.items, [amounts, np.ones_like(amounts)]


def totals_of_keys(rows, totals):
    keys = HashLists.from_arrow(rows["keys"]).items
    amounts, ones = totals.of(keys, n_columns=2)
    return {"key": keys.view(np.int64), "amount": amounts, "one": ones}


@pytest.mark.parametrize("single_range_partitions", [N_RANGES, 1])
@pytest.mark.parametrize(
    "fan_out, combine", [(N_RANGES, np.add), (3, np.minimum), (2, np.add)]
)
def test_totals_do_not_depend_on_relays_or_partitions(
    spark, monkeypatch, fan_out, combine, single_range_partitions
):
    monkeypatch.setattr(tallies, "SINGLE_RANGE_PARTITIONS", single_range_partitions)
    monkeypatch.setattr(tallies, "BLOCK_BYTES", 1_000)
    monkeypatch.setattr(tallies, "MAX_FAN_OUT", fan_out)
    values_by_key = {}
    for amount, keys in ROWS:
        for key in keys:
            values_by_key.setdefault(key, []).append((amount, 1))
    expected = {
        key: combine.reduce(values).tolist() for key, values in values_by_key.items()
    }

    blocks = make_blocks(spark, ROWS)
    tally = blocks.tally(amounts_and_ones, combine)
    assert_same_rows(
        blocks.map(totals_of_keys, [tally], TOTALS_SCHEMA),
        [(key, *expected[key]) for _, keys in ROWS for key in keys],
    )
    assert tally.n_nonzero_keys() == sum(amount != 0 for amount, _ in expected.values())
    assert (
        max(n for _, n in rows_of(tally.packets.groupBy("sender").count())) == fan_out
    )


def test_relays_handle_blocks_without_keys(spark, monkeypatch):
    monkeypatch.setattr(tallies, "MAX_FAN_OUT", 3)
    blocks = make_blocks(spark, [(1, [])])
    tally = blocks.tally(amounts_and_ones)
    assert rows_of(blocks.map(totals_of_keys, [tally], TOTALS_SCHEMA)) == []
    assert tally.n_nonzero_keys() == 0


@pytest.mark.parametrize("n_bytes", [10**9, 30 * 10**9, 10**12, 100 * 10**12])
def test_partition_count_and_size_are_bounded(n_bytes):
    n_partitions = partition_count(n_bytes // tallies.BYTES_PER_RANGE)
    assert n_partitions < 120_000 and n_bytes / n_partitions < 10**9


def test_blocks_are_partitioned_evenly_with_one_shuffle_per_side(spark, monkeypatch):
    monkeypatch.setattr(tallies, "BLOCK_BYTES", 500)
    blocks = make_blocks(spark, ROWS)
    block_ids = sorted(
        block_id for block_id, in rows_of(blocks.table.select("block_id"))
    )
    assert block_ids == list(range(len(block_ids))) and len(block_ids) > 2 * N_RANGES

    tally = blocks.tally(amounts_and_ones)
    sizes_df = blocks.map(lambda rows, _: {"n": [len(rows)]}, [tally], "n int")
    assert physical_plan(sizes_df).count("Exchange") == 2
    block_counts = [
        n for _, n in rows_of(sizes_df.groupBy(spark_partition_id()).count())
    ]
    assert len(block_counts) == N_RANGES and max(block_counts) - min(block_counts) <= 1


def test_relays_reuse_request_shuffle(spark, monkeypatch):
    blocks = make_blocks(spark, ROWS)
    monkeypatch.setattr(tallies, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(tallies, "stored", lambda rows, _label: rows)
    packets = blocks.tally(amounts_and_ones).packets
    assert packets.collect() and "ReusedExchange" in physical_plan(packets)
