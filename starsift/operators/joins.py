"""A lookup join that handles skewed keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from starsift.workspace import materialize

_ROW_OVERHEAD_BYTES = 48


@dataclass(frozen=True)
class JoinLimits:
    """The broadcast threshold for a lookup table, and the limits for salting hot keys above it."""

    broadcast_bytes: int = 64 * 2**20
    rows_per_slice: int = 500_000
    sliced_keys: int = 20_000


DEFAULT_LIMITS = JoinLimits()


def _estimate_size_bytes(df: DataFrame) -> int:
    row_bytes = octet_length(to_json(struct(*df.columns))) + _ROW_OVERHEAD_BYTES
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    limits: JoinLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``lookup`` that has one row per join key.

    The lookup is broadcast if its estimated size is small enough. Otherwise hot keys are salted
    with a hash of the ``spread_by`` columns, and their lookup rows are replicated per salt value.
    Keys beyond the hottest ``limits.sliced_keys`` are joined unsalted, so no rows are lost.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    keys = list(keys)
    lookup = materialize(lookup, "lookup")
    if _estimate_size_bytes(lookup) <= limits.broadcast_bytes:
        return facts.join(broadcast(lookup), keys, how)

    # Identify hot keys by their hash, which has a fixed width and is also defined for null keys.
    key_hash = xxhash64(*keys).alias("_key_hash")
    hot_keys = materialize(
        facts.groupBy(key_hash)
        .agg(ceil(count("*") / limits.rows_per_slice).alias("_slices"))
        .where(col("_slices") > 1)
        .orderBy(desc("_slices"))
        .limit(limits.sliced_keys),
        "hot-keys",
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.select("*", key_hash).join(broadcast(hot_keys), "_key_hash", "left")

    salt_count = coalesce("_slices", lit(1))
    salted_facts = with_salt_count(facts).select(
        *facts.columns, pmod(xxhash64(*spread_by), salt_count).alias("_slice")
    )
    replicated_lookup = with_salt_count(lookup).select(
        *lookup.columns, explode(sequence(lit(0), salt_count - 1)).alias("_slice")
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*keys, "_slice"], how
    ).drop("_slice")
