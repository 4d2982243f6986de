"""Look up arrays of words in a lexicon, preserving the word order within each row."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)

from starsift.operators.constants import array_constant
from starsift.operators.joins import join_lookup
from starsift.workspace import materialize


@dataclass(frozen=True)
class InlineLimits:
    """Size limits for sending a word list to every task instead of joining it."""

    entries: int = 200_000
    bytes: int = 8 * 2**20
    entry_bytes: int = 1_024


DEFAULT_INLINE_LIMITS = InlineLimits()


def _build_hash_buckets(entries: pa.Table) -> pa.MapArray:
    """Bucket entries into small maps by ``hash``, since a Spark map lookup is a linear scan."""
    num_buckets = 2 ** entries.num_rows.bit_length()
    bucket_ids = entries["hash"].to_numpy() & (num_buckets - 1)
    order = np.argsort(bucket_ids)
    offsets = np.searchsorted(bucket_ids[order], np.arange(num_buckets + 1))
    words, values = (
        entries[name].take(order).combine_chunks() for name in ("word", "value")
    )
    return pa.MapArray.from_arrays(offsets, words, values)


class Lexicon:
    """A ``(word, value)`` lookup table with one row per word.

    Exploding a corpus into words, joining them and regrouping them shuffles all of its text. A
    list within ``limits`` avoids the shuffle: it is sent to every task and looked up inline in
    each row. Larger lists fall back to a join, with the same result.
    """

    def __init__(
        self, entries: DataFrame, limits: InlineLimits = DEFAULT_INLINE_LIMITS
    ) -> None:
        self._entries = entries.select("word", "value")
        # Collect oversized entries as nulls to bound the amount of data sent to the driver.
        entry = struct("word", "value", F.hash("word").alias("hash"))
        bounded_entry = when(octet_length(to_json(entry)) <= limits.entry_bytes, entry)
        head = (
            self._entries.limit(limits.entries + 1)
            .select(inline(array(bounded_entry)))
            .toArrow()
        )
        within_limits = head.num_rows <= limits.entries and head.nbytes <= limits.bytes
        self.is_inline = within_limits and head["hash"].null_count == 0
        self._buckets = _build_hash_buckets(head) if self.is_inline else None

    def look_up(self, df: DataFrame, words: Column | str, output_col: str) -> DataFrame:
        """Add the array ``output_col`` with the value of each of ``words``, null if not found."""
        words = col(words) if isinstance(words, str) else words
        return (
            self._inline(df, words, output_col)
            if self.is_inline
            else self._join(df, words, output_col)
        )

    def _inline(self, df: DataFrame, words: Column, output_col: str) -> DataFrame:
        bucket_mask = len(self._buckets) - 1
        with array_constant(df.sparkSession, self._buckets) as buckets:

            def get_value(word: Column) -> Column:
                return get(buckets, F.hash(word).bitwiseAND(bucket_mask))[word]

            return df.withColumn(output_col, transform(words, get_value))

    def _join(self, df: DataFrame, words: Column, output_col: str) -> DataFrame:
        indexed = materialize(
            df.withColumns({"_row": monotonically_increasing_id(), "_sought": words}),
            "texts",
        )
        exploded = indexed.select("_row", posexplode("_sought").alias("place", "word"))
        ordered_entries = array_sort(
            collect_list(struct("place", "value")), lambda a, b: a["place"] - b["place"]
        )
        values_by_row = (
            join_lookup(exploded, self._entries, ["word"], spread_by=["_row"])
            .groupBy("_row")
            .agg(ordered_entries["value"].alias(output_col))
        )
        empty_array = array().cast(values_by_row.schema[output_col].dataType)
        return (
            indexed.join(values_by_row, "_row", "left")
            .withColumn(
                output_col,
                when(col("_sought").isNotNull(), coalesce(output_col, empty_array)),
            )
            .drop("_row", "_sought")
        )
