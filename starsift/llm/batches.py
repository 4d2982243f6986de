"""Pass text to Python workers in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2**20

Columns = Mapping[str, Sequence]


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def to_utf8_bytes(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, keeping its name. Nulls become empty bytes."""
    return text_or_empty(column).cast("binary").alias(column)


def slice_by_bytes(values: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a text or list array (eight bytes per list item) into slices of about ``max_bytes``.

    Values are never split, so a slice may exceed the limit by up to the size of its last value.
    """
    if pa.types.is_list(values.type):
        sizes = 8 * pc.list_value_length(values).fill_null(0).to_numpy().astype(
            np.int64
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema. Must be called on the driver."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow batches that hold about ``max_bytes`` in the ``sized_by`` column."""
    result_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch[sized_by], max_bytes):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), result_schema)

    return df.mapInArrow(process_partition, schema)


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` as bytes, to avoid conflicts with other columns."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), to_utf8_bytes("text")
    )
