"""Use a large array as a constant in column expressions."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col


@contextmanager
def array_constant(spark: SparkSession, items: pa.Array) -> Iterator[Column]:
    """Yield ``items`` as a constant array column. DataFrames built in the block retain its value.

    The value is sent to every task, so the caller must bound its size. It is stored in a session
    variable, which Spark serializes as a single binary blob. A literal would be serialized element
    by element and printed in full in every query plan string.
    """
    name = f"constant_{uuid.uuid4().hex}"
    list_array = pa.ListArray.from_arrays([0, len(items)], items)
    items_df = spark.createDataFrame(pa.table({"items": list_array}))
    spark.sql(
        f"DECLARE VARIABLE {name} {items_df.schema['items'].dataType.simpleString()}"
    )
    try:
        spark.sql(f"SET VARIABLE ({name}) = (SELECT items FROM {{row}})", row=items_df)
        yield col(name)
    finally:
        spark.sql(f"DROP TEMPORARY VARIABLE {name}")
