"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.sources.tables import SCHEMAS


def _arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> None:
    """Write every table in ``SCHEMAS`` as Parquet; tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        table = _arrow_table(schema, rows_by_table.get(name, []))
        pq.write_table(table, output_dir / f"{name}.parquet")


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(_arrow_table(schema, rows), schema)


def make_uploads(
    spark: SparkSession, *uploads: tuple[int, str, int, dict | str]
) -> DataFrame:
    """Create uploads from (id, key, minute, body) tuples, serializing non-string bodies as JSON."""
    rows = [
        (
            upload_id,
            key,
            at_minute(minute),
            body if isinstance(body, str) else json.dumps(body),
        )
        for upload_id, key, minute, body in uploads
    ]
    return make_df(spark, SCHEMAS["review_uploads"], rows).coalesce(1)


def at_minute(minute: int) -> datetime:
    """Return the timestamp that :func:`make_uploads` assigns to a minute offset."""
    return datetime(2025, 3, 9, tzinfo=timezone.utc) + timedelta(minutes=minute)


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, with timestamps in UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value.timestamp() if hasattr(value, "timestamp") else value)
        for value in row
        if not isinstance(value, float)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(rows_of(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert is_match, f"found {actual_row!r:.600}\nwanted {expected_row!r:.600}"
    assert len(actual_rows) == len(expected_rows)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string (the initial plan if ``df`` has not run yet)."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = sorted({stage_id for job in jobs if job for stage_id in job.stageIds})
    # Skipped stages may already have been evicted from Spark's status store.
    retained_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stages.extend(map(jvm_sc.statusStore().lastStageAttempt, retained_ids))
