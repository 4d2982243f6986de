"""As-of join to find the version of a setting in effect at each row's timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    floor,
    struct,
    unix_micros,
)

from starsift.operators.joins import join_lookup

_MICROSECONDS_PER_DAY = 86_400 * 10**6


def _day(timestamp: Column | str) -> Column:
    return floor(unix_micros(timestamp) / _MICROSECONDS_PER_DAY)


def with_version_as_of(df: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Add the ``version_id`` of the latest version at or before each row's ``uploaded_at``.

    The result is null before the first version, and timestamp ties go to the highest ID. An
    equi-join on the day compares each row with only that day's versions and the latest earlier
    version. ``key`` identifies a row and is used to distribute skewed days across tasks.
    """
    version = struct("uploaded_at", "version_id")
    daily_versions = versions.groupBy(_day("uploaded_at").alias("_day")).agg(
        collect_list(version).alias("_published")
    )
    days = df.select(_day("uploaded_at").alias("_day")).distinct()
    # The calendar has one row per day, so it is small enough for an unpartitioned window.
    calendar = days.join(daily_versions, "_day", "full")
    prior_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    calendar = calendar.withColumn(
        "_carried", F.max(array_max("_published")).over(prior_days)
    )

    candidates = F.filter(
        "_published", lambda v: v["uploaded_at"] <= col("uploaded_at")
    )
    effective_version_id = coalesce(array_max(candidates), "_carried")["version_id"]
    df_with_day = df.withColumn("_day", _day("uploaded_at"))
    joined = join_lookup(df_with_day, calendar, ["_day"], spread_by=[key])
    return joined.select(*df.columns, effective_version_id.alias("version_id"))
