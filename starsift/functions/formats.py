"""Number and timestamp formatting, independent of the session's locale and time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    format_string,
    lit,
    pmod,
    replace,
    rint,
    signum,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
    when,
)

_SECONDS_PER_HOUR = 3600
# Multiplier that splits a double into high and low parts whose products are exact (Dekker, 1971).
_VELTKAMP_FACTOR = 2.0**27 + 1


def fixed_point(number: Column | str, decimals: int) -> Column:
    """Format a number with exactly ``decimals`` decimal places (1 to 11), matching C's ``printf``.

    Rounds half to even using the double's exact binary value. Spark's built-in functions round the
    shortest decimal representation instead, which treats 0.00125 as an exact tie.
    """
    number = col(number) if isinstance(number, str) else number
    magnitude, scale = F.abs(number), 10**decimals
    scaled = magnitude * scale
    high_part = magnitude * _VELTKAMP_FACTOR - (
        magnitude * _VELTKAMP_FACTOR - magnitude
    )
    error = (high_part * scale - scaled) + (magnitude - high_part) * scale
    tie_breaker = when(
        F.abs(scaled - rint(scaled)) == 0.5, signum(error) / 2
    ).otherwise(0.0)
    rounded = rint(scaled + tie_breaker).cast("bigint") + rint(error).cast("bigint")
    integer_part = call_function("div", rounded, lit(scale))
    sign = when(number < 0, "-").otherwise("")
    return format_string(f"%s%d.%0{decimals}d", sign, integer_part, rounded % scale)


def format_iso_utc(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC, truncated to seconds, e.g. ``2025-03-04T09:05:07+00:00``."""
    epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_string = timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
    return concat(replace(utc_string, lit(" "), lit("T")), lit("+00:00"))


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(_SECONDS_PER_HOUR)))
