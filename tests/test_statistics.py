"""Edge-case tests for the statistics and formatting functions."""

import math
from datetime import datetime, timezone
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from starsift.functions.formats import fixed_point, format_iso_utc, truncate_to_utc_hour
from starsift.functions.statistics import (
    chi_square,
    chi_square_p_value,
    sample_variance,
)
from tests.support import rows_of, make_df


def test_chi_square_is_accurate_for_large_counts_and_zero_for_empty_margins(spark):
    large_count = 10**11
    contingency_tables = [
        (50_000_000, 0, 0, 50_000_000),
        (large_count + 1, large_count, large_count, large_count - 1),
        (3, 10**9, 7 * 10**9, large_count),
        (5, 0, 3, 0),
        (4, 6, 0, 0),
    ]
    df = make_df(spark, "a bigint, b bigint, c bigint, d bigint", contingency_tables)
    for a, b, c, d, actual in rows_of(
        df.withColumn("chi2", chi_square(*map(col, "abcd")))
    ):
        margin_product = (a + b) * (a + c) * (b + d) * (c + d)
        total = a + b + c + d
        exact = (
            Fraction(total * (a * d - b * c) ** 2, margin_product)
            if margin_product
            else 0
        )
        assert actual == pytest.approx(float(exact), rel=1e-14, abs=0)
        assert 0 <= actual <= total


def test_p_values_match_closed_forms(spark):
    cases = [(3.84, 1), (1e-9, 1), (7.0, 2), (2_000.0, 2), (0.0, 5), (0.0, 0)]
    df = make_df(spark, "statistic double, freedom int", cases)
    actual = rows_of(df.select(chi_square_p_value(col("statistic"), col("freedom"))))
    expected = [
        math.erfc(math.sqrt(1.92)),
        math.erfc(math.sqrt(5e-10)),
        math.exp(-3.5),
        0,
        1,
        1,
    ]
    assert [value for (value,) in actual] == pytest.approx(expected, abs=1e-14)


def test_sample_variance_avoids_catastrophic_cancellation(spark):
    count = 10**11
    variance = sample_variance(lit(count), lit(count - 1), lit(count - 1))
    assert spark.range(1).select(variance).first()[0] == pytest.approx(
        1 / count, rel=1e-12, abs=0
    )


def test_fixed_point_rounds_half_to_even_without_scientific_notation(spark):
    df = make_df(
        spark, "x double", [(0.03125,), (0.09375,), (1e-9,), (123456789012.5,)]
    )
    formatted = [text for (text,) in rows_of(df.select(fixed_point("x", 4)))]
    assert formatted == ["0.0312", "0.0938", "0.0000", "123456789012.5000"]


@pytest.mark.parametrize("decimals", [4, 6])
def test_fixed_point_rounds_near_ties_by_binary_value(spark, decimals):
    midpoints = [(2 * n + 1) / (2 * 10**decimals) for n in range(500)]
    values = [
        base + midpoint
        for base in (0, -7, 1234, 10**10, 3 * 10**12)
        for midpoint in midpoints
    ]
    df = make_df(spark, "x double", [(value,) for value in values])
    formatted = [text for (text,) in rows_of(df.select(fixed_point("x", decimals)))]
    assert formatted == [f"{value:.{decimals}f}" for value in values]


@pytest.mark.parametrize(
    "moment",
    [(2025, 3, 9, 2, 30, 7), (2025, 11, 2, 4, 45, 0), (1969, 12, 31, 23, 59, 59)],
)
def test_timestamps_use_utc_regardless_of_session_time_zone(spark, moment):
    timestamp = datetime(*moment, 999_999, tzinfo=timezone.utc)
    df = make_df(spark, "at timestamp", [(timestamp,)])
    ((formatted, hour),) = rows_of(
        df.select(format_iso_utc("at"), truncate_to_utc_hour("at"))
    )
    assert formatted == timestamp.isoformat(timespec="seconds")
    assert hour == timestamp.replace(minute=0, second=0, microsecond=0)
