"""Count-based test statistics that are numerically safe for corpora of any size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    java_method,
    least,
    lit,
    log,
    try_divide,
    when,
)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator.cast("double"), denominator), lit(0.0))


def _difference_of_products(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute ``a*b - c*d`` with decimals to avoid long overflow and catastrophic cancellation."""
    a, b, c, d = (count.cast("decimal(18,0)") for count in (a, b, c, d))
    return (a * b - c * d).cast("double")


def chi_square(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute Pearson's chi-square for ``[[a, b], [c, d]]``, or 0 if a row or column sums to 0."""
    total = (a + b + c + d).cast("double")
    difference = _difference_of_products(a, d, b, c)
    marginal_product = ((a + b).cast("double") * (c + d)) * (
        (a + c).cast("double") * (b + d)
    )
    return least(
        safe_divide(total * (difference * difference), marginal_product), total
    )


def cell_chi_square(observed: Column, expected: Column) -> Column:
    """Compute one cell's contribution to Pearson's chi-square statistic."""
    return (observed - expected) * (observed - expected) / expected


def chi_square_p_value(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Compute the upper-tail chi-square p-value, or 1 for zero degrees of freedom.

    Spark SQL has no incomplete gamma function, so this calls the bundled Commons Math version.
    """
    p_value = java_method(
        lit("org.apache.commons.math3.special.Gamma"),
        lit("regularizedGammaQ"),
        degrees_of_freedom / 2.0,
        statistic / 2.0,
    )
    return when(degrees_of_freedom > 0, p_value.cast("double")).otherwise(1.0)


def inverse_document_frequency(doc_freq: Column, num_docs: Column) -> Column:
    """Compute the smoothed IDF of a term that appears in ``doc_freq`` of ``num_docs`` documents."""
    return log((num_docs + 1) / (doc_freq + 1))


def sample_variance(count: Column, total: Column, sum_of_squares: Column) -> Column:
    """Compute the sample variance of ``count`` integers from their sums, or 0 if ``count < 2``."""
    numerator = _difference_of_products(count, sum_of_squares, total, total)
    return safe_divide(numerator, count.cast("double") * (count - 1))
