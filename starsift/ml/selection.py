"""Feature selectors that score terms from the frequency histogram, without reading the text."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from starsift.functions.statistics import (
    chi_square_p_value,
    safe_divide,
    sample_variance,
)
from starsift.ml.vocabulary import category_counts, term_usage_from_histogram
from starsift.operators.ranking import rank_summary

# Round p-values to this many decimals when ranking, so that negligibly small values tie.
_P_VALUE_DECIMALS = 12


class Selector(Protocol):
    """Selects which vocabulary terms become features."""

    def judge(self, vocabulary: DataFrame, histogram: DataFrame) -> DataFrame:
        """Add selector-specific scores and ``is_selected`` to the vocabulary."""


@dataclass(frozen=True)
class VarianceSelector:
    """Selects terms whose weight has a sample variance above ``threshold``. Needs no labels."""

    threshold: float = 0.0

    def judge(self, vocabulary: DataFrame, histogram: DataFrame) -> DataFrame:
        """Add ``weight_variance`` and ``is_selected`` to the vocabulary."""
        term_sums = term_usage_from_histogram(histogram).select(
            "term", col("occurrences").alias("total"), "squares"
        )
        total_reviews = category_counts(histogram).agg(F.sum("review_count")).scalar()
        count_variance = sample_variance(col("reviews"), col("total"), col("squares"))
        variance = (count_variance * col("idf") * col("idf")).alias("weight_variance")
        return (
            vocabulary.join(term_sums, "term", "left")
            .withColumn("reviews", total_reviews)
            .select(*vocabulary.columns, variance)
            .withColumn("is_selected", col("weight_variance") > self.threshold)
        )


@dataclass(frozen=True)
class ChiSquareSelector:
    """Selects the top ``count`` terms by a chi-square test of their weight against the label.

    On a large corpus many p-values round to zero, and ties go to the more frequent term. Ranking
    by ``statistic`` distinguishes those terms, but ignores the degrees of freedom.
    """

    count: int = 2_000
    rank_by: Literal["p_value", "statistic"] = "p_value"

    def judge(self, vocabulary: DataFrame, histogram: DataFrame) -> DataFrame:
        """Add :func:`compute_chi_square_tests` results and ``is_selected`` to the vocabulary."""
        sort_key = {
            "p_value": F.round("p_value", _P_VALUE_DECIMALS),
            "statistic": desc("statistic"),
        }[self.rank_by]
        scored = compute_chi_square_tests(vocabulary, histogram)
        ranked = rank_summary(scored, [sort_key, "term_index"], "place")
        return ranked.select(
            *scored.columns, (col("place") <= self.count).alias("is_selected")
        )


def compute_chi_square_tests(vocabulary: DataFrame, histogram: DataFrame) -> DataFrame:
    """Run Pearson's chi-square test of each term's distinct weights against the labels.

    Only labelled reviews are used. A contingency table row with observed counts ``o`` and total
    ``n`` contributes ``(sum(o^2 / p) - n^2) / n`` to the statistic, where ``p`` is each label's
    proportion of the reviews. Empty cells add nothing to that sum. The row for reviews without the
    term has the same squared residuals as all other rows pooled together, so it shares their
    numerator. The test therefore needs only the non-zero cells of the sparse histogram.
    """
    labels = category_counts(histogram).where(col("category").isNotNull())
    totals = struct(
        F.sum("review_count").alias("reviews"), F.count("*").alias("labels")
    )
    label_proportions = labels.withColumn("all", labels.agg(totals).scalar()).select(
        "category", "all.*", (col("review_count") / col("all.reviews")).alias("share")
    )
    # A term found in every review has weight 0 regardless of frequency, so it has a single level.
    nonzero_idf_terms = vocabulary.where(col("idf") != 0)
    cells = (
        histogram.join(nonzero_idf_terms, "term", "left_semi")
        .withColumn("level", explode(array("tf", lit(0))))
        .groupBy("term", "level", "category")
        .agg(F.sum("review_count").cast("double").alias("observed"))
        .join(label_proportions, "category")
    )

    observed = col("observed")
    row_sum = F.sum("observed")
    levels = cells.groupBy("term", "level", "reviews", "labels").agg(
        (F.sum(observed * observed / col("share")) - row_sum * row_sum).alias("excess"),
        when(col("level") == 0, col("reviews") - row_sum)
        .otherwise(row_sum)
        .alias("size"),
    )
    degrees_of_freedom = (count_if(col("size") > 0) - 1) * (F.max("labels") - 1)
    statistic = greatest(F.sum(safe_divide(col("excess"), col("size"))), lit(0.0))
    test_results = levels.groupBy("term").agg(
        when(degrees_of_freedom > 0, statistic).alias("statistic"),
        degrees_of_freedom.cast("int").alias("degrees_of_freedom"),
    )
    return (
        vocabulary.join(test_results, "term", "left")
        .fillna({"statistic": 0.0, "degrees_of_freedom": 0})
        .withColumn(
            "p_value", chi_square_p_value(col("statistic"), col("degrees_of_freedom"))
        )
    )
