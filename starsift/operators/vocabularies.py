"""Vocabulary comparison, stopword analysis and coverage metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    size,
    when,
)

from starsift.operators.lexicon import Lexicon
from starsift.operators.ranking import top_k
from starsift.operators.term_scores import (
    TERMS_PER_CATEGORY,
    term_ranking_order,
    select_top_terms,
)

COMMON_TERM_PERCENT = 1


def compare_vocabularies(
    left: DataFrame, right: DataFrame, left_only_label: str, right_only_label: str
) -> DataFrame:
    """Return each ``term`` in either list, with ``found_in`` set to ``both`` or its list's label.

    Computes the intersection and both set differences in a single aggregation.
    """
    tagged_terms = left.select("term", lit(left_only_label).alias("side")).unionByName(
        right.select("term", lit(right_only_label).alias("side"))
    )
    found_in = when(F.min("side") == F.max("side"), F.min("side")).otherwise("both")
    return tagged_terms.groupBy("term").agg(found_in.alias("found_in"))


def suggest_stopwords(
    scores: DataFrame,
    k: int = TERMS_PER_CATEGORY,
    min_percent: float = COMMON_TERM_PERCENT,
) -> DataFrame:
    """Return the ``k`` common terms with the lowest maximum score across categories."""
    doc_frequency = col("a") + col("b")
    total = doc_frequency + col("c") + col("d")
    common_terms = (
        scores.where(doc_frequency * 100 >= total * min_percent)
        .groupBy("term")
        .agg(
            F.max(doc_frequency).alias("review_count"), F.max("chi2").alias("best_chi2")
        )
    )
    suggestions = top_k(common_terms, [asc("best_chi2"), desc("term")], k, "term_rank")
    return suggestions.select("term", "term_rank", "review_count", "best_chi2")


def overrepresented_terms(
    scores: DataFrame, category: str, k: int = TERMS_PER_CATEGORY
) -> DataFrame:
    """Return the top ``k`` terms among those more common inside ``category`` than outside it."""
    a, b, c, d = (col(cell).cast("decimal(18,0)") for cell in "abcd")
    overrepresented = scores.where((col("category") == category) & (a * d > b * c))
    return top_k(overrepresented, term_ranking_order(), k, "term_rank")


def compare_stopword_lists(
    scores: DataFrame, old: DataFrame, new: DataFrame, k: int = TERMS_PER_CATEGORY
) -> DataFrame:
    """Compare each category's top term ranks under the ``old`` and ``new`` stopword lists.

    ``scores`` must be computed without stopword filtering. The same scores work for both lists
    because removing a stopword never changes another term's score.
    """
    stopword_diff = compare_vocabularies(
        old.toDF("term"), new.toDF("term"), "old", "new"
    )
    excluded_by = coalesce("found_in", lit("neither"))
    candidates = (
        scores.join(stopword_diff, "term", "left")
        .withColumn("list", explode(array(lit("old"), lit("new"))))
        .where((excluded_by != "both") & (excluded_by != col("list")))
    )
    ranks = [
        F.min(when(col("list") == name, col("term_rank"))).alias(f"{name}_rank")
        for name in ("old", "new")
    ]
    movement = (
        when(col("old_rank").isNull(), "entered")
        .when(col("new_rank").isNull(), "left")
        .otherwise("stayed")
    )
    top_terms = select_top_terms(candidates, k, groups=["list", "category"])
    return (
        top_terms.groupBy("category", "term")
        .agg(*ranks)
        .withColumn("movement", movement)
    )


def measure_coverage(documents: DataFrame, ranked: DataFrame) -> DataFrame:
    """Measure top-term coverage per category.

    Counts documents with a top term from their own category, documents with a top term from any
    category, and documents with no tokens.
    """
    term_categories = ranked.groupBy(col("term").alias("word")).agg(
        collect_list("category").alias("value")
    )
    matched = Lexicon(term_categories).look_up(documents, "tokens", "owners")
    matched_categories = col("lists")
    return (
        matched.withColumn("lists", flatten(array_compact("owners")))
        .groupBy("category")
        .agg(
            count("*").alias("review_count"),
            count_if(array_contains(matched_categories, col("category"))).alias(
                "own_count"
            ),
            count_if(size(matched_categories) > 0).alias("dictionary_count"),
            count_if(size("tokens") == 0).alias("termless_count"),
        )
    )
