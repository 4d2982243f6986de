"""WordNet-style noun lemmatization (Miller, CACM 1995), using a table derived from the lexicon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    left,
    length,
    lit,
    struct,
    when,
)

# The (plural, singular) suffix pairs of regular English nouns.
PLURAL_ENDINGS = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)


def _regular_forms(lemma: Column) -> Column:
    def inflect(plural: str, singular: str) -> Column:
        stem = left(lemma, length(lemma) - len(singular))
        return when(lemma.endswith(singular), concat(stem, lit(plural)))

    return array_compact(
        array(lemma, *(inflect(*endings) for endings in PLURAL_ENDINGS))
    )


def build_lemma_table(nouns: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Return ``(form, lemma)`` for every word form that differs from its lemma.

    A form's candidates are itself and its irregular base forms in ``exceptions`` or, if it has
    none, the results of applying one suffix rule. The shortest candidate in ``nouns`` is selected;
    ties prefer the form itself, then code-point order. Applying the rules in reverse to ``nouns``
    precomputes every possible form, so lemmatizing a corpus takes only one lookup per token.
    """
    form = col("form")
    lemma = col("lemma")
    is_irregular = col("is_irregular")
    known_lemmas = nouns.select("lemma", lit(True).alias("is_known"))
    regular = known_lemmas.withColumn("form", explode(_regular_forms(lemma)))
    irregular = exceptions.select("form", explode_outer("lemmas").alias("lemma"))
    candidates = regular.withColumn("is_irregular", lit(False)).unionByName(
        irregular.join(known_lemmas, "lemma", "left").withColumn(
            "is_irregular", lit(True)
        )
    )

    def select_lemma(is_eligible: Column) -> Column:
        sort_key = struct(length(lemma), lemma != form, lemma)
        return F.min(when(col("is_known") & is_eligible, sort_key))["lemma"]

    best_lemma = when(
        bool_or(is_irregular), select_lemma(is_irregular | (lemma == form))
    ).otherwise(select_lemma(~is_irregular))
    return (
        candidates.groupBy("form").agg(best_lemma.alias("lemma")).where(lemma != form)
    )


def with_lemma(words: DataFrame, lemmas: DataFrame, word_col: str) -> DataFrame:
    """Add ``lemma`` to distinct or aggregated words, using :func:`build_lemma_table` output."""
    joined = words.join(lemmas.withColumnRenamed("form", word_col), word_col, "left")
    return joined.select(*words.columns, coalesce("lemma", word_col).alias("lemma"))
