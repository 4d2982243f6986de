"""Order-preserving stopword removal and lemmatization for token arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    lit,
    size,
    transform,
    zip_with,
)

from starsift.operators.lexicon import DEFAULT_INLINE_LIMITS, InlineLimits, Lexicon

# Sentinel that marks stopwords for removal. Tokens and lemmas never contain a newline.
_REMOVAL_MARKER = "\n"


class TokenRewriter:
    """Removes ``stopwords`` and then lemmatizes using ``lemmas``, with one lookup per token.

    Stopwords are removed first, so a plural that lemmatizes to a stopword stays in the output.
    """

    def __init__(
        self,
        stopwords: DataFrame | None = None,
        lemmas: DataFrame | None = None,
        limits: InlineLimits = DEFAULT_INLINE_LIMITS,
    ) -> None:
        if stopwords is None and lemmas is None:
            raise ValueError("give stopwords, lemmas or both")
        if lemmas is None:
            replacements = _stopword_entries(stopwords)
        elif stopwords is None:
            replacements = _lemma_entries(lemmas)
        else:
            filtered_lemmas = _lemma_entries(lemmas).join(
                stopwords, "word", "left_anti"
            )
            replacements = filtered_lemmas.unionByName(_stopword_entries(stopwords))
        self._lexicon = Lexicon(replacements, limits)

    def apply(
        self,
        df: DataFrame,
        *columns: str,
        key: Callable[[Column], Column] | None = None,
    ) -> DataFrame:
        """Rewrite the token arrays in ``columns``. ``key`` maps a token to its lookup key."""
        tokens = concat(*columns)
        keys = tokens if key is None else transform(tokens, key)
        rewritten, start = {}, lit(1)
        for column in columns:
            matches = F.slice("_found", start, size(column))
            replaced = zip_with(
                column, matches, lambda token, new: coalesce(new, token)
            )
            rewritten[column] = array_remove(replaced, _REMOVAL_MARKER)
            start = start + size(column)
        return (
            self._lexicon.look_up(df, keys, "_found")
            .withColumns(rewritten)
            .drop("_found")
        )


def _stopword_entries(stopwords: DataFrame) -> DataFrame:
    return stopwords.select("word", lit(_REMOVAL_MARKER).alias("value")).distinct()


def _lemma_entries(lemmas: DataFrame) -> DataFrame:
    return lemmas.select(col("form").alias("word"), col("lemma").alias("value"))


def remove_stopwords(
    df: DataFrame, stopwords: DataFrame, column: str = "tokens"
) -> DataFrame:
    """Remove stopwords from a token array, preserving order and duplicates."""
    return TokenRewriter(stopwords=stopwords).apply(df, column)
