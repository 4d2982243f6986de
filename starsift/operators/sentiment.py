"""Lexicon-based sentiment scoring for reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    lower,
    max_by,
    size,
    struct,
    transform,
    when,
)

from starsift.functions.sentiment import (
    BOOSTER,
    DAMPENER,
    DEFAULT_RULES,
    SentimentRules,
    punctuation_emphasis,
    sentiment_label,
    sentiment_scores,
    word_valences,
)
from starsift.functions.text import full_text, sentiment_words
from starsift.operators.layout import union_tables, with_computed
from starsift.operators.lexicon import DEFAULT_INLINE_LIMITS, InlineLimits, Lexicon

SCORE_COLUMNS = (
    "sentiment",
    "compound",
    "negative_share",
    "neutral_share",
    "positive_share",
)


def _entries(
    valences: DataFrame, modifiers: DataFrame, contrast_word: str
) -> DataFrame:
    contrast = valences.sparkSession.range(0, 1, 1, 1).select(
        lit(contrast_word).alias("word")
    )
    words = union_tables(valences, modifiers, contrast)
    kind = F.max("kind")
    value = struct(
        when(kind.isin(BOOSTER, DAMPENER), None)
        .otherwise(max_by("valence", "entry_no"))
        .alias("valence"),
        kind.alias("kind"),
        when(col("word") == contrast_word, True).alias("is_contrast"),
    )
    return words.groupBy("word").agg(value.alias("value"))


class SentimentScorer:
    """Scores sentiment from raw ``summary`` and ``review_text``, including case and punctuation.

    ``valences`` has columns ``(entry_no, word, valence)``; duplicate words use their last entry.
    ``modifiers`` has columns ``(word, kind)``; boosters and dampeners have no valence of their own.
    """

    def __init__(
        self,
        valences: DataFrame,
        modifiers: DataFrame,
        rules: SentimentRules = DEFAULT_RULES,
        limits: InlineLimits = DEFAULT_INLINE_LIMITS,
    ) -> None:
        self._rules = rules
        self._lexicon = Lexicon(
            _entries(valences, modifiers, rules.contrast_word), limits
        )
        self._valences: Column = word_valences(col("_words"), col("_entries"), rules)
        self._scores: Column = sentiment_scores(
            self._valences["valence"],
            size("_words"),
            punctuation_emphasis(col("_text"), rules),
            rules,
        )

    def _with_entries(self, reviews: DataFrame) -> DataFrame:
        texts = reviews.withColumn("_text", full_text())
        words = texts.withColumn("_words", sentiment_words("_text"))
        lookup_keys = transform("_words", lambda word: lower(word))
        return self._lexicon.look_up(words, lookup_keys, "_entries")

    def explain(self, reviews: DataFrame) -> DataFrame:
        """Return one row per sentiment word, adding ``(word_no, word, base_valence, valence)``."""
        return self._with_entries(reviews).select(
            *reviews.columns, inline(self._valences)
        )

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add ``SCORE_COLUMNS``: the label, the compound score and the three sentiment shares."""
        scored = with_computed(self._with_entries(reviews), "_scores", self._scores)
        label = sentiment_label(col("_scores.compound"), self._rules)
        return scored.select(*reviews.columns, label.alias("sentiment"), "_scores.*")
