"""Rule-based sentiment scoring on array columns, based on VADER (Hutto and Gilbert, ICWSM 2014)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_position,
    bround,
    exists,
    get,
    least,
    lit,
    signum,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from starsift.functions.arrays import let
from starsift.functions.text import count_character

POSITIVE = "positive"
NEUTRAL = "neutral"
NEGATIVE = "negative"
LABELS = (POSITIVE, NEUTRAL, NEGATIVE)
BOOSTER = "booster"
DAMPENER = "dampener"
NEGATION = "negation"

# Valences that should cancel out leave floating-point error, so treat smaller magnitudes as zero.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SentimentRules:
    """Sentiment scoring parameters. The defaults are the published values."""

    capitals_gain: float = 0.733
    degree_gain: float = 0.293
    degree_scale_by_distance: tuple[float, ...] = (1.0, 0.95, 0.9)
    negation_factor: float = -0.74
    contrast_word: str = "but"
    factor_before_contrast: float = 0.5
    factor_after_contrast: float = 1.5
    exclamation_gain: float = 0.292
    max_exclamations: int = 4
    question_gain: float = 0.18
    many_questions_gain: float = 0.96
    normalization: float = 15.0
    label_threshold: float = 0.05


DEFAULT_RULES = SentimentRules()


def _sign(value: Column) -> Column:
    return when(value >= _EPSILON, 1.0).when(value <= -_EPSILON, -1.0).otherwise(0.0)


def _is_all_caps(word: Column) -> Column:
    return ~word.rlike(r"\p{Ll}") & word.rlike(r"\p{Lu}")


def word_valences(
    words: Column, entries: Column, rules: SentimentRules = DEFAULT_RULES
) -> Column:
    """Return the sentiment-bearing words as an array of ``(word_no, word, base_valence, valence)``.

    ``entries`` is aligned with ``words`` and holds each word's ``(valence, kind, is_contrast)``,
    or null for an unknown word. Valence is boosted for all-caps words in mixed-case text, adjusted
    by preceding degree modifiers, flipped by preceding negations, and upweighted after a contrast.
    """

    def score_word(index: Column, context: Column) -> Column:
        word = get(words, index)
        base = get(entries, index)["valence"]
        polarity = signum(base)
        has_caps_emphasis = context["has_plain_word"] & _is_all_caps(word)
        valence = (
            base
            + when(has_caps_emphasis, rules.capitals_gain).otherwise(0.0) * polarity
        )

        scales = rules.degree_scale_by_distance
        kinds = [
            get(entries, index - distance)["kind"]
            for distance in range(1, len(scales) + 1)
        ]
        for kind, scale in zip(kinds, scales):
            gain = rules.degree_gain * scale
            adjustment = (
                when(kind == BOOSTER, gain).when(kind == DAMPENER, -gain).otherwise(0.0)
            )
            valence = valence + adjustment * polarity
        for kind in kinds:
            valence = valence * when(kind == NEGATION, rules.negation_factor).otherwise(
                1.0
            )

        word_no = index + 1
        contrast_no = context["contrast_no"]
        valence = valence * (
            when((contrast_no == 0) | (contrast_no == word_no), 1.0)
            .when(word_no < contrast_no, rules.factor_before_contrast)
            .otherwise(rules.factor_after_contrast)
        )
        return struct(
            word_no.alias("word_no"),
            word.alias("word"),
            base.alias("base_valence"),
            valence.alias("valence"),
        )

    text_context = struct(
        exists(words, lambda word: ~_is_all_caps(word)).alias("has_plain_word"),
        array_position(entries["is_contrast"], True).alias("contrast_no"),
    )
    nonzero_indices = array_compact(
        transform(entries["valence"], lambda valence, index: when(valence != 0, index))
    )
    return let(
        text_context,
        lambda ctx: transform(nonzero_indices, lambda i: score_word(i, ctx)),
    )


def punctuation_emphasis(text: Column, rules: SentimentRules = DEFAULT_RULES) -> Column:
    """Compute the sentiment intensity boost from exclamation and question marks."""
    exclamation_count = least(count_character(text, "!"), lit(rules.max_exclamations))
    question_emphasis = let(
        count_character(text, "?"),
        lambda count: when(count > 3, rules.many_questions_gain)
        .when(count > 1, count * rules.question_gain)
        .otherwise(0.0),
    )
    return exclamation_count * rules.exclamation_gain + question_emphasis


def _sum_valences(valences: Column) -> Column:
    def build_sums(
        total: Column, positive: Column, negative: Column, count: Column
    ) -> Column:
        return struct(
            total.alias("total"),
            positive.alias("positive"),
            negative.alias("negative"),
            count.alias("bearing"),
        )

    def accumulate(acc: Column, valence: Column) -> Column:
        return build_sums(
            acc["total"] + valence,
            acc["positive"] + when(valence >= _EPSILON, valence + 1).otherwise(0.0),
            acc["negative"] + when(valence <= -_EPSILON, 1 - valence).otherwise(0.0),
            acc["bearing"] + F.abs(_sign(valence)),
        )

    zero = lit(0.0)
    return aggregate(valences, build_sums(zero, zero, zero, zero), accumulate)


def sentiment_scores(
    valences: Column,
    word_count: Column,
    emphasis: Column,
    rules: SentimentRules = DEFAULT_RULES,
) -> Column:
    """Compute ``(compound, negative_share, neutral_share, positive_share)`` for a text.

    ``compound`` is the valence sum normalized to (-1, 1) and rounded to four decimal places.
    """

    def compute_scores(sums: Column) -> Column:
        gain = sums["emphasis"]
        raw_score = _sign(sums["total"]) * (F.abs(sums["total"]) + gain)
        compound = raw_score / sqrt(raw_score * raw_score + rules.normalization)
        polarity = _sign(sums["positive"] - sums["negative"])
        positive = sums["positive"] + when(polarity > 0, gain).otherwise(0.0)
        negative = sums["negative"] + when(polarity < 0, gain).otherwise(0.0)
        neutral = word_count - sums["bearing"]
        total = positive + negative + neutral
        return struct(
            bround(compound, 4).alias("compound"),
            try_divide(negative, total).alias("negative_share"),
            try_divide(neutral, total).alias("neutral_share"),
            try_divide(positive, total).alias("positive_share"),
        )

    with_emphasis = let(
        _sum_valences(valences), lambda sums: sums.withField("emphasis", emphasis)
    )
    return let(with_emphasis, compute_scores)


def sentiment_label(compound: Column, rules: SentimentRules = DEFAULT_RULES) -> Column:
    """Label a score ``positive`` or ``negative`` at or beyond the threshold, else ``neutral``."""
    return (
        when(compound >= rules.label_threshold, POSITIVE)
        .when(compound <= -rules.label_threshold, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def is_rating(rating: Column) -> Column:
    """Return whether a number is a valid star rating (1 to 5 inclusive)."""
    return rating.between(1, 5)


def rating_label(rating: Column) -> Column:
    """Map a star rating to a sentiment label."""
    return when(rating > 3, POSITIVE).when(rating < 3, NEGATIVE).otherwise(NEUTRAL)
