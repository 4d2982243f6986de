"""Tests for lemmatization, profanity, sentiment and strikes, using synthetic reviews."""

from dataclasses import replace

import pytest

from starsift.functions.sentiment import sentiment_label
from starsift.operators.lemmas import build_lemma_table
from starsift.operators.lexicon import InlineLimits
from starsift.operators.moderation import TOKEN_COLUMNS, Moderator, joined_token_columns
from starsift.operators.strikes import review_strikes, build_reviewer_table
from tests import brute_force
from tests.awkward import random_texts
from tests.support import assert_same_rows, rows_of, make_df


@pytest.fixture(scope="module")
def moderator(lists):
    return Moderator(lists)


def make_reviews(spark, rows):
    return make_df(spark, "summary string, review_text string", rows)


def random_reviews(spark, count):
    return make_reviews(
        spark, zip(random_texts(count, seed=1), random_texts(count, seed=2))
    )


def test_lemma_rules(spark):
    nouns = "box glass glasses leaf leave ax axe axis man fly news ab aa".split()
    irregular = [
        ("axes", ["axis"]),
        ("axes", ["axis"]),
        ("flies", ["zzz"]),
        ("ab", ["aa"]),
    ]
    exceptions = make_df(
        spark, "form string, lemmas array<string>", [*irregular, ("mans", [])]
    )
    lemmas = dict(
        rows_of(
            build_lemma_table(make_df(spark, "lemma string", zip(nouns)), exceptions)
        )
    )
    forms = "boxes glasses leaves axes men flies mans news ab boxeses".split()
    expected = "box glass leaf axis man flies mans news ab boxeses".split()
    assert [lemmas.get(form, form) for form in forms] == expected


def test_preprocess_removes_stopwords_before_lemmatizing_and_keeps_punctuation(
    spark, moderator
):
    cases = {
        ("Brilliant", "Brilliant product!"): ("brilliant", "brilliant product !"),
        ("Running", "I love swimming in the ocean"): ("running", "love swimming ocean"),
        ("The book", "Books, leaves and mice..."): ("", "book , leaf and mice ..."),
        (None, "This"): ("", "this"),
    }
    processed = moderator.preprocess(make_reviews(spark, cases))
    actual = processed.select("summary", "review_text", *joined_token_columns())
    assert_same_rows(actual, [raw + tokens for raw, tokens in cases.items()])


def test_profanity_respects_word_boundaries_and_fields(spark, moderator):
    cases = {
        ("DARNS", "fine"): (True, False),
        ("darning", "a gosh-darn thing"): (False, True),
        ("darn_it", "darn2"): (False, False),
        ("dog the gone", "f x x x"): (True, False),
        ("dog", "gone"): (False, False),
        (None, None): (False, False),
    }
    flagged = moderator.flag_profanity(make_reviews(spark, cases))
    actual = flagged.select(
        "summary", "review_text", "in_summary", "in_text", "is_profane"
    )
    assert_same_rows(
        actual, [(*raw, *flags, any(flags)) for raw, flags in cases.items()]
    )


def test_matched_entries_equal_brute_force_search(spark, moderator, lists):
    entries = [word for (word,) in rows_of(lists.profanity)]
    rows = [([], (text or "").lower().split(" ")) for text in random_texts(3_000)]
    processed = make_df(
        spark, "summary_tokens array<string>, text_tokens array<string>", rows
    )
    flagged = moderator.flag_processed(processed).select(
        "text_tokens", "matched_entries"
    )
    for tokens, matched in rows_of(flagged):
        text = " ".join(tokens)
        assert sorted(matched) == sorted(
            e for e in entries if brute_force.occurs_as_whole_word(e, text)
        ), text


def test_sentiment_matches_reference_implementation(spark, moderator, lists):
    valences = {word: valence for _, word, valence in sorted(rows_of(lists.valences))}
    modifiers = dict(rows_of(lists.modifiers))
    scored = moderator.score_sentiment(random_reviews(spark, 3_000))
    for summary, body, _, *scores in rows_of(scored):
        text = f"{summary or ''}. {body or ''}"
        assert scores == pytest.approx(
            brute_force.sentiment(text, valences, modifiers)
        ), repr(text)


def test_explanations_show_each_rule(spark, moderator):
    words = moderator.explain_sentiment(
        make_reviews(spark, [("GOOD", "but not very, bad!")])
    )
    assert_same_rows(
        words.drop("summary", "review_text"),
        [
            (1, "GOOD", 1.9, (1.9 + 0.733) * 0.5),
            (3, "not", -0.2, -0.2 * 1.5),
            (5, "bad", -2.5, (-2.5 - 0.293) * -0.74 * 1.5),
        ],
    )


def test_label_thresholds_are_inclusive(spark):
    scores = make_df(
        spark, "compound double", [(0.05,), (-0.05,), (0.0499,), (-0.0499,)]
    )
    labels = [
        label for (label,) in rows_of(scores.select(sentiment_label(scores.compound)))
    ]
    assert labels == ["positive", "negative", "neutral", "neutral"]


def test_very_long_review_is_not_truncated(spark, moderator):
    reviews = make_reviews(
        spark, [("", "GOOD " * 50_000 + "BUT " + "BAD " * 50_000 + "darn")]
    )
    moderated = moderator.score_sentiment(moderator.flag_profanity(reviews))
    assert moderated.where("is_profane AND sentiment = 'negative'").count() == 1


def test_raw_and_fully_lemmatized_reviews_get_same_flags(spark, lists):
    nouns = ["darn", "gosh-darn", "dog", "gon", "leaf", "leave", "a b"]
    irregular = [
        ("gone", ["gon"]),
        ("good", ["gosh-darn"]),
        ("bad", ["a b"]),
        ("not", ["dog"]),
    ]
    edge_case_lists = replace(
        lists,
        nouns=make_df(spark, "lemma string", zip(nouns)),
        noun_exceptions=make_df(spark, "form string, lemmas array<string>", irregular),
        profanity=make_df(
            spark, "word string", zip(["darn", "dog gone", "leaves", "b dog", "@"])
        ),
    )
    moderator = Moderator(edge_case_lists)
    reviews = random_reviews(spark, 2_000)
    expected = moderator.flag_processed(moderator.preprocess(reviews)).drop(
        *TOKEN_COLUMNS
    )
    assert_same_rows(moderator.flag_profanity(reviews), expected)


def test_lists_too_large_to_inline_give_same_results(spark, moderator, lists):
    def moderate(mod):
        return mod.score_sentiment(
            mod.flag_processed(mod.preprocess(random_reviews(spark, 200)))
        )

    assert_same_rows(
        moderate(Moderator(lists, InlineLimits(entries=0))), moderate(moderator)
    )


def test_reviewer_is_banned_on_fourth_strike(spark):
    strike_counts = {"three": 3, "four": 4, "five": 5, "": 9, None: 9}
    rows = [(name, True) for name, count in strike_counts.items() for _ in range(count)]
    flagged = make_df(
        spark, "reviewer_id string, is_profane boolean", [*rows, ("clean", False)]
    )
    assert_same_rows(
        build_reviewer_table(review_strikes(flagged)),
        [("three", 3, "ok"), ("four", 4, "banned"), ("five", 5, "banned")],
    )
