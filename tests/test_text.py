"""Tests for the tokenizers."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from starsift.functions import text
from starsift.functions.arrays import term_frequencies
from tests import brute_force
from tests.awkward import random_texts
from tests.support import rows_of, make_df

TOKENIZERS = (
    "term_tokens feature_tokens occurrence_tokens word_tokens sentiment_words".split()
)


def tokenize(spark, tokenizer, texts):
    df = make_df(spark, "text string", [(sample,) for sample in texts])
    return dict(rows_of(df.select("text", tokenizer("text"))))


@pytest.mark.parametrize("name", TOKENIZERS)
def test_tokenizer_matches_reference_on_random_texts(spark, name):
    for sample, tokens in tokenize(
        spark, getattr(text, name), random_texts(5_000)
    ).items():
        assert tokens == getattr(brute_force, name)(sample), repr(sample)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_long_texts_and_words_are_not_truncated(spark, name):
    texts = ["word " * 60_000 + "last", "ab-" * 50_000 + "end's", "!" * 100_000 + "ok"]
    for sample, tokens in tokenize(spark, getattr(text, name), texts).items():
        assert tokens == getattr(brute_force, name)(sample)


def test_word_tokens_split_clitics_once_and_keep_compounds(spark):
    expected = {
        "Don't pay $3.50... he's well-known!": "do n't pay $ 3.50 ... he 's well-known !",
        "n't 's shouldn't've a--b 1,000:5 a.b": "n't ' s shouldn't 've a - - b 1,000:5 a . b",
    }
    actual = tokenize(
        spark, lambda column: text.join_tokens(text.word_tokens(column)), expected
    )
    assert actual == expected


def test_only_term_tokens_split_on_non_ascii_spaces_and_digits(spark):
    sample = "aa\xa0bb\u0663cc"
    assert tokenize(spark, text.term_tokens, [sample])[sample] == ["aa", "bb", "cc"]
    assert tokenize(spark, text.feature_tokens, [sample])[sample] == [sample]


def test_final_sigma_depends_on_split_and_lowercase_order(spark):
    sample = "ΟΔΟΣ.ΑΒ İZ"
    assert tokenize(spark, text.term_tokens, [sample])[sample] == [
        "οδοσ",
        "αβ",
        "i\u0307z",
    ]
    assert tokenize(spark, text.occurrence_tokens, [sample])[sample] == [
        "οδος",
        "αβ",
        "i\u0307z",
    ]


def test_term_tokens_accept_custom_delimiters(spark):
    actual = tokenize(
        spark, lambda column: text.term_tokens(column, "|x", 1), ["a|b.cxd"]
    )
    assert actual == {"a|b.cxd": ["a", "b.c", "d"]}


def test_term_frequencies_count_each_token(spark):
    df = make_df(spark, "text string", [(sample,) for sample in random_texts(300)])
    tokens_df = df.select(text.feature_tokens("text").alias("tokens"))
    for tokens, counts in rows_of(
        tokens_df.select("tokens", term_frequencies(col("tokens")))
    ):
        assert {entry["term"]: entry["tf"] for entry in counts} == Counter(tokens)
        assert len(counts) == len(set(tokens))
