"""Tests that untokenized and pre-tokenized documents produce the same counts and vectors."""

import random

import pytest
from pyspark.sql.functions import col

from starsift.functions.text import DELIMITERS
from starsift.ml.vectors import Vectorizer
from starsift.ml.vocabulary import (
    to_feature_documents,
    frequency_histogram,
    to_untokenized_documents,
)
from tests.support import assert_same_rows, rows_of, make_df


@pytest.fixture
def reviews(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    # Random synthetic texts, some of which are deliberately invalid UTF-8.
    rng = random.Random(8)
    characters = [
        *8 * "aAb ",
        *DELIMITERS,
        *"\0\t\n\v\f\r\x1c\x85\xa0\u200309٣éç₭İΣß😀<^|",
    ]
    byte_sequences = [*map(str.encode, characters), b"\xc2", b"\xa7", b"\xe2\x82"]
    texts = [
        *7 * [None],
        b"",
        *(b"".join(rng.choices(byte_sequences, k=n)) for n in range(120)),
    ]
    rows = [(n, rng.choice(["x", "", None]), text) for n, text in enumerate(texts)]
    df = make_df(spark, "review_no bigint, category string, review_text binary", rows)
    return df.withColumn("review_text", col("review_text").cast("string")).coalesce(2)


def test_untokenized_histogram_matches_tokenized(reviews):
    expected = rows_of(frequency_histogram(to_feature_documents(reviews)))
    assert_same_rows(frequency_histogram(to_untokenized_documents(reviews)), expected)


@pytest.mark.parametrize(
    "terms, idf",
    [(["b", "a", "😀", "aa"], [1.7, 0.0, 3.1, 0.3]), (["é", "a"], None), ([], [])],
)
def test_untokenized_vectors_match_tokenized_exactly(reviews, terms, idf):
    actual, expected = (
        dict(
            Vectorizer(terms, idf)
            .transform(df)
            .select("review_no", "features")
            .collect()
        )
        for df in (to_untokenized_documents(reviews), to_feature_documents(reviews))
    )
    assert actual == expected
