"""Tests for quality metrics against pure Python, and hand-computed policy and ablation cases."""

from collections import Counter

from starsift.llm import quality
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, prose, split, words
from tests.support import assert_same_rows, rows_of, make_df

LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 49),
    "repeated_phrases": " ".join([prose(2, 30)] * 2),
    "many_symbols": " ".join(f"{word}#" for word in words(3, 60)),
    "few_letters": " - ".join(words(4, 60)),
    "shouting": prose(5, 60).upper(),
    "many_digits": " ".join(
        f"{word}{10_000 + n}" for n, word in enumerate(words(6, 60))
    ),
    "odd_word_length": " ".join(prose(n, 5).replace(" ", "") for n in range(60)),
}


def measure(text):
    tokens = split(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeats = {
        pos + n
        for pos, gram in enumerate(trigrams)
        if counts[gram] > 1
        for n in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split(line)]
    return (
        len(tokens),
        sum(len(token.decode()) for token in tokens),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeats),
    )


def test_metrics_match_reference(spark):
    pieces = [
        "a ",
        "b ",
        "A ",
        "é\n",
        "\n",
        " \n",
        "# ",
        "\r",
        "a\n",
        "long_word_of_many_bytes ",
    ]
    rows = [(n, random_text(n, pieces, 40)) for n in range(300)] + EDGE_CASE_ROWS
    metrics = quality.compute_quality_metrics(documents(spark, rows))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert_same_rows(
        metrics.select(columns), [(doc_id, *measure(text)) for doc_id, text in rows]
    )


def test_low_quality_texts_fail_expected_rules_and_clean_text_passes(spark):
    rows = list(enumerate([*LOW_QUALITY_TEXTS.values(), prose(0, 50)]))
    docs = documents(spark, rows)
    failed = dict(
        rows_of(
            quality.compute_quality_metrics(docs).select(
                "doc_id", quality.failed_rules()
            )
        )
    )
    assert all(name in failed[n].split(",") for n, name in enumerate(LOW_QUALITY_TEXTS))
    assert failed[len(LOW_QUALITY_TEXTS)] == ""
    assert_same_rows(
        quality.filter_by_policy(docs), docs.where(f"doc_id = {len(LOW_QUALITY_TEXTS)}")
    )


def test_policy_comparison_and_ablation_require_only_metrics(spark):
    short_bit, caps_bit, lines_bit = 1, 16, 256
    rows = [
        (0, 100),
        (short_bit, 10),
        (caps_bit, 60),
        (short_bit | caps_bit, 5),
        (lines_bit, 200),
    ]
    metrics = make_df(spark, "failures bigint, n_words bigint", rows)
    policies = [quality.MINIMAL, quality.STANDARD, quality.STRICT]
    assert_same_rows(
        quality.compare_policies(metrics, policies),
        [(1, 3, 360), (2, 2, 300), (3, 1, 100)],
    )
    ablation = {rule: stats for rule, *stats in rows_of(quality.ablate_rules(metrics))}
    assert ablation["too_short"] == [True, 2, 2, 3, 310]
    assert ablation["shouting"] == [True, 2, 2, 3, 360]
    assert ablation["repeated_lines"] == [False, 1, 2, 1, 100]
    assert ablation["many_digits"] == [True, 0, 2, 2, 300]


def test_empty_input_returns_empty_ablation(spark):
    assert (
        rows_of(
            quality.ablate_rules(quality.compute_quality_metrics(documents(spark, [])))
        )
        == []
    )
