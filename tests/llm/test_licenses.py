"""Tests for the suffix automaton and for license scanning on exact, edited and missing notices."""

import random

import pytest

from starsift.llm.license_templates import BASE_PHRASES, NOTICES
from starsift.llm.licenses import license_words, scan_licenses
from starsift.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, prose
from tests.support import assert_same_rows, rows_of


def match_length(left, right):
    n = 0
    while n < min(len(left), len(right)) and left[-1 - n] == right[-1 - n]:
        n += 1
    return n


@pytest.mark.parametrize("seed", range(30))
def test_matching_statistics_and_occurrences_match_brute_force(seed):
    sequences = [random_text((seed, n), list("abc"), 12) for n in range(4)]
    text = random_text(seed, list("aabbcd"), 60)
    automaton = SuffixAutomaton(sequences)
    actual = [
        (end, *occurrence)
        for end, length, state in automaton.matching_statistics(text, 2)
        for occurrence in automaton.places(state, length, 2)
    ]
    assert sorted(actual) == sorted(
        (end, length, sequence_idx, sequence_end)
        for end in range(len(text) + 1)
        for sequence_idx, sequence in enumerate(sequences)
        for sequence_end in range(len(sequence) + 1)
        if (length := match_length(text[:end], sequence[:sequence_end])) >= 2
    )


def test_finds_all_base_phrase_occurrences(spark):
    pieces = [
        "Under the ",
        "MIT ",
        "license, ",
        "Apache ",
        "version 2.",
        "CC-",
        "by_",
        "nc\n",
        "é",
    ]
    pieces += [
        "under the MIT License ",
        "cc by nc ",
        "apache license version 2 ",
        NOTICES[1].text,
    ]
    rows = [(n, random_text(n, pieces, 25)) for n in range(150)] + EDGE_CASE_ROWS

    def brute_force_scan(text):
        tokens = license_words((text or "").encode())
        phrases = [
            (phrase.label, phrase.text.encode().split()) for phrase in BASE_PHRASES
        ]
        return len(tokens), [
            (start, label)
            for start in range(len(tokens))
            for label, phrase in phrases
            if tokens[start : start + len(phrase)] == phrase
        ]

    def get_base_matches(spans):
        return [
            (span["first_word"], span["label"])
            for span in spans
            if span["template_no"] < 3
        ]

    actual = rows_of(scan_licenses(documents(spark, rows)))
    assert_same_rows(
        [
            (doc_id, n_words, get_base_matches(spans))
            for doc_id, n_words, spans in actual
        ],
        [(doc_id, *brute_force_scan(text)) for doc_id, text in rows],
    )


def test_words_are_split_at_ascii_punctuation_only():
    tokens = license_words("CC_by-É\xa0c@2.0".encode())
    assert [word.decode() for word in tokens] == ["cc", "by", "É\xa0c", "2", "0"]


def test_edited_notices_are_chained_and_labelled_correctly(spark):
    def insert_noise(text):
        tokens = text.split()
        for pos in random.Random(1).sample(range(len(tokens)), 2):
            tokens.insert(pos, "inserted words")
        return " ".join(tokens)

    rows = [
        (n, f"{prose(n, 30)} {insert_noise(notice.text)} more")
        for n, notice in enumerate(NOTICES)
    ]
    for doc_id, _, spans in rows_of(scan_licenses(documents(spark, rows))):
        longest_span = max(
            spans, key=lambda span: span["end_word"] - span["first_word"]
        )
        assert {span["label"] for span in spans} == {NOTICES[doc_id].label}
        assert (
            30 <= longest_span["first_word"] <= 36
            and 0.8 < longest_span["coverage"] <= 1
        )


def test_ignores_fragments_and_returns_one_span_per_notice(spark):
    fragment = " ".join(NOTICES[0].text.split()[:12])
    rows = [(1, f"{fragment} " * 20), (2, f"{NOTICES[0].text} {NOTICES[0].text}")]
    spans = {
        doc_id: spans
        for doc_id, _, spans in rows_of(scan_licenses(documents(spark, rows)))
    }
    assert spans[1] == []
    assert [span["coverage"] for span in spans[2]] == [1.0, 1.0]


def test_empty_input_returns_no_findings(spark):
    assert rows_of(scan_licenses(documents(spark, []))) == []
