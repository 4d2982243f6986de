"""Tests for the built-in queries on full tables against pure Python reference implementations."""

import html
import re
from collections import defaultdict
from fractions import Fraction
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from starsift.llm import queries
from starsift.llm.fingerprints import fingerprint_documents
from starsift.llm.license_templates import BASE_PHRASES
from tests.llm.corpus import split
from tests.llm.test_jaccard_join import (
    brute_force_similar_pairs,
    shingles,
    smallest_reached,
)
from tests.llm.test_language_model import brute_force_scores
from tests.llm.test_quality import measure
from tests.llm.test_tokenizing import reference_token_ids, library
from tests.support import assert_same_rows, rows_of


def read(folder, table_name, *columns):
    return rows_of(
        pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    )


@pytest.fixture(scope="module")
def docs(small_dir):
    return read(small_dir, "documents", "doc_id", "text")


def test_license_findings(spark, medium_dir):
    def scan_phrases(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
        phrases = [
            (phrase.label, phrase.text.encode().split()) for phrase in BASE_PHRASES
        ]
        positions = range(len(words))
        hits = {
            i: label
            for i in positions
            for label, p in phrases
            if words[i : i + len(p)] == p
        }
        labels = ",".join(sorted(set(hits.values())))
        return (
            len(words),
            len(hits),
            min(hits, default=None),
            max(hits, default=None),
            labels,
        )

    actual = rows_of(queries.license_findings(spark, medium_dir))
    texts = read(medium_dir, "documents", "doc_id", "text")
    assert_same_rows(
        [row[:6] for row in actual], [(n, *scan_phrases(text)) for n, text in texts]
    )
    assert any(row[5] for row in actual) and any(
        row[6] and not row[5] for row in actual
    )
    assert all(row[5] in row[6] and (row[7] > 0) == bool(row[6]) for row in actual)


def test_token_digests_and_counts(spark, small_dir, docs):
    digests, counts = [], []
    for doc_id, text in docs:
        ids = reference_token_ids(queries.TRAINING_TOKENIZER, text)
        decoded = library(queries.TRAINING_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        hashes = (
            sha256(val.encode()).hexdigest()
            for val in (" ".join(map(str, ids)), decoded)
        )
        digests.append((doc_id, len(ids), *hashes))
        n_tokens = len(reference_token_ids(queries.COUNTING_TOKENIZER, text))
        counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 512))
    assert_same_rows(queries.token_digests(spark, small_dir), digests)
    assert_same_rows(queries.token_counts(spark, small_dir), counts)


def test_page_texts_match_article_content(spark, medium_dir):
    expected = []
    for page_id, url, page in read(medium_dir, "pages", "page_id", "url", "html"):
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, medium_dir), expected)


def test_language_model_beats_add_one_baseline_on_held_out_documents(
    spark, small_dir, docs
):
    actual = rows_of(queries.language_model_scores(spark, small_dir))
    expected = brute_force_scores(
        docs, lambda doc_id: crc32(b"%d" % doc_id) % 7 == 2, order=1
    )
    assert_same_rows([row[:6] for row in actual], [row[:6] for row in expected])
    assert sum(row[6] - row[5] for row in actual if row[1]) > 0


def test_near_duplicate_groups(spark, small_dir, docs):
    sets = [(doc_id, shingles(text, 5)) for doc_id, text in docs]
    component_ids = smallest_reached(brute_force_similar_pairs(sets, Fraction(4, 5)))
    assert component_ids
    assert_same_rows(
        queries.near_duplicate_groups(spark, small_dir),
        [
            (doc_id, len(ngrams), component_ids.get(doc_id, doc_id))
            for doc_id, ngrams in sets
        ],
    )


def test_near_duplicate_alignments(spark, small_dir, docs):
    fingerprints = fingerprint_documents(queries.read_table(spark, small_dir))
    offsets = {
        doc_id: {anchor["hash"]: anchor["position"] for anchor in reversed(anchors)}
        for doc_id, anchors, _ in rows_of(fingerprints)
    }

    def align(left, right):
        diagonals = defaultdict(list)
        for anchor in left.keys() & right.keys():
            diagonals[right[anchor] - left[anchor]].append(left[anchor])
        shift = max(
            sorted(diagonals), key=lambda shift: len(diagonals[shift]), default=None
        )
        matches = diagonals[shift]
        return (
            shift,
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )

    sets = [(doc_id, shingles(text, 5)) for doc_id, text in docs]
    groups = smallest_reached(brute_force_similar_pairs(sets, Fraction(4, 5))).items()
    expected = [
        (n, root, *align(offsets[n], offsets[root])) for n, root in groups if n != root
    ]
    assert expected
    assert_same_rows(queries.near_duplicate_alignments(spark, small_dir), expected)


def test_quality_verdicts_match_labels(spark, medium_dir):
    actual = rows_of(queries.quality_verdicts(spark, medium_dir))
    texts = read(medium_dir, "documents", "doc_id", "text")
    assert_same_rows(
        [row[:6] for row in actual], [(n, *measure(text)) for n, text in texts]
    )
    quality_labels = dict(read(medium_dir, "labels", "doc_id", "quality"))
    for doc_id, n_words, _, _, _, n_repeat_words, base_failed, kept, *_ in actual:
        assert base_failed == (n_words < 50 or 2 * n_repeat_words > n_words)
        assert kept == (not base_failed and quality_labels.get(doc_id, kept))


def test_source_mix_matches_corpus_token_count(spark, small_dir, docs):
    mix = queries.source_mix(spark, small_dir).toArrow().to_pandas()
    leaves = mix.groupby(["lang", "source"])
    surplus = leaves.n_tokens.sum() - leaves.budget.first()
    assert leaves.budget.first().sum() == sum(len(split(text)) for _, text in docs)
    assert ((0 <= surplus) & (surplus < leaves.n_tokens.max())).all()


def test_ablation_counts_match_quality_verdicts(spark, small_dir):
    verdicts = queries.quality_verdicts(spark, small_dir).collect()
    rules = queries.quality_rule_ablation(spark, small_dir).collect()
    policy = {row.rule for row in rules if row.in_policy}
    failed = [
        {row.rule for row in rules if row.rule in doc.failed_rules} for doc in verdicts
    ]
    assert policy and {row.n_kept for row in rules} == {
        sum(doc.kept for doc in verdicts)
    }
    for row in rules:
        assert row.n_failing == sum(row.rule in names for names in failed)
        assert row.n_kept_if_toggled == sum(
            not names & (policy ^ {row.rule}) for names in failed
        )
