"""Test syncmer selection against its definition, and fingerprint alignment and similarity."""

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from starsift.llm.fingerprints import (
    SyncmerConfig,
    align_documents,
    align_pairs,
    fingerprint_documents,
    jaccard_similarity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, prose
from tests.support import assert_same_rows, physical_plan, rows_of, make_df


@pytest.mark.parametrize(("k", "s"), [(8, 2), (4, 1)])
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, k, s):
    texts = [
        prose(1, 2_000),
        "a " * 30,
        "b " * 20 + random_text(2, ["a ", "b\n", "c  "], 300),
    ]
    smers = {
        smer for text in texts for smer in zip(*(text.split()[n:] for n in range(s)))
    }
    df = make_df(spark, "run array<string>", [(list(smer),) for smer in smers])
    smer_hashes = {
        tuple(smer): value for smer, value in rows_of(df.select("run", xxhash64("run")))
    }
    result = fingerprint_documents(
        documents(spark, enumerate(texts)), SyncmerConfig(k, s)
    )
    for doc_id, anchors, _ in rows_of(result):
        tokens, expected = texts[doc_id].split(), []
        for pos in range(len(tokens) - k + 1):
            hashes = [
                smer_hashes[tuple(tokens[n : n + s])]
                for n in range(pos, pos + k - s + 1)
            ]
            if min(hashes) in (hashes[0], hashes[-1]):
                expected.append(pos)
        assert [anchor["position"] for anchor in anchors] == expected
        assert max(b - a for a, b in zip(expected, expected[1:])) <= k - s


def test_aligns_shared_passage_regardless_of_surrounding_text(spark):
    passage = prose("shared", 100)
    rows = [
        (1, f"{prose(1, 10)} {passage}"),
        (2, f"{prose(2, 37)} {passage} x"),
        (3, prose(3, 99)),
    ]
    pairs = make_df(
        spark, "doc_id bigint, other_id bigint", [(1, 2), (1, 3), (1, None)]
    )
    aligned = align_pairs(pairs, fingerprint_documents(documents(spark, rows)))
    ((doc_id, other_id, shift, n_aligned, first, last),) = rows_of(aligned)
    assert (doc_id, other_id, shift) == (1, 2, 27)
    assert n_aligned > 15 and 10 <= first < 16 and 96 < last <= 102


def test_returns_one_alignment_per_distinct_document_pair(spark):
    docs = documents(
        spark, [(1, "same few words"), (2, "same few words"), (3, None), (4, "")]
    )
    unaligned = [(1, 3), (3, 4), (1, 99), (None, 1)]
    pairs = make_df(
        spark, "doc_id bigint, other_id bigint", [(2, 1), (2, 1), *unaligned]
    )
    assert_same_rows(
        align_documents(pairs.withColumn("shift", lit("clashes")), docs),
        [(2, 1, 0, 1, 0, 0), *((*pair, None, 0, None, None) for pair in unaligned)],
    )


def test_empty_input_returns_no_alignments(spark):
    pairs = make_df(spark, "doc_id bigint, other_id bigint", [])
    assert rows_of(align_documents(pairs, documents(spark, []))) == []


def test_fingerprints_edge_case_rows_without_python_udfs_or_shuffle(spark):
    result = fingerprint_documents(documents(spark, [*EDGE_CASE_ROWS, (1, "\nOne ")]))
    assert not any(node in physical_plan(result) for node in ("Python", "Exchange"))
    rows = rows_of(result["doc_id", "fingerprint"])
    fingerprints = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and len(set(rows)) == len(
        EDGE_CASE_ROWS
    )
    assert [doc_id for doc_id in fingerprints if not fingerprints[doc_id]] == [
        9001,
        9002,
        9003,
    ]
    assert fingerprints[1] == fingerprints[9004] != fingerprints[9006]
    assert rows_of(fingerprint_documents(documents(spark, []))) == []


def test_computes_jaccard_similarity_of_hashes(spark):
    rows = [([1, 2, 2, 3], [2, 3, 4]), ([], []), ([1], [])]
    df = make_df(spark, "a array<bigint>, b array<bigint>", rows)
    assert_same_rows(
        df.select(jaccard_similarity(col("a"), col("b"))), [(0.5,), (1.0,), (0.0,)]
    )
