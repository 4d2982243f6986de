"""Tests for adjacent-document pairing and similarity against pure Python sorts and sets."""

from pyspark.sql.functions import col

from starsift.llm.neighbours import compare_fingerprints, pair_with_next
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows, physical_plan, rows_of


def test_pairs_each_row_with_next_row(spark):
    rows = [(7 * n, prose(n, 20)) for n in range(50)] + EDGE_CASE_ROWS
    ordered = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    pairs = [
        *zip(ordered, ordered[1:] + ordered[:1]),
        *((r, r) for r in rows if r[0] is None),
    ]
    actual = pair_with_next(documents(spark, rows), documents_per_range=3)
    assert_same_rows(
        actual["doc_id", "text", "next_text"], [(*row, b) for row, (_, b) in pairs]
    )
    assert rows_of(pair_with_next(documents(spark, []))) == []


def test_similarity_is_jaccard_index_of_anchor_hashes(spark):
    rows = [(n, f"{prose('shared', 40 * n)} {prose(n, 60)}") for n in range(5)]
    pairs = pair_with_next(documents(spark, rows)).withColumn(
        "edited", col("next_text")
    )
    anchors = [
        (set(a), set(b)) for a, b in rows_of(pairs["anchors.hash", "next_anchors.hash"])
    ]
    similarities = compare_fingerprints(pairs).select("near_edited", "near_next")
    assert "Python" not in physical_plan(similarities)
    assert_same_rows(similarities, [(len(a & b) / len(a | b),) * 2 for a, b in anchors])
