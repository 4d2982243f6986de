"""Tests for manifests, multiproofs and audits against full Merkle trees built in pure Python."""

import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, when

from starsift.llm.merkle import (
    DOCUMENT_FIELDS,
    Manifest,
    audit_documents,
    build_manifest,
    compute_root_from_proof,
    required_proof_nodes,
    proof_digest,
    build_proofs,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows, rows_of

INTERNAL_COLUMNS = (
    "key leaf place tree position part row_no root proof id first".split()
)


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def hash_leaf(fields):
    return digest(
        *("-" if val is None else f"{len(str(val).encode())}:{val}" for val in fields)
    )


def build_reference_tree(leaves):
    """Return the root and each leaf's proof path of (left, right) siblings per level."""
    nodes, paths = list(leaves), [[] for _ in leaves]
    while len(nodes) > 1:
        for leaf_idx, path in enumerate(paths):
            node_idx = leaf_idx >> len(path)
            start = node_idx - node_idx % 2
            path.append(
                (
                    "".join(nodes[start:node_idx]),
                    "".join(nodes[node_idx + 1 : start + 2]),
                )
            )
        nodes = [digest(*nodes[start : start + 2]) for start in range(0, len(nodes), 2)]
    return nodes[0], paths


def build_reference_manifest(rows):
    """Return (row, leaf hash, subroot, root, proof path) for each ``DOCUMENT_FIELDS`` row."""

    def lang_key(row):
        return row[2] is not None, (row[2] or "").encode()

    ordered = sorted(
        rows, key=lambda r: (lang_key(r), r[0] is not None, r[0] or 0, hash_leaf(r))
    )
    groups = [list(group) for _, group in groupby(ordered, lang_key)]
    trees = [
        build_reference_tree([hash_leaf(row) for row in group]) for group in groups
    ]
    root, subroot_paths = build_reference_tree([subroot for subroot, _ in trees])
    return [
        (row, hash_leaf(row), subroot, root, path + subroot_path)
        for group, (subroot, paths), subroot_path in zip(groups, trees, subroot_paths)
        for row, path in zip(group, paths)
    ]


def summarize_proofs(proofs):
    return proofs.select("doc_id", "leaf", "subroot", "root", proof_digest("proof"))


@pytest.fixture(scope="module")
def docs(spark):
    sizes = {"en": 37, "": 1, "é": 2, "z": 3, "\U0001f600": 4, "\uffff": 5, "De": 16}
    rows = [
        (1_000 * len(lang) + 7 * idx + size, prose((lang, idx), 5), lang, "web")
        for lang, size in sizes.items()
        for idx in range(size)
    ]
    return documents(spark, rows + EDGE_CASE_ROWS).withColumns(
        {name: lit(1) for name in INTERNAL_COLUMNS}
    )


@pytest.fixture(scope="module")
def manifest(docs):
    return build_manifest(docs, tile_levels=2)


@pytest.fixture(scope="module")
def expected(docs):
    return [
        (
            row[0],
            leaf,
            subroot,
            root,
            digest(*(sibling for step in path for sibling in step)),
        )
        for row, leaf, subroot, root, path in build_reference_manifest(
            rows_of(docs.select(*DOCUMENT_FIELDS))
        )
    ]


@pytest.mark.parametrize("seed", range(30))
def test_multiproof_requires_only_siblings_not_derivable_from_leaves(seed):
    rng = random.Random(seed)
    n_leaves = rng.randint(1, 70)
    leaves = rng.sample(range(n_leaves), rng.randint(1, min(n_leaves, 12)))
    paths = {
        (level, leaf >> level)
        for leaf in leaves
        for level in range((n_leaves - 1).bit_length())
    }
    siblings = {
        (level, idx ^ 1) for level, idx in paths if (idx ^ 1) << level < n_leaves
    }
    assert list(required_proof_nodes(leaves, n_leaves)) == sorted(siblings - paths)


def test_complete_subtree_requires_one_node_per_ancestor_level():
    assert list(required_proof_nodes(range(8, 16), 64)) == [(3, 0), (4, 1), (5, 1)]


def test_proofs_match_reference_including_edge_case_rows(manifest, expected):
    assert manifest.root == expected[0][3] and manifest.n_trees == 8
    assert_same_rows(summarize_proofs(build_proofs(manifest, tile_levels=3)), expected)
    groups = [
        group for _, group in sorted(rows_of(manifest.trees.select("tree", "group")))
    ]
    assert groups == [None, "", "De", "en", "z", "é", "\uffff", "\U0001f600"]


def test_reloaded_manifest_builds_proofs_for_leaf_subset(
    spark, manifest, expected, tmp_path
):
    manifest.save(str(tmp_path))
    loaded = Manifest.load(spark, str(tmp_path))
    subset = loaded.leaves.where("doc_id % 5 = 0").withColumns(
        {"root": lit(1), "mine": lit(2)}
    )
    proofs = build_proofs(loaded, subset, tile_levels=4).withColumn(
        "root", compute_root_from_proof("leaf", "proof")
    )
    assert "mine" in proofs.columns and loaded.root == manifest.root
    expected_subset = [
        row for row in expected if row[0] is not None and row[0] % 5 == 0
    ]
    assert_same_rows(summarize_proofs(proofs), expected_subset)


def test_audit_detects_altered_missing_and_added_rows(spark, docs, manifest):
    blank_text = when(col("doc_id").isNull() | (col("doc_id") == 9001), "")
    tampered = docs.withColumn("text", blank_text.otherwise(col("text"))).where(
        "NOT doc_id <=> 9004"
    )
    tampered = tampered.unionByName(
        documents(spark, [(5, "new")]), allowMissingColumns=True
    )
    columns = ["doc_id", "finding", "verified", "folded_root"]
    audit = rows_of(audit_documents(manifest, tampered).select(columns))
    assert len(audit) == docs.count() + 1
    assert all(
        (row[3] == manifest.root) == row[2] == (row[1] == "intact") for row in audit
    )
    assert_same_rows(
        [row[:2] for row in audit if not row[2]],
        [(None, "altered"), (9001, "altered"), (9004, "missing"), (5, "added")],
    )


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_root_is_none_for_empty_input_and_leaf_hash_for_single_row(spark, rows):
    docs = documents(spark, rows)
    manifest = build_manifest(docs)
    leaf = hash_leaf((1, None, None, 5, "alone"))
    assert manifest.root == (leaf if rows else None)
    expected = [(1, leaf, leaf, leaf, [], leaf, True, "intact") for _ in rows]
    assert_same_rows(audit_documents(manifest, docs), expected)
