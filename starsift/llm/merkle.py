"""Build a Merkle manifest for a corpus: a root hash and an inclusion proof for each document.

Each document is a leaf. The leaves in each group, such as a language, form a binary tree ordered by
ID. The roots of these trees (subroots) are the leaves of the top tree. Each internal node is the
SHA-256 of its children's hex digests, and the last node of a level may have a single child.

Proofs are generated in bulk as Octopus multiproofs (Aumasson and Endignoux, *Improving Stateless
Hash-Based Signatures*, 2018). Each partition of leaves requests only the nodes it cannot compute,
fetches them in one join, computes the intermediate nodes, and emits one proof per leaf.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    expr,
    get,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from starsift.filesystem import join_path
from starsift.llm.batches import arrow_schema
from starsift.llm.storage import stored
from starsift.operators.joins import JoinLimits, join_lookup
from starsift.operators.layout import union_tables
from starsift.operators.ranking import number_rows

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
INTACT = "intact"
ALTERED = "altered"
MISSING = "missing"
ADDED = "added"
TOP_TREE = -1
# Height of a tile: the subtree a task processes at once when hashing or generating proofs.
TILE_LEVELS = 11

_COORDINATES = ["tree", "level", "position"]
_REQUEST_SCHEMA = "part bigint, tree bigint, level int, position bigint"
_PROOF_SCHEMA = (
    "subroot string, root string, proof array<struct<before: string, after: string>>"
)
_LOOKUP_JOIN_LIMITS = JoinLimits(broadcast_bytes=2**18)

ProofStep = tuple[str, str]
Digests = Mapping[int, str]


@dataclass(frozen=True)
class Manifest:
    """Merkle trees for a corpus. ``root`` is None if the corpus is empty."""

    fields: tuple[str, ...]
    """Columns included in each leaf digest."""
    leaves: DataFrame
    """``(doc_id, leaf, tree, position, n_leaves, place)``; ``place`` is the global leaf index."""
    trees: DataFrame
    """``(group, tree, n_leaves, subroot)``."""
    nodes: DataFrame
    """``(tree, level, position, digest)``, with leaves at level 0."""
    n_trees: int
    root: str | None

    def save(self, path: str) -> None:
        """Write the manifest to a new directory as Parquet."""
        for name in ("leaves", "trees", "nodes"):
            getattr(self, name).write.parquet(join_path(path, name))
        summary = self.leaves.sparkSession.range(0, 1, 1, 1).select(
            lit(list(self.fields)).alias("fields"),
            lit(self.n_trees).alias("n_trees"),
            lit(self.root).cast("string").alias("root"),
        )
        summary.write.parquet(join_path(path, "summary"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a manifest written by :meth:`save`."""
        names = ("summary", "leaves", "trees", "nodes")
        summary, *tables = (spark.read.parquet(join_path(path, name)) for name in names)
        fields, n_trees, root = summary.first()
        return cls(tuple(fields), *tables, n_trees, root)


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<value>``, or ``-`` if it is null."""
    values = [col(field).cast("string") for field in fields]
    encoded = (coalesce(concat(octet_length(v), lit(":"), v), lit("-")) for v in values)
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a leaf and its proof. Return null if either is null."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash a proof's sibling digests, concatenated in leaf-to-root order."""
    siblings = transform(proof, lambda step: concat(step["before"], step["after"]))
    return sha2(array_join(siblings, ""), 256)


def _null_safe_key(column: str) -> Column:
    """Build a null-safe join key that preserves the column's string sort order."""
    return coalesce(concat(lit("+"), col(column).cast("string")), lit(""))


def _id_and_leaf(fields: Sequence[str]) -> list[Column]:
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        leaf_digest(fields).alias("leaf"),
    ]


def _tree_height(n_leaves: Column) -> Column:
    return when(n_leaves > 1, length(F.bin(n_leaves - 1))).otherwise(0)


def _append_parent_level(levels: Column, _: Column) -> Column:
    children = element_at(levels, -1)
    parents = transform(
        sequence(lit(0), size(children) - 1, lit(2)),
        lambda i: sha2(concat_ws("", get(children, i), get(children, i + 1)), 256),
    )
    return array_append(levels, parents)


def _build_trees(leaves: DataFrame, max_leaves: int, tile_levels: int) -> DataFrame:
    """Build all nodes from ``(tree, position, n_leaves, leaf)`` rows, each with its tree height."""
    height = col("height")
    level = col("level")
    position = col("position")
    layers = [
        leaves.select(
            "tree", lit(0), "position", "leaf", _tree_height(col("n_leaves"))
        ).toDF(*_COORDINATES, "digest", "height")
    ]
    for base_level in range(0, max(max_leaves - 1, 0).bit_length(), tile_levels):
        tiles = (
            layers[-1]
            .where((level == base_level) & (height > base_level))
            .groupBy("tree", "height", shiftright(position, tile_levels).alias("tile"))
            .agg(sort_array(collect_list(struct(position, "digest"))).alias("row"))
        )
        steps = sequence(lit(1), least(height - base_level, lit(tile_levels)))
        initial = array(col("row.digest")).cast("array<array<string>>")
        levels = posexplode(aggregate(steps, initial, _append_parent_level)).alias(
            "rise", "digests"
        )
        nodes = (
            tiles.select("tree", "height", "tile", levels)
            .where(col("rise") > 0)
            .select("*", posexplode("digests").alias("offset", "digest"))
            .withColumns(
                {
                    "level": col("rise") + base_level,
                    "position": expr(f"shiftleft(tile, {tile_levels} - rise)")
                    + col("offset"),
                }
            )
        )
        layers.append(stored(nodes.select(layers[0].columns), "merkle-nodes"))
    return union_tables(*layers)


def build_manifest(
    docs: DataFrame,
    group_col: str = "lang",
    fields: Sequence[str] = DOCUMENT_FIELDS,
    tile_levels: int = TILE_LEVELS,
) -> Manifest:
    """Build the Merkle manifest for ``docs``, with one tree per value of ``group_col``.

    Every row becomes a leaf, including duplicates. Null groups and null IDs sort first, groups are
    ordered by their UTF-8 bytes, and ties on ``doc_id`` are broken by digest. Null and empty fields
    hash differently. Texts of any length are hashed in full on the map side, so only digests are
    shuffled. Extra columns are ignored. Empty input produces no leaves and no root.
    """
    if tile_levels < 1:
        raise ValueError(f"tile_levels must be at least 1, not {tile_levels}")
    # The row ID is only a tiebreaker that lets the sort spread many duplicate rows across tasks.
    row_id = monotonically_increasing_id().alias("row_no")
    digests = stored(
        docs.select(
            _null_safe_key(group_col).alias("key"), *_id_and_leaf(fields), row_id
        ),
        "digests",
    )
    indexed = number_rows(digests, digests.columns, "place", start=0)
    sizes = indexed.groupBy("key").agg(
        F.min("place").alias("first"), count("*").alias("n_leaves")
    )
    trees = number_rows(sizes, ["key"], "tree", start=0)
    n_trees, max_leaves = trees.agg(count("*"), F.max("n_leaves")).first()

    position = (col("place") - col("first")).alias("position")
    joined = join_lookup(
        indexed, trees, ["key"], ["place"], "inner", _LOOKUP_JOIN_LIMITS
    )
    leaves = stored(
        joined.select("doc_id", "leaf", "tree", position, "n_leaves", "place"),
        "merkle-leaves",
    )
    is_root = col("level") == col("height")
    group_nodes = _build_trees(leaves, max_leaves or 0, tile_levels)
    subroots = stored(group_nodes.where(is_root).select("tree", "digest"), "subroots")
    top_leaves = subroots.select(
        lit(TOP_TREE).cast("bigint"), "tree", lit(n_trees), "digest"
    )
    top_nodes = _build_trees(
        top_leaves.toDF("tree", "position", "n_leaves", "leaf"), n_trees, tile_levels
    )
    root = top_nodes.where(is_root).first()

    group_name = when(col("key") != "", substr("key", lit(2))).alias("group")
    trees_with_roots = trees.join(
        subroots.withColumnRenamed("digest", "subroot"), "tree"
    )
    return Manifest(
        fields=tuple(fields),
        leaves=leaves,
        trees=trees_with_roots.select(group_name, "tree", "n_leaves", "subroot"),
        nodes=group_nodes.unionByName(top_nodes).drop("height"),
        n_trees=n_trees,
        root=root and root.digest,
    )


def required_proof_nodes(
    positions: Iterable[int], n_leaves: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(level, position)`` for each node in the minimal multiproof of the given leaves."""
    known, width, level = set(positions), n_leaves, 0
    while width > 1:
        siblings = {position ^ 1 for position in known} - known
        yield from (
            (level, position) for position in sorted(siblings) if position < width
        )
        known, width, level = (
            {position >> 1 for position in known},
            (width + 1) // 2,
            level + 1,
        )


def _compute_root_and_proofs(
    known: Digests, width: int, fetched: Mapping[int, Digests], level: int = 0
) -> tuple[str, dict[int, list[ProofStep]]]:
    """Compute the tree's root and an inclusion proof for each ``known`` node at ``level``."""
    if width == 1:
        return known[0], {0: []}
    digests = {**known, **fetched.get(level, {}), width: ""}
    parents = {
        parent: sha256(
            (digests[2 * parent] + digests[2 * parent + 1]).encode()
        ).hexdigest()
        for parent in {position >> 1 for position in known}
    }
    root, parent_proofs = _compute_root_and_proofs(
        parents, (width + 1) // 2, fetched, level + 1
    )
    steps = {i: (digests[i - 1], "") if i & 1 else ("", digests[i + 1]) for i in known}
    return root, {i: [step, *parent_proofs[i >> 1]] for i, step in steps.items()}


def _iter_rows(table: pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(table[column].to_pylist() for column in columns))


def _build_node_requests(leaves: pa.Table, n_trees: int) -> list[dict[str, int]]:
    """List the nodes one partition must fetch from its group trees and the top tree."""
    positions = defaultdict(set)
    for tree, n_leaves, position in _iter_rows(leaves, "tree", "n_leaves", "position"):
        positions[tree, n_leaves].add(position)
        positions[TOP_TREE, n_trees].add(tree)
    partition_id = leaves["part"][0].as_py()
    return [
        {"part": partition_id, "tree": tree, "level": level, "position": position}
        for (tree, n_leaves), known in positions.items()
        for level, position in required_proof_nodes(known, n_leaves)
    ]


def _build_partition_proofs(
    leaves: pa.Table, nodes: pa.Table, n_trees: int
) -> dict[str, list]:
    """Compute the subroot, root and proof for each leaf in a partition from the fetched nodes."""
    fetched = defaultdict(lambda: defaultdict(dict))
    known = defaultdict(dict)
    for tree, level, position, digest in _iter_rows(nodes, *_COORDINATES, "digest"):
        fetched[tree][level][position] = digest
    for tree, n_leaves, position, leaf in _iter_rows(
        leaves, "tree", "n_leaves", "position", "leaf"
    ):
        known[tree, n_leaves][position] = leaf

    subroots, group_proofs = {}, {}
    for (tree, n_leaves), digests in known.items():
        subroots[tree], group_proofs[tree] = _compute_root_and_proofs(
            digests, n_leaves, fetched[tree]
        )
    root, top_proofs = _compute_root_and_proofs(subroots, n_trees, fetched[TOP_TREE])
    leaf_keys = list(_iter_rows(leaves, "tree", "position"))
    return {
        "subroot": [subroots[tree] for tree, _ in leaf_keys],
        "root": [root] * len(leaf_keys),
        "proof": [
            group_proofs[tree][position] + top_proofs[tree]
            for tree, position in leaf_keys
        ],
    }


def build_proofs(
    manifest: Manifest, leaves: DataFrame | None = None, tile_levels: int = TILE_LEVELS
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows of ``manifest.leaves`` (all by default).

    A proof has one step per level. Each step holds the sibling digest in ``before`` or ``after``
    and an empty string in the other field; both are empty if the node has no sibling. See
    :func:`compute_root_from_proof`. Extra columns on ``leaves`` are preserved unless they are named
    ``part`` or collide with an output column. Duplicate leaves each get a proof, and empty input
    produces empty output.
    """
    leaves = (
        manifest.leaves if leaves is None else leaves.drop("subroot", "root", "proof")
    )
    n_trees = manifest.n_trees
    request_schema = arrow_schema(_REQUEST_SCHEMA)
    proof_schema = arrow_schema(_PROOF_SCHEMA)

    def request_nodes(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            _build_node_requests(table, n_trees), request_schema
        )

    def append_proofs(table: pa.Table, nodes: pa.Table) -> pa.Table:
        proofs = pa.table(_build_partition_proofs(table, nodes, n_trees), proof_schema)
        return pa.table(
            table.columns + proofs.columns, table.column_names + proofs.column_names
        )

    # Each partition holds either a complete subtree of a large tree or many small trees.
    tile_start = col("place") - col("position") % 2**tile_levels
    partitioned = leaves.withColumn("part", shiftright(tile_start, tile_levels))
    positions = partitioned.select("part", "tree", "n_leaves", "position").groupBy(
        "part"
    )
    requests = stored(
        positions.applyInArrow(request_nodes, _REQUEST_SCHEMA), "node-requests"
    )

    # Complete subtrees need no nodes below their root, so most nodes are pruned before the join.
    is_top = col("tree") == TOP_TREE
    (min_level,) = requests.where(~is_top).agg(F.min("level")).first()
    candidates = manifest.nodes.where(is_top | (col("level") >= lit(min_level)))
    required = candidates.join(
        requests.select(_COORDINATES).distinct(), _COORDINATES, "left_semi"
    )
    fetched = join_lookup(
        requests, required, _COORDINATES, ["part"], "inner", _LOOKUP_JOIN_LIMITS
    )

    cogrouped = partitioned.groupBy("part").cogroup(
        fetched.groupBy(col("part").alias("for_part"))
    )
    return cogrouped.applyInArrow(
        append_proofs, f"{partitioned.schema.toDDL()}, {_PROOF_SCHEMA}"
    ).drop("part")


def audit_documents(
    manifest: Manifest, docs: DataFrame, tile_levels: int = TILE_LEVELS
) -> DataFrame:
    """Verify a copy of a corpus against its manifest.

    Return one row per manifest leaf with its ``doc_id``, ``leaf``, ``subroot``, ``root`` and
    ``proof``. ``folded_root`` is the root recomputed from that proof and the matching row in
    ``docs``, ``verified`` is true if it equals the manifest root, and ``finding`` is ``intact``,
    ``altered`` or ``missing``. Each ID found only in ``docs`` gets an ``added`` row with no proof.

    Each leaf is matched to an identical row if one exists, regardless of duplicates on either side.
    Otherwise it is matched to the unrecorded row with the same ID and the smallest digest. ID
    matching is null-safe. See :func:`build_manifest` for how nulls, long texts, extra columns and
    empty input are handled.
    """
    actual = stored(
        docs.select(*_id_and_leaf(manifest.fields)).distinct(), "offered-leaves"
    )
    expected = manifest.leaves.withColumn("id", _null_safe_key("doc_id"))
    unmatched = stored(
        actual.join(expected.select("leaf").distinct(), "leaf", "left_anti")
        .groupBy(_null_safe_key("doc_id").alias("id"), "doc_id")
        .agg(F.min("leaf").alias("other_leaf")),
        "unrecorded-leaves",
    )
    match_flags = actual.select("leaf", lit(True).alias("has_equal"))
    joined = join_lookup(
        expected, match_flags, ["leaf"], ["place"], limits=_LOOKUP_JOIN_LIMITS
    )
    joined = stored(joined, "paired")
    fallback_leaves = unmatched.drop("doc_id")
    joined = join_lookup(
        joined, fallback_leaves, ["id"], ["place"], limits=_LOOKUP_JOIN_LIMITS
    )
    proofs = build_proofs(manifest, stored(joined.drop("id"), "paired"), tile_levels)

    actual_leaf = when(col("has_equal"), col("leaf")).otherwise(col("other_leaf"))
    added = unmatched.join(expected.select("id").distinct(), "id", "left_anti").select(
        "doc_id"
    )
    is_verified = coalesce(col("folded_root") == lit(manifest.root), lit(False))
    finding = (
        when(is_verified, INTACT)
        .when(col("leaf").isNull(), ADDED)
        .when(col("folded_root").isNull(), MISSING)
        .otherwise(ALTERED)
    )
    return union_tables(
        proofs.withColumn("folded_root", compute_root_from_proof(actual_leaf, "proof")),
        added,
    ).select(
        *("doc_id", "leaf", "subroot", "root", "proof", "folded_root"),
        is_verified.alias("verified"),
        finding.alias("finding"),
    )
