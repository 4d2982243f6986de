"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count segment subsets (see :mod:`starsift.llm.segments`) across the corpus. Most documents have
   enough unique subsets to rule out any match, and are filtered out here.
2. Deduplicate identical shingle sets, keeping the smallest id as the representative.
3. Index each representative's subsets and deletions, and choose the cheapest buckets to probe.
   Also count its private shingles, which occur in no other set. These give a lower bound on the
   difference between two sets, which prunes whole buckets of pages that share only a template.
4. Group documents connected by buckets into candidate groups (the ``family`` column). No edge, or
   pair of similar documents, crosses groups. Verify each group in tiles of bounded size by probing
   the index and intersecting the sets. Candidate pairs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.llm.batches import Columns, arrow_schema, select_id_and_bytes, map_batches
from starsift.llm.groups import (
    connected_components,
    contract_edges,
    find_duplicates_by_key,
    with_component,
)
from starsift.llm.segments import Segments, shingle_sets
from starsift.llm.storage import stored, materialize_result
from starsift.llm.tallies import BlockStore, BlockTotals
from starsift.llm.words import HashLists, group_offsets, group_sums, ranges
from starsift.operators.joins import join_lookup

_SENTINEL_ID = np.iinfo(np.int64).max
_MIN_WEIGHT = 256
_PIVOTS_PER_CANDIDATE_GROUP = 16
_EDGE_SCHEMA = "doc_id bigint, other_id bigint, jaccard double"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity join.

    Two documents match if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``threshold``. ``tile_shingles`` controls how much of a candidate group one task verifies, and
    does not affect results.
    """

    width: int = 5
    threshold: Fraction = Fraction(4, 5)
    tile_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if self.width < 1 or not (
            isinstance(self.threshold, Fraction) and 0 < self.threshold <= 1
        ):
            raise ValueError(
                "width must be at least 1, and threshold a Fraction in (0, 1]"
            )


NEAR_DUPLICATES = SimilarityConfig()


def _extract_subset_keys(
    similarity: SimilarityConfig, docs: pa.RecordBatch
) -> tuple[np.ndarray, list]:
    sets = shingle_sets(docs["text"].to_pylist(), similarity.width)
    subsets = Segments(sets, similarity.threshold).subsets
    return subsets, [np.ones(len(subsets), bool)]


def _prefilter_batch(
    similarity: SimilarityConfig, docs: pa.RecordBatch, holders: BlockTotals
) -> Columns:
    sets = shingle_sets(docs["text"].to_pylist(), similarity.width)
    segments = Segments(sets, similarity.threshold)
    is_candidate = segments.may_have_partner(holders.of(segments.subsets)[0])
    candidates = sets.where(np.repeat(is_candidate, sets.sizes))
    digests = [
        (
            blake2b(candidates.items[start:end], digest_size=16).digest()
            if end > start
            else None
        )
        for start, end in pairwise(group_offsets(candidates.sizes).tolist())
    ]
    return {
        "doc_id": docs["doc_id"],
        "n_shingles": sets.sizes,
        "digest": digests,
        "shingles": candidates.to_arrow(),
    }


def _prefilter_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's shingle count, plus its shingle set and digest if it may have a match."""
    blocks = BlockStore.store(select_id_and_bytes(docs), sized_by="text")
    return blocks.map(
        partial(_prefilter_batch, similarity),
        [blocks.tally(partial(_extract_subset_keys, similarity))],
        "doc_id bigint, n_shingles bigint, digest binary, shingles array<bigint>",
    )


def _max_extra_shingles(
    threshold: Fraction, sizes: np.ndarray, n_private: np.ndarray
) -> np.ndarray:
    """Return, for each set, the maximum number of private shingles a matching set can have."""
    max_diff_ratio = (1 - threshold) / threshold
    return (
        sizes - n_private
    ) * max_diff_ratio.numerator // max_diff_ratio.denominator - n_private


def _compute_signatures(
    threshold: Fraction, sets: pa.RecordBatch
) -> tuple[np.ndarray, list]:
    shingles = HashLists.from_arrow(sets["shingles"])
    segments = Segments(shingles, threshold)
    signatures = np.concatenate([shingles.items, segments.subsets, segments.deletions])
    is_deletion = np.arange(len(signatures)) >= len(signatures) - len(
        segments.deletions
    )
    return signatures, [~is_deletion, is_deletion]


def _allocate_probes(
    threshold: Fraction, sets: pa.RecordBatch, holders: BlockTotals
) -> Columns:
    shingles = HashLists.from_arrow(sets["shingles"])
    segments = Segments(shingles, threshold)
    signatures = np.concatenate([shingles.items, segments.subsets, segments.deletions])
    shingle_counts, segment_counts = np.hsplit(
        holders.of(signatures, n_columns=2), [len(shingles.items)]
    )
    return {
        "doc_id": sets["doc_id"],
        "shingles": sets["shingles"],
        "n_private": group_sums(shingle_counts[0] == 1, shingles.sizes),
        "probes": segments.probe_keys(*segment_counts).to_arrow(),
        "listings": segments.index_keys(segment_counts.sum(axis=0) > 1).to_arrow(),
    }


def _extract_bucket_entries(sets: pa.RecordBatch) -> tuple[np.ndarray, list]:
    probes = HashLists.from_arrow(sets["probes"])
    postings = HashLists.from_arrow(sets["listings"])
    is_posting = np.repeat([False, True], [len(probes.items), len(postings.items)])
    ids, n_private = np.full((2, len(is_posting)), _SENTINEL_ID)
    ids[~is_posting] = np.repeat(sets["doc_id"].to_numpy(), probes.sizes)
    n_private[is_posting] = np.repeat(sets["n_private"].to_numpy(), postings.sizes)
    return np.concatenate([probes.items, postings.items]), [ids, is_posting, n_private]


def _prune_bucket_entries(
    threshold: Fraction, sets: pa.RecordBatch, buckets: BlockTotals
) -> Columns:
    """Drop index postings (``listings``) that are never probed, and probes that cannot match.

    ``relatives`` holds the smallest id among the documents probing each remaining bucket.
    """
    probes = HashLists.from_arrow(sets["probes"])
    postings = HashLists.from_arrow(sets["listings"])
    min_probe_ids, is_unprobed, min_private = buckets.of(
        _extract_bucket_entries(sets)[0], n_columns=3
    )
    rows = np.arange(len(sets))
    n_probes = len(probes.items)
    entry_rows = np.concatenate(
        [np.repeat(rows, probes.sizes), np.repeat(rows, postings.sizes)]
    )
    sizes = HashLists.from_arrow(sets["shingles"]).sizes
    max_extra = _max_extra_shingles(threshold, sizes, sets["n_private"].to_numpy())
    keep_mask = is_unprobed == 0
    keep_mask[:n_probes] = min_private[:n_probes] <= max_extra[entry_rows[:n_probes]]
    return {
        **{name: sets[name] for name in ("doc_id", "shingles", "n_private")},
        "probes": probes.where(keep_mask[:n_probes]).to_arrow(),
        "listings": postings.where(keep_mask[n_probes:]).to_arrow(),
        "relatives": HashLists.collect(
            min_probe_ids[keep_mask], entry_rows[keep_mask], len(sets)
        ).to_arrow(),
        "spare": max_extra,
    }


def _build_candidate_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets that still have probes or postings after pruning, with their bucket keys."""
    schema = (
        "doc_id bigint, shingles array<bigint>, n_private bigint,"
        " probes array<bigint>, listings array<bigint>"
    )
    blocks = BlockStore.store(sets, sized_by="shingles")
    signature_counts = blocks.tally(partial(_compute_signatures, threshold))
    blocks = blocks.rewrite(
        partial(_allocate_probes, threshold), [signature_counts], schema
    )
    buckets = blocks.tally(_extract_bucket_entries, np.minimum)
    prune_entries = partial(_prune_bucket_entries, threshold)
    return (
        blocks.map(
            prune_entries, [buckets], f"{schema}, relatives array<bigint>, spare bigint"
        )
        .withColumn("relatives", array_distinct("relatives"))
        .withColumn("weight", greatest(size("shingles"), lit(_MIN_WEIGHT)))
        .where(size("relatives") > 0)
    )


def _build_candidate_edges(sets: pa.RecordBatch) -> Columns:
    neighbors = HashLists.from_arrow(sets["relatives"])
    ids = np.repeat(sets["doc_id"].to_numpy(), neighbors.sizes)
    return contract_edges(ids, neighbors.items.view(np.int64))


def _find_candidate_groups(sets: DataFrame) -> DataFrame:
    adjacency = sets.select("doc_id", "relatives")
    schema = "doc_id bigint, other_id bigint"
    return connected_components(
        map_batches(adjacency, _build_candidate_edges, schema, sized_by="relatives")
    )


def _iter_matches(
    threshold: Fraction, tile: pa.Table, class_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (row index, matching row indices, similarities) for each row with candidates.

    A row is compared only with sets of equal or smaller size in a different class. The caller may
    mutate ``class_ids`` between rows.
    """
    sets, probes, postings = (
        HashLists.from_arrow(tile[name].combine_chunks())
        for name in ("shingles", "probes", "listings")
    )
    sizes = sets.sizes
    bucket_order = np.argsort(postings.items)
    posting_rows = np.repeat(np.arange(len(tile)), postings.sizes)[bucket_order]
    lower, upper = (
        np.searchsorted(postings.items[bucket_order], probes.items, side)
        for side in ("left", "right")
    )
    shingle_ids = np.unique(sets.items, return_inverse=True)[1]
    set_offsets = group_offsets(sizes)
    in_probe_set = np.zeros(len(shingle_ids), bool)
    n_private = tile["n_private"].to_numpy()
    max_extra = _max_extra_shingles(threshold, sizes, n_private)

    for row, (start, end) in enumerate(pairwise(group_offsets(probes.sizes).tolist())):
        is_candidate = np.zeros(len(tile), bool)
        is_candidate[
            posting_rows[ranges(lower[start:end], upper[start:end] - lower[start:end])]
        ] = True
        is_candidate &= n_private <= max_extra[row]
        candidates = np.flatnonzero(
            is_candidate & (class_ids != class_ids[row]) & (sizes <= sizes[row])
        )
        if not len(candidates):
            continue
        probe_shingles = shingle_ids[set_offsets[row] : set_offsets[row + 1]]
        candidate_shingles = shingle_ids[
            ranges(set_offsets[candidates], sizes[candidates])
        ]
        in_probe_set[probe_shingles] = True
        n_intersection = group_sums(in_probe_set[candidate_shingles], sizes[candidates])
        in_probe_set[probe_shingles] = False
        n_union = sizes[row] + sizes[candidates] - n_intersection
        is_match = (
            n_intersection * threshold.denominator >= n_union * threshold.numerator
        )
        yield row, candidates[is_match], (n_intersection / n_union)[is_match]


def _verify_tile(threshold: Fraction, spanning: bool, tile: pa.Table) -> list[tuple]:
    """Return the edges between different classes. If ``spanning``, each edge merges its classes."""
    ids = tile["doc_id"].to_pylist()
    class_ids = tile["class_id"].to_numpy().copy()
    edges = []
    for row, matches, similarities in _iter_matches(threshold, tile, class_ids):
        for other, jaccard in zip(matches.tolist(), similarities.tolist()):
            if class_ids[other] != class_ids[row]:
                edges.append((ids[row], ids[other], jaccard))
                if spanning:
                    class_ids[class_ids == class_ids[other]] = class_ids[row]
    return edges


def _count_in_tile(threshold: Fraction, tile: pa.Table) -> np.ndarray:
    """For each set, sum ``n_rows`` over all matching sets in other classes."""
    n_rows = tile["n_rows"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    sizes = pc.list_value_length(tile["shingles"]).to_numpy()
    for row, matches, _ in _iter_matches(threshold, tile, tile["class_id"].to_numpy()):
        n_links[row] += n_rows[matches].sum()
        # Update only smaller sets: equal-sized sets count this match through their own probes.
        n_links[matches[sizes[matches] < sizes[row]]] += n_rows[row]
    return n_links


@dataclass(frozen=True)
class _JaccardJoin:
    """Materialized intermediate results shared by all outputs of the join."""

    similarity: SimilarityConfig
    sizes: DataFrame
    copies: DataFrame
    sets: DataFrame
    members: DataFrame

    @classmethod
    def prepare(cls, docs: DataFrame, similarity: SimilarityConfig) -> _JaccardJoin:
        prefilter = partial(_prefilter_documents, docs, similarity)
        return cls.index(
            materialize_result(docs.sparkSession, prefilter, "screened"), similarity
        )

    @classmethod
    def index(
        cls, prefiltered: DataFrame, similarity: SimilarityConfig
    ) -> _JaccardJoin:
        candidates = prefiltered.dropna(subset=["doc_id", "digest"])
        duplicates = find_duplicates_by_key(
            candidates.select("doc_id", "digest"), "digest"
        ).select("doc_id", col("first_id").alias("other_id"), lit(1.0).alias("jaccard"))
        min_ids = candidates.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        representatives = (
            candidates.join(min_ids, min_ids.columns)
            .dropDuplicates(min_ids.columns)
            .select("doc_id", "shingles")
        )
        build_index = partial(
            _build_candidate_index, representatives, similarity.threshold
        )
        sets = materialize_result(prefiltered.sparkSession, build_index, "indexed")
        members = sets.select("doc_id", "weight", "n_private")
        members = with_component(members, _find_candidate_groups(sets), "family")
        sizes = prefiltered.select("doc_id", "n_shingles")
        return cls(similarity, sizes, duplicates, sets, stored(members, "members"))

    def _oversized(self, members: DataFrame, group_key: str) -> DataFrame:
        """Return the groups too large for one tile, with the number of slices each needs.

        A group's ``core`` is the member with the fewest private shingles.
        """
        n_slices = ceil(F.sum("weight") / self.similarity.tile_shingles).alias(
            "n_slices"
        )
        core_id = min_by("doc_id", struct("n_private", "doc_id")).alias("core")
        groups = members.groupBy(group_key).agg(
            n_slices, core_id, count("*").alias("n_members")
        )
        return groups.where(col("n_slices") > 1)

    def _sliced(self, members: DataFrame, group_key: str) -> DataFrame:
        joined = join_lookup(
            members, self._oversized(members, group_key), [group_key], ["doc_id"]
        )
        n_slices = coalesce("n_slices", lit(1))
        return joined.withColumn("slice", pmod(xxhash64("doc_id"), n_slices))

    def _verify(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        """Group the sets by their assigned ``tile`` and find the edges within each tile."""
        verify = partial(_verify_tile, self.similarity.threshold, spanning)
        edge_type = pa.struct(arrow_schema(_EDGE_SCHEMA))

        def find_edges(tile: pa.Table) -> pa.Table:
            return pa.Table.from_struct_array(pa.array(verify(tile), edge_type))

        assignments = (
            assignments.select("doc_id", "class_id", "tile")
            .repartition("doc_id")
            .distinct()
        )
        tiled_sets = self.sets.drop("relatives", "weight").join(assignments, "doc_id")
        return tiled_sets.groupBy("tile").applyInArrow(find_edges, _EDGE_SCHEMA)

    def links_within_slices(self) -> DataFrame:
        """Return the edges of a spanning forest for each slice of each candidate group.

        A few pivots are replicated to all slices, which connects a huge group of near-duplicates in
        linear time. The core is always a pivot, since pages may match only their bare template.
        """
        sample_hash = pmod(xxhash64("family", "doc_id"), "n_members")
        all_slices = sequence(lit(0), col("n_slices") - 1)
        is_pivot = (sample_hash < _PIVOTS_PER_CANDIDATE_GROUP) | (
            col("doc_id") == col("core")
        )
        target_slices = when(is_pivot, all_slices).otherwise(array("slice"))
        assignments = (
            self._sliced(self.members, "family")
            .withColumn("slice", explode(target_slices))
            .withColumns(
                {"tile": xxhash64("family", "slice"), "class_id": col("doc_id")}
            )
        )
        return self._verify(assignments, spanning=True)

    def _meetings(self, members: DataFrame) -> DataFrame:
        """Assign tiles that co-locate members with their candidates from a different ``class_id``.

        An oversized class is sliced separately from the rest of its candidate group. A document is
        assigned to the ``tile`` for its own slice (``home``) and a target slice (``there``) only if
        a bucket pairs it with a different class in the target slice. The pair's ``slack`` values
        must sum to at least zero: a probe's slack is its limit on extra shingles (``spare``), and
        a posting's is its negated private shingle count.
        """
        large_classes = self._oversized(members, "class_id").selectExpr(
            "class_id", "class_id AS large"
        )
        flagged_members = join_lookup(members, large_classes, ["class_id"], ["doc_id"])
        sliced = self._sliced(
            flagged_members.withColumn("part", xxhash64("family", "large")), "part"
        )
        doc_slices = sliced.select(
            "doc_id", "class_id", xxhash64("part", "slice").alias("home")
        )
        buckets_by_role = create_map(lit(True), "probes", lit(False), "listings")
        slack = when(col("is_probe"), col("spare")).otherwise(-col("n_private"))
        entries = stored(
            self.sets.join(doc_slices.distinct(), "doc_id")
            .select("*", explode(buckets_by_role).alias("is_probe", "buckets"))
            .withColumn("bucket", explode("buckets"))
            .select(*doc_slices.columns, "is_probe", "bucket", slack.alias("slack")),
            "bucket-entries",
        )
        single_class_id = when(
            F.min("class_id") == F.max("class_id"), F.min("class_id")
        )
        multi_class_buckets = (
            entries.groupBy("bucket")
            .agg(single_class_id.alias("sole"))
            .where("sole IS NULL")
        )
        target_slices = (
            entries.withColumn("is_probe", ~col("is_probe"))
            .groupBy("bucket", "is_probe", col("home").alias("there"))
            .agg(single_class_id.alias("sole"), F.max("slack").alias("most_slack"))
            .join(multi_class_buckets, "bucket", "left_semi")
        )
        return (
            entries.join(target_slices, ["bucket", "is_probe"])
            .where(~col("sole").eqNullSafe(col("class_id")))
            .where(col("slack") + col("most_slack") >= 0)
            .withColumn(
                "tile", xxhash64(least("home", "there"), greatest("home", "there"))
            )
        )

    def links_between_classes(self, members: DataFrame, spanning: bool) -> DataFrame:
        """Return the edges between members whose ``class_id`` differs."""
        assignments = self._meetings(members).select("doc_id", "class_id", "tile")
        return self._verify(assignments.distinct(), spanning)

    def components(self) -> DataFrame:
        """Return each row's set size and component. Only oversized groups need a second pass."""
        edges = stored(self.links_within_slices(), "links")
        oversized = self._oversized(self.members, "family")
        if not oversized.isEmpty():
            members = join_lookup(
                self.members, oversized, ["family"], ["doc_id"], "left_semi"
            )
            members = with_component(members, connected_components(edges), "class_id")
            edges = edges.union(
                self.links_between_classes(stored(members, "classes"), True)
            )
        components = connected_components(edges.union(self.copies))
        return with_component(self.sizes, components, "component_id")

    def pairs(self) -> DataFrame:
        """Return all edges, deduplicated because several tiles may find the same one."""
        singletons = self.members.withColumn("class_id", col("doc_id"))
        return (
            self.links_between_classes(singletons, spanning=False)
            .union(self.copies)
            .groupBy(
                least("doc_id", "other_id").alias("doc_id"),
                greatest("doc_id", "other_id").alias("other_id"),
            )
            .agg(F.max("jaccard").alias("jaccard"))
        )

    def with_link_counts(self, df: DataFrame) -> DataFrame:
        """Add ``n_links`` by ``doc_id``, which must be unique. Pairs are never shuffled."""
        count_matches = partial(_count_in_tile, self.similarity.threshold)

        def count_tile_matches(tile: pa.Table) -> pa.Table:
            return pa.table(
                {"first_id": tile["doc_id"], "n_links": count_matches(tile)}
            )

        duplicates = stored(
            self.copies.selectExpr("doc_id", "other_id AS component_id"), "copies"
        )
        duplicate_counts = (
            duplicates.groupBy("component_id").count().toDF("doc_id", "n_links")
        )
        # A tile with two slices compares only across them, so each edge is counted in one tile.
        side = when(col("home") == col("there"), col("doc_id")).otherwise(col("home"))
        near_duplicate_counts = (
            self._meetings(self.members.withColumn("class_id", col("doc_id")))
            .select("doc_id", side.alias("class_id"), "tile")
            .distinct()
            .join(duplicate_counts, "doc_id", "left")
            .withColumn("n_rows", zeroifnull("n_links") + 1)
            .join(self.sets.drop("relatives", "weight"), "doc_id")
            .groupBy("tile")
            .applyInArrow(count_tile_matches, "first_id bigint, n_links bigint")
        )
        counts_by_set = near_duplicate_counts.union(duplicate_counts).groupBy(
            "first_id"
        )
        totals = counts_by_set.agg(F.sum("n_links").alias("n_links"))
        with_representatives = with_component(df, duplicates, "first_id")
        return join_lookup(
            with_representatives, totals, ["first_id"], ["doc_id"]
        ).fillna(0, ["n_links"])


def similarity_components(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per row.

    ASCII letters are lowercased, and shingles are compared by their 64-bit hash. A text shorter
    than the shingle width forms one shingle; a null or empty text has none and matches nothing.
    A row with a null id matches nothing and has a null component. Rows with the same id, including
    duplicate rows, share a component. Very long texts are shingled in full. Other columns are
    ignored, and empty input produces empty output.
    """
    return materialize_result(
        docs.sparkSession,
        lambda: _JaccardJoin.prepare(docs, similarity).components(),
        "components",
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATES
) -> DataFrame:
    """Return each similar pair as ``doc_id``, a larger ``other_id`` and its ``jaccard`` similarity.

    Among documents with identical sets, the one with the smallest id is paired with each of the
    others, and represents them in all pairs with different sets. Edge cases are handled as in
    :func:`similarity_components`, which is far cheaper if only the components are needed.
    """
    return materialize_result(
        docs.sparkSession,
        lambda: _JaccardJoin.prepare(docs, similarity).pairs(),
        "pairs",
    )


def count_links(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``n_links`` (the number of other matching rows) per row.

    Identical sets are counted without being compared. All candidates with different sets are
    compared, so runtime is quadratic in the size of a near-duplicate group, although no pairs are
    materialized.

    A null or empty text has no matches. Ids do not affect the counts: rows with a null or duplicate
    id are counted like any others, and duplicate rows match each other. Other columns are ignored,
    and empty input produces empty output.
    """

    def prefilter_with_surrogate_ids() -> DataFrame:
        prefiltered = _prefilter_documents(docs, similarity).withColumnRenamed(
            "doc_id", "given_id"
        )
        return prefiltered.withColumn("doc_id", monotonically_increasing_id())

    def compute_link_counts() -> DataFrame:
        prefiltered = materialize_result(
            docs.sparkSession, prefilter_with_surrogate_ids, "screened"
        )
        counts = _JaccardJoin.index(prefiltered, similarity).with_link_counts(
            prefiltered
        )
        return counts.select(col("given_id").alias("doc_id"), "n_shingles", "n_links")

    return materialize_result(docs.sparkSession, compute_link_counts, "link-counts")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATES
) -> DataFrame:
    """Keep the row with the smallest id in each component, breaking ties by the smallest text.
    All columns are preserved. Rows with a null id belong to no component and are always kept.
    """
    is_near_duplicate = col("doc_id") != col("component_id")
    grouped_by_id = (
        similarity_components(docs, similarity)
        .dropna(subset="doc_id")
        .groupBy("doc_id")
    )
    dedup_flags = grouped_by_id.agg(
        bool_or(is_near_duplicate).alias("goes"), (count("*") > 1).alias("repeats")
    )
    flagged_ids = stored(dedup_flags.where("goes OR repeats"), "verdicts")

    keyed_docs = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), struct("*").alias("row")
    )
    deduplicated = keyed_docs.join(flagged_ids, "doc_id", "left_anti")
    duplicate_ids = flagged_ids.where("NOT goes")
    if not duplicate_ids.isEmpty():
        rank = row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
        ranked = keyed_docs.join(duplicate_ids, "doc_id", "left_semi").withColumn(
            "rank", rank
        )
        deduplicated = deduplicated.union(ranked.where("rank = 1").drop("rank"))
    return deduplicated.select("row.*")
