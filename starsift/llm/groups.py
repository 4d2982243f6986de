"""Group documents by duplicate key or by connected component."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
)

from starsift.llm.storage import stored

HOT_KEY_ROWS = 1_000
MAX_HOT_KEYS = 100_000
EDGES_PER_BATCH = 500_000


def _join_with_hot_keys(
    facts_df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Join ``facts_df`` to a narrow ``lookup_df`` whose ``n_facts`` is the fact row count per key.

    Lookup rows for up to ``MAX_HOT_KEYS`` of the hottest keys are broadcast to avoid shuffling
    their fact rows. All other keys use a shuffle join.
    """
    ranked_df = lookup_df.where(col("n_facts") > HOT_KEY_ROWS).orderBy(
        desc("n_facts"), key
    )
    hot_keys_df = broadcast(ranked_df.limit(MAX_HOT_KEYS))
    non_skewed_df = facts_df.join(hot_keys_df, key, "left_anti").join(
        lookup_df, key, how
    )
    return facts_df.join(hot_keys_df, key).unionByName(non_skewed_df).drop("n_facts")


def find_duplicates_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Return rows that share ``key`` with a smaller ``doc_id``, with the minimum as ``first_id``.

    A null ``doc_id`` sorts last. ``rows`` is scanned more than once.
    """
    key_stats_df = rows.groupBy(key).agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_facts")
    )
    duplicate_keys_df = stored(key_stats_df.where(col("n_facts") > 1), "shared-keys")
    is_duplicate = col("first_id").isNotNull() & ~col("first_id").eqNullSafe(
        col("doc_id")
    )
    return _join_with_hot_keys(rows, duplicate_keys_df, key, "inner").where(
        is_duplicate
    )


def contract_edges(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce the edges to one per non-root id, pointing to the minimum id in its component."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(ids))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_child = ids != ids[roots]
    return {"doc_id": ids[is_child], "other_id": ids[roots[is_child]]}


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.empty((2, 0), np.int64)
    for batch in batches:
        if edges.shape[1] >= EDGES_PER_BATCH:
            yield pa.RecordBatch.from_pydict(contract_edges(*edges))
            # Carry over the last edge in case its document has more edges in the next batch.
            edges = edges[:, -1:]
        edges = np.hstack([edges, [column.to_numpy() for column in batch.columns]])
    yield pa.RecordBatch.from_pydict(contract_edges(*edges))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``doc_id`` with its ``component_id``, the minimum id in its component.

    ``edges_df`` must have non-null ``doc_id`` and ``other_id`` columns. Each iteration contracts a
    document's edges and then points it to its grandparent (pointer jumping), so the iteration count
    is logarithmic in the longest path. No task needs to hold an entire component.
    """
    edges_df = edges_df.select(
        greatest("doc_id", "other_id").alias("doc_id"),
        least("doc_id", "other_id").alias("other_id"),
    )
    while True:
        partitioned_df = edges_df.repartition("doc_id").sortWithinPartitions(
            "doc_id", "other_id"
        )
        trees_df = stored(
            partitioned_df.mapInArrow(
                _contract_partition, "doc_id bigint, other_id bigint"
            ),
            "trees",
        )
        children_df = trees_df.select(
            col("doc_id").alias("id"), col("other_id").alias("parent")
        )
        parents_df = trees_df.select("other_id", lit(None))
        unconverged_df = stored(
            children_df.union(parents_df)
            .groupBy(col("id").alias("other_id"))
            .agg(
                F.min("parent").alias("grandparent"),
                (F.min("parent") != F.max("parent")).alias("is_torn"),
                count_if(col("parent").isNull()).alias("n_facts"),
            )
            .where(
                col("grandparent").isNotNull() & (col("is_torn") | (col("n_facts") > 0))
            ),
            "unsettled",
        )
        if unconverged_df.count() == 0:
            return trees_df.distinct().withColumnRenamed("other_id", "component_id")
        edges_df = _join_with_hot_keys(
            trees_df, unconverged_df, "other_id", "left"
        ).select("doc_id", coalesce("grandparent", "other_id").alias("other_id"))


def with_component(
    rows: DataFrame, components_df: DataFrame, output_col: str
) -> DataFrame:
    """Add each row's component id as ``output_col``, defaulting to its ``doc_id`` if unmatched."""
    joined_df = rows.join(
        components_df.withColumnRenamed("component_id", output_col), "doc_id", "left"
    )
    return joined_df.withColumn(output_col, coalesce(output_col, "doc_id"))
