"""Mine hard negatives: rows with another label that score nearly as high as an anchor's positives.

Vectors are quantized to integers, so scores are exact and reproducible across machines. Rows are
hash-partitioned into shards and anchors into blocks. Each task searches one shard for one block
with :mod:`starsift.llm.length_buckets`, and only its top-k matches per anchor are shuffled. Blocks
are processed sequentially, so task memory and disk usage stay bounded as the anchor count grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from starsift.llm.batches import arrow_schema
from starsift.llm.length_buckets import Vectors, top_k_per_band, build_length_buckets
from starsift.llm.storage import stored
from starsift.operators.layout import union_tables
from starsift.operators.ranking import top_k_per_group

ANCHORS_PER_BATCH = 256

_LARGEST_COMPONENT = 2**31 - 1
_LARGEST_SCORE = 2**63 - 1
_MATCH_SCHEMA = (
    "anchor_row bigint, band bigint, row_no bigint, vec_id bigint, score bigint"
)


@dataclass(frozen=True)
class MiningConfig:
    """Mining parameters. The percentages bound a negative's score relative to its positive's."""

    n_positives: int = 5
    n_negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256
    """Quantization scale: a component ``x`` becomes ``floor(scale * x)``."""

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives, self.scale) < 1:
            raise ValueError(f"the counts and the scale must be at least 1 in {self}")


@dataclass(frozen=True)
class TileConfig:
    """Approximate shard and block sizes per task, in vector components. Does not affect results."""

    shard_components: int = 2**22
    block_components: int = 2**19


def _to_padded_matrix(
    lists: pa.ChunkedArray, width: int, fill_value: int = 0
) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.full((len(lengths), width), fill_value, values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _max_list_length(*columns: pa.ChunkedArray) -> int:
    return max(1, *(pc.max(pc.list_value_length(column)).as_py() for column in columns))


def _search_tile(
    rows: pa.Table, anchors: pa.Table, k: int, same_label: bool
) -> Iterator[dict[str, np.ndarray]]:
    rows = rows.sort_by([("vec_id", "ascending"), ("row_no", "ascending")])
    row_ids = rows["row_no"].to_numpy()
    vec_ids = rows["vec_id"].to_numpy()
    labels = pa.concat_arrays(rows["label"].chunks + anchors["anchor_label"].chunks)
    row_labels, anchor_labels = np.split(
        labels.dictionary_encode().indices.to_numpy(), [len(rows)]
    )
    n_dims = _max_list_length(rows["vector"], anchors["anchor_vector"])
    n_bands = _max_list_length(anchors["floors"])
    buckets = build_length_buckets(_to_padded_matrix(rows["vector"], n_dims))

    def search_batch(batch_slice: slice) -> dict[str, np.ndarray]:
        batch = anchors[batch_slice]
        batch_labels = anchor_labels[batch_slice]
        anchor_row_ids = batch["anchor_row"].to_numpy()

        def is_candidate(anchor: np.ndarray, row: np.ndarray) -> np.ndarray:
            if same_label:
                return (batch_labels[anchor] == row_labels[row]) & (
                    anchor_row_ids[anchor] != row_ids[row]
                )
            return batch_labels[anchor] != row_labels[row]

        min_scores = _to_padded_matrix(batch["floors"], n_bands, _LARGEST_SCORE)
        max_scores = _to_padded_matrix(batch["ceilings"], n_bands)
        # Prevent an empty band from lowering its anchor's pruning threshold.
        min_scores[min_scores > max_scores] = _LARGEST_SCORE
        queries = Vectors(_to_padded_matrix(batch["anchor_vector"], n_dims))
        matches = top_k_per_band(
            buckets, queries, min_scores, max_scores, k, is_candidate
        )
        return {
            "anchor_row": anchor_row_ids[matches.query],
            "band": matches.band,
            "row_no": row_ids[matches.row],
            "vec_id": vec_ids[matches.row],
            "score": matches.score,
        }

    starts = range(0, len(anchors), ANCHORS_PER_BATCH)
    return (search_batch(slice(start, start + ANCHORS_PER_BATCH)) for start in starts)


def _search_top_k(
    vectors_df: DataFrame,
    anchors_df: DataFrame,
    n_shards: int,
    k: int,
    same_label: bool,
) -> DataFrame:
    """Return the top ``k`` rows per anchor and score band, with their ``rank``."""
    schema = arrow_schema(_MATCH_SCHEMA)

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        batches = (
            _search_tile(shard, block, k, same_label)
            if len(shard) and len(block)
            else []
        )
        return pa.Table.from_batches(
            [pa.record_batch(batch, schema) for batch in batches], schema
        )

    sharded_df = vectors_df.withColumn(
        "shard", pmod(xxhash64("row_no"), lit(n_shards)).cast("int")
    )
    replicated_df = anchors_df.withColumn(
        "copy", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    left = sharded_df.repartitionById(n_shards, "shard").groupBy("shard")
    right = replicated_df.repartitionById(n_shards, "copy").groupBy("copy")
    matches_df = left.cogroup(right).applyInArrow(search_tile, _MATCH_SCHEMA)
    order_by = [desc("score"), "vec_id", "row_no"]
    return top_k_per_group(matches_df, ["anchor_row", "band"], order_by, k, "rank")


def _mine_block(
    vectors_df: DataFrame, anchors_df: DataFrame, n_shards: int, config: MiningConfig
) -> DataFrame:
    unbounded_band = {
        "floors": array(lit(-_LARGEST_SCORE)),
        "ceilings": array(lit(_LARGEST_SCORE)),
    }
    positives_df = _search_top_k(
        vectors_df,
        anchors_df.withColumns(unbounded_band),
        n_shards,
        config.n_positives,
        True,
    )
    sorted_positives = sort_array(collect_list(struct("rank", "vec_id", "score")))
    anchor_positives_df = stored(
        anchors_df.join(
            positives_df.groupBy("anchor_row").agg(sorted_positives.alias("positives")),
            "anchor_row",
        ),
        "positives",
    )

    def scale_score(positive: Column, percent: int) -> Column:
        return positive["score"].cast("decimal(19, 0)") * percent / 100

    bands = {
        "floors": transform(
            "positives", lambda x: ceil(scale_score(x, config.min_percent))
        ),
        "ceilings": transform(
            "positives", lambda x: floor(scale_score(x, config.max_percent))
        ),
    }
    banded_df = anchor_positives_df.withColumns(
        {name: bounds.cast("array<bigint>") for name, bounds in bands.items()}
    )
    negatives_df = _search_top_k(
        vectors_df, banded_df.drop("positives"), n_shards, config.n_negatives, False
    )
    positive = get("positives", col("band").cast("int"))
    triplets_df = negatives_df.join(
        anchor_positives_df.hint("merge"), "anchor_row"
    ).select(
        "anchor_id",
        positive["vec_id"].alias("positive_id"),
        "rank",
        col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        col("score").alias("negative_score"),
    )
    return stored(triplets_df, "triples")


def _quantize_vectors(
    vectors_df: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    is_valid = col("vec_id").isNotNull() & col("label").isNotNull() & is_finite
    return vectors_df.where(is_valid).select(
        monotonically_increasing_id().alias("row_no"),
        col("vec_id").cast("bigint").alias("vec_id"),
        "label",
        transform(embedding, lambda x: floor(x * scale)).alias("vector"),
        is_anchor.alias("is_anchor"),
    )


def mine_hard_negatives(
    vectors_df: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    tile_config: TileConfig = TileConfig(),
) -> DataFrame:
    """Mine training triplets from ``(vec_id, label, embedding)`` for rows matching ``is_anchor``.

    Rows are scored by inner product with the anchor. Positives are the top-scoring other rows with
    the same label. Each is paired with the top-scoring rows of other labels within its score band.
    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``,
    identical to the result of a brute-force search.

    Ties are broken by the smaller ``vec_id``. Rows with a null id, label or vector, or a null or
    non-finite component, are dropped. Short or empty vectors are zero-padded, and long vectors
    reduce the rows per tile. Rows are not deduplicated, so duplicates can be each other's positive.
    Other columns are ignored, and empty input gives empty output. Raises ``ValueError`` if
    components are large enough for a score to overflow 64 bits.
    """
    quantized_df = stored(
        _quantize_vectors(vectors_df, is_anchor, config.scale), "vectors"
    )
    n_rows, n_anchors, n_dims, min_value, max_value = quantized_df.agg(
        count("*"),
        count_if("is_anchor"),
        F.max(size("vector")),
        F.min(array_min("vector")),
        F.max(array_max("vector")),
    ).first()
    n_dims = n_dims or 1
    max_abs = max(-(min_value or 0), max_value or 0)
    if max_abs > _LARGEST_COMPONENT or n_dims * max_abs**2 >= _LARGEST_SCORE:
        raise ValueError(
            f"scores of components up to {max_abs} need a scale below {config.scale}"
        )

    parallelism = quantized_df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(n_rows * n_dims / tile_config.shard_components), parallelism
    )
    # Memory footprint of an anchor, in vector components, allowing for its matches.
    anchor_size = max(n_dims, config.n_positives * config.n_negatives)
    n_blocks = max(math.ceil(n_anchors * anchor_size / tile_config.block_components), 1)
    anchors_df = quantized_df.where("is_anchor").select(
        "row_no", "vec_id", "label", "vector"
    )
    anchors_df = anchors_df.toDF(
        "anchor_row", "anchor_id", "anchor_label", "anchor_vector"
    )
    block_id = pmod(F.hash("anchor_row"), lit(n_blocks))
    block_dfs = (anchors_df.where(block_id == i) for i in range(n_blocks))
    return union_tables(
        *(
            _mine_block(quantized_df, block_df, n_shards, config)
            for block_df in block_dfs
        )
    )
