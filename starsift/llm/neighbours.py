"""Compare each document's fingerprint with those of the next document and an edited version.

Adjacent documents are often versions of the same page. This module uses only native Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    get,
    inline,
    lead,
    lit,
    pmod,
    split,
    struct,
    when,
    xxhash64,
)

from starsift.llm.batches import text_or_empty
from starsift.llm.fingerprints import WORD_SYNCMERS, format_anchors, jaccard_similarity

DOCUMENTS_PER_RANGE = 32
MAX_RANGES = 50_000


def _compute_range_starts(docs: DataFrame, documents_per_range: int) -> list[int]:
    """Sample existing IDs to use as range boundaries, always including the minimum ID.

    The boundaries only affect how work is distributed, not the result.
    """
    n_ids, min_id = docs.agg(count("doc_id"), F.min("doc_id")).first()
    stride = max(documents_per_range, 2 * n_ids // MAX_RANGES)
    ids = docs.select("doc_id").dropna()
    starts = (
        ids.where(pmod(xxhash64("doc_id"), lit(stride)) == 0)
        .distinct()
        .take(MAX_RANGES)
    )
    return sorted({min_id or 0, *(start for (start,) in starts)})


def _assign_ranges(doc_id: Column, starts: list[int]) -> Column:
    """Assign each document to an ID range using binary search.

    Rows at the start of a range are also appended to the previous range as overlap rows, flagged
    with ``is_guest``.
    """
    boundaries = split(lit(" ".join(map(str, starts))), " ").cast("array<bigint>")
    steps = lit([1 << bit for bit in reversed(range(len(starts).bit_length()))])

    def make_assignment(index: Column, is_overlap: bool) -> Column:
        return struct(
            index.cast("bigint").alias("range_no"), lit(is_overlap).alias("is_guest")
        )

    def build_assignments(index: Column) -> Column:
        overlap = make_assignment(pmod(index - 1, lit(len(starts))), True)
        boundary_case = when(
            get(boundaries, index) == doc_id,
            array(make_assignment(index, False), overlap),
        )
        range_key = when(
            doc_id.isNull(), xxhash64("text").bitwiseOR(-(2**63))
        ).otherwise(index)
        return boundary_case.otherwise(array(make_assignment(range_key, False)))

    def advance_search(low: Column, step: Column) -> Column:
        return when(get(boundaries, low + step) <= doc_id, low + step).otherwise(low)

    return aggregate(steps, lit(0), advance_search, build_assignments)


def pair_with_next(
    docs: DataFrame, documents_per_range: int = DOCUMENTS_PER_RANGE
) -> DataFrame:
    """Return ``(doc_id, text, anchors, next_text, next_anchors)``, shuffling the texts only once.

    Rows are ordered by ``doc_id``, then text, and the last row wraps around to the first. Rows with
    a null ID are excluded from the ordering and paired with themselves. Null texts are treated as
    empty, and long texts are read in full. Duplicate rows are adjacent, extra columns are ignored,
    and empty input produces empty output.
    """
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    assignments = _assign_ranges(
        col("doc_id"), _compute_range_starts(texts, documents_per_range)
    )
    sort_keys = ["is_guest", "doc_id", "text"]
    window = Window.partitionBy("range_no").orderBy(*sort_keys)
    return (
        texts.select("*", inline(assignments))
        .repartition("range_no")
        .sortWithinPartitions("range_no", *sort_keys)
        .withColumn("anchors", WORD_SYNCMERS.anchors(col("text")))
        .withColumns(
            {
                "next_text": lead("text", 1).over(window),
                "next_anchors": lead("anchors", 1).over(window),
            }
        )
        .where(~col("is_guest"))
        .withColumn("next_text", coalesce("next_text", "text"))
        .withColumn("next_anchors", coalesce("next_anchors", "anchors"))
        .drop("range_no", "is_guest")
    )


def compare_fingerprints(pairs: DataFrame) -> DataFrame:
    """Compute similarities for :func:`pair_with_next` output with an added ``edited`` text column.

    Adds ``fingerprint`` and ``edited_fingerprint``, plus the Jaccard similarity to the edited text
    (``near_edited``) and to the next text (``near_next``). A null edited text is treated as empty.
    """
    with_anchors = pairs.withColumn(
        "edited_anchors", WORD_SYNCMERS.anchors(text_or_empty("edited"))
    )
    return with_anchors.withColumns(
        {
            "fingerprint": format_anchors(col("anchors")),
            "edited_fingerprint": format_anchors(col("edited_anchors")),
            "near_edited": jaccard_similarity(
                col("anchors.hash"), col("edited_anchors.hash")
            ),
            "near_next": jaccard_similarity(
                col("anchors.hash"), col("next_anchors.hash")
            ),
        }
    ).drop("anchors", "edited_anchors", "next_anchors")
