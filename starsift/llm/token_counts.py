"""Count tokens without materializing them.

Texts are split into chunks at fixed offsets, ignoring word boundaries. A state map describes a
chunk's effect on the counting transducer. It depends only on the chunk, so chunks are processed in
parallel and a long text can span many tasks. State maps compose associatively, so a parallel prefix
scan (Ladner and Fischer, *Parallel Prefix Computation*, 1980) yields the count after every chunk.

State maps are compact because all states converge at the chunk's first word boundary, or between
two bytes that no token spans (nearly everywhere in Chinese). Only a chunk with neither, such as a
long run of one letter, must be stored as text and processed sequentially during the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    element_at,
    explode,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from starsift.llm.batches import Columns, select_id_and_bytes, map_batches
from starsift.llm.count_transducer import CountTransducer, State
from starsift.llm.merges import MergeList, broadcast_tokenizer

CHUNK_CHARACTERS = 1_024
SECTION_CHARACTERS = 65_536

_MAP_BATCH_SIZE = 20_000

_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_bytes")
_DOCUMENT_SCHEMA = "doc_id bigint, text_hash bigint, n_bytes bigint"
_MAP_SCHEMA = (
    "head string, n_tokens bigint,"
    " exit struct<open_bytes binary, run_kind string, unassigned string, special_prefix string>"
)


class StateMap(NamedTuple):
    """A text's transition function, mapping an entry state to an exit state and token count.

    All states converge at the end of ``head``, then emit ``n_tokens`` more and end in ``exit``.
    If they never converge, ``head`` is the whole text and ``exit`` is None. If the text starts a
    document, the entry state is irrelevant and ``head`` is None.
    """

    head: str | None
    n_tokens: int = 0
    exit: State | None = None


def build_state_maps(
    transducer: CountTransducer, chunks: Sequence[str], offsets: Sequence[int]
) -> list[StateMap]:
    """Build the state map for each chunk, given its offset within its document."""
    heads = [
        chunk[: transducer.meeting_point(chunk)] if offset else ""
        for chunk, offset in zip(chunks, offsets)
    ]
    initial_states = [State()] * len(chunks)
    runs = zip(
        transducer.run(initial_states, chunks), transducer.run(initial_states, heads)
    )
    return [
        (
            StateMap(head or None, n_all - n_head, state)
            if head or not offset
            else StateMap(chunk)
        )
        for chunk, offset, head, ((state, n_all), (_, n_head)) in zip(
            chunks, offsets, heads, runs
        )
    ]


def compose(
    transducer: CountTransducer, pairs: Sequence[tuple[StateMap, StateMap]]
) -> list[StateMap]:
    """Compose each pair of state maps into the map for their concatenated texts."""
    boundary_runs = transducer.run(
        [first.exit or State() for first, _ in pairs],
        [(second.head or "") if first.exit else "" for first, second in pairs],
    )
    composed = []
    for (first, second), (state, n_boundary_tokens) in zip(pairs, boundary_runs):
        if second.head is None:
            composed.append(second)
        elif first.exit is None:
            composed.append(second._replace(head=first.head + second.head))
        else:
            n_tokens = first.n_tokens + n_boundary_tokens + second.n_tokens
            composed.append(StateMap(first.head, n_tokens, second.exit or state))
    return composed


def prefix_scan(transducer: CountTransducer, maps: list[StateMap]) -> list[StateMap]:
    """Compute the inclusive prefix scan of the state maps in O(log n) batched steps."""
    if len(maps) < 2:
        return maps
    prefixes = maps.copy()
    prefixes[1::2] = prefix_scan(
        transducer, compose(transducer, list(zip(maps[::2], maps[1::2])))
    )
    prefixes[2::2] = compose(transducer, list(zip(prefixes[1::2], maps[2::2])))
    return prefixes


@lru_cache(maxsize=1)
def _compile_transducer(definition: str) -> CountTransducer:
    return CountTransducer(MergeList(definition))


def _split_texts(size: int, sections: pa.RecordBatch) -> Columns:
    """Split texts into chunks of ``size`` characters. An empty text yields one empty chunk."""
    row_indices, offsets, chunks = [], [], []
    for row_index, offset in enumerate(sections["offset"].to_pylist()):
        text = sections["text"][row_index].as_py().decode(errors="replace")
        for start in range(0, max(len(text), 1), size):
            row_indices.append(row_index)
            offsets.append(offset + start)
            chunks.append(text[start : start + size])
    document_columns = {
        name: sections[name].take(row_indices) for name in _DOCUMENT_COLUMNS
    }
    return {**document_columns, "offset": offsets, "text": chunks}


def _map_chunks(
    tokenizer: Broadcast[str], size: int, sections: pa.RecordBatch
) -> Columns:
    chunks = _split_texts(size, sections)
    maps = build_state_maps(
        _compile_transducer(tokenizer.value), chunks["text"], chunks["offset"]
    )
    return {**chunks, **dict(zip(StateMap._fields, map(list, zip(*maps))))}


def _scan_documents(tokenizer: Broadcast[str], documents: pa.RecordBatch) -> Columns:
    transducer = _compile_transducer(tokenizer.value)
    chunks = documents["chunks"].flatten()
    exit_states = (
        fields and State(**fields) for fields in chunks.field("exit").to_pylist()
    )
    heads = chunks.field("head").to_pylist()
    counts = chunks.field("n_tokens").to_pylist()
    prefixes = prefix_scan(transducer, list(map(StateMap, heads, counts, exit_states)))
    offsets = documents["chunks"].offsets.to_numpy()
    running_counts = []
    for start, end in pairwise((offsets - offsets[0]).tolist()):
        running_counts.append([prefix.n_tokens for prefix in prefixes[start:end]])
        running_counts[-1][-1] += transducer.finish(prefixes[end - 1].exit)
    passthrough_columns = {
        name: documents[name] for name in ("doc_id", "n_bytes", "n_copies")
    }
    return {**passthrough_columns, "running_tokens": running_counts}


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_characters: int = CHUNK_CHARACTERS,
    section_characters: int = SECTION_CHARACTERS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row for a byte-level BPE tokenizer file.

    ``running_tokens`` holds the cumulative count of finalized tokens after each chunk. Texts longer
    than a section are distributed across tasks; chunk and section sizes do not affect ``n_tokens``.
    A special token in a text counts as one token, and none are added. Null or empty texts have zero
    bytes and tokens. Rows with null IDs and duplicate rows are preserved. Other columns are
    ignored, and empty input produces empty output.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    section_schema = f"{_DOCUMENT_SCHEMA}, offset int, text binary"
    texts = select_id_and_bytes(docs).select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        length("text").cast("bigint").alias("n_bytes"),
        lit(0).alias("offset"),
        "text",
    )
    is_long = col("n_bytes") > section_characters
    sections = map_batches(
        texts.where(is_long), partial(_split_texts, section_characters), section_schema
    )
    state_maps = map_batches(
        texts.where(~is_long).union(
            sections.repartition("doc_id", "text_hash", "offset")
        ),
        partial(_map_chunks, tokenizer, chunk_characters),
        f"{_DOCUMENT_SCHEMA}, offset int, {_MAP_SCHEMA}",
        max_bytes=4 * 2**20,
    )
    documents = state_maps.groupBy(*_DOCUMENT_COLUMNS).agg(
        sort_array(collect_set(struct("offset", *StateMap._fields))).alias("chunks"),
        count_if(col("offset") == 0).alias("n_copies"),
    )
    counts = map_batches(
        documents,
        partial(_scan_documents, tokenizer),
        "doc_id bigint, n_bytes bigint, n_copies bigint, running_tokens array<bigint>",
        sized_by="chunks",
        max_bytes=8 * _MAP_BATCH_SIZE,
    )
    return counts.withColumn("copy", explode(sequence(lit(1), "n_copies"))).select(
        "doc_id",
        "n_bytes",
        element_at("running_tokens", -1).alias("n_tokens"),
        "running_tokens",
    )
