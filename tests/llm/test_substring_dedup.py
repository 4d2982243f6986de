"""Test chunking against a bytewise gear hash and deduplication against a sequential reference."""

import random
import re
from collections import defaultdict
from itertools import accumulate, groupby, pairwise
from string import ascii_letters

import numpy as np

from starsift.llm import groups, queries
from starsift.llm.substring_dedup import (
    MIN_WORDS,
    WINDOW,
    chunk_documents,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    prose,
)
from tests.support import assert_same_rows, rows_of

GEAR = [int(gear_hashes(np.array([byte], np.uint8))[0]) for byte in range(256)]


def chunks_by_text(spark, texts):
    chunks_df = chunk_documents(documents(spark, enumerate(texts)))
    chunks = defaultdict(list)
    for n, start, size, n_words in sorted(
        rows_of(chunks_df["doc_id", "start", "n_bytes", "n_words"])
    ):
        chunks[texts[n]].append(
            (texts[n].encode()[start : start + size].decode(), n_words)
        )
    return chunks


def reference_chunks(text):
    """Chunk text with a simple rolling hash. Assumes that all words are short."""
    data = text.encode()
    rolling_hash = 0
    prefix_hashes = []
    for byte in b" " * 16 + data:
        prefix_hashes.append(rolling_hash)
        rolling_hash = ((rolling_hash << 1) + GEAR[byte]) & 0xFFFF
    word_keys = [
        (prefix_hashes[16 + word.start()], word.start())
        for word in re.finditer(rb"\S+", data)
    ]
    minimizers = {
        min(word_keys[i : i + WINDOW]) for i in range(len(word_keys) - WINDOW + 1)
    }
    cut_points = [
        (i, key[1]) for i, key in enumerate(word_keys) if i and key in minimizers
    ]
    bounds = (
        pairwise([(0, 0), *cut_points, (len(word_keys), len(data))])
        if word_keys
        else []
    )
    return [
        (data[start:end].decode(), last - first)
        for (first, start), (last, end) in bounds
    ]


def build_passages(chunks):
    """Yield the indices and texts of the shortest run from each chunk to reach ``MIN_WORDS``."""
    for start in range(len(chunks)):
        texts, word_counts = zip(*chunks[start : start + MIN_WORDS])
        if sum(word_counts) >= MIN_WORDS:
            length = 1 + sum(total < MIN_WORDS for total in accumulate(word_counts))
            yield range(start, start + length), texts[:length]


def deduplicate_sequentially(rows, chunks):
    expected, seen = [], set()
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    for doc_id, group in groupby(sorted_rows, key=lambda row: row[0]):
        texts = [text for _, text in group]
        for text in texts:
            seen_in_doc, removed = set(), set()
            for indices, passage in build_passages(chunks[text]):
                removed.update(
                    indices if passage in seen or passage in seen_in_doc else []
                )
                seen_in_doc.add(passage)
            deduped = "".join(
                chunk for n, (chunk, _) in enumerate(chunks[text]) if n not in removed
            )
            deduped = deduped if chunks[text] else text
            expected.append((doc_id, deduped, len(text or "") - len(deduped or "")))
        seen.update(
            passage for text in texts for _, passage in build_passages(chunks[text])
        )
    return expected


def test_vectorized_gear_hash_matches_rolling_hash():
    data = np.frombuffer(prose(1, 50).encode(), np.uint8)
    expected = [0]
    for i in range(len(data)):
        expected.append(
            ((expected[-1] << 1) + int(gear_hashes(data[i : i + 1])[0])) & 0xFFFF
        )
    assert gear_hashes(data).tolist() == expected[1:]


def test_chunks_cover_text_and_are_stable_under_insertion(spark):
    original = f" {prose(1, 500)} {prose(2, 500)}\n"
    edited = f"New. {prose(1, 500)} inserted {prose(2, 500)}\n"
    unspaced = random_text(3, [chr(0x4E00 + n) for n in range(500)], 2_000)
    chunks = chunks_by_text(spark, [original, edited, unspaced, "one", "a " * 40])
    for text, text_chunks in chunks.items():
        assert "".join(chunk for chunk, _ in text_chunks) == text
        assert all(1 <= n_words <= WINDOW for _, n_words in text_chunks)
        assert text == unspaced or text_chunks == reference_chunks(text)
    assert len(chunks[unspaced]) > 5
    assert (
        len(set(chunks[original]) - set(chunks[edited]))
        <= 8
        < len(chunks[original]) / 20
    )


def test_dedup_matches_sequential_reference(spark, monkeypatch):
    monkeypatch.setattr(groups, "HOT_KEY_ROWS", 20)
    passages = [
        prose(("passage", n), size) + "\n"
        for n, size in enumerate([5, 20, 40, 60, 150])
    ]
    rows = [
        (n, f"{prose(n, 10)} {random_text(n, passages, 4)}{prose(-n, n % 3)}")
        for n in range(1, 80)
    ]
    rows += [*EDGE_CASE_ROWS, (None, passages[4]), (9009, passages[4])]
    expected = deduplicate_sequentially(
        rows, chunks_by_text(spark, list({text for _, text in rows}))
    )
    result = remove_repeated_passages(documents(spark, rows)).toArrow()
    assert_same_rows(
        rows_of(result.select(["doc_id", "text", "n_removed_chars"])), expected
    )
    assert sum(n_removed > 0 for _, _, n_removed in expected) > 30
    assert set(rows_of(result.select(CONFLICTING_COLUMNS))) == {
        ("mine",) * len(CONFLICTING_COLUMNS)
    }


def test_removes_51_word_duplicates_and_keeps_short_ones(spark):
    passages = [prose(("long", n), 51) for n in range(150)]
    passages += [
        " ".join(random.Random(n).choices(ascii_letters, k=51)) for n in range(50)
    ]
    passages += [prose(("short", n), 25) for n in range(100)]
    contexts = [(f"{prose(n, 30)} {n}", f"{n} {prose(-n - 1, 30)}") for n in range(600)]
    rows = [(n, f" {passages[n % 300]} ".join(contexts[n])) for n in range(600)]
    result = remove_repeated_passages(documents(spark, rows))
    for doc_id, text, spans in rows_of(result["doc_id", "text", "removed_spans"]):
        assert text.startswith(contexts[doc_id][0]) and text.endswith(
            contexts[doc_id][1]
        )
        assert (text != rows[doc_id][1]) == (300 <= doc_id < 500) == bool(spans)
        assert all(first["end"] < second["start"] for first, second in pairwise(spans))


def test_common_short_phrases_do_not_cause_false_positives(spark):
    vocabulary = "ka lo mi nu pe ra si to vé zu".split()
    rows = [
        (n, " ".join(random.Random(n).choices(vocabulary, k=150))) for n in range(4_000)
    ]
    assert (
        remove_repeated_passages(documents(spark, rows))
        .where("n_removed_chars > 0")
        .isEmpty()
    )


def test_full_table_dedup_matches_sequential_reference(spark, small_dir):
    rows = rows_of(queries.read_table(spark, small_dir).select("doc_id", "text"))
    expected = deduplicate_sequentially(
        rows, chunks_by_text(spark, list({text for _, text in rows}))
    )
    assert any(n_removed for _, _, n_removed in expected)
    assert_same_rows(
        queries.deduplicated_texts(spark, small_dir).drop("n_removed_spans"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(remove_repeated_passages(documents(spark, []))) == []
