"""End-to-end pipeline tests on a corpus with one test case per stage."""

import corpus_pipeline
from starsift.llm.storage import stored
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, split
from tests.support import rows_of

PASSAGE = prose("passage", 80)
ROWS = [(n, prose(n, 60 + n), "en", f"src{n % 3}") for n in range(40)] + [
    (100, "spam " * 100),
    (101, prose(7, 68)),
    (102, f"{prose(102, 90)} {PASSAGE}"),
    (103, f"{PASSAGE} {prose(103, 90)}"),
    (None, prose(5, 65)),
    *EDGE_CASE_ROWS,
]


def test_each_stage_processes_previous_stage_output(spark):
    tables = [stored(documents(spark, ROWS), "input")]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(stored(stage(spark, tables[-1], ""), name))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    _, filtered, deduped, trimmed, mixed, encoded = map(rows_of, tables)

    def get_dropped_ids(before, after):
        return {row[0] for row in before} - {row[0] for row in after}

    assert get_dropped_ids(ROWS, filtered) == {100, *range(9001, 9007)}
    assert (
        get_dropped_ids(filtered, deduped) == {101}
        and len(filtered) - len(deduped) == 3
    )
    ((doc_id, text, _, _, n_chars, *_),) = set(trimmed) - set(deduped)
    assert (doc_id, n_chars) == (103, len(text)) and 90 <= len(split(text)) < 110
    assert len(deduped) - len(trimmed) == 1
    n_words = [sum(len(split(row[1])) for row in rows) for rows in (trimmed, mixed)]
    assert set(mixed) <= set(trimmed) and n_words[1] >= 0.8 * n_words[0]
    assert sorted(str(row[0]) for row in encoded) == sorted(
        str(row[0]) for row in mixed
    )
    assert all(n_tokens == len(ids) > 0 for _, n_tokens, _, _, ids in encoded)


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows_of(corpus_pipeline.run(spark, str(tmp_path))) == []
