"""Test schema inference on synthetic dumps that include deliberately malformed lines."""

import gzip
import json

import pytest

from starsift.jobs.ingestion import LoadedDump, load_dump
from starsift.operators import inference
from starsift.plans.ingestion import inferred_dump_fields, inferred_dump_records
from starsift.sources.dumps import (
    read_dump,
    read_with_inferred_schema,
    read_numbered_dump,
    write_dump,
)
from tests.awkward import JSON_LINES
from tests.json_by_hand import parse_valid_objects, scalar_rows
from tests.support import assert_same_rows, physical_plan, rows_of, run_sql, make_df

NESTED_LINES = [
    '{"id": 1, "ID": "upper", "": true, "a/b~": 1, "a.`b": 2, "_line_id": "mine", "id_2": 0.5}',
    '{"id": 2, "stars": 4, "never": null, "none": [], "hollow": {}, "big": 9223372036854775808}',
    '{"id": "overruled", "id": 3, "stars": 4.5, "mixed": {"k": [1, "s\\"é", null], "s": {}}}',
    '{"mixed": "s", "shop": {"name": "x", "Name": [], "geo": {"lat": "gone", "lat": -1.5}}}',
    '{"mixed": 5.0, "shop": {"geo": null, "open": false}, "grid": [[1, 2], [], null, [3.5]]}',
    '{"mixed": false, "photos": [{"w": 1, "tags": ["a", 7]}, null, {"h": 2}], "raw_line": 1}',
    '{"deep": {"a": [{"b": {"c": [[{"d": {"e": 1}}]]}}]}}',
    '{"only_in_a_bad_line": 1,}',
]


def write_lines(path, lines):
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


@pytest.fixture(scope="module")
def lines():
    return NESTED_LINES + [line for line in JSON_LINES if '"a": 1, "a"' not in line]


@pytest.fixture(scope="module")
def loaded(spark, lines, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("loading")
    load_dump(spark, write_lines(base_dir / "dump.json", lines), f"{base_dir}/out")
    return LoadedDump.open(spark, f"{base_dir}/out")


def test_scalars_are_stored_as_inferred_field_type(loaded, lines):
    objects = parse_valid_objects(enumerate(lines, start=1))
    assert loaded.records.count() == len(objects)
    assert_same_rows(loaded.values().drop("_file_name"), scalar_rows(objects))
    malformed = [
        (n, "dump.json", line)
        for n, line in enumerate(lines, start=1)
        if n not in objects
    ]
    assert_same_rows(loaded.bad_lines, malformed)


def test_preserves_nesting_and_suffixes_conflicting_names(loaded):
    expected = {
        "id": "bigint",
        "ID_3": "string",
        "id_2": "double",
        "_2": "string",
        "_line_id_2": "string",
        "stars": "double",
        "big": "double",
        "never": "string",
        "none": "array<string>",
        "hollow": "map<string,string>",
        "grid": "array<array<double>>",
        "photos": "array<struct<h:bigint,tags:array<string>,w:bigint>>",
        "shop": "struct<Name:array<string>,geo:struct<lat:double>,name_2:string,open:boolean>",
    }
    types = dict(loaded.records.dtypes)
    assert {name: types[name] for name in expected} == expected
    assert "only_in_a_bad_line" not in types


def test_schema_report_includes_null_empty_and_mixed_type_fields(loaded):
    report = {path: rest for path, *rest in rows_of(loaded.schema_report)}
    assert report["/never"] == ["never", "null", 0, 1, ""]
    assert report["/none/*"] == ["none[]", "null", 0, 0, ""]
    assert report["/hollow"] == ["hollow", "struct", 1, 0, "struct:1"]
    assert report["/mixed"] == [
        "mixed",
        "string",
        4,
        0,
        "boolean:1 double:1 string:1 struct:1",
    ]
    assert report["/photos/*/w"] == ["photos[].w", "bigint", 1, 0, "bigint:1"]
    assert "/a~1b~0" in report and "/mixed/k" not in report


def test_reloading_dump_without_fields_overwrites_output(spark, tmp_path):
    for lines, n_records in ((["{}", "{"], 1), ([], 0)):
        loaded = load_dump(
            spark, write_lines(tmp_path / "dump", lines), f"{tmp_path}/out"
        )
        assert loaded.records.count() == n_records
        assert rows_of(loaded.values()) == rows_of(loaded.schema_report) == []


def test_values_beyond_max_depth_are_kept_as_json_strings(spark, tmp_path):
    line = '{"a":' * 30 + "1" + "}" * 30
    value = read_with_inferred_schema(
        spark, write_lines(tmp_path / "dump", [line])
    ).first()
    for _ in range(inference.MAX_DEPTH):
        value = value.a
    assert value == '{"a":' * 10 + "1" + "}" * 10


def test_rejects_dump_with_too_many_distinct_fields(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inference, "MAX_PATHS", 5)
    dump_path = write_lines(
        tmp_path / "dump", [json.dumps({f"k{n}": n}) for n in range(9)]
    )
    with pytest.raises(ValueError, match="over 5 different fields"):
        read_with_inferred_schema(spark, dump_path)


def test_dump_table_schema_includes_undeclared_fields(spark, medium_dir, monkeypatch):
    monkeypatch.setattr("starsift.sources.tables.spread", lambda df: df)
    lines = rows_of(run_sql("SELECT line_id, raw_line FROM review_lines", medium_dir))
    objects = parse_valid_objects(lines)
    records_df = inferred_dump_records(spark, medium_dir)
    field_names = sorted({name for obj in objects.values() for name in obj})
    assert records_df.columns == ["line_id", *field_names]
    assert "Exchange" not in physical_plan(
        records_df
    ) and "Python" not in physical_plan(records_df)
    variants = [(line_id, obj.get("variant")) for line_id, obj in objects.items()]
    assert_same_rows(records_df.select("line_id", "variant"), variants)

    counts = {
        row[0]: row[3] for row in rows_of(inferred_dump_fields(spark, medium_dir))
    }
    for name in field_names:
        assert counts[f"/{name}"] == sum(
            obj.get(name) is not None for obj in objects.values()
        )


def test_reads_hidden_files_but_skips_job_artifacts(spark, tmp_path):
    dump_dir = tmp_path / "a dump"
    write_dump(
        make_df(spark, "raw_line string", [("written by a job",)]), str(dump_dir)
    )
    file_names = [
        "_c.json",
        ".d.json",
        ".e.crc",
        "_f=1",
        "_old/g",
        "day=1/.h/i",
        "_day=2/_j 100%",
    ]
    for name in [*file_names, "_temporary/0/part", "k._COPYING_"]:
        (dump_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (dump_dir / name).write_text(f"{name}\r\n\nlast")
    (dump_dir / "_packed.gz").write_bytes(gzip.compress(b"_packed.gz\r\n\nlast\n"))

    actual = rows_of(
        read_numbered_dump(spark, str(dump_dir)).where("file_name NOT LIKE 'part-%'")
    )
    expected = [
        (line_number, name, line)
        for name in [*file_names, "_packed.gz"]
        for line_number, line in enumerate([f"{name}\r", "", "last"], start=1)
    ]
    assert_same_rows(actual, expected)
    assert read_dump(spark, str(dump_dir)).count() == len(expected) + 1
    assert read_dump(spark, f"{dump_dir}/*.json").count() == 6
    assert read_dump(spark, f"{dump_dir}/_c.json").count() == 3
