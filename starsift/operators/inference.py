"""Infer a nested schema from a full scan of JSON lines, and parse the lines with it.

Every value in every valid line is counted by path and JSON kind in a regular aggregation. The
counts resolve each path to one type: the kind shared by all its non-null values, ``double`` for
integers mixed with other numbers, and ``string`` for any other mix. Array elements share one path.

Spark's built-in inference would also accept lines that are not standard JSON objects, and it fails
on duplicate field names and on names that differ only in case.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    flatten,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from starsift.functions import json_objects
from starsift.functions.json_objects import (
    as_array,
    as_entries,
    as_long,
    as_string,
    json_type,
)
from starsift.operators.layout import union_tables, with_computed
from starsift.workspace import materialize

NULL = "null"
BOOLEAN = "boolean"
BIGINT = "bigint"
DOUBLE = "double"
STRING = "string"
ARRAY, STRUCT = "array", "struct"

# More paths than this indicate dynamic field names. Inference fails rather than dropping fields.
MAX_PATHS = 10_000
# Spark cannot plan arbitrarily nested types. Values nested deeper than this are kept as JSON text.
MAX_DEPTH = 20
LEVELS_PER_PASS = 4

REPORT_SCHEMA = (
    "field_path string, column_path string, data_type string, value_count bigint,"
    " null_count bigint, kinds string"
)
_SCALAR_READERS = {
    STRING: json_objects.as_text,
    BIGINT: json_objects.as_long,
    DOUBLE: json_objects.as_double,
    BOOLEAN: json_objects.as_boolean,
}


def _infer_kind(value: Column) -> Column:
    value_type = json_type(value)
    numeric_type = when(as_long(value).isNotNull(), BIGINT).otherwise(DOUBLE)
    return (
        when(value_type == "number", numeric_type)
        .when(value_type == "object", STRUCT)
        .otherwise(value_type)
    )


def _explode_members(values: DataFrame, members: Column) -> DataFrame:
    """Return each parent row with a null value, plus one child row for each of its ``members``.

    Only object and array children keep their value, so that the next level can explode it.
    """

    def build_child(member: Column) -> Column:
        value = member["value"]
        return struct(
            array_append("path", as_string(member["key"])).alias("path"),
            _infer_kind(value).alias("kind"),
            when(value.startswith("{") | value.startswith("["), value).alias("value"),
        )

    parent = array(struct("path", "kind", lit(None).cast("string").alias("value")))
    return values.select(
        "n", inline(coalesce(concat(parent, transform(members, build_child)), parent))
    )


def count_kinds(lines: DataFrame) -> DataFrame:
    """Count the values in valid lines by path and kind, returning ``(path, kind, n)``.

    A path is an array of field names, with null marking an array element. The empty path counts
    the valid lines. Each pass covers ``LEVELS_PER_PASS`` levels and shuffles only the counts and
    any values nested more deeply.
    """
    value, entries = col("value"), col("entries")
    parsed = with_computed(lines, "entries", json_objects.object_entries("raw_line"))
    roots = parsed.where(entries.isNotNull()).withColumns(
        {"path": array().cast("array<string>"), "kind": lit(STRUCT), "n": lit(1)}
    )
    null_key = lit(None).cast("string").alias("key")
    items = transform(
        as_array(value), lambda item: struct(null_key, item.alias("value"))
    )
    members = when(size("path") < MAX_DEPTH, coalesce(as_entries(value), items))

    values = _explode_members(roots, entries)
    pass_results = []
    while not pass_results or not values.isEmpty():
        for _ in range(LEVELS_PER_PASS):
            values = _explode_members(values, members)
        totals = values.groupBy("path", "kind", "value").agg(F.sum("n").alias("n"))
        pass_results.append(materialize(totals, "kinds"))
        values = pass_results[-1].where(value.isNotNull())
    partial_counts = union_tables(*pass_results).where(value.isNull())
    return partial_counts.groupBy("path", "kind").agg(F.sum("n").alias("n"))


def _fold_case(name: str) -> str:
    """Normalize case so that names Spark treats as identical compare equal."""
    return "".join(letter.upper()[0].lower()[0] for letter in name)


def _pointer_segment(name: str) -> str:
    return "/" + name.replace("~", "~0").replace("/", "~1")


@dataclass
class SchemaNode:
    """One path in the inferred schema, with its value counts per kind and its child nodes."""

    depth: int = 0
    counts: Counter[str] = field(default_factory=Counter)
    members: dict[str | None, SchemaNode] = field(default_factory=dict)

    @classmethod
    def from_counts(cls, counts: DataFrame) -> SchemaNode:
        """Build the schema tree from the output of :func:`count_kinds` and return its root."""
        counts_by_path = counts.groupBy("path").agg(collect_list(struct("kind", "n")))
        paths = counts_by_path.take(MAX_PATHS + 1)
        root = cls()
        if len(paths) > MAX_PATHS:
            raise ValueError(
                f"the dump has over {MAX_PATHS} different fields; declare a schema"
            )
        for path, kind_counts in paths:
            node = root
            for segment in path:
                node = node.members.setdefault(segment, cls(node.depth + 1))
            node.counts.update(dict(kind_counts))
        return root

    @property
    def data_type(self) -> str:
        """The common type of all values, or ``null`` if there are no non-null values."""
        kinds = set(self.counts) - {NULL} or {NULL}
        if kinds == {BIGINT, DOUBLE}:
            return DOUBLE
        if len(kinds) > 1 or (self.depth == MAX_DEPTH and kinds <= {ARRAY, STRUCT}):
            return STRING
        return kinds.pop()

    @property
    def item(self) -> SchemaNode:
        """The schema of an array's elements."""
        return self.members.get(None) or SchemaNode(self.depth + 1)

    def fields(self, reserved: Iterable[str] = ()) -> list[tuple[str, str, SchemaNode]]:
        """Return each field's name, column name and schema node, sorted by field name.

        The column name defaults to the field name. It gets a numeric suffix if it is empty or
        collides case-insensitively with a ``reserved`` name or a more frequent field.
        """
        used_names = {"", *map(_fold_case, reserved)}
        columns = {}
        field_names = set(map(_fold_case, self.members))
        for name in sorted(
            self.members, key=lambda key: (-self.members[key].counts.total(), key)
        ):
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            available = (
                alias
                for alias in candidates
                if _fold_case(alias) not in used_names | field_names
            )
            columns[name] = next(available) if _fold_case(name) in used_names else name
            used_names.add(_fold_case(columns[name]))
        return [(name, columns[name], self.members[name]) for name in sorted(columns)]


def _record(
    values: dict[str, Column], shape: SchemaNode, reserved: Iterable[str] = ()
) -> Column:
    fields = shape.fields(reserved)
    return struct(
        [
            _parse_typed_value(values[name], child).alias(column)
            for name, column, child in fields
        ]
    )


def _parse_typed_value(value: Column, shape: SchemaNode) -> Column:
    if shape.data_type == ARRAY:
        return transform(
            as_array(value), lambda item: _parse_typed_value(item, shape.item)
        )
    if shape.data_type != STRUCT:
        return _SCALAR_READERS.get(shape.data_type, as_string)(value)
    if not shape.members:
        return when(value.isNotNull(), create_map().cast("map<string, string>"))
    return json_objects.as_object(
        value, list(shape.members), lambda values: _record(values, shape)
    )


def read_records(
    lines: DataFrame, shape: SchemaNode, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse valid lines into one typed column per field of ``shape``, plus the ``keep`` columns.

    Duplicate field names resolve to the last value. In a ``string`` field, other kinds of value
    become compact JSON text. Parquet has no void or empty struct type, so an all-null field
    becomes a string and an always-empty object becomes a map.
    """
    record = json_objects.parse_object(
        "raw_line", list(shape.members), lambda values: _record(values, shape, keep)
    )
    parsed = with_computed(lines, "raw_line", record)
    return parsed.where(col("raw_line").isNotNull()).select(*keep, "raw_line.*")


def _describe_fields(
    shape: SchemaNode, pointer: str, column_path: str
) -> Iterator[tuple]:
    null_count = shape.counts[NULL]
    kinds = " ".join(
        f"{kind}:{n}" for kind, n in sorted(shape.counts.items()) if kind != NULL
    )
    yield pointer, column_path, shape.data_type, shape.counts.total() - null_count, null_count, kinds
    if shape.data_type == ARRAY:
        yield from _describe_fields(shape.item, f"{pointer}/*", f"{column_path}[]")
    elif shape.data_type == STRUCT:
        for name, child_column, child in shape.fields():
            yield from _describe_fields(
                child, pointer + _pointer_segment(name), f"{column_path}.{child_column}"
            )


def schema_report(
    spark: SparkSession, shape: SchemaNode, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per field at any depth, including all-null and always-empty fields.

    ``field_path`` is a JSON Pointer with ``*`` for array elements, and ``kinds`` lists the
    observed kinds that were merged into the field's type.
    """
    rows = [
        row
        for name, column, child in shape.fields(keep)
        for row in _describe_fields(child, _pointer_segment(name), column)
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA).coalesce(1)


def _scalar_entry(pointer: Column, data_type: str, value: Column) -> Column:
    value_columns = (
        (value if kind == data_type else lit(None).cast(kind)).alias(f"{kind}_value")
        for kind in _SCALAR_READERS
    )
    entry = struct(
        pointer.alias("field_path"), lit(data_type).alias("data_type"), *value_columns
    )
    return array_repeat(entry, value.isNotNull().cast("int"))


def _flatten_scalars(
    value: Column, shape: SchemaNode, pointer: Column, reserved: Sequence[str] = ()
) -> Column:
    empty_array = _scalar_entry(pointer, NULL, lit(None))
    if shape.data_type == ARRAY:

        def flatten_item(item: Column, index: Column) -> Column:
            return _flatten_scalars(item, shape.item, concat(pointer, lit("/"), index))

        return coalesce(flatten(transform(value, flatten_item)), empty_array)
    if shape.data_type != STRUCT:
        return (
            empty_array
            if shape.data_type == NULL
            else _scalar_entry(pointer, shape.data_type, value)
        )
    child_entries = [
        _flatten_scalars(
            value[column], child, concat(pointer, lit(_pointer_segment(name)))
        )
        for name, column, child in shape.fields(reserved)
    ]
    return concat(*child_entries) if child_entries else empty_array


def explode_scalars(
    records: DataFrame, shape: SchemaNode, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten :func:`read_records` output to one row per non-null scalar, for comparison or search.

    Each row has the ``keep`` columns, a JSON Pointer in ``field_path``, the ``data_type``, and the
    value in ``string_value``, ``bigint_value``, ``double_value`` or ``boolean_value``, by type.
    """
    nested = records.select(*keep, struct("*").alias("_record"))
    return nested.select(
        *keep, inline(_flatten_scalars(col("_record"), shape, lit(""), keep))
    )
