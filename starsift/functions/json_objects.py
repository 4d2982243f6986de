"""Strict, type-aware parsing of JSON objects with ``from_json``.

``from_json`` alone is too permissive for validation: it ignores trailing content after the first
value, and it parses ``5`` and ``"5"`` to the same string. Two preprocessing steps fix both problems
while still parsing only once:

* Every string literal is prefixed with a tag character. A field read as a string then starts
  with the tag if it was a JSON string, and is raw JSON otherwise. This is called a *tagged value*.
* The input is wrapped in an array, followed by an end marker whose untagged key cannot come from
  the input. The marker is the second element only if the input was exactly one value.

Two of Spark's parser limits are not configurable, so a record is treated as malformed if it has a
field name of 50,000 characters or more, or over 1,000 levels of nesting in a requested field.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from starsift.functions.arrays import let

_TAG = "s"
_END_MARKER = "end"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
}

Converter = Callable[[dict[str, Column]], Column]


def _parse_single_value(
    text: Column | str, item_type: DataType, convert: Callable[[Column], Column]
) -> Column:
    tagged = regexp_replace(text, _STRING_LITERAL, f'"{_TAG}$1')
    wrapped = concat(lit('{"items":['), tagged, lit(f',{{"{_END_MARKER}":true}}]}}'))
    schema = (
        StructType().add("items", ArrayType(item_type)).add("damaged", StringType())
    )

    def unwrap(parsed: Column) -> Column:
        first = get(parsed["items"], 0)
        second = get(parsed["items"], 1)
        is_valid = parsed["damaged"].isNull() & second[_END_MARKER].isNotNull()
        return when(is_valid & first.isNotNull(), convert(first))

    return let(from_json(wrapped, schema, _STRICT_OPTIONS), unwrap)


def _build_tagged_schema(names: Sequence[str]) -> StructType:
    keys = [_TAG + name for name in names] + [_END_MARKER]
    return StructType([StructField(key, StringType()) for key in keys])


def _convert_fields(item: Column, names: Sequence[str], convert: Converter) -> Column:
    if all(map(str.isascii, names)) and len({name.lower() for name in names}) == len(
        names
    ):
        return convert({name: item[_TAG + name] for name in names})
    # Spark resolves field names case-insensitively, so rename by position to avoid ambiguity.
    index_schema = _build_tagged_schema([str(index) for index in range(len(names))])
    return let(
        item.cast(index_schema),
        lambda fields: convert(
            {name: fields[key] for name, key in zip(names, index_schema.names)}
        ),
    )


def parse_object(
    text: Column | str, names: Sequence[str], convert: Converter
) -> Column:
    """Parse ``text`` and apply ``convert`` to the tagged values of the top-level fields ``names``.

    Returns null unless ``text`` is exactly one valid JSON object. For duplicate keys, the last
    value is used.
    """
    schema = _build_tagged_schema(names)
    return _parse_single_value(
        text, schema, lambda item: _convert_fields(item, names, convert)
    )


def is_object(text: Column | str) -> Column:
    """Return whether ``text`` is exactly one valid JSON object. The result is never null."""
    return parse_object(text, [], lambda _: lit(True)).isNotNull()


def _deduplicate_entries(item: Column) -> Column:
    keys = map_keys(item)
    entries = map_entries(item)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def object_entries(text: Column | str) -> Column:
    """Return an object's last entry per key as an array of tagged ``(key, value)``, or null."""
    return _parse_single_value(
        text, MapType(StringType(), StringType()), _deduplicate_entries
    )


def field_types(text: Column | str) -> Column:
    """Return an object's top-level fields as an array of ``(field_name, json_type)``, or null."""

    def describe_field(entry: Column) -> Column:
        return struct(
            as_string(entry["key"]).alias("field_name"),
            json_type(entry["value"]).alias("json_type"),
        )

    return transform(object_entries(text), describe_field)


def json_type(value: Column) -> Column:
    """Return the JSON type of a tagged value."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_TAG), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_string(value: Column) -> Column:
    """Convert a tagged value to a string, or null if it is not a JSON string."""
    return when(value.startswith(_TAG), substr(value, lit(len(_TAG) + 1)))


def as_double(value: Column) -> Column:
    """Convert a tagged value to a double, or null if it is not a JSON number."""
    # A number that overflows a double is parsed as "Infinity", including the quotes.
    return btrim(value, lit('"')).try_cast("double")


def as_long(value: Column) -> Column:
    """Convert a tagged value to a long, or null if it is not an integer literal within 64 bits."""
    return value.try_cast("bigint")


def as_boolean(value: Column) -> Column:
    """Convert a tagged value to a boolean, or null if it is not a JSON boolean."""
    return when(value.isin("true", "false"), value == "true")


def as_text(value: Column) -> Column:
    """Convert a tagged string to its text and other types to compact JSON, preserving nulls."""
    untagged = regexp_replace(value, f'"{_TAG}?{_STRING_LITERAL[1:]}', '"$1')
    return coalesce(as_string(value), btrim(untagged, lit('"')))


def as_array(value: Column) -> Column:
    """Convert a tagged value to an array of tagged values, or null if it is not a JSON array."""
    items = from_json(value, ArrayType(StringType()), _STRICT_OPTIONS)
    return when(value.startswith("["), items)


def as_entries(value: Column) -> Column:
    """Return the :func:`object_entries` of a tagged value, or null if it is not a JSON object."""
    fields = from_json(value, MapType(StringType(), StringType()), _STRICT_OPTIONS)
    return when(value.startswith("{"), let(fields, _deduplicate_entries))


def as_object(value: Column, names: Sequence[str], convert: Converter) -> Column:
    """Parse a tagged value as a JSON object, like :func:`parse_object`."""
    fields = from_json(value, _build_tagged_schema(names), _STRICT_OPTIONS)
    converted = let(fields, lambda item: _convert_fields(item, names, convert))
    return when(value.startswith("{"), converted)
