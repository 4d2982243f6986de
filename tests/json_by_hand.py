"""Pure Python schema inference for JSON lines, used as a reference for Spark's results."""

import json


def _reject_constant(constant):
    raise ValueError(constant)


def parse_valid_objects(lines):
    """Parse the lines that contain exactly one valid JSON object, keyed by line ID."""
    objects = {}
    for line_id, line in lines:
        try:
            objects[line_id] = json.loads(line, parse_constant=_reject_constant)
        except ValueError:
            continue
    return {
        line_id: value for line_id, value in objects.items() if isinstance(value, dict)
    }


def _json_type(value):
    if type(value) is int:
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    type_names = {
        bool: "boolean",
        float: "double",
        str: "string",
        list: "array",
        dict: "struct",
    }
    return type_names[type(value)]


def _field_scalar_rows(entries):
    """Flatten the ``(id, pointer, value)`` entries of one field into typed scalar rows."""
    entries = [entry for entry in entries if entry[2] is not None]
    types = {_json_type(value) for _, _, value in entries}
    if types == {"array"}:
        yield from _field_scalar_rows(
            (i, f"{p}/{n}", x) for i, p, v in entries for n, x in enumerate(v)
        )
    elif types == {"struct"}:
        for name in {name for _, _, value in entries for name in value}:
            segment = name.replace("~", "~0").replace("/", "~1")
            yield from _field_scalar_rows(
                (i, f"{p}/{segment}", v.get(name)) for i, p, v in entries
            )
    else:
        widened_type = "double" if types == {"bigint", "double"} else "string"
        data_type = min(types) if len(types) == 1 else widened_type
        for line_id, pointer, value in entries:
            if data_type == "string" and not isinstance(value, str):
                value = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
            value = float(value) if data_type == "double" else value
            column_types = ("string", "bigint", "double", "boolean")
            yield line_id, pointer, data_type, *(
                value if t == data_type else None for t in column_types
            )


def scalar_rows(objects):
    """Return one row per scalar, with its line ID, JSON pointer, type and four value columns."""
    return list(
        _field_scalar_rows((line_id, "", value) for line_id, value in objects.items())
    )
