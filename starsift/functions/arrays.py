"""Helpers for processing array columns without exploding and regrouping them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``body``.

    Without this binding, an expression inside an array lambda is re-evaluated for every element,
    which makes the cost quadratic in the text length.
    """
    return transform(array(value), lambda x: body(x))[0]


def term_frequencies(tokens: Column) -> Column:
    """Count each distinct token and return an array of ``(term, tf)``."""

    def run_length_encode(sorted_tokens: Column) -> Column:
        def get_run_end(token: Column, index: Column) -> Column:
            return when(~token.eqNullSafe(get(sorted_tokens, index + 1)), index)

        def encode_runs(run_ends: Column) -> Column:
            def encode_run(run_end: Column, run_index: Column) -> Column:
                length = run_end - coalesce(get(run_ends, run_index - 1), lit(-1))
                return struct(
                    get(sorted_tokens, run_end).alias("term"), length.alias("tf")
                )

            return transform(run_ends, encode_run)

        return let(array_compact(transform(sorted_tokens, get_run_end)), encode_runs)

    return let(sort_array(tokens), run_length_encode)
