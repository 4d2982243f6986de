"""Row keys and deterministic random numbers derived from identifying columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, conv, lit, md5, substring, xxhash64

from starsift.functions.text import null_to_empty

# 13 hex digits are 52 bits, which a double can represent exactly.
_RANDOM_DIGITS = 13


def review_key(
    reviewer: Column | str = "reviewer_id", product: Column | str = "asin"
) -> Column:
    """Build the ``reviewer_product`` key, treating nulls as empty. Repeat reviews share a key."""
    return concat(null_to_empty(reviewer), lit("_"), null_to_empty(product))


def line_key(
    file_name: Column | str, line_id: Column | str, line: Column | str
) -> Column:
    """Build a key for one line of a dump.

    The position distinguishes duplicate lines; the hash distinguishes dumps that reuse a file name.
    """
    return concat_ws("#", file_name, line_id, F.hex(xxhash64(line)))


def deterministic_random(key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniform pseudorandom number in [0, 1) that depends only on the arguments.

    Unlike ``rand``, the result is stable across repartitioning and task retries. Different salts
    give independent values, and using MD5 makes them reproducible in any SQL engine.
    """
    digest = md5(concat_ws(":", lit(salt), lit(seed), key))
    hash_value = conv(substring(digest, 1, _RANDOM_DIGITS), 16, 10).cast("bigint")
    return hash_value / float(16**_RANDOM_DIGITS)
