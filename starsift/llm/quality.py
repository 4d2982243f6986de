"""Rule-based quality filtering using per-document metrics and a failure bitmask.

Texts are scanned once to compute the metrics and set one bit per failed rule. A policy is a mask
over those bits, so applying a different policy or measuring a rule's impact only needs the stored
metrics table. The rules follow Rae et al., *Scaling Language Models* (2021), excluding the
English-specific ones.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    expr,
    inline,
    lit,
    shiftleft,
    struct,
    when,
)

from starsift.llm.batches import slice_by_bytes, to_utf8_bytes
from starsift.llm.words import (
    Words,
    group_sums,
    ngram_hashes,
    occurrences_in_group,
    ranges,
)

# n_repeat_words: words covered by a trigram that occurs at least twice in the text.
# word_chars: code points in words. n_symbols: characters in SYMBOLS. n_lines: non-blank lines.
# n_dup_lines, dup_line_words: lines that duplicate an earlier line, and the words in them.
# n_capitals, n_digits: A-Z and 0-9. n_alpha_words: words with a letter or a non-ASCII character.
MEASUREMENTS = (
    "n_words",
    "n_repeat_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "dup_line_words",
    "n_capitals",
    "n_digits",
    "n_alpha_words",
)
SYMBOLS = b"#*$%&|<>"

_SPACES_AND_CONTINUATIONS = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_CAPITALS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_LETTERS_AND_SPACES = (string.ascii_letters + string.whitespace).encode()
_NON_LETTERS = bytes(range(128)).translate(None, _LETTERS_AND_SPACES)


@dataclass(frozen=True)
class Rule:
    """A SQL failure condition on the metrics. Never reuse a bit: stored bitmasks depend on it."""

    bit: int
    name: str
    fails_when: str


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 25 * n_words"),
    Rule(3, "few_letters", "100 * n_alpha_words < 70 * n_words"),
    Rule(4, "shouting", "100 * n_capitals > 40 * word_chars"),
    Rule(5, "many_digits", "100 * n_digits > 30 * word_chars"),
    Rule(6, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    Rule(7, "repeated_line_text", "100 * dup_line_words > 30 * n_words"),
    Rule(8, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(9, "too_long", "n_words > 100000"),
)
_RULE_MASKS = {rule.name: 1 << rule.bit for rule in RULES}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """Bitmask of the policy's rules."""
        return sum(_RULE_MASKS[name] for name in set(self.rules))

    def violations(self) -> Column:
        """Return the ``failures`` bitmask restricted to this policy's rules."""
        return col("failures").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        """Return a predicate that is true for metrics rows that pass this policy."""
        return self.violations() == 0


MINIMAL = Policy(1, ("too_short", "repeated_phrases"))
STANDARD = Policy(
    2,
    (
        *MINIMAL.rules,
        "many_symbols",
        "few_letters",
        "shouting",
        "many_digits",
        "odd_word_length",
    ),
)
STRICT = Policy(
    3, (*STANDARD.rules, "repeated_line_text", "repeated_lines", "too_long")
)


def _measure_text(text: bytes) -> tuple[int, ...]:
    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    seen: set[bytes] = set()
    duplicate_lines = []
    for line in text.split(b"\n"):
        if line in seen:
            duplicate_lines.append(line)
        elif line.strip():
            seen.add(line)
    return (
        len(text) - count_bytes(_SPACES_AND_CONTINUATIONS),
        count_bytes(SYMBOLS),
        len(seen) + len(duplicate_lines),
        len(duplicate_lines),
        sum(len(line.split()) for line in duplicate_lines),
        count_bytes(_CAPITALS),
        count_bytes(_DIGITS),
        len(text.translate(None, _NON_LETTERS).split()),
    )


def _measure_texts(texts: list[bytes]) -> np.ndarray:
    """Return one row of ``MEASUREMENTS`` per text."""
    words = Words(texts)
    trigrams = ngram_hashes(words.hashes(), words.counts, 3)[-1]
    ends_repeat = (occurrences_in_group(trigrams, words.counts) > 1) & (
        ranges(0, words.counts) >= 2
    )
    in_repeat = ends_repeat | np.roll(ends_repeat, -1) | np.roll(ends_repeat, -2)
    text_metrics = np.array([_measure_text(text) for text in texts], np.int64)
    return np.column_stack(
        [words.counts, group_sums(in_repeat, words.counts), text_metrics]
    )


def _measure_batch(texts: pa.Array) -> pa.Array:
    metrics = np.empty((len(texts), len(MEASUREMENTS)), np.int64)
    for chunk in slice_by_bytes(texts):
        metrics[chunk] = _measure_texts(texts[chunk].to_pylist())
    return pa.StructArray.from_arrays(list(metrics.T), MEASUREMENTS)


def _ledger(docs: DataFrame, key: Column) -> DataFrame:
    metrics_udf = arrow_udf(
        _measure_batch, ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    )
    failure_bits = (
        shiftleft(expr(rule.fails_when).cast("bigint"), rule.bit) for rule in RULES
    )
    metrics = docs.select(key, inline(array(metrics_udf(to_utf8_bytes("text")))))
    return metrics.withColumn(
        "failures", reduce(lambda acc, bit: acc.bitwiseOR(bit), failure_bits)
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``MEASUREMENTS`` and the ``failures`` bitmask for each row of ``docs``.

    Null or empty texts get 0 for every metric and fail ``too_short``. Rows are evaluated
    independently, so null IDs and duplicates need no special handling. Extra columns are ignored,
    and empty input produces empty output. Long texts are measured in full.
    """
    return _ledger(docs, col("doc_id"))


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows of ``docs`` that pass ``policy``, with all columns and without a shuffle."""
    return _ledger(docs, struct("*").alias("row")).where(policy.keeps()).select("row.*")


def failed_rules() -> Column:
    """Return the comma-separated names of the rules that a metrics row fails."""
    names = (
        when(col("failures").bitwiseAND(bit) != 0, name)
        for name, bit in _RULE_MASKS.items()
    )
    return concat_ws(",", *names)


def _aggregate_by_failure_mask(metrics: DataFrame) -> DataFrame:
    """Aggregate document and word counts by the low-cardinality ``failures`` bitmask."""
    return metrics.groupBy("failures").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def _sum_if(column: str, condition: Column) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def ablate_rules(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Report each rule's failure count and how much ``policy`` retains with that rule toggled.

    Toggling removes the rule if it is in the policy and adds it otherwise.
    """
    rule_masks = create_map(
        *(lit(item) for entry in _RULE_MASKS.items() for item in entry)
    )
    failures, bit = col("failures"), col("bit")
    passes_if_toggled = failures.bitwiseAND(bit.bitwiseXOR(policy.mask)) == 0
    return (
        _aggregate_by_failure_mask(metrics)
        .select("*", explode(rule_masks).alias("rule", "bit"))
        .groupBy("rule", (bit.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            _sum_if("n_docs", failures.bitwiseAND(bit) != 0).alias("n_failing"),
            _sum_if("n_docs", policy.keeps()).alias("n_kept"),
            _sum_if("n_docs", passes_if_toggled).alias("n_kept_if_toggled"),
            _sum_if("n_words", passes_if_toggled).alias("words_kept_if_toggled"),
        )
    )


def compare_policies(metrics: DataFrame, policies: Iterable[Policy]) -> DataFrame:
    """Count the documents and words retained by each policy ``version``."""
    policy_results = (
        struct(lit(policy.version).alias("version"), policy.keeps().alias("kept"))
        for policy in policies
    )
    return (
        _aggregate_by_failure_mask(metrics)
        .select("n_docs", "n_words", inline(array(*policy_results)))
        .groupBy("version")
        .agg(
            _sum_if("n_docs", col("kept")).alias("n_kept"),
            _sum_if("n_words", col("kept")).alias("words_kept"),
        )
    )
