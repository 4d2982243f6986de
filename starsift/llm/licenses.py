"""Detect licence text in documents.

All templates share one suffix automaton. A single pass over each text finds the longest run of
template words ending at every position. Long runs that appear in the same order in the text and a
template are chained, and chains with sufficient template coverage are reported as spans.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.llm.batches import Columns, select_id_and_bytes, map_batches
from starsift.llm.license_templates import TEMPLATES, Template
from starsift.llm.suffix_automaton import SuffixAutomaton

MAX_TEMPLATE_WORDS = 200_000

_SEPARATORS = bytes(range(128)).translate(
    None, (string.ascii_letters + string.digits).encode()
)
_NORMALIZATION_TABLE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)).lower()

_SCHEMA = (
    "doc_id bigint, n_words bigint, spans array<struct<first_word bigint, end_word bigint,"
    " template_no int, label string, template_start int, template_end int, coverage double>>"
)


def license_words(text: bytes) -> list[bytes]:
    """Tokenize text into runs of letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class ChainingConfig:
    """Thresholds for matching runs of words to a template.

    Templates of up to ``phrase_words`` words must match in full. For longer templates, runs of at
    least ``min_run`` words, at most ``max_gap`` words apart in the text, must together reach
    ``min_coverage``.
    """

    phrase_words: int = 10
    min_run: int = 4
    max_gap: int = 20
    min_coverage: float = 0.5


DEFAULT_CHAINING = ChainingConfig()


class _Chain(NamedTuple):
    n_covered: int
    first_word: int
    end_word: int
    template_no: int
    template_start: int
    template_end: int


class Span(NamedTuple):
    """A matched word range and the fraction of its template covered. End offsets are exclusive."""

    first_word: int
    end_word: int
    template_no: int
    label: str
    template_start: int
    template_end: int
    coverage: float


class LicenseScanner:
    """Matches text against licence templates using a suffix automaton and match chaining."""

    def __init__(
        self, templates: Sequence[Template], chaining: ChainingConfig = DEFAULT_CHAINING
    ):
        sequences = [license_words(template.text.encode()) for template in templates]
        self._sizes = [len(words) for words in sequences]
        if sum(self._sizes) > MAX_TEMPLATE_WORDS:
            raise ValueError(f"the templates hold more than {MAX_TEMPLATE_WORDS} words")
        self._labels = [template.label for template in templates]
        self._chaining = chaining
        self._shortest = min([chaining.min_run, *self._sizes])
        self._automaton = SuffixAutomaton(sequences)

    def scan(self, words: Iterable[bytes]) -> list[Span]:
        """Return all phrase matches and the best chains for longer templates, in text order."""
        automaton = self._automaton
        config = self._chaining
        phrases = []
        chains = []
        open_chains: dict[int, dict[int, _Chain]] = {}
        for end, longest, state in automaton.matching_statistics(words, self._shortest):
            for length, template_no, template_end in automaton.places(
                state, longest, self._shortest
            ):
                run = _Chain(
                    length,
                    end - length,
                    end,
                    template_no,
                    template_end - length,
                    template_end,
                )
                if self._sizes[template_no] <= config.phrase_words:
                    if length == self._sizes[template_no]:
                        phrases.append(run)
                elif length >= config.min_run:
                    chain = self._attach(run, open_chains.setdefault(template_no, {}))
                    if (
                        chain.n_covered
                        >= config.min_coverage * self._sizes[template_no]
                    ):
                        chains.append(chain)
        return sorted(map(self._span, phrases + self._best_disjoint(chains)))

    def _attach(self, run: _Chain, open_chains: dict[int, _Chain]) -> _Chain:
        """Return the best chain ending in ``run``, and make it the open chain on that diagonal."""
        best = run
        for diagonal, chain in list(open_chains.items()):
            advance = min(
                run.end_word - chain.end_word, run.template_end - chain.template_end
            )
            n_covered = chain.n_covered + min(advance, run.n_covered)
            if run.first_word - chain.end_word > self._chaining.max_gap:
                del open_chains[diagonal]
            elif advance > 0 and n_covered > best.n_covered:
                best = chain._replace(
                    n_covered=n_covered,
                    end_word=run.end_word,
                    template_end=run.template_end,
                )
        open_chains[run.end_word - run.template_end] = best
        return best

    def _best_disjoint(self, chains: list[_Chain]) -> list[_Chain]:
        """Greedily select non-overlapping chains, ranked by words covered minus words missing."""

        def score_chain(chain: _Chain) -> int:
            return 2 * chain.n_covered - self._sizes[chain.template_no]

        used_positions: set[int] = set()
        selected = []
        for chain in sorted(chains, key=score_chain, reverse=True):
            positions = range(chain.first_word, chain.end_word)
            if used_positions.isdisjoint(positions):
                used_positions.update(positions)
                selected.append(chain)
        return selected

    def _span(self, chain: _Chain) -> Span:
        n_covered, start, end, template_no, *template_range = chain
        coverage = n_covered / self._sizes[template_no]
        return Span(
            start,
            end,
            template_no,
            self._labels[template_no],
            *template_range,
            coverage,
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    chaining: ChainingConfig = DEFAULT_CHAINING,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``spans`` (an array of :class:`Span`) for each row.

    Rows are scanned independently, with no shuffle, so null ids and duplicate rows need no special
    handling. Null or empty text has no words and no spans. Ties go to the chain completed first.
    Other columns are ignored, and empty input gives an empty result. Long texts are not truncated.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(
        LicenseScanner(templates, chaining)
    )

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        n_words, spans = [], []
        for words in map(license_words, batch["text"].to_pylist()):
            n_words.append(len(words))
            spans.append(scanner.value.scan(words))
        return {"doc_id": batch["doc_id"], "n_words": n_words, "spans": spans}

    return map_batches(select_id_and_bytes(docs), scan_batch, _SCHEMA)
