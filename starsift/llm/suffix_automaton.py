"""A generalized suffix automaton over words (Blumer et al., 1987), with matching statistics."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """An automaton that accepts every word-level substring of the given sequences."""

    def __init__(self, sequences: Sequence[Sequence[Hashable]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._suffix: list[int | None] = [None]
        self._longest = [0]
        prefixes = []
        for sequence_id, sequence in enumerate(sequences):
            state = ROOT
            for length, word in enumerate(sequence, start=1):
                state = self._extend(state, word)
                prefixes.append((state, (sequence_id, length)))
        # The endpos set of each state, as (sequence index, end offset in words) pairs.
        self._ends: list[set[tuple[int, int]]] = [set() for _ in self._moves]
        for state, end in prefixes:
            while state != ROOT:
                self._ends[state].add(end)
                state = self._suffix[state]

    def _new_state(
        self, max_length: int, suffix_link: int, transitions: dict[Hashable, int]
    ) -> int:
        self._moves.append(transitions)
        self._suffix.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _exact_target(self, state: int | None, word: Hashable) -> int:
        """Find or clone the state whose longest substring is that of ``state`` plus ``word``."""
        target = self._moves[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._new_state(length, self._suffix[target], dict(self._moves[target]))
        self._suffix[target] = clone
        while state is not None and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._suffix[state]
        return clone

    def _extend(self, state: int | None, word: Hashable) -> int:
        if word in self._moves[state]:
            return self._exact_target(state, word)
        new_state = self._new_state(self._longest[state] + 1, ROOT, {})
        while state is not None and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._suffix[state]
        if state is not None:
            self._suffix[new_state] = self._exact_target(state, word)
        return new_state

    def matching_statistics(
        self, words: Iterable[Hashable], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end offset in words, length, state) for the longest match ending at each
        position, skipping matches shorter than ``min_length`` words.
        """
        transitions = self._moves
        links = self._suffix
        max_lengths = self._longest
        vocab = self._moves[ROOT]
        state, length = ROOT, 0
        for end, word in enumerate(words, start=1):
            if word not in vocab:
                state, length = ROOT, 0
                continue
            while word not in transitions[state]:
                state = links[state]
                length = max_lengths[state]
            state = transitions[state][word]
            length += 1
            if length >= min_length:
                yield end, length, state

    def places(
        self, state: int, length: int, min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Find where a match's suffixes of at least ``min_length`` words occur in the sequences.

        Yields (match length, sequence index, end offset), with lengths and offsets in words.
        """
        seen_ends: set[tuple[int, int]] = set()
        while state != ROOT and length >= min_length:
            for sequence_id, end in sorted(self._ends[state] - seen_ends):
                yield length, sequence_id, end
            seen_ends = self._ends[state]
            state = self._suffix[state]
            length = self._longest[state]
