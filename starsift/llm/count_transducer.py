"""A byte-level BPE tokenizer compiled into a deterministic transducer for counting tokens.

The transducer consumes characters. Its state is the tokenizer's pending input: a possible special
token prefix, the position in the pre-tokenization pattern, and the bytes that may still be merged.
All three are bounded, so the state space is finite. Each transition outputs the number of tokens
it finalizes. There are too many states to enumerate, so transitions are compiled lazily on first
use.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from starsift.llm.merges import MergeList, symbol_bytes
from starsift.llm.words import group_offsets, mix64

MAX_TRANSITIONS = 600_000

_TABLE_SLOTS = 2**21
_CHARACTER_BITS = 21
_COUNT_BITS = 16

LETTER, NUMBER, OTHER, SPACE = "a", "1", "!", " "

# Contraction suffixes that the byte-level pattern splits into separate words.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


@lru_cache(maxsize=65_536)
def kind_of(character: str) -> str:
    """Classify a character by the run it would extend, using the tokenizer's own Unicode tables."""
    pretokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        kind
        for kind in (LETTER, NUMBER, OTHER)
        if len(pretokenize(kind + character)) == 1
    )
    return next(matches, SPACE)


class State(NamedTuple):
    """The transducer's pending input, with fields ordered from oldest to newest."""

    open_bytes: bytes = b""
    run_kind: str = ""
    unassigned: str = ""
    special_prefix: str = ""


class CountTransducer:
    """Count the tokens in a text, starting from any state."""

    def __init__(self, merges: MergeList):
        pretokenizer = merges.settings["pre_tokenizer"] or {}
        is_standard = pretokenizer.get("type") == "ByteLevel" and pretokenizer.get(
            "use_regex", True
        )
        if merges.settings["normalizer"] or merges.word_end or not is_standard:
            raise ValueError("only the standard byte-level pattern can be compiled")
        if pretokenizer["add_prefix_space"]:
            raise ValueError("a tokenizer that adds a leading space cannot be compiled")
        self._merges = merges
        tokens = list(map(symbol_bytes, merges.ids))
        self._joined_bytes = {pair for token in tokens for pair in pairwise(token)}
        self._token_starts = {
            token[:end] for token in tokens for end in range(len(token))
        }
        self._specials = set(merges.special_ids)
        self._special_starts = {
            text[:end] for text in self._specials for end in range(len(text))
        }
        if self._specials & self._special_starts:
            raise ValueError("no special token may begin with another")
        self._special_characters = set("".join(self._specials))
        self._forgets_past = lru_cache(maxsize=50_000)(self._is_synchronizing)
        self._token_ends = lru_cache(maxsize=50_000)(self._merge)
        self._forget()

    def _forget(self) -> None:
        """Clear the compiled caches. Each transition packs a target state id and a token count."""
        self._states: list[State] = []
        self._numbers: dict[State, int] = {}
        self._moves: dict[int, int] = {}
        self._recent_moves = np.full((_TABLE_SLOTS, 2), -1)

    def _number(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def run(
        self, states: Sequence[State], texts: Sequence[str]
    ) -> list[tuple[State, int]]:
        """Return the end state and the number of finalized tokens for each text.

        All texts are processed in lockstep, one character per step.
        """
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
        longest_first = np.argsort(-lengths)
        starts = group_offsets(lengths)[longest_first]
        state_ids = np.fromiter(map(self._number, states), np.int64, len(states))[
            longest_first
        ]
        token_counts = np.zeros(len(texts), np.int64)
        n_active = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        for step, n in enumerate(n_active.tolist()):
            if len(self._moves) > MAX_TRANSITIONS:
                current_states = [self._states[state_id] for state_id in state_ids]
                self._forget()
                state_ids[:] = [self._number(state) for state in current_states]
            transitions = self._look_up(
                state_ids[:n] << _CHARACTER_BITS | code_points[starts[:n] + step]
            )
            state_ids[:n] = transitions >> _COUNT_BITS
            token_counts[:n] += transitions & (2**_COUNT_BITS - 1)
        input_order = np.argsort(longest_first)
        current_states = map(self._states.__getitem__, state_ids[input_order].tolist())
        return list(zip(current_states, token_counts[input_order].tolist()))

    def finish(self, state: State) -> int:
        """Return the number of remaining tokens if the text ends in ``state``."""
        words, _, unassigned = _split(state, state.special_prefix)
        if unassigned.isspace():
            words[-1] += unassigned.encode()
        else:
            words += [character.encode() for character in unassigned]
        return sum(len(self._token_ends(word)) for word in words)

    def meeting_point(self, text: str) -> int:
        """Return the length of a prefix of ``text`` that synchronizes all states; 0 if unknown."""
        ends = (
            end
            for end, pair in enumerate(pairwise(text), 2)
            if self._forgets_past(*pair)
        )
        return next(ends, 0)

    def _is_synchronizing(self, prev_char: str, character: str) -> bool:
        """Check whether ``character`` starts a token after ``prev_char``, for any earlier input.

        This holds if it starts a word, or if no token contains the byte pair at the boundary.
        """
        if (
            prev_char == "'"
            or kind_of(prev_char) == SPACE
            or character in self._special_characters
        ):
            return False
        if kind_of(prev_char) != kind_of(character):
            return True
        boundary_bytes = prev_char.encode()[-1], character.encode()[0]
        maybe_contraction = (
            character == "'" or f"'{prev_char}{character}" in _CONTRACTIONS
        )
        return boundary_bytes not in self._joined_bytes and not maybe_contraction

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up the transition for each (state, character) key through a NumPy-backed cache."""
        slots = mix64(keys.view(np.uint64)).view(np.int64) & (_TABLE_SLOTS - 1)
        entries = self._recent_moves.take(slots, axis=0)
        misses = np.flatnonzero(entries[:, 0] != keys)
        if len(misses):
            entries[misses, 0] = keys[misses]
            entries[misses, 1] = [self._move(key) for key in keys[misses].tolist()]
            self._recent_moves[slots[misses]] = entries[misses]
        return entries[:, 1]

    def _move(self, key: int) -> int:
        if key not in self._moves:
            state_id, code_point = divmod(key, 2**_CHARACTER_BITS)
            next_state, n_emitted = self._step(self._states[state_id], chr(code_point))
            self._moves[key] = self._number(next_state) << _COUNT_BITS | n_emitted
        return self._moves[key]

    def _step(self, state: State, character: str) -> tuple[State, int]:
        pending = state.special_prefix + character
        for n_plain in range(len(pending) + 1):
            if pending[n_plain:] in self._specials:
                return (
                    State(),
                    self.finish(state._replace(special_prefix=pending[:n_plain])) + 1,
                )
            if pending[n_plain:] in self._special_starts:
                break
        (*complete_words, current_word), run_kind, unassigned = _split(
            state, pending[:n_plain]
        )
        final_ends = self._final_ends(current_word)
        n_emitted = len(final_ends) + sum(
            len(self._token_ends(word)) for word in complete_words
        )
        open_bytes = current_word[max(final_ends, default=0) :]
        return State(open_bytes, run_kind, unassigned, pending[n_plain:]), n_emitted

    def _merge(self, word: bytes) -> tuple[int, ...]:
        return tuple(
            accumulate(map(self._merges.n_bytes.__getitem__, self._merges.merge(word)))
        )

    def _final_ends(self, word: bytes) -> set[int]:
        """Return the token end offsets in a partial word that no further input can change.

        The token covering the next byte must start where the remaining suffix is a token prefix,
        and the bytes before a token are merged as if they were a standalone word.
        """
        ends = set(self._token_ends(word))
        for start in range(len(word)):
            if ends and word[start:] in self._token_starts:
                ends.intersection_update(self._token_ends(word[:start]))
        return ends


def _split(state: State, text: str) -> tuple[list[bytes], str, str]:
    """Resume pre-tokenization from ``state``. The last returned word is incomplete.

    Also returns the character class of the current run and any characters not yet assigned to a
    word: a possible contraction prefix, or trailing whitespace that may start the next word.
    """
    words, run_kind, unassigned = [state.open_bytes], state.run_kind, state.unassigned
    for character in text:
        kind = kind_of(character)
        if unassigned.isspace():
            if kind == SPACE:
                words[-1] += unassigned.encode()
            else:
                words.append(unassigned.encode())
                run_kind = kind if unassigned == " " else ""
        elif unassigned:
            candidate = unassigned + character
            if candidate in _CONTRACTIONS:
                words += [candidate.encode(), b""]
                run_kind = unassigned = ""
                continue
            if any(contraction.startswith(candidate) for contraction in _CONTRACTIONS):
                unassigned = candidate
                continue
            words += [pending_char.encode() for pending_char in unassigned]
            run_kind = kind_of(unassigned[-1])

        if kind != run_kind:
            words.append(b"")
        needs_lookahead = kind == SPACE or (character == "'" and kind != run_kind)
        run_kind, unassigned = kind, character if needs_lookahead else ""
        if not needs_lookahead:
            words[-1] += character.encode()
    return words, run_kind, unassigned
