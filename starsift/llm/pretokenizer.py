"""Normalize text and split it into words for BPE, as specified by a tokenizer config."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import regex
from tokenizers import Tokenizer

from starsift.llm.merges import symbol_bytes

_CHUNK_CHARACTERS = 65_536

# The characters with Unicode's White_Space property.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE_START_PATTERN = re.compile(f"(?<![{_SPACE}])(?=[{_SPACE}])")

# Default regex for a byte-level pre-tokenizer whose config does not specify one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Latin letters and common punctuation: precomposed and stable across Unicode versions.
_PLAIN_CHARACTERS = "".join(map(chr, [*range(0x250), *range(0x2010, 0x2028)]))
_NON_PLAIN_PATTERN = re.compile(f"[^{re.escape(_PLAIN_CHARACTERS)}]")
_PROBE_TEXT = "".join(f"{c}a{c}1{c}.{c}{c} {c}It's \n" for c in _PLAIN_CHARACTERS)


class Pretokenizer:
    """Normalization and pre-tokenization applied before BPE merges.

    The ``tokenizers`` library is the reference implementation. If the configured regex is verified
    to split plain Latin text identically, it is applied directly as a fast path for such text.
    """

    def __init__(self, config: dict):
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "added_tokens": [], "model": empty_model})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

        first_step = config["pre_tokenizer"].get("pretokenizers", [{}])[0]
        pattern = first_step.get("pattern", {}).get("Regex", _BYTE_LEVEL_PATTERN)
        self._find_words = regex.compile(pattern).findall
        self._fold = str.lower if self._normalize("A") == "a" else str

        expected = self._by_library(_PROBE_TEXT)
        self._pattern_agrees = self._find_words(self._fold(_PROBE_TEXT)) == expected
        chunks = _SPACE_START_PATTERN.split(_PROBE_TEXT)
        if [word for chunk in chunks for word in self._by_library(chunk)] != expected:
            raise ValueError(
                "the tokenizer must split texts wherever white space begins"
            )

    def _by_library(self, text: str) -> list[str]:
        return [
            symbol_bytes(word).decode()
            for word, _ in self._split(self._normalize(text))
        ]

    def stream(self, text: str) -> Iterator[list[str]]:
        """Yield the words of ``text``, one chunk at a time."""
        start = 0
        while start < len(text):
            boundary = _SPACE_START_PATTERN.search(text, start + _CHUNK_CHARACTERS)
            end = boundary.start() if boundary else len(text)
            chunk, start = text[start:end], end
            if self._pattern_agrees and not _NON_PLAIN_PATTERN.search(chunk):
                yield self._find_words(self._fold(chunk), concurrent=False)
            else:
                yield self._by_library(chunk)
