"""Tokenize Arrow batches and count terms without creating a Python object per token."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starsift.functions.text import DELIMITERS

_SEPARATORS = [char.encode() for char in DELIMITERS + "\t\n\v\f\r0123456789"]
_SINGLE_BYTE_SEPARATORS = b"".join(sep for sep in _SEPARATORS if len(sep) == 1)
_MULTI_BYTE_SEPARATORS = [sep for sep in _SEPARATORS if len(sep) > 1]
_TO_SPACES = bytes.maketrans(
    _SINGLE_BYTE_SEPARATORS, b" " * len(_SINGLE_BYTE_SEPARATORS)
)


def flatten_tokens(documents: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all tokens in a batch, in order, along with each token's row index.

    A document is either a token list or lowercase text, which is split as in ``feature_tokens``.
    """
    row_ids = np.arange(len(documents))
    if pa.types.is_list(documents.type):
        return documents.flatten(), np.repeat(
            row_ids, documents.value_lengths().to_numpy()
        )

    # In UTF-8, the bytes of a separator never occur inside another character.
    texts = documents.cast(pa.large_binary()).to_pylist()
    joined = b" ".join([b"", *texts, b""]).translate(_TO_SPACES)
    for separator in _MULTI_BYTE_SEPARATORS:
        joined = joined.replace(separator, b" " * len(separator))
    is_space = np.frombuffer(joined, np.uint8) == ord(" ")
    starts, ends = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
    offsets = np.append(0, np.cumsum(ends - starts))
    data = joined.translate(None, b" ")
    tokens = pa.LargeStringArray.from_buffers(
        len(starts), *map(pa.py_buffer, (offsets, data))
    )
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return tokens, np.repeat(
        row_ids, np.diff(np.searchsorted(starts, text_ends), prepend=0)
    )


def count_per_row(
    row_ids: np.ndarray, term_ids: np.ndarray, n_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row ID, term ID) pairs in ascending order, with their counts."""
    pair_keys, counts = np.unique(row_ids * n_terms + term_ids, return_counts=True)
    row_ids = pair_keys // n_terms
    return row_ids, pair_keys - row_ids * n_terms, counts
