"""Vectorized word tokenization of a batch of texts, without a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from edgeloom.llm.tasks import as_binary, as_bytes, sizes_to_bounds, concat_ranges

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWERCASE_TABLE = bytes(range(256)).lower()


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts; text i has ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spaced(self, codes: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word ``codes`` padded with ``gap`` zeros after each text, and the text offsets."""
        offsets = sizes_to_bounds(self.counts + gap)
        padded = np.zeros(offsets[-1], codes.dtype)
        padded[concat_ranges(offsets[:-1], self.counts)] = codes
        return padded, offsets[:-1]


def split_words(texts: pa.Array | pa.ChunkedArray, separators: bytes) -> TokenizedTexts:
    """Split ``texts`` into non-empty words on the ASCII ``separators``, lowercasing A-Z."""
    data, bounds = as_bytes(texts)
    word_byte_table = bytes(code not in separators for code in range(256))
    word_mask = np.frombuffer(b"\0" + data.translate(word_byte_table) + b"\0", bool)
    prev_in_word = word_mask[:-1]
    next_in_word = word_mask[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    values = as_binary(
        data.translate(_LOWERCASE_TABLE, separators), sizes_to_bounds(ends - starts)
    )
    return TokenizedTexts(values, np.searchsorted(starts, bounds))
