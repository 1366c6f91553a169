"""Text columns as flat byte arrays, for vectorised numpy work inside Spark tasks.

An Arrow string column already is one long byte buffer with row bounds.  The
functions here cut it into blocks of bounded size (a longer text is a block of
its own) and hash words without a Python loop over rows or words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

# Tab, line feed, vertical tab, form feed, carriage return and space.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, bounds): text i of the rows is bytes[bounds[i]:bounds[i + 1]]; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    rows = len(column)
    if not rows:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + rows + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, rows)
        yield slice(first, last), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    powers = np.full((2, size), 1, np.uint64)
    powers[0, 1:], powers[1, 1:] = _BASE, inverse
    return np.multiply.accumulate(powers[0]), np.multiply.accumulate(powers[1])


def word_starts(is_word: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions at which words start; a word never runs over the end of its text."""
    starts = is_word.copy()
    starts[1:] &= ~is_word[:-1]
    edges = bounds[:-1][bounds[:-1] < len(is_word)]
    starts[edges] = is_word[edges]
    return np.flatnonzero(starts)


def word_hashes(data: np.ndarray, is_word: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial in its bytes, the same wherever the word stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _powers(1 << int(max(len(data), BLOCK_BYTES) - 1).bit_length())
    terms = _BYTE_VALUES[data]
    terms *= powers[:len(data)]
    terms *= is_word
    return mix(np.add.reduceat(terms, starts) * inverses[starts])
