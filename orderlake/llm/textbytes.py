"""Whole-batch work on the UTF-8 bytes of an Arrow text column.

Texts are read as one byte array with row offsets, so that hashing and
counting run over thousands of texts at a time. Null texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes worked on at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, bytes, offsets) with offsets from 0.

    ``offsets`` has one entry more than the slice has rows.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _power(kind: str, base: int, size: int) -> np.ndarray:
    have = _powers.get(kind)
    if have is None or len(have) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[kind] = np.multiply.accumulate(steps)
    return have[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class RangeHash:
    """64-bit hashes of any byte ranges of one array, from one pass over it."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power("up", _BASE, len(data)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of data[start:end] for each pair; equal bytes hash alike wherever they stand."""
        return mix((self.sums[ends] - self.sums[starts]) * _power("down", _BASE_INVERSE, len(self.sums))[starts])

    def grams(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes that start at each place."""
        down = _power("down", _BASE_INVERSE, len(self.sums))
        return mix((self.sums[size:] - self.sums[:-size]) * down[: len(self.sums) - size])


def word_bounds(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each maximal run of word bytes; runs end with their row."""
    edge = np.zeros(len(is_word) + 1, dtype=bool)
    edge[1:-1] = is_word[1:] != is_word[:-1]
    edge[offsets] = True
    places = np.flatnonzero(edge)
    if len(places) < 2:
        none = np.zeros(0, np.int64)
        return none, none, none
    word = is_word[places[:-1]]
    starts, ends = places[:-1][word], places[1:][word]
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1
