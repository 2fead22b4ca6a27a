"""Vectorised access to the words of Arrow text columns.

Words are maximal runs of bytes other than ASCII white space (space and the
controls 9 to 13).  UTF-8 never uses those bytes inside a longer character, so
the split can be made on bytes, for a whole slice of documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


@dataclass
class TextSlice:
    """Consecutive documents of a batch: rows first to last, their bytes, and each one's start (one more than rows)."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Split a text column into runs of whole documents of about ``limit`` bytes; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, len(column))
        bounds = offsets[first : last + 1]
        yield TextSlice(first, last, data[bounds[0] : bounds[-1]], bounds - bounds[0])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: np.uint64, length: int) -> np.ndarray:
    """Powers 0 to ``length`` - 1 of the base modulo 2**64; kept between slices."""
    table = _powers.get(int(base))
    if table is None or len(table) < length:
        table = np.full(max(length, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if len(table) <= 4 * SLICE_BYTES:
            _powers[int(base)] = table
    return table[:length]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges [start, end); equal bytes hash alike wherever they stand."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    shifts = _power_table(_BASE_INVERSE, len(data) + 1)
    return mix((sums[ends] - sums[starts]) * shifts[starts] + (ends - starts).astype(np.uint64))


def word_ranges(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each document's first word (one more than documents)."""
    inside = np.empty(len(data) + 2, dtype=bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = bounds[1:-1]
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    begins[joined] = True
    starts = np.flatnonzero(begins)
    if len(joined):
        ends[joined] = True
    stops = np.flatnonzero(ends)
    return starts, stops, np.searchsorted(starts, bounds)


def sequence_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values, in order."""
    count = len(values) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        total *= _BASE
        total += values[i : i + count]
    return mix(total)
