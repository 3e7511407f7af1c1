"""Vectorised work on whole Arrow batches of texts: byte hashes, words and word shingles.

A batch of texts is one byte buffer plus offsets. The functions here run
numpy over that buffer, so a task pays a few nanoseconds per byte instead
of a Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, which bounds a task's memory
# whatever the size of the batches Spark sends. A longer text is a slice of its own.
SLICE_BYTES = 1 << 17

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# ASCII bytes other than letters and digits; bytes of longer characters count as letters.
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers: dict[int, np.ndarray] = {}


@dataclass
class TextSlice:
    """Rows ``start`` to ``stop`` of a batch: their bytes, and where each text begins and ends."""

    start: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``slice_bytes``. A null text counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64, count=column.offset + n + 1)[column.offset :]
    everything = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        stop = int(np.searchsorted(ends, ends[start] + slice_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), n)
        yield TextSlice(start, stop, everything[ends[start] : ends[stop]], ends[start : stop + 1] - ends[start])
        start = stop


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table)
    return table[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x7FB5D329728EA185)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums of a polynomial hash modulo 2**64, for ``range_hashes``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range; equal strings get equal hashes wherever they stand."""
    inverse = _power_table(_BASE_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(part: TextSlice, separators: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Per word of a slice: the row it is in, and its hash, with A-Z counted as a-z.

    Words are runs of bytes other than ``separators``: by default space, tab,
    line feed, vertical tab, form feed and carriage return.
    """
    if not len(part.data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    data = _LOWER[part.data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~separators[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[part.offsets] = True
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~inside))
    rows = np.searchsorted(part.offsets, starts, side="right") - 1
    return rows, range_hashes(prefix_sums(data), starts, ends)


def shingle_sets(part: TextSlice, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``words``-word shingles of each text of a slice.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words has none.
    """
    rows, hashes = word_hashes(part)
    n = part.stop - part.start
    combined = np.zeros(max(len(hashes) - words + 1, 0), dtype=np.uint64)
    for k in range(words):
        combined = mix(combined + hashes[k : k + len(combined)])
    bounds = np.searchsorted(rows, np.arange(n + 1))
    sets = []
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if high - low >= words:
            found = np.sort(combined[low : high - words + 1])
            keep = np.ones(len(found), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        elif high > low:
            whole = np.array([high - low], dtype=np.uint64)
            for k in range(low, high):
                whole = mix(whole + hashes[k : k + 1])
            sets.append(whole)
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
