"""Numpy helpers for texts as Arrow hands them over: words and keys of stretches.

A text column is one buffer of bytes with offsets.  The key of a stretch (of bytes
or of words) is a polynomial in its elements modulo 2**64, so running sums give the
key of any stretch in a few array operations, wherever it begins.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 5
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)
#: A random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
#: Blank, tab, line feed, vertical tab, form feed and carriage return part words.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def give_back_memory() -> None:
    """Return freed memory to the system: a Python worker lives on, with what earlier tasks needed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)      # not in every C library
    if trim:
        trim(0)


def _grow(n: int) -> None:
    global _powers, _inverse
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, BASE, np.uint64)], dtype=np.uint64)
        _inverse = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, pow(BASE, -1, 1 << 64), np.uint64)], dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the keys over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def running_sums(values: np.ndarray) -> np.ndarray:
    _grow(len(values) + 1)
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[:len(values)], out=out[1:])
    return out


def stretch_keys(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Keys of the stretches [start, end); equal stretches have equal keys."""
    return (sums[ends] - sums[starts]) * _inverse[starts]


def portions(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Batches with about ``most`` bytes of text each, whole rows; a longer text comes alone.

    What a task needs besides the texts is several times their size, so smaller portions keep workers small.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
            yield batch.slice(a, b - a)
    give_back_memory()


def slices(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``most`` bytes: first and last row, bytes, offsets.

    A longer text comes alone.  Null texts have no bytes.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the row's first word (with the total at the end)."""
    inside = ~IS_SPACE[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0], edge[-1] = (inside[0], inside[-1]) if len(data) else (False, False)
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    begins = edge[:-1] & inside
    ends = edge[1:] & inside
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]    # texts touch in the buffer; their words do not
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed(stretch_keys(running_sums(BYTE_VALUES[data]), starts, ends))
