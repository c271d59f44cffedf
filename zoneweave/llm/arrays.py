"""Words of whole Arrow text columns as numpy arrays.

The Arrow-based operators work on the UTF-8 bytes of many texts at once: a table says
which bytes belong to words, and a rolling polynomial hash names every word or run of
words with 64 bits. Nothing here loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

#: Bytes of words that white space separates: all but space and 0x09 to 0x0D.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words made of digits, ASCII letters and every other letter or sign beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Texts are handled in slices of about this many bytes; one longer text makes one slice.
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``; equal runs have equal hashes."""
    if not len(starts):
        return np.empty(0, U64)
    sums = np.zeros(len(values) + 1, U64)
    np.cumsum((values.astype(U64) + U64(1)) * np.cumprod(np.full(len(values), BASE, U64)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * np.cumprod(np.full(len(values), BASE_INVERSE, U64))[starts])


class Words(NamedTuple):
    """Words of consecutive rows; those of row i are ``first[i]:first[i + 1]``."""

    rows: slice
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def words(column: pa.Array, of: np.ndarray, lower: bool = False) -> Iterator[Words]:
    """The words of each text, slice by slice; a null text has none."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield _words(slice(row, last), data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row], of, lower)
        row = last


def _words(rows: slice, data: np.ndarray, offsets: np.ndarray, of: np.ndarray, lower: bool) -> Words:
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = of[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(rows, data, starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` words, and where each row's begin.

    A row with fewer words, but not none, has one window that holds them all.
    """
    counts = np.diff(found.first)
    per_row = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(per_row)])
    row = np.repeat(np.arange(len(counts)), per_row)
    starts = found.first[row] + np.arange(first[-1]) - first[row]
    return span_hashes(found.hashes, starts, np.minimum(starts + size, found.first[row + 1])), first


def lists(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """One list for each row: ``values[first[i]:first[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each row's values."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return sums[first[1:]] - sums[first[:-1]]


def pack(values: np.ndarray) -> bytes:
    """64-bit values with the bytes of equal weight side by side, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()
