"""Hashing the words of whole Arrow columns of text with NumPy.

Words are found and hashed on the column's UTF-8 buffer, without a Python object
per word. A word's hash is a polynomial in an odd base modulo 2**64 over one
random 64-bit number per byte value, so equal words have equal hashes anywhere.
Memory stays bounded because columns are taken in slices of about ``SLICE_BYTES``;
only a single longer text makes a slice longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MASK = (1 << 64) - 1


@lru_cache(maxsize=4)
def byte_values(lower_case: bool) -> np.ndarray:
    """A random 64-bit number per byte; with ``lower_case``, A-Z share those of a-z."""
    values = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower_case:
        values[65:91] = values[97:123]
    return values


class _Powers:
    """Powers of an odd base modulo 2**64, extended as longer texts come."""

    def __init__(self, base: int):
        self.base = base
        self.table = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.table) < n:
            step = np.uint64(pow(self.base, len(self.table), 1 << 64))
            self.table = np.concatenate([self.table, self.table * step])
        return self.table[:n]


POWERS, INVERSE_POWERS = _Powers(BASE), _Powers(INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the run ``values[start:end]`` of each pair; equal runs hash alike wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * POWERS.upto(len(values)), out=sums[1:])
    shift = INVERSE_POWERS.upto(len(values) + 1)[starts]
    return mix((sums[ends] - sums[starts]) * shift)


@dataclass
class Words:
    """The words of some consecutive rows of a column.

    ``first[r]`` to ``first[r + 1]`` are the words of row ``r``; ``starts`` and
    ``ends`` are their places in ``data``, the bytes of all rows.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offset in them; null rows are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, lower_case: bool = False) -> Words:
    """Split and hash every text of a (short) string column."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edge = offsets[:-1][np.diff(offsets) > 0]
    begins[edge] = inside[edge]
    starts = np.flatnonzero(begins)
    stops = inside[:-1] & ~inside[1:]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    stops[last] = inside[last]
    ends = np.flatnonzero(stops) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), run_hashes(byte_values(lower_case)[data], starts, ends))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into runs of rows with about ``limit`` bytes of text each."""
    if not batch.num_rows:
        return
    sizes = batch.column(column).cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def as_long(x: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as Spark's signed longs."""
    return pa.array(x.view(np.int64))
