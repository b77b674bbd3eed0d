"""Vectorised work on the texts of an Arrow batch.

Functions given to ``mapInArrow`` receive thousands of texts at once.  A ``TextBlock`` views about
half a megabyte of them as one byte array with row bounds, so that words, lines and hashes of all rows
come from a few numpy calls, and memory stays bounded whatever a batch holds.  A null text counts
as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_grown: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    if not _grown or len(_grown["up"]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            values = np.full(size, base, np.uint64)
            values[0] = 1
            _grown[name] = np.cumprod(values, dtype=np.uint64)
    return _grown["up"], _grown["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``; equal bytes have equal hashes wherever they lie."""
    up, down = _powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def runs(bounds: np.ndarray) -> np.ndarray:
    """Row number of every element, where row i holds elements bounds[i]..bounds[i+1]."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


class TextBlock:
    """Rows ``first``..``first + rows`` of a batch: their bytes, and where each row begins and ends."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds, self.rows = first, data, bounds, len(bounds) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.bounds[row]:self.bounds[row + 1]].tobytes()

    def lowered(self) -> TextBlock:
        """The same rows with A-Z in lower case."""
        return TextBlock(self.first, LOWER[self.data], self.bounds)

    def pieces(self, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the maximal spans without separator bytes, and each row's bounds among them."""
        solid = ~separator[self.data]
        before, after = np.zeros_like(solid), np.zeros_like(solid)
        before[1:], after[:-1] = solid[:-1], solid[1:]
        edges = self.bounds[(self.bounds > 0) & (self.bounds < len(solid))]
        before[edges] = False
        after[edges - 1] = False
        starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.pieces(SPACE)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of about ``limit`` bytes; a longer text is a block of its own."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        stop = min(stop, len(column))
        yield TextBlock(row, data[at[row]:at[stop]], at[row:stop + 1] - at[row])
        row = stop


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive elements within a row, and each row's bounds among them.

    A row with fewer elements, but at least one, has its whole sequence as its one shingle.
    """
    counts = np.diff(bounds)
    out_counts = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(out_counts)])
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    first = np.repeat(bounds[:-1] - out_bounds[:-1], out_counts) + np.arange(out_bounds[-1])
    last = np.repeat(bounds[1:], out_counts)
    total = np.zeros(len(first), np.uint64)
    for k in range(width):
        inside = first + k < last
        total = (total * np.uint64(_BASE) + np.where(inside, padded[first + k], np.uint64(0))) ^ np.uint64(k)
    return mix(total), out_bounds


def groups_in_rows(values: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups of equal values within a row: first position, group of each value, size."""
    _, first, group, size = np.unique(mix(values + row.astype(np.uint64) * np.uint64(_BASE)),
                                      return_index=True, return_inverse=True, return_counts=True)
    return first, group, size


def minima(hashes: np.ndarray, bounds: np.ndarray, functions: int) -> np.ndarray:
    """MinHash values, one column for each hash function; rows without elements hold the largest value."""
    full = np.flatnonzero(np.diff(bounds))
    out = np.full((len(bounds) - 1, functions), np.iinfo(np.uint64).max, np.uint64)
    if len(full):
        seeds = mix(np.arange(1, 2 * functions + 1, dtype=np.uint64) * np.uint64(_BASE))
        for k in range(functions):
            out[full, k] = np.minimum.reduceat((hashes ^ seeds[2 * k]) * (seeds[2 * k + 1] | np.uint64(1)), bounds[full])
    return out


def band_keys(values: np.ndarray, rows_per_band: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows_per_band`` MinHash values."""
    bands = values.reshape(len(values), values.shape[1] // rows_per_band, rows_per_band)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(rows_per_band):
        keys = mix(keys * np.uint64(_BASE) + bands[:, :, k])
    return keys.view(np.int64)


def list_column(values: np.ndarray) -> pa.Array:
    """A two-dimensional array as an Arrow column of lists."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * np.int32(values.shape[1])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.reshape(-1)))
