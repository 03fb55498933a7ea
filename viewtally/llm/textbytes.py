"""Vectorised work on the UTF-8 bytes of many texts at once.

An Arrow string column keeps its texts back to back in one byte buffer. The
functions here find words or lines in that buffer and hash them with numpy, so
no Python loop runs per word. Memory is about 40 bytes per text byte of the
slice in work; a slice holds ``SLICE_BYTES`` or one longer text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 250_000
SPACE = b" \t\n\x0b\x0c\r"

IS_WORD = np.ones(256, bool)
IS_WORD[list(SPACE)] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(seed: int) -> np.ndarray:
    """A random 64-bit code for each byte value."""
    return mix(np.arange(1 + 256 * seed, 257 + 256 * seed, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class RangeHasher:
    """Hashes any ranges of a sequence of 64-bit codes: equal ranges, equal hashes.

    A range is a polynomial in an odd base modulo 2**64, read off running sums,
    so a hash costs two lookups whatever the length of its range.
    """

    def __init__(self, seed: int = 0) -> None:
        self.base = int(mix(np.array([seed + 77], np.uint64))[0]) | 5
        self.inverse = pow(self.base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.up) <= n:
            size = max(2 * len(self.up), n + 1)
            for name, base in (("up", self.base), ("down", self.inverse)):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))

    def __call__(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._grow(len(codes))
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.up[: len(codes)], out=sums[1:])
        lengths = (ends - starts).astype(np.uint64)
        return mix((sums[ends] - sums[starts]) * self.down[starts] + lengths * np.uint64(0xD6E8FEB86659FD93))


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, end row, bytes, offsets); nulls become empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of marked bytes that do not cross texts: starts, ends, and each text's first run."""
    n = len(inside)
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < n]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


class WordHasher:
    """Hashes of all words (runs of anything but the six ASCII white-space bytes)."""

    def __init__(self, lower: bool, seed: int = 0) -> None:
        codes = byte_codes(seed)
        self.codes, self.ranges = codes[LOWER] if lower else codes, RangeHasher(seed)

    def __call__(self, data: np.ndarray, offsets: np.ndarray):
        """Word hashes, each text's first word, and the words' byte starts and ends."""
        starts, ends, first = runs(IS_WORD[data], offsets)
        return self.ranges(self.codes[data], starts, ends), first, starts, ends


def spread(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``first[i] .. first[i] + lengths[i]``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(first - (ends - lengths), lengths)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    size = values.dtype.itemsize
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer((np.asarray(offsets, np.int64) * size).tobytes()), pa.py_buffer(values.tobytes())],
    ).cast(pa.binary())
