"""Whole-batch text primitives shared by the corpus operators.

Everything here works on the UTF-8 buffer of an Arrow string column at once, so
finding and hashing the words of thousands of documents costs a few numpy passes
instead of a Python loop.  A word is a maximal run of bytes other than space, tab,
line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# text handled at once; bounds the temporaries, not the documents
SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[np.uint64, np.ndarray] = {}


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Bijective 64-bit scrambling (the splitmix64 finalizer); other seeds give other functions."""
    z = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


_BYTE_CODE = mix(np.arange(256, dtype=np.uint64), 77)


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 2 * SLICE_BYTES:  # a single huge document must not pin its table in memory
            _powers[base] = have
    return have[:n]


def range_hash(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``codes[start:end]`` for every range, from one prefix sum."""
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers_of(_BASE, len(codes)), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers_of(_BASE_INVERSE, len(codes) + 1)[starts])


@dataclass
class Words:
    """The words of consecutive documents: ``first[i]:first[i + 1]`` are those of document i."""

    data: np.ndarray  # UTF-8 bytes of all documents
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def per_doc(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every run of ``size`` consecutive words within one document."""
        n = len(self.hashes)
        if n < size:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        at = np.arange(n - size + 1)
        last_start = np.repeat(self.first[1:] - size, self.per_doc)[: len(at)]
        at = at[at <= last_start]
        return at, range_hash(mix(self.hashes, seed), at, at + size)


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of at most SLICE_ROWS rows and about
    SLICE_BYTES; a null text is empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + n + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), row + SLICE_ROWS, n)
        yield row, end, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Split the documents of one slice into words and hash each word."""
    if lower:
        data = _LOWER[data]
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)  # a document boundary always ends a word
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (edge[:-1] | ~before))
    ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), range_hash(_BYTE_CODE[data], starts, ends))


def pack_rows(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """An Arrow list column whose row i is ``values[first[i]:first[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(first, type=pa.int32()), pa.array(values))
