"""Vectorised text handling shared by the operators that run inside Arrow tasks.

A batch of texts is one byte array with row offsets. Words are runs of bytes
other than space and the control characters 9 to 13, so they never split a
UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_WEIGHTS = np.random.default_rng(20240501).integers(0, 2**64, 4096, np.uint64) | np.uint64(1)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``CHUNK_BYTES`` of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + CHUNK_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the row offsets into them; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or ends[0] == ends[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the SplitMix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit multilinear hash of each non-empty, ordered, disjoint byte segment."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) - np.repeat(first, sizes)
    held = data if len(at) == len(data) else data[at + np.repeat(starts, sizes)]
    terms = (held.astype(np.uint64) + np.uint64(1)) * _WEIGHTS[at & 4095]
    if sizes.max() > 4096:
        terms = terms * ((at >> 12).astype(np.uint64) * np.uint64(2) + np.uint64(1))
    return mix(np.add.reduceat(terms, first) + sizes.astype(np.uint64))


@dataclass
class Words:
    """The words of a batch in text order; row ``r`` owns words ``first[r]`` to ``first[r + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows of ``width`` words within a row: row, first word, hash.

        A row with fewer words, but at least one, gives one window of all its words.
        """
        n = self.counts
        full = np.maximum(n - width + 1, np.minimum(n, 1))
        rows = np.repeat(np.arange(len(n)), full)
        at = np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full) + self.first[rows]
        left = np.minimum(width, self.first[rows + 1] - at)
        total = left.astype(np.uint64)
        for i in range(width):
            inside = i < left
            word = self.hashes[np.where(inside, at + i, 0)] if len(at) else self.hashes[:0]
            total = total + np.where(inside, mix(word + np.uint64(i + 1)) * _WEIGHTS[i], np.uint64(0))
        return rows, at, mix(total)


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash every word of a batch."""
    filled = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], filled[:-1]]) if len(data) else filled
    after = np.concatenate([filled[1:], [False]]) if len(data) else filled
    starts = np.flatnonzero(filled & (~before | edge[:-1]))
    ends = np.flatnonzero(filled & (~after | edge[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets), segment_hashes(data, starts, ends))


def row_sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set within each row."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of consecutive runs: ``starts[i]`` up to ``starts[i] + sizes[i]`` for each i in turn."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
