"""Stretches of a text that repeat a few words over and over, and the texts without them.

Only words inside a window that occurs twice in their document can take part in a
run, so the others are left out before the suffixes are sorted. The intervals of
equal prefixes are then visited from the longest prefix to the shortest. Each
holds its suffixes in text order, next to the word left of each of them. Two
suffixes from different parts of an interval whose left words differ are a maximal
pair: their common words can't be extended on either side. When they start closer
together than the common words are long, the pair is a run as it stands.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from twofold.llm.text import Words, chunks, gather, mix, utf8, words

RUNS = "array<struct<start:long,length:long,period:long>>"


def _repeated(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Words inside windows of ``width`` words that occur twice in their row, and a code of each word.

    Words of different rows never have the same code.
    """
    rows = np.repeat(np.arange(len(found.counts), dtype=np.uint64), found.counts)
    codes = mix(found.hashes + mix(rows + np.uint64(1)))
    at = np.flatnonzero(np.arange(len(codes)) + width <= found.first[1:][rows.astype(np.int64)])
    window, size = codes, 1
    while size < width:
        step = min(size, width - size)
        window = mix(window[: len(window) - step] * np.uint64(3) + window[step:])
        size += step
    order = np.argsort(window[at], kind="stable")
    same = np.diff(window[at][order], prepend=np.uint64(0), append=np.uint64(0)) == 0
    same[[0, -1]] = False
    begins = at[order[same[:-1] | same[1:]]]
    edges = np.bincount(begins, minlength=len(codes) + 1) - np.bincount(begins + width, minlength=len(codes) + 1)
    return np.flatnonzero(np.cumsum(edges)[: len(codes)] > 0), codes


def _sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many codes each shares with the next; the last code occurs once."""
    levels = [np.unique(codes, return_inverse=True)[1].astype(np.int32)]
    while levels[-1].max() + 1 < len(codes):
        rank, step = levels[-1].astype(np.int64), 1 << (len(levels) - 1)
        ahead = np.concatenate([rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)])
        levels.append(np.unique(rank * (len(rank) + 1) + ahead, return_inverse=True)[1].astype(np.int32))
    order = np.argsort(levels[-1])
    left, right = order[:-1].copy(), order[1:].copy()
    for power in reversed(range(len(levels))):
        same = (levels[power][left] == levels[power][right]).astype(np.int64) << power
        left += same
        right += same
    return order, np.append(left - order[:-1], 0)


def _maximal_pairs(order: list[int], common: list[int], before: list[int], least: int, times: int) -> Iterator[tuple[int, int, int]]:
    """Start, distance and common words of the maximal pairs that are runs, interval by interval.

    ``before`` has the word left of each suffix. A run's first two repetitions are
    neighbours in text order within their interval, so only neighbours are compared.
    """
    open_: list[tuple[int, list[int]]] = []
    for suffix, depth in zip(order, common):
        held = [suffix]
        while open_ and open_[-1][0] >= depth:
            shared, other = open_.pop()
            small, large = (held, other) if len(held) < len(other) else (other, held)
            for at in small:
                place = bisect_left(large, at)
                for a, b in ((large[place - 1], at) if place else (0, 0), (at, large[place]) if place < len(large) else (0, 0)):
                    if 0 < (b - a) * (times - 1) <= shared and shared + b - a >= least and before[a] != before[b]:
                        yield a, b - a, shared
            for at in small:
                insort(large, at)
            held = large
        if depth:
            open_.append((depth, held))


def find_runs(found: Words, least: int, times: int) -> np.ndarray:
    """Rows (first word in the batch, length, period) of all runs, in text order."""
    width = max(1, -(-least * (times - 1) // times))
    used, codes = _repeated(found, width)
    if not len(used):
        return np.zeros((0, 3), np.int64)
    # A code of its own ends each stretch of used words.
    breaks = np.flatnonzero(np.diff(used, append=-1) != 1) + 1
    place = np.insert(used, breaks, -1)
    kinds = np.insert(np.unique(codes[used], return_inverse=True)[1], breaks, len(used) + np.arange(len(breaks)))
    order, common = _sorted_suffixes(kinds)
    common[common < width] = 0
    inside = (common > 0) | (np.concatenate([[0], common[:-1]]) > 0)
    before = np.concatenate([kinds[-1:], kinds[:-1]]).tolist()
    pairs = list(_maximal_pairs(order[inside].tolist(), common[inside].tolist(), before, least, times))
    if not pairs:
        return np.zeros((0, 3), np.int64)
    start, period, shared = np.array(pairs, np.int64).T
    runs = np.stack([place[start], shared + period, period], 1)
    runs = runs[np.lexsort(runs.T[::-1])]
    # Multiples of a run's period give the same stretch again.
    return runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, n_rows: int) -> pa.Array:
    """Each row's words with one space between them."""
    last = np.diff(rows, append=-1) != 0
    sizes = ends - starts + ~last
    text = np.append(data, np.uint8(32))[gather(starts, sizes)]
    text[np.cumsum(sizes)[~last] - 1] = 32
    offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, sizes, n_rows))]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(n_rows, pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())


def collapse_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """The runs of every text, and its words with only the first repetition of each run.

    A run is a stretch of words with period q, at least ``least`` words and ``times``
    periods long, that can't be extended; words are numbered from 0. Overlapping runs
    are all found in the text as given. Words are whatever stands between spaces and
    line breaks, compared by 64-bit hashes. Null and empty texts have no words. A
    document is one row, however long; it takes about 100 bytes of memory for each of
    its words that repeats. Repeated or null ids keep their rows, and columns other than
    doc_id and text are ignored. Returns doc_id, n_words, runs (by start, then length),
    collapsed.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            data, offsets = utf8(batch["text"])
            found = words(data, offsets)
            first, rows = found.first, np.repeat(np.arange(batch.num_rows), found.counts)
            runs = find_runs(found, least, times)
            owner = rows[runs[:, 0]]
            again = np.zeros(len(rows) + 1, np.int64)
            np.add.at(again, runs[:, 0] + runs[:, 2], 1)
            np.add.at(again, runs[:, 0] + runs[:, 1], -1)
            kept = np.flatnonzero(np.cumsum(again)[:-1] == 0)
            listed = pa.StructArray.from_arrays([runs[:, 0] - first[owner], runs[:, 1], runs[:, 2]], ["start", "length", "period"])
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=batch.num_rows))]).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": found.counts,
                    "runs": pa.ListArray.from_arrays(ends, listed),
                    "collapsed": _joined(data, found.starts[kept], found.ends[kept], rows[kept], batch.num_rows),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id long, n_words long, runs {RUNS}, collapsed string")
