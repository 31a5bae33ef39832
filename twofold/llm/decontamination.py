"""Benchmark passages in training documents, also when they were edited.

Runs of ``WIDTH`` words of the test items are seeds, which tie documents to items; an
item with fewer words is a single seed.
Around each such place, Smith-Waterman alignment of the words measures how much of
the item is there. Frequent seeds count like rare ones, as an item may have leaked
into much of the corpus. Places that hold too few of the item's words to reach the
wanted share are not aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.llm.text import LOWER, Words, chunks, gather, mix, utf8, words

WIDTH = 4
HITS = 1 << 18  # places where a seed ties a text to an item are handled in parts of about so many
BLOCK_BYTES = 32 << 20
CELLS = 2_000_000
#: Letter case and ASCII punctuation don't count.
PLAIN = LOWER.copy()
PLAIN[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = 32


def _words(column: pa.Array) -> Words:
    data, offsets = utf8(column)
    return words(PLAIN[data], offsets)


@dataclass
class Items:
    """A block of test items: their words, and each seed with its item and place, sorted by hash.

    ``widths`` has the numbers of words that seeds have. ``held`` has a sorted hash of each
    item with each of its words.
    """

    ids: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    seeds: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    widths: list[int]
    held: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> Items:
        found = _words(table["text"].combine_chunks())
        rows, at, seeds = found.windows(WIDTH)
        order = np.argsort(seeds, kind="stable")
        held = np.unique(_with_item(np.repeat(np.arange(len(found.counts)), found.counts), found.hashes))
        return cls(table["item_id"].to_numpy(), found.first, found.hashes, seeds[order], rows[order], (at - found.first[rows])[order], np.unique(np.minimum(found.counts[found.counts > 0], WIDTH)).tolist(), held)


def _with_item(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return mix(hashes + mix(owner.astype(np.uint64) + np.uint64(1)))


def align(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Best Smith-Waterman score of each pair of word rows: match 1, mismatch and gap -1.

    Zeros pad the rows; padding of items and texts never matches.
    """
    steps = np.arange(texts.shape[1] + 1, dtype=np.int32)
    above, best = np.zeros((len(texts), len(steps)), np.int32), np.zeros(len(texts), np.int32)
    for column in items.T:
        same = (texts == column[:, None]) & (column != 0)[:, None]
        here = np.maximum(above - 1, 0)
        here[:, 1:] = np.maximum(here[:, 1:], above[:, :-1] + np.where(same, 1, -1))
        above = np.maximum.accumulate(here + steps, axis=1) - steps
        best = np.maximum(best, above.max(1))
    return best


def _padded(hashes: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    held = np.zeros((len(start), size.max()), np.uint64)
    held[np.repeat(np.arange(len(start)), size), gather(np.zeros_like(size), size)] = hashes[gather(start, size)] | np.uint64(1)
    return held


def _shared_words(found: Words, items: Items, owner: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How many words of each stretch of text its item holds: no alignment scores higher."""
    count = np.zeros(len(owner), np.int64)
    step = max(1, CELLS // int(size.max(initial=1)))
    for at in range(0, len(owner), step):
        part = slice(at, at + step)
        keys = _with_item(np.repeat(owner[part], size[part]), found.hashes[gather(start[part], size[part])])
        same = items.held[np.minimum(np.searchsorted(items.held, keys), len(items.held) - 1)] == keys
        count[part] = np.add.reduceat(same.astype(np.int64), np.cumsum(size[part]) - size[part])
    return count


def _matches(found: Words, items: Items, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, item and share of the item's words aligned, for places with at least the share ``least``."""
    for width in items.widths:
        rows, at, seeds = found.windows(width)
        first, last = np.searchsorted(items.seeds, seeds), np.searchsorted(items.seeds, seeds, "right")
        tied = np.flatnonzero(last > first)
        rows, at, first, times = rows[tied], at[tied], first[tied], (last - first)[tied]
        cuts = np.flatnonzero(np.diff(np.cumsum(times) // HITS, prepend=-1)).tolist()
        for a, b in zip(cuts, [*cuts[1:], len(tied)]):
            hits, seed = np.repeat(np.arange(a, b), times[a:b]), gather(first[a:b], times[a:b])
            yield _aligned(found, items, rows[hits], items.owner[seed], at[hits] - items.place[seed], least)


def _aligned(found: Words, items: Items, row: np.ndarray, owner: np.ndarray, begins: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align items with the text around their seeds; ``begins`` is where an unedited item would begin.

    Each added word costs one, so an item that reaches its share has at most ``spare`` of them.
    """
    spare = (np.diff(items.first) * (1 - least)).astype(np.int64) + 1
    # Seeds of one copy lie on nearly the same diagonal: they share an alignment.
    keys = np.unique(np.stack([row, owner, begins // spare[owner]]), axis=1)
    row, owner, spare = keys[0], keys[1], spare[keys[1]]
    begins = keys[2] * spare
    length = np.diff(items.first)[owner]
    start = np.maximum(begins - spare, found.first[row])
    size = np.minimum(begins + length + 2 * spare, found.first[row + 1]) - start
    able = _shared_words(found, items, owner, start, size) / length >= least
    row, owner, length, start, size = (x[able] for x in (row, owner, length, start, size))
    score = np.zeros(len(row))
    order, at = np.argsort(length * size), 0
    while at < len(order):
        part = order[at : at + max(1, CELLS // int(size[order[min(at + 1000, len(order) - 1)]]))][:1000]
        score[part] = align(_padded(items.hashes, items.first[owner[part]], length[part]), _padded(found.hashes, start[part], size[part]))
        at += len(part)
    near = score / length >= least
    return row[near], owner[near], (score / length)[near]


def _scan(docs: DataFrame, items: Items, least: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            for row, owner, share in _matches(_words(batch["text"]), shared.value, least):
                yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(row)), "item_id": shared.value.ids[owner], "share": share})

    return docs.select("doc_id", "text").mapInArrow(match, "doc_id long, item_id long, share double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents that hold at least the share ``least`` of a test item's words, in order.

    An alignment's score is the matching words minus those changed, added or
    left out. Items go through the driver in blocks of ``BLOCK_BYTES``; each
    block is compared with all documents. Every copy with this share is found in which
    some run of ``WIDTH`` words, or the whole of a shorter item, is unchanged. Items
    without words match nothing,
    and null texts hold nothing. Needs doc_id and text, and item_id and text;
    other columns are ignored. Returns doc_id, item_id, share: the best of each pair.
    """
    named = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        items = Items.read(named.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow())
        found.append(_scan(docs, items, least))
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))
