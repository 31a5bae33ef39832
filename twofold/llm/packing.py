"""Packing of documents into as few training sequences of one length as possible.

Only the number of pieces of each length matters for the plan, so it is made from a
table with at most one row per length, whatever the size of the corpus. Pieces above
a third of a sequence go first: two of them fill a sequence at most, and the longest
is matched with the longest that fits beside it. Shorter pieces then go, longest
first, where the least room is left. Equal sequences are filled together. Each piece
finally takes the next free place that the plan has for its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from twofold.llm.text import chunks, gather, utf8
from twofold.llm.tokenizers import encoder

PIECE = "doc_id long, piece int, start long, length long, nth long, ids binary"


class Plan:
    """Places for the pieces of each length.

    ``places`` has rows (length, first, sequence, each, offset): the pieces of this length
    from number ``first`` on go to the sequences from ``sequence`` on, ``each`` of them side
    by side from ``offset``.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.places: list[tuple[int, int, int, int, int]] = []
        self._left, self._used = dict(counts), dict.fromkeys(counts, 0)
        self._rooms: list[int] = []  # in order
        self._open: dict[int, list[tuple[int, int]]] = {}  # by room: first sequence and how many
        self._match_large()
        for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
            self._fit(length)

    def _put(self, length: int, sequence: int, times: int, each: int, offset: int) -> None:
        self.places.append((length, self._used[length], sequence, each, offset))
        self._used[length] += times * each
        self._left[length] -= times * each

    def _leave(self, sequence: int, times: int, room: int) -> None:
        if times and room:
            if room not in self._open:
                insort(self._rooms, room)
            self._open.setdefault(room, []).append((sequence, times))

    def _match_large(self) -> None:
        large = sorted(x for x, n in self._left.items() if 3 * x > self.capacity and n)
        while large:
            longest = large.pop()
            # The last piece of its length has no equal to go with.
            if 2 * longest <= self.capacity and (pairs := self._left[longest] // 2):
                self._put(longest, self.sequences, pairs, 2, 0)
                self._leave(self.sequences, pairs, self.capacity - 2 * longest)
                self.sequences += pairs
            while left := self._left[longest]:
                fits = bisect_left(large, self.capacity - longest + 1)
                other = large[fits - 1] if fits else 0
                times = min(left, self._left[other]) if other else left
                self._put(longest, self.sequences, times, 1, 0)
                if other:
                    self._put(other, self.sequences, times, 1, longest)
                    if not self._left[other]:
                        large.remove(other)
                self._leave(self.sequences, times, self.capacity - longest - other)
                self.sequences += times

    def _fit(self, length: int) -> None:
        while left := self._left[length]:
            at = bisect_left(self._rooms, length)
            if at == len(self._rooms):
                times = -(-left // (self.capacity // length))
                self._leave(self.sequences, times, self.capacity)
                self.sequences += times
                continue
            room = self._rooms[at]
            begin, times = self._open[room].pop()
            if not self._open[room]:
                del self._open[room], self._rooms[at]
            each = room // length
            full = min(times, left // each)
            if full:
                self._put(length, begin, full, each, self.capacity - room)
                self._leave(begin, full, room - each * length)
            elif times:
                self._put(length, begin, 1, left, self.capacity - room)
                self._leave(begin, 1, room - left * length)
                full = 1
            self._leave(begin + full, times - full, room)


def write_pieces(docs: DataFrame, path: str, tokenizer: bytes, end_id: int, capacity: int) -> None:
    """Encode every text, append ``end_id``, and store the ids in the new folder ``path``.

    Documents longer than ``capacity`` are cut into pieces of that length; the last may be
    shorter. Rows have doc_id, piece (from 0), start (ids of the document before it), length,
    ids (little-endian 32-bit numbers), and part and nth, which tell apart the pieces of
    one length. Null texts count as empty. Repeated or null ids keep their rows; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, met = encoder(shared.value), np.zeros(capacity + 1, np.int64)
        for batch in chunks(batches):
            ids, sizes = model.encode(*utf8(batch["text"]))
            ended = np.full(len(ids) + len(sizes), end_id, "<u4")
            ended[gather(np.cumsum(sizes + 1) - sizes - 1, sizes)] = ids
            cuts = sizes // capacity + 1
            row = np.repeat(np.arange(len(sizes)), cuts)
            piece = gather(np.zeros_like(cuts), cuts)
            length = np.minimum(sizes[row] + 1 - piece * capacity, capacity)
            order = np.argsort(length, kind="stable")
            begins = np.searchsorted(length[order], length[order])
            nth = np.empty_like(length)
            nth[order] = np.arange(len(length)) - begins + met[length[order]]
            met += np.bincount(length, minlength=capacity + 1)
            ends = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)
            stored = pa.BinaryArray.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(ended)])
            names = batch["doc_id"].take(pa.array(row))
            yield pa.record_batch({"doc_id": names, "piece": piece.astype(np.int32), "start": piece * capacity, "length": length, "nth": nth, "ids": stored})

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECE)
    pieces.withColumn("part", F.spark_partition_id()).write.parquet(path)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """The sequence of each piece and its offset there, in place of the columns part and nth.

    Takes the stored table of ``write_pieces``, or a part of its columns with length, part
    and nth. Sequences are numbered from 0 and filled from their beginning without gaps.
    """
    held = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("held"))
    counts = {row.length: row.n for row in held.groupBy("length").agg(F.sum("held").alias("n")).collect()}  # capacity rows at most
    places = np.array(sorted(Plan(counts, capacity).places), np.int64).reshape(-1, 5)
    # Places of one length follow each other; a search by length and number finds them.
    keys = [places[places[:, 0] == x] for x in range(capacity + 1)]
    shared = pieces.sparkSession.sparkContext.broadcast(keys)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("length", "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "part"]).withColumn("number", F.col("nth") + F.col("before")).drop("part", "nth", "before")
    columns = [x for x in numbered.columns if x != "number"]
    schema = numbered.select(*columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch[x].to_numpy(zero_copy_only=False) for x in ("length", "number"))
            sequence, offset = np.zeros_like(length), np.zeros_like(length)
            for size in np.unique(length).tolist():
                rows, known = np.flatnonzero(length == size), shared.value[size]
                used = known[np.searchsorted(known[:, 1], number[rows], "right") - 1]
                along = number[rows] - used[:, 1]
                sequence[rows] = used[:, 2] + along // used[:, 3]
                offset[rows] = used[:, 4] + along % used[:, 3] * size
            yield pa.record_batch({x: batch[x] for x in columns} | {"sequence_id": sequence, "offset": offset})

    return numbered.mapInArrow(place, schema)
