"""SentencePiece BPE encoding and decoding with a suffix array over each batch.

The units of a batch that are new to the worker are joined into one text. Its
suffixes are sorted, every piece of the vocabulary finds its occurrences by
binary search, and the occurrences, sorted by position, are the edges along
which characters are merged into pieces.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from twofold.llm.text import chunks, gather, utf8
from twofold.llm.tokenizers import UnitEncoder

MARK = "▁"  # stands for a space in pieces
DEPTH = 4  # suffixes are sorted by this many groups of eight bytes
WIDEST = 8 * DEPTH
STEP = WIDEST + 1
LONG = 48  # units of more characters are merged one by one
NEVER = 1 << 31
MARK_BYTES = MARK.encode()


def _sorted_suffixes(data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions by the text that follows, and that text as ``DEPTH`` big-endian numbers of eight bytes each.

    ``left`` has the bytes left in the unit of each position; what follows the unit counts as zeros.
    """
    padded = np.concatenate([data, np.zeros(WIDEST + 8, np.uint8)])
    first = np.zeros(len(data) + WIDEST, np.uint64)
    for i in range(8):
        first = (first << np.uint64(8)) | padded[i : i + len(first)]
    masks = np.array([0, *((1 << 64) - (1 << 8 * (8 - i)) for i in range(1, 9))], np.uint64)
    groups = [first[8 * i : 8 * i + len(data)] & masks[np.clip(left - 8 * i, 0, 8)] for i in range(DEPTH)]
    order = np.argsort(groups[0])
    # Most suffixes end within eight bytes; only longer ones with equal beginnings need more sorting.
    sorted_ = groups[0][order]
    new = np.diff(sorted_, prepend=~sorted_[:1]) != 0
    tied = np.flatnonzero(~(new & np.append(new[1:], True)) & (sorted_ & np.uint64(255) != 0))
    order[tied] = order[tied][np.lexsort([*(x[order[tied]] for x in groups[:0:-1]), sorted_[tied]])]
    return order, [x[order] for x in groups]


def _count_below(suffixes: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """How many of the sorted suffixes are smaller than each key, by binary search."""
    low, high = np.zeros(len(keys), np.int64), np.full(len(keys), len(suffixes[0]))
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(suffixes[0]) - 1)
        smaller, equal = np.zeros(len(keys), bool), np.ones(len(keys), bool)
        for i, group in enumerate(suffixes):
            held = group[middle]
            smaller |= equal & (held < keys[:, i])
            equal &= held == keys[:, i]
        low, high = np.where(open_ & smaller, middle + 1, low), np.where(open_ & ~smaller, middle, high)
    return low


@dataclass
class Edges:
    """Occurrences of pieces, by ``position * STEP + width``; ``turn`` orders the pieces for merging."""

    keys: np.ndarray
    ids: np.ndarray
    turn: np.ndarray

    def pieces(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The piece that each stretch of text is, or -1."""
        width = end - begin
        wanted = begin * STEP + width
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (width < STEP), self.ids[at], -1) if len(self.keys) else np.full(len(begin), -1)

    def turns(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """When each stretch can be merged: smaller numbers first, ``NEVER`` if it is no piece."""
        piece = self.pieces(begin, end)
        return np.where(piece < 0, NEVER, self.turn[piece])


def _merge_units(edges: Edges, begin: np.ndarray, end: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the characters of many units at once: in each step every unit merges its first best pair."""
    together = np.diff(unit, append=-1) == 0
    turn = np.full(len(begin), NEVER)
    turn[together] = edges.turns(begin[together], end[1:][together[:-1]])
    done = []
    while len(begin):
        first = np.flatnonzero(np.diff(unit, prepend=-1))
        best = np.minimum.reduceat(turn * len(begin) + np.arange(len(begin)), first)
        left, open_ = best % len(begin), best < NEVER * len(begin)
        still = np.repeat(open_, np.diff(first, append=len(begin)))
        done.append((begin[~still], end[~still], unit[~still]))
        left = left[open_]
        end[left] = end[np.minimum(left + 1, len(end) - 1)]
        still[left + 1 if len(left) else left] = False
        left = (np.cumsum(still) - 1)[left]
        begin, end, unit, turn = begin[still], end[still], unit[still], turn[still]
        changed = np.concatenate([left, left[left > 0] - 1])
        changed = changed[changed + 1 < len(begin)]
        turn[left] = NEVER
        changed = changed[unit[changed] == unit[changed + 1]]
        turn[changed] = edges.turns(begin[changed], end[changed + 1])
    return tuple(np.concatenate(x) for x in zip(*done)) if done else (begin, end, unit)


def _merge_long(edges: Edges, begin: np.ndarray, end: np.ndarray, unit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the characters of one unit, best pair first, leftmost among equals."""
    within = slice(*np.searchsorted(edges.keys, [begin[0] * STEP, end[-1] * STEP]))
    turns = dict(zip(edges.keys[within].tolist(), edges.turn[edges.ids[within]].tolist()))
    starts, n = [*begin.tolist(), int(end[-1])], len(begin)
    after, before, open_ = list(range(1, n + 1)), list(range(-1, n - 1)), []

    def offer(left: int) -> None:
        right = after[left]
        if right < n:
            width = starts[after[right]] - starts[left]
            turn = turns.get(starts[left] * STEP + width) if width < STEP else None
            if turn is not None:
                heapq.heappush(open_, (turn, left, width))

    for left in range(n - 1):
        offer(left)
    while open_:
        _, left, width = heapq.heappop(open_)
        right = after[left]
        if right is None or right >= n or starts[after[right]] - starts[left] != width:
            continue
        after[left], after[right] = after[right], None
        if after[left] < n:
            before[after[left]] = left
            offer(left)
        if before[left] >= 0:
            offer(before[left])
    kept = [i for i in range(n) if after[i] is not None]
    return begin[kept], np.append(begin[kept][1:], end[-1]), np.full(len(kept), unit)


class SuffixEncoder(UnitEncoder):
    """Encodes and decodes with a SentencePiece BPE ``.model`` whose normaliser keeps text as it is."""

    space = np.arange(256) == 32

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        model = SentencePieceProcessor(model_proto=content)
        kinds = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self._bytes = [b""] * model.get_piece_size()
        self._raw = np.zeros(256, np.int64)
        plain = []
        for i in kinds:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._raw[int(piece[3:5], 16)] = i
                self._bytes[i] = bytes([int(piece[3:5], 16)])
            else:
                plain.append(i)
                self._bytes[i] = piece.replace(MARK, " ").encode()
        if any(b" " in self._bytes[i].lstrip(b" ") or len(self._bytes[i]) > WIDEST for i in plain):
            raise ValueError("pieces must be short and hold spaces only in front")
        # Pieces by the order in which they are merged; equal scores share a place.
        self._turn = np.unique([-model.get_score(i) for i in range(model.get_piece_size())], return_inverse=True)[1]
        self._plain = np.array(plain)
        self._widths = np.array([len(self._bytes[i]) for i in plain])
        lowest = [self._bytes[i].ljust(WIDEST, b"\0") for i in plain]
        highest = [self._bytes[i].ljust(WIDEST, b"\xff") for i in plain]  # no UTF-8 text holds this byte
        self._lowest, self._highest = (np.frombuffer(b"".join(x), ">u8").reshape(-1, DEPTH).astype(np.uint64) for x in (lowest, highest))

    def _edges(self, data: np.ndarray, left: np.ndarray) -> Edges:
        """Every occurrence of every piece, by position."""
        order, suffixes = _sorted_suffixes(data, left)
        first = _count_below(suffixes, self._lowest)
        found = _count_below(suffixes, self._highest) - first
        keys = order[gather(first, found)] * STEP + np.repeat(self._widths, found)
        by_position = np.argsort(keys)
        return Edges(keys[by_position], np.repeat(self._plain, found)[by_position], self._turn)

    def _encode_units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"\0".join(units), np.uint8)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        unit = np.repeat(np.arange(len(units)), sizes + 1)[: len(data)]
        edges = self._edges(data, (np.cumsum(sizes + 1) - 1)[unit] - np.arange(len(data)))
        begin = np.flatnonzero((data & 0xC0 != 0x80) & (data != 0) | (data == 0) & (np.diff(unit, append=-1) == 0))
        unit = unit[begin]
        end = np.minimum(np.append(begin[1:], len(data)), (np.cumsum(sizes + 1) - 1)[unit])
        long = np.bincount(unit, minlength=len(units)) > LONG
        merged = [_merge_units(edges, *(x[~long[unit]] for x in (begin, end, unit)))]
        merged += [_merge_long(edges, begin[unit == i], end[unit == i], i) for i in np.flatnonzero(long).tolist()]
        begin, end, unit = (np.concatenate(x) for x in zip(*merged))
        order = np.argsort(begin)
        begin, end, unit = begin[order], end[order], unit[order]
        piece = edges.pieces(begin, end)
        # Characters that are no piece become one id for each of their bytes.
        count = np.where(piece < 0, end - begin, 1)
        ids = np.where(np.repeat(piece < 0, count), self._raw[data[gather(begin, count)]], np.repeat(piece, count))
        return ids.astype(np.uint32), np.bincount(unit, count, len(units)).astype(np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a batch's texts in turn, and how many each has; each text gets a space in front."""
        marks = np.flatnonzero((data[:-2] == MARK_BYTES[0]) & (data[1:-1] == MARK_BYTES[1]) & (data[2:] == MARK_BYTES[2]))
        if len(marks):  # the piece mark reads as a space
            kept = np.ones(len(data), bool)
            kept[np.concatenate([marks + 1, marks + 2])] = False
            data = data.copy()
            data[marks] = 32
            data, offsets = data[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]
        filled = np.diff(offsets) > 0
        spaced = np.insert(data, offsets[:-1][filled], 32)
        return super().encode(spaced, offsets + np.concatenate([[0], np.cumsum(filled)]))

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of one document's ids."""
        return b"".join([self._bytes[i] for i in ids.tolist()])[1:]


_encoders: dict[bytes, SuffixEncoder] = {}


def suffix_encoder(content: bytes) -> SuffixEncoder:
    """This worker's encoder, kept between tasks with the units it has met."""
    if content not in _encoders:
        _encoders.clear()
        _encoders[content] = SuffixEncoder(content)
    return _encoders[content]


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Piece ids of every text, and whether decoding them gives the text back.

    Needs doc_id and text; other columns are ignored. Null and empty texts have
    no ids. Only texts that hold the piece mark itself (U+2581) are not restored:
    it reads as a space. Returns doc_id, n_pieces, ids, restored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = suffix_encoder(shared.value)
        for batch in chunks(batches):
            data, offsets = utf8(batch["text"])
            ids, sizes = pieces.encode(data, offsets)
            ends, raw = np.concatenate([[0], np.cumsum(sizes)]), data.tobytes()
            same = [pieces.decode(ids[a:b]) == raw[c:d] for a, b, c, d in zip(ends, ends[1:], offsets, offsets[1:])]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_pieces": sizes, "ids": lists, "restored": same})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_pieces long, ids array<int>, restored boolean")
