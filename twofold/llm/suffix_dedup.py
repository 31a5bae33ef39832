"""Removal of text that appeared before, wherever it starts, by sparse suffix sorting.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts earlier:
in a document with a smaller doc_id, or earlier in the same one. The strings of a
document are told apart by their anchor, the seed inside them with the smallest
hash. Neighbouring strings with one anchor form a stretch, so only every thirtieth
or so position is shuffled. Equal strings have equal anchors at equal places.

* A stretch whose whole text appeared before goes as a whole.
* First appearances that share an anchor but differ around it are compared in
  detail. Their suffixes from the anchor on, and their prefixes read backwards,
  are merge-sorted; a comparison finds the common extension by binary search
  over prefix hashes. Strings are equal when both of their parts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.llm.text import chunks, mix, utf8
from twofold.session import materialize

LENGTH = 100
SEED = 24
PLACES = LENGTH - SEED + 1
SLICE_BYTES = 1 << 20  # anchors are compared in slices of about so much text
SETTLED = 255  # stands for the anchor of a stretch that appeared before
BASE = 0x9E3779B97F4A7C15 | 1
WORD = (1 << 64) - 1
STRETCH = "key long, span long, doc_id long, place long"
_powers: dict[int, np.ndarray] = {}


def _powers_to(n: int, base: int = BASE) -> np.ndarray:
    """The first ``n`` powers of a base modulo 2**64, kept by the worker."""
    if len(_powers.get(base, ())) < n:
        _powers[base] = np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), base, np.uint64)]).cumprod(dtype=np.uint64)
    return _powers[base][:n]


def _prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``h[i]`` sums ``(byte + 1) * BASE**place`` over the first ``i`` bytes."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_to(len(data)), dtype=np.uint64)])


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first string, number of strings and anchor place of every stretch, with the two hashes."""
    whole = np.diff(offsets) >= LENGTH
    if not whole.any():
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),) * 2
    prefix = _prefix_hashes(data)
    unscale = _powers_to(len(data) + 1, pow(BASE, -1, 1 << 64))  # makes a hash the same at any place
    seeds = np.arange(len(data) - SEED + 1)
    value = mix((prefix[SEED:] - prefix[:-SEED]) * unscale[: len(seeds)])
    bits = np.uint64(max(22, int(len(data)).bit_length()))
    least = (value >> bits << bits) | seeds.astype(np.uint64)
    span = 1
    while 2 * span <= PLACES:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (PLACES - span)], least[PLACES - span :])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    valid = np.zeros(len(anchor) + 1, np.int64)
    np.add.at(valid, offsets[:-1][whole], 1)
    np.add.at(valid, offsets[1:][whole] - LENGTH + 1, -1)
    valid = np.cumsum(valid[:-1]) > 0
    begins = valid & np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~valid[:-1]])
    begins[offsets[:-1][whole]] = True
    ends = valid & np.concatenate([begins[1:] | ~valid[1:], [True]])
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    spans = mix((prefix[last + LENGTH] - prefix[first]) * unscale[first] + (last - first).astype(np.uint64))
    rows = np.searchsorted(offsets, first, "right") - 1
    return rows, first - offsets[rows], last - first + 1, anchor[first] - first, value[anchor[first]], spans


def _pack(start: np.ndarray, strings: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Where a stretch lies, in one number: start, number of strings, place of the anchor."""
    return (start << 16) | (strings << 8) | anchor


def _unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> 16, (place >> 8) & 255, place & 255


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All stretches. A repeat within the batch is settled here and keeps no anchor to meet others by."""
    for batch in chunks(batches):
        rows, start, strings, anchor, key, span = stretches(*utf8(batch["text"]))
        doc_id = batch["doc_id"].to_numpy()[rows]
        order = np.lexsort((start, doc_id, span, key))
        again = np.zeros(len(rows), bool)
        again[order[1:]] = (key[order[1:]] == key[order[:-1]]) & (span[order[1:]] == span[order[:-1]])
        route = np.where(again, mix(doc_id.view(np.uint64) + start.view(np.uint64)), key)
        yield pa.record_batch(
            {
                "key": route.view(np.int64),
                "span": span.view(np.int64),
                "doc_id": doc_id,
                "place": _pack(start, strings, np.where(again, SETTLED, anchor)),
            }
        )


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches that appeared before (marked as settled), and first ones that share their anchor with another."""
    read = [b for b in batches if b.num_rows]
    if not read:
        return
    table = {name: np.concatenate([b[name].to_numpy() for b in read]) for name in read[0].schema.names}
    known = table["place"] & 255 == SETTLED
    order = np.flatnonzero(~known)
    order = order[np.lexsort([table[x][order] for x in ("place", "doc_id", "span", "key")])]
    key, span = table["key"][order], table["span"][order]
    same_key = np.concatenate([[False], key[1:] == key[:-1], [False]])
    again = same_key[:-1] & np.concatenate([[False], span[1:] == span[:-1]])
    table["place"][order[again]] |= SETTLED
    firsts, first_keys = order[~again], key[~again]
    beside = np.concatenate([[False], first_keys[1:] == first_keys[:-1], [False]])
    kept = np.concatenate([np.flatnonzero(known), order[again], firsts[beside[1:] | beside[:-1]]])
    yield pa.record_batch({name: values[kept] for name, values in table.items()})


def _sorted_depths(text: bytes, starts: list[int], ends: list[int], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes within each group; return the order and each one's common bytes with the one before."""
    prefix, powers = _prefix_hashes(np.frombuffer(text, np.uint8)).tolist(), _powers_to(len(text) + 1).tolist()

    def extension(a: int, b: int) -> int:
        """Common bytes of two suffixes. Equal hashes are verified on the text itself."""
        i, j = (starts[a], starts[b]) if starts[a] <= starts[b] else (starts[b], starts[a])
        low, high, shift = 0, min(ends[a] - starts[a], ends[b] - starts[b]), powers[j - i]
        while low < high:
            middle = (low + high + 1) // 2
            if ((prefix[i + middle] - prefix[i]) * shift - prefix[j + middle] + prefix[j]) & WORD == 0:
                low = middle
            else:
                high = middle - 1
        if text[i : i + low] != text[j : j + low]:
            low = next(n for n in range(low) if text[i + n] != text[j + n])
        return low

    def compare(a: int, b: int) -> int:
        n = extension(a, b)
        return text[starts[a] + n : min(starts[a] + n + 1, ends[a])] > text[starts[b] + n : min(starts[b] + n + 1, ends[b])] or -1

    order, cuts = [], np.append(np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])), len(groups)).tolist()
    depths = []
    for a, b in zip(cuts, cuts[1:]):
        part = sorted(range(a, b), key=cmp_to_key(compare))
        order += part
        depths += [-1, *(extension(x, y) for x, y in zip(part, part[1:]))]
    return np.array(order), np.array(depths)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings of first stretches that appeared before in another stretch with the same anchor."""
    read = [b for b in batches if b.num_rows]
    if not read:
        return
    table = pa.Table.from_batches(read).sort_by([("key", "ascending"), ("doc_id", "ascending"), ("place", "ascending")])
    key, done = table["key"].to_numpy(), np.cumsum(pc.binary_length(table["piece"]).to_numpy())
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    cuts = starts[np.concatenate([[True], np.diff(done[starts] // SLICE_BYTES) > 0])].tolist()
    for a, b in zip(cuts, [*cuts[1:], len(key)]):
        yield _repeated_strings(table.slice(a, b - a))


def _repeated_strings(table: pa.Table) -> pa.RecordBatch:
    key, doc_id, place = (table[x].to_numpy() for x in ("key", "doc_id", "place"))
    start, strings, anchor = _unpack(place)
    pieces = table["piece"].to_pylist()
    sizes = np.array([len(x) for x in pieces])
    at = np.cumsum(sizes) - sizes
    right, after = _sorted_depths(b"".join(pieces), (at + anchor).tolist(), (at + sizes).tolist(), key)
    left, before = _sorted_depths(b"".join(x[::-1] for x in pieces), (at + sizes - anchor).tolist(), (at + sizes).tolist(), key)
    found = []
    for ahead_of in range(PLACES):
        # Strings that start so many bytes ahead of the anchor: equal up to the anchor and from it on.
        held = np.flatnonzero((ahead_of <= anchor) & (ahead_of > anchor - strings))
        ahead, behind = np.zeros(len(key), np.int64), np.zeros(len(key), np.int64)
        ahead[right] = np.cumsum(after < LENGTH - ahead_of)
        behind[left] = np.cumsum(before < ahead_of)
        order = held[np.lexsort((held, behind[held], ahead[held]))]
        again = (ahead[order[1:]] == ahead[order[:-1]]) & (behind[order[1:]] == behind[order[:-1]])
        rows = order[1:][again]
        found.append((doc_id[rows], start[rows] + anchor[rows] - ahead_of))
    doc, first = (np.concatenate(x) for x in zip(*found))
    return pa.record_batch({"doc_id": doc, "first": first, "last": first + LENGTH})


def _slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of every stretch that is compared in detail."""
    for batch in chunks(batches):
        data, offsets = utf8(batch["text"])
        lists = batch["open"]
        rows = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
        held = lists.flatten()
        start, strings, _ = _unpack(held.field("place").to_numpy())
        first, raw = offsets[rows] + start, data.tobytes()
        pieces = [raw[a:b] for a, b in zip(first, first + strings + LENGTH - 1)]
        columns = {"key": held.field("key"), "doc_id": batch["doc_id"].take(pa.array(rows)), "place": held.field("place")}
        yield pa.record_batch(columns | {"piece": pa.array(pieces, pa.binary())})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the given ranges out of every text."""
    for batch in chunks(batches):
        found = []
        for doc_id, text, ranges in zip(*(batch[x].to_pylist() for x in ("doc_id", "text", "ranges"))):
            raw, kept, at, spans = (text or "").encode(), [], 0, []
            for first, last in sorted((x["first"], x["last"]) for x in ranges or ()):
                if spans and first <= spans[-1][1]:
                    spans[-1][1] = max(last, spans[-1][1])
                else:
                    spans.append([first, last])
            for first, last in spans:
                kept.append(raw[at:first])
                at = last
            found.append((doc_id, len(raw), sum(b - a for a, b in spans), spans, b"".join([*kept, raw[at:]])))
        names = ("doc_id", "n_bytes", "n_removed", "spans", "kept")
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.binary())
        yield pa.record_batch({n: pa.array(x, kind) for n, x, kind in zip(names, zip(*found), kinds)})


def _ranges(docs: DataFrame) -> DataFrame:
    """One row per document with anything to remove: doc_id and the byte ranges, which may overlap."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    settled = materialize(docs.mapInArrow(_cut, STRETCH).repartition(parts, "key").mapInArrow(_settle, STRETCH))
    settled = settled.withColumn("known", F.col("place").bitwiseAND(255) == SETTLED)
    first, strings = F.shiftright("place", 16), F.shiftright("place", 8).bitwiseAND(255)
    whole = settled.where("known").select("doc_id", first.alias("first"), (first + strings + LENGTH - 1).alias("last"))
    opened = settled.where("not known").groupBy("doc_id").agg(F.collect_list(F.struct("key", "place")).alias("open"))
    pieces = docs.join(opened, "doc_id").mapInArrow(_slice, "key long, doc_id long, place long, piece binary")
    partly = pieces.repartition(parts, "key").mapInArrow(_compare, "doc_id long, first long, last long")
    return whole.unionByName(partly).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that appeared before.

    Texts are UTF-8 bytes and strings never cross documents; null counts as
    empty. Strings are judged on the input, not on what is left. Needs text
    and a unique doc_id; rows without one have no place in the order and are left
    out. Other columns are ignored.
    Returns doc_id, n_bytes, n_removed, spans (the maximal removed runs as
    [first, end]) and kept, the remaining bytes. These may end within a
    character, as a run can start or end in one.
    """
    # The same filter on both sides lets Spark shuffle the texts once for both joins.
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    joined = docs.join(_ranges(docs), "doc_id", "left")
    return joined.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, spans array<array<long>>, kept binary")
