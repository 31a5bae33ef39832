"""Exact Jaccard similarity join of documents on their word shingles.

The Jaccard distance is a metric, and documents within ``1 - SIMILARITY`` of each
other are linked. The join narrows down in three steps that never lose a link:

1. Regions. Shingles have a global order: rare-looking (long) ones first, those
   common in the corpus last. A document enters the region of each shingle in
   its boundary window, the first quarter of its set and one more. Two linked
   documents miss at most a quarter of the larger set, so they meet in a region.
2. Islands. Pairs that meet are compared by parity sketches, which never
   overstate a distance. What remains connected forms an island. Regions of common
   shingles, whose members consist mostly of such shingles, join an island whole.
3. Pivots. In an island, a pivot links all documents near it. The others go on
   with a pivot of their own. By the triangle inequality only documents within
   two radii of the pivot can still link to its near ones, and only to those in
   a window of distances.

Documents with equal sets are one class throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twofold.llm.components import components
from twofold.llm.text import LOWER, chunks, gather, mix, utf8, words
from twofold.session import materialize

WIDTH = 5
#: Similarity as a fraction, so that comparisons stay in whole numbers.
OVER, UNDER = 3, 4
RADIUS = 1 - OVER / UNDER
COMMON = 2000  # a shingle is common when one in so many documents, and at least 64, hold it
BLOCK_BYTES = 32 << 20
PIVOTS = 64
_TOP = np.uint64(1 << 63)


def _shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys of all shingles of a batch and their row offsets: 8 bits for the length, 55 of hash."""
    data, offsets = utf8(batch["text"])
    found = words(LOWER[data], offsets)
    rows, at, hashes = found.windows(WIDTH)
    letters = np.concatenate([[0], np.cumsum(found.ends - found.starts)])
    length = letters[np.minimum(at + WIDTH, found.first[rows + 1])] - letters[at]
    length = np.minimum(length, 255).astype(np.uint64)
    keys = ((np.uint64(255) - length) << np.uint64(55)) | (hashes >> np.uint64(9))
    return keys, np.searchsorted(rows, np.arange(len(offsets)))


def _sets(batch: pa.RecordBatch, common: np.ndarray) -> Iterator[np.ndarray]:
    """Each document's distinct shingles in the global order."""
    keys, first = _shingles(batch)
    if len(common):
        at = np.minimum(np.searchsorted(common, keys), len(common) - 1)
        keys = keys | np.where(common[at] == keys, _TOP, np.uint64(0))
    for a, b in zip(first, first[1:]):
        held = np.sort(keys[a:b])
        yield held[np.concatenate([[True], held[1:] != held[:-1]])] if b - a > 1 else held


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Sorted keys of the shingles that about one in ``COMMON`` documents holds.

    Their number is at most ``2 * COMMON`` times the mean set size, whatever the
    number of documents. Each task reports only what is common among its own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs_read = np.zeros(0, np.uint64), 0
        times = np.zeros(0, np.int64)
        for batch in chunks(batches):
            docs_read += batch.num_rows
            found, seen = np.unique(np.concatenate([np.zeros(0, np.uint64), *_sets(batch, held[:0])]), return_counts=True)
            found, seen = found[seen > 1], seen[seen > 1]
            merged, where = np.unique(np.concatenate([held, found]), return_inverse=True)
            held, times = merged, np.bincount(where, np.concatenate([times, seen]), len(merged)).astype(np.int64)
        often = times >= max(2, docs_read / (2 * COMMON))
        yield pa.record_batch({"key": held[often].view(np.int64), "times": times[often], "docs": np.zeros(often.sum(), np.int64)})
        yield pa.record_batch({"key": pa.nulls(1, pa.int64()), "times": [0], "docs": [docs_read]})

    local = docs.select("text").mapInArrow(count, "key long, times long, docs long")
    counted = materialize(local.groupBy("key").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs")))
    total = counted.where("key is null").agg(F.coalesce(F.sum("docs"), F.lit(0))).first()[0]
    often = counted.where(F.col("key").isNotNull() & (F.col("times") >= max(64, total / COMMON))).select("key").collect()
    return np.sort(np.array([x.key for x in often], np.int64).view(np.uint64))


def _class_id(held: np.ndarray) -> int:
    """A 64-bit id of a set that doesn't depend on the order of its members."""
    return int(mix(np.array([mix(held).sum(dtype=np.uint64) + np.uint64(len(held))]))[0].view(np.int64))


def _sketch(held: np.ndarray) -> bytes:
    """For each hash bucket, whether it holds an odd number of members; at least one bucket a member."""
    buckets = max(256, 1 << (len(held) - 1).bit_length())
    return np.packbits(np.bincount((held & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1).tobytes()


def _may_link(a: bytes, b: bytes, size_a: int, size_b: int) -> bool:
    """Whether two sketches allow the similarity. Halves of the longer are folded onto each other."""
    a, b = (a, b) if len(a) <= len(b) else (b, a)
    short, long, width = int.from_bytes(a, "big"), int.from_bytes(b, "big"), 8 * len(b)
    while width > 8 * len(a):
        width //= 2
        long = (long >> width) ^ (long & ((1 << width) - 1))
    return (short ^ long).bit_count() * (OVER + UNDER) <= (UNDER - OVER) * (size_a + size_b)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of classes of similar size that meet in the regions of one partition."""
    read = [b for b in batches if b.num_rows]
    if not read:
        return
    key, kind, size, place = (np.concatenate([b[name].to_numpy() for b in read]) for name in ("key", "class", "size", "place"))
    order = np.lexsort((kind, size, key))
    key, kind, size, place = key[order], kind[order], size[order], place[order]
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (kind[1:] != kind[:-1])])
    key, kind, size, left = key[new], kind[new], size[new], (size - place)[new]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    ends = np.repeat(np.append(starts[1:], len(key)), np.diff(np.append(starts, len(key))))
    live, gap, found = np.arange(len(key)), 1, []
    while len(live):
        live = live[live + gap < ends[live]]
        live = live[size[live] * UNDER >= OVER * size[live + gap]]
        # At the first shingle that two linked sets share, both still have room for the overlap they need.
        needed = OVER * (size[live] + size[live + gap])
        met = live[(OVER + UNDER) * np.minimum(left[live], left[live + gap]) >= needed]
        found.append((kind[met], kind[met + gap], size[met], size[met + gap]))
        gap += 1
        if sum(len(x[0]) for x in found) > 1_000_000:
            yield _distinct_pairs(found)
            found = []
    if found:
        yield _distinct_pairs(found)


def _distinct_pairs(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    a, b, size_a, size_b = (np.concatenate(x) for x in zip(*found))
    swap = a > b
    a, b, size_a, size_b = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, size_b, size_a), np.where(swap, size_a, size_b)
    order = np.lexsort((b, a))
    a, b, size_a, size_b = (x[order] for x in (a, b, size_a, size_b))
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return pa.record_batch({"a": a[new], "b": b[new], "size_a": size_a[new], "size_b": size_b[new]})


def link_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Exact components of sorted sets under the similarity: for each, the number of its head."""
    sizes = np.array([len(x) for x in sets], np.int64)
    starts, members = np.cumsum(sizes) - sizes, np.concatenate(sets)
    head = np.arange(len(sets))

    def top(i: int) -> int:
        while head[i] != i:
            head[i] = i = head[head[i]]
        return i

    def shared(pivot: int, others: np.ndarray) -> np.ndarray:
        taken = sizes[others]
        first = np.cumsum(taken) - taken
        held = members[np.arange(taken.sum()) + np.repeat(starts[others] - first, taken)]
        at = np.minimum(np.searchsorted(sets[pivot], held), sizes[pivot] - 1)
        return np.add.reduceat((sets[pivot][at] == held).astype(np.int64), first)

    def linked(pivot: int, others: np.ndarray, both: np.ndarray) -> np.ndarray:
        return UNDER * both >= OVER * (sizes[others] + sizes[pivot] - both)

    region, borders = np.arange(len(sets)), []
    while len(region) > 1:
        pivot, others = region[0], region[1:]
        both = shared(pivot, others)
        near = linked(pivot, others, both)
        distance = 1 - both / (sizes[others] + sizes[pivot] - both)
        for i in others[near]:
            head[top(i)] = top(pivot)
        edge = ~near & (distance <= 2 * RADIUS + 1e-9)
        if near.any() and edge.any():
            borders.append((others[near], distance[near], others[edge], distance[edge]))
        region = others[~near]
    for inner, from_inner, outer, from_outer in reversed(borders):
        for i, distance in zip(outer, from_outer):
            window = inner[from_inner >= distance - RADIUS - 1e-9]
            for at in range(0, len(window), 64):
                if top(i) == top(inner[0]):
                    break
                part = window[at : at + 64]
                if linked(i, part, shared(i, part)).any():
                    head[top(i)] = top(inner[0])
    return np.array([top(i) for i in range(len(sets))])


def _link_block(table: pa.Table) -> pa.Table:
    kind = table["class"].to_numpy()
    heads = link_sets([np.frombuffer(x.as_buffer(), np.uint64) for x in table["members"]])
    return pa.table({"a": kind, "b": kind[heads]})


def _link_islands(members: DataFrame) -> DataFrame:
    """(node, head) of the exact links within islands.

    An island up to ``BLOCK_BYTES`` is one block. A larger one is dealt into
    blocks that all hold its pivots. If that leaves more than one component,
    the documents outside the largest, the strays, are dealt into blocks of their
    own, and each of these is compared with each block of the island. So every pair
    that could still connect two components meets, and no task holds more than two
    blocks.
    """
    sized = members.groupBy("island").agg(F.sum(F.length("members")).alias("bytes"))
    dealt = sized.select("island", F.ceil(F.col("bytes") / BLOCK_BYTES).cast("int").alias("blocks"))
    placed = members.join(dealt, "island")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")

    def link(rows: DataFrame, blocks: Column) -> DataFrame:
        spread = rows.select("island", "class", "members", F.explode(blocks).alias("block"))
        return spread.groupBy("island", "block").applyInArrow(_link_block, "a long, b long")

    single = link(placed.where("blocks = 1"), every)
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return materialize(single)
    # One in blocks * size / PIVOTS documents is a pivot: about PIVOTS an island.
    counts = large.groupBy("island").agg(F.count(F.lit(1)).alias("size"))
    large = materialize(large.join(counts, "island"))
    pivot = F.pmod(F.xxhash64("class", F.lit(1)), F.greatest(F.lit(1), F.col("size") / PIVOTS).cast("long")) == 0
    first = materialize(link(large, F.when(pivot, every).otherwise(F.array(own))))
    heads = components(first)
    grouped = large.join(heads.withColumnRenamed("node", "class"), "class", "left").withColumn("head", F.coalesce("head", "class"))
    largest = grouped.groupBy("island", "head").count().groupBy("island").agg(F.max_by("head", F.struct("count", "head")).alias("main"))
    marked = grouped.join(largest, "island").withColumn("stray", F.col("head") != F.col("main"))
    stray_bytes = F.coalesce(F.sum(F.when(F.col("stray"), F.length("members"))), F.lit(0))
    dealt = marked.groupBy("island").agg(F.ceil(stray_bytes / BLOCK_BYTES).cast("int").alias("stray_blocks")).where("stray_blocks > 0")
    # A pair of blocks has the number block * stray_blocks + stray block.
    among = F.pmod(F.xxhash64("class", F.lit(2)), F.col("stray_blocks")).cast("int")
    as_member = F.transform(F.sequence(F.lit(0), F.col("stray_blocks") - 1), lambda i: own * F.col("stray_blocks") + i)
    as_stray = F.transform(every, lambda i: i * F.col("stray_blocks") + among)
    second = link(marked.join(dealt, "island"), F.when(F.col("stray"), F.array_union(as_member, as_stray)).otherwise(as_member))
    return materialize(single.unionByName(first).unionByName(second))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A document's set holds its distinct runs of five words, or all words
    as one if there are fewer. Documents link when their sets' Jaccard
    similarity is 0.75 or more. Null and wordless texts have empty sets and link
    to nothing. Needs doc_id and text; other columns are ignored. Returns
    doc_id, n_shingles, component_id (the smallest doc_id of the group).
    """
    docs = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sets = list(_sets(batch, shared.value))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": np.array([len(x) for x in sets], np.int64),
                    "class": pa.array([_class_id(x) if len(x) else None for x in sets], pa.int64()),
                    "sketch": pa.array([_sketch(x) if len(x) else b"" for x in sets], pa.binary()),
                }
            )

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sets = [x for x in _sets(batch, shared.value) if len(x)]
            size = np.array([len(x) for x in sets], np.int64)
            window = size * (UNDER - OVER) // UNDER + 1
            keys = np.concatenate([np.zeros(0, np.uint64), *(x[:n] for x, n in zip(sets, window))]).view(np.int64)
            kinds = np.array([_class_id(x) for x in sets], np.int64)
            place = gather(np.zeros(len(sets), np.int64), window)
            yield pa.record_batch({"key": keys, "class": np.repeat(kinds, window), "size": np.repeat(size, window), "place": place})

    described = materialize(docs.mapInArrow(describe, "doc_id long, size long, class long, sketch binary"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    postings = docs.select("text").mapInArrow(post, "key long, class long, size long, place long")
    # Keys of common shingles are negative. Their few regions may hold a large part of all
    # documents, so they are not gathered: each member is tied to the region's first class.
    crowded = materialize(postings.where("key < 0").select("key", "class"))
    firsts = F.broadcast(crowded.groupBy("key").agg(F.min("class").alias("a")))
    tied = crowded.join(firsts, "key").where("a <> class").select("a", F.col("class").alias("b")).distinct()
    pairs = postings.where("key >= 0").repartition(parts, "key").mapInArrow(_meet, "a long, b long, size_a long, size_b long")
    met = pairs.distinct()
    classes = described.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first_doc"), F.first("sketch").alias("sketch"))
    classes = materialize(classes)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[x].to_pylist() for x in ("sketch_a", "sketch_b", "size_a", "size_b")))
            kept = pa.array([_may_link(*row) for row in rows], pa.bool_())
            yield batch.select(["a", "b"]).filter(kept)

    for side in "ab":
        met = met.join(classes.select(F.col("class").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    islands = components(materialize(met.mapInArrow(compare, "a long, b long").unionByName(tied)))
    wanted = islands.join(classes, F.col("node") == F.col("class")).select("first_doc", "class", F.col("head").alias("island"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sets = [x.tobytes() for x in _sets(batch, shared.value)]
            yield pa.record_batch({"island": batch["island"], "class": batch["class"], "members": pa.array(sets, pa.binary())})

    texts = docs.join(wanted, F.col("doc_id") == F.col("first_doc")).select("island", "class", "text")
    members = materialize(texts.mapInArrow(fill, "island long, class long, members binary"))
    heads = components(_link_islands(members)).withColumnRenamed("node", "class")
    grouped = classes.select("class", "first_doc").join(heads, "class", "left").withColumn("head", F.coalesce("head", "class"))
    named = grouped.groupBy("head").agg(F.min("first_doc").alias("component_id"))
    labels = grouped.join(named, "head").select("class", "component_id")
    found = described.select("doc_id", F.col("size").alias("n_shingles"), "class").join(labels, "class", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
