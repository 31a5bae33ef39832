"""A quality classifier on random-indexing word vectors.

Every text is cut into tokens: runs of small letters, of capitals, of digits, or
of one kind of other sign. Tokens hash into ``BUCKETS`` buckets. Each bucket has
a fixed sparse index vector, and its word vector is the sum of the index vectors
that stand beside it anywhere in the corpus. A document is the mean of its word
vectors, once over all tokens and once over different ones, with its length and
share of different tokens. A two-layer network turns that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.llm.text import chunks, segment_hashes, utf8
from twofold.session import materialize

BUCKETS, SIZE, SIGNS = 8192, 32, 4
FEATURES = 2 * SIZE + 2
#: The classifier is fitted on at most so many labelled documents, those with the smallest hashes.
SAMPLE = 20_000

_KIND = np.arange(256)
_KIND[97:123] = _KIND[128:] = 97
_KIND[65:91] = 65
_KIND[48:58] = 48
_KIND[[32, *range(9, 14)]] = 0
_draw = np.random.default_rng(7)
_PLACES = _draw.permuted(np.tile(np.arange(SIZE), (BUCKETS, 1)), axis=1)[:, :SIGNS]
_INDEX = np.zeros((BUCKETS, SIZE), np.float32)
np.put_along_axis(_INDEX, _PLACES, _draw.choice(np.array([-1, 1], np.float32), (BUCKETS, SIGNS)), axis=1)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every token, and the first token of each row."""
    kind = _KIND[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    changes = np.concatenate([[True], kind[1:] != kind[:-1], [True]]) | edge if len(data) else edge
    cuts = np.flatnonzero(changes)
    filled = kind[cuts[:-1]] != 0
    starts, ends = cuts[:-1][filled], cuts[1:][filled]
    return (segment_hashes(data, starts, ends) % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(starts, offsets)


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's sum of neighbours' index vectors for every bucket."""
    total = np.zeros((BUCKETS, SIZE))
    for batch in chunks(batches):
        tokens, first = _tokens(*utf8(batch["text"]))
        inside = np.ones(max(len(tokens) - 1, 0), bool)
        inside[first[(first > 0) & (first < len(tokens))] - 1] = False
        left, right = tokens[:-1][inside], tokens[1:][inside]
        pairs = pd.Series(np.concatenate([left * BUCKETS + right, right * BUCKETS + left])).value_counts()
        word, beside = np.divmod(pairs.index.to_numpy(), BUCKETS)
        for i in range(SIGNS):
            place = _PLACES[beside, i]
            total += np.bincount(word * SIZE + place, pairs.to_numpy() * _INDEX[beside, place], BUCKETS * SIZE).reshape(BUCKETS, SIZE)
    yield pa.record_batch({"sums": pa.array([total.tobytes()], pa.binary())})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS * SIZE)
    for batch in batches:
        for sums in batch["sums"]:
            total += np.frombuffer(sums.as_buffer(), np.float64)
    yield pa.record_batch({"sums": pa.array([total.tobytes()], pa.binary())})


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The unit-length word vector of every bucket, from all texts.

    Tasks send one table of fixed size each. These are added up in about as many
    groups as the root of the partition count, so the driver receives few.
    """
    groups = int(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) ** 0.5) + 1
    parts = docs.select("text").mapInArrow(_neighbour_sums, "sums binary").repartition(groups).mapInArrow(_add_up, "sums binary")
    total = sum((np.frombuffer(row.sums) for row in parts.toLocalIterator()), np.zeros(BUCKETS * SIZE)).reshape(BUCKETS, SIZE)
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled_vectors(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """doc_id and the features of every whole text, as packed 32-bit floats."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            tokens, first = _tokens(*utf8(batch["text"]))
            sizes = np.diff(first)
            rows = np.repeat(np.arange(len(sizes)), sizes)
            counts = pd.Series(rows * BUCKETS + tokens).value_counts(sort=False)
            rows, words = np.divmod(counts.index.to_numpy(), BUCKETS)
            order = np.argsort(rows, kind="stable")
            rows, words, times = rows[order], words[order], counts.to_numpy()[order]
            features = np.zeros((len(sizes), FEATURES), np.float32)
            filled, start = np.unique(rows, return_index=True)
            if len(filled):
                held = shared.value[words]
                different = np.diff(np.append(start, len(rows)))
                features[filled, :SIZE] = np.add.reduceat(held * times[:, None].astype(np.float32), start) / sizes[filled, None]
                features[filled, SIZE : 2 * SIZE] = np.add.reduceat(held, start) / different[:, None]
                features[filled, -2] = different / sizes[filled]
            features[:, -1] = np.log1p(sizes) / 10
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": pa.array([x.tobytes() for x in features], pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(pool, "doc_id long, features binary")


@dataclass
class Network:
    """Two layers of weights over standardised features, and the temperature that calibrates them."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def _layer(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(_with_one((features - self.mean) / self.scale) @ self.hidden, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _with_one(self._layer(features)) @ self.output

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1), x.dtype)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_network(features: np.ndarray, labels: np.ndarray, width: int = 32, epochs: int = 60) -> Network:
    """Fit by Adam on four fifths of the rows and set the temperature on the rest."""
    draw = np.random.default_rng(11)
    order = draw.permutation(len(labels))
    checked, used = order[: len(order) // 5], order[len(order) // 5 :]
    model = Network(
        features[used].mean(0),
        features[used].std(0) + 1e-6,
        draw.normal(0, (2 / FEATURES) ** 0.5, (features.shape[1] + 1, width)),
        np.zeros(width + 1),
    )
    weights = [model.hidden, model.output]
    speed, size = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(draw.permutation(used), max(1, len(used) // 128)):
            step += 1
            inputs = _with_one((features[batch] - model.mean) / model.scale)
            layer = _with_one(np.maximum(inputs @ model.hidden, 0))
            error = (_sigmoid(layer @ model.output) - labels[batch]) / len(batch)
            back = np.outer(error, model.output[:-1]) * (layer[:, :-1] > 0)
            for i, slope in enumerate((inputs.T @ back, layer.T @ error)):
                slope = slope + 1e-4 * weights[i]
                speed[i] = 0.9 * speed[i] + 0.1 * slope
                size[i] = 0.999 * size[i] + 0.001 * slope**2
                weights[i] -= 0.003 * (speed[i] / (1 - 0.9**step)) / (np.sqrt(size[i] / (1 - 0.999**step)) + 1e-8)
    if len(checked):
        logits = model.logits(features[checked])
        losses = {t: -np.log(np.abs(1 - labels[checked] - _sigmoid(logits / t)) + 1e-9).mean() for t in np.geomspace(0.5, 8, 40)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """The probability that each document is of good quality.

    Needs doc_id and text, and labels with doc_id and quality (0 or 1). Documents
    whose CRC-32 of doc_id leaves 0 modulo 5 are held out of the fitting; null
    labels are ignored. Null and empty texts are scored by their zero features.
    Without labelled rows every score is 0.5. Returns doc_id, held_out, score,
    predicted.
    """
    spark = docs.sparkSession
    features = materialize(pooled_vectors(docs, word_vectors(docs)))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    known = labels.where("quality is not null").select("doc_id", "quality").where(~held_out)
    sample = features.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).select("features", "quality").collect()
    model = None
    if sample:
        model = fit_network(np.array([np.frombuffer(x.features, np.float32) for x in sample], float), np.array([x.quality for x in sample], float))
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.frombuffer(b"".join(batch["features"].to_pylist()), np.float32).reshape(-1, FEATURES)
            found = shared.value.probabilities(rows.astype(float)) if shared.value else np.full(len(rows), 0.5)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": found})

    scored = features.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
