"""Training files of token ids: Simple-8b words in document order, readable at any block.

A file row holds the documents of one slice of text: their ids and sizes, the
packed words, the first word of each block, and how many token ids the rows
before it in the same part hold. Parts cover ascending ranges of doc_id.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from twofold.llm import simple8b
from twofold.llm.text import chunks, gather, utf8
from twofold.llm.tokenizers import encoder

ROW = "before long, doc_ids array<long>, sizes array<long>, words binary, blocks binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: bytes, end_id: int) -> None:
    """Encode every text and write the ids to the new folder ``path``, by ascending doc_id.

    ``end_id`` follows each document. Null texts count as empty; null ids come
    first and equal ids stay next to each other. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, before = encoder(shared.value), 0
        for batch in chunks(batches):
            ids, sizes = model.encode(*utf8(batch["text"]))
            ended = np.full(len(ids) + len(sizes), end_id, np.uint32)
            ended[gather(np.cumsum(sizes + 1) - sizes - 1, sizes)] = ids
            words, blocks = simple8b.pack(ended)
            yield pa.record_batch(
                {
                    "before": [before],
                    "doc_ids": pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                    "sizes": pa.array([sizes + 1], pa.list_(pa.int64())),
                    "words": pa.array([words.astype("<u8").tobytes()], pa.binary()),
                    "blocks": pa.array([blocks.astype("<u4").tobytes()], pa.binary()),
                }
            )
            before += len(ended)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, ROW).withColumn("part", F.spark_partition_id()).write.parquet(path)


def _read(spark: SparkSession, path: str, schema: str, summary: Callable[[np.ndarray], dict]) -> DataFrame:
    """Decode every file row; ``summary`` gives the further columns of one document from its ids."""
    rows = spark.read.parquet(path)
    held = rows.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("held"))
    # One row per part: their number is that of the writing tasks.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = held.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("part_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = {name: batch[name][row] for name in batch.schema.names}
                sizes = part["sizes"].values.to_numpy()
                words, blocks = np.frombuffer(part["words"].as_py(), "<u8"), np.frombuffer(part["blocks"].as_py(), "<u4")
                ids = simple8b.unpack(words, blocks, sizes.sum()).astype("<u4")
                ends = np.cumsum(sizes)
                found = [summary(ids[end - size : end]) for end, size in zip(ends, sizes)]
                start = ends - sizes + part["before"].as_py() + part["part_start"].as_py()
                yield pa.record_batch({"doc_id": part["doc_ids"].values, "start": start, "n_tokens": sizes} | {k: [x[k] for x in found] for k in found[0]})

    located = rows.join(F.broadcast(parts), "part").drop("part")
    return located.mapInArrow(decode, f"doc_id long, start long, n_tokens long, {schema}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document's token ids, with its position in the whole sequence."""
    return _read(spark, path, "ids array<long>", lambda ids: {"ids": ids.astype(np.int64)})


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Position, size and CRC-32 of every document's ids as little-endian 32-bit integers."""
    return _read(spark, path, "ids_crc32 long", lambda ids: {"ids_crc32": zlib.crc32(ids.tobytes())})
