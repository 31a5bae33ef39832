"""Token counts through a stored cache of content digests.

The cache is a Parquet table (version, digest, n_tokens). ``version`` is the
digest of the tokenizer file, so counts of another tokenizer are never reused.
Only contents that the cache lacks are encoded, each once however many
documents hold it, and their counts are appended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.llm.text import chunks, utf8
from twofold.llm.tokenizers import encoder

CACHE = "version string, digest binary, n_tokens long"


def count_tokens(docs: DataFrame, cache: str, tokenizer: bytes, limit: int, space_dropped: bool = False) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    ``cache`` is the folder of the count table, made if missing. Set
    ``space_dropped`` for tokenizers that drop white space: texts that differ
    only in runs of spaces and line breaks then share one count. Null texts
    count as empty. Repeated or null ids keep their rows; other columns are
    ignored. Returns doc_id, n_bytes, n_tokens, over_limit.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(tokenizer).hexdigest()
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)
    text = F.coalesce(F.col("text"), F.lit(""))
    content = F.trim(F.regexp_replace(text, "[ \t\n\r]+", " ")) if space_dropped else text
    keyed = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), content.alias("text"))
    keyed = keyed.withColumn("digest", F.unhex(F.sha2(F.col("text"), 256)))
    missing = keyed.join(_counts(docs, cache, version), "digest", "left_anti").groupBy("digest").agg(F.first("text").alias("text"))
    shared = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(shared.value)
        for batch in chunks(batches):
            _, sizes = model.encode(*utf8(batch["text"]))
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": sizes.astype(np.int64)})

    new = missing.mapInArrow(encode, "digest binary, n_tokens long")
    new.select(F.lit(version).alias("version"), "digest", "n_tokens").write.mode("append").parquet(cache)
    counted = keyed.drop("text").join(_counts(docs, cache, version), "digest", "left")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def _counts(docs: DataFrame, cache: str, version: str) -> DataFrame:
    """One row per digest, also after a write that was repeated."""
    stored = docs.sparkSession.read.schema(CACHE).parquet(cache).where(F.col("version") == version)
    return stored.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
