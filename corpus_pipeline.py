"""A training corpus from raw documents: filter, deduplicate, decontaminate, encode.

The documents need doc_id, text, lang, source and n_chars; other columns are kept up to
the encoding. Raw documents may occur twice, share a doc_id or have none. The first
stage gives each different row a key, by which the later ones tell documents apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.llm.decontamination import find_leaks
from twofold.llm.jaccard_join import near_duplicates
from twofold.llm.quality_rules import judge_documents
from twofold.llm.sentence_pieces import encode_documents
from twofold.llm.suffix_dedup import remove_repeats
from twofold.llm.tokenizers import tokenizer_file
from twofold.session import scratch_path

#: Columns that the stages add; documents that have columns of these names lose them.
KEY, HASH = "corpus_row_key", "corpus_row_hash"


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents with their row's key in place of the doc_id."""
    return docs.withColumn("doc_id", F.col(KEY))


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with a key for each row.

    It is the doc_id, so that documents keep their order. Rows without a doc_id,
    and all but one of different rows that share one, get a hash of 2**62 or more.
    Only equal rows have equal keys.
    """
    docs = docs.drop(KEY, HASH)
    parts = ("doc_id", "text", "lang", "source")
    hashed = docs.withColumn(HASH, F.xxhash64(*parts, *(F.isnull(x) for x in parts)))
    named = hashed.where("doc_id is not null").groupBy("doc_id").agg(F.min(HASH).alias(HASH))
    judged = judge_documents(hashed.withColumn("doc_id", F.col(HASH)))
    kept = judged.where("kept").select(F.col("doc_id").alias(HASH)).distinct()
    late = F.shiftrightunsigned(HASH, 2).bitwiseOR(F.lit(1 << 62))
    keys = kept.join(named, HASH, "left").select(HASH, F.coalesce("doc_id", late).alias(KEY))
    return hashed.join(keys, HASH).select(*docs.columns, KEY)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest key of each group of near copies, once if its row is repeated."""
    firsts = near_duplicates(_by_row(docs)).where("doc_id = component_id").select(F.col("doc_id").alias(KEY))
    return docs.join(firsts, KEY, "left_semi").dropDuplicates([KEY]).select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that appeared before; those left with no text go.

    A cut can fall inside a character, whose remaining bytes are dropped.
    """
    left = remove_repeats(_by_row(docs)).select(F.col("doc_id").alias(KEY), F.try_validate_utf8(F.col("kept").cast("string")).alias("whole"), "kept")
    text = F.coalesce("whole", F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    texts = left.select(KEY, text.alias("text")).where(F.trim("text") != "")
    return docs.drop("text").join(texts, KEY).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(_by_row(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select(F.col("doc_id").alias(KEY)).distinct(), KEY, "left_anti").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of the remaining documents."""
    return encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", drop_poor_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each is stored and read back by the next."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
