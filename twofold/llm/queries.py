"""The operators of this package as queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.llm import (
    chat,
    decontamination,
    html_text,
    jaccard_join,
    packing,
    quality_model,
    quality_rules,
    sentence_pieces,
    suffix_dedup,
    token_counts,
    token_files,
)
from twofold.llm.tokenizers import tokenizer_file
from twofold.session import scratch_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.near_duplicates(documents(spark, root))


def token_file_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files; return each one's place, size and checksum as read back."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(documents(spark, root), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.token_checksums(spark, path)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents through a new count cache, flagging those over 2,048 tokens."""
    cache = scratch_path(spark, "token-counts")
    return token_counts.count_tokens(documents(spark, root), cache, tokenizer_file("word_bpe_49k.json"), limit=2048, space_dropped=True)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = quality_rules.judge_documents(documents(spark, root))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every logged conversation that no longer one contains, rendered as training text."""
    return chat.format_conversations(spark.read.parquet(f"{root}/conversations.parquet"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return sentence_pieces.encode_documents(documents(spark, root), tokenizer_file("piece_bpe_32k.model"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality, fitted on the labelled ones."""
    return quality_model.score_quality(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"), threshold=0.3)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that appeared before."""
    left = suffix_dedup.remove_repeats(documents(spark, root))
    return left.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract_text(spark.read.parquet(f"{root}/pages.parquet"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, exact or edited."""
    return decontamination.find_leaks(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4,096 tokens, with a checksum of the stored ids."""
    path = scratch_path(spark, "pieces")
    packing.write_pieces(documents(spark, root), path, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=4096)
    stored = spark.read.parquet(path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    placed = packing.pack_pieces(stored, 4096)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
