"""Readers for a folder that holds the input tables as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twofold.sources.lines import read_record_lines
from twofold.sources.records import read_ngram_records


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_ngram_records(spark, f"{root}/ngram_records.parquet")


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_record_lines(spark, f"{root}/record_lines.parquet")


def stage_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/stage_lines.parquet")


def documents(spark: SparkSession, root: str, *more: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", *more)


def requests(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/context_requests.parquet")
