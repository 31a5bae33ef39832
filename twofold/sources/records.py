"""Counted n-gram records: reading, validation and the strict/drop modes.

A record is one observation of an n-gram in one year.  The model uses only
the n-gram text and ``match_count``; a record is valid when both are present
and the count is not negative.  Zero counts, missing years and volume
counts, odd text and n-grams of any length are valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("ngram", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("match_count", T.LongType()),
        T.StructField("volume_count", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

STRICT = "strict"
DROP = "drop"


def read_ngram_records(spark: SparkSession, path: str) -> DataFrame:
    """Read counted records with an explicit schema (no inference)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def invalid_reason() -> Column:
    """The first reason a record is invalid, or null for a valid record."""
    return (
        F.when(F.col("ngram").isNull(), F.lit("null_ngram"))
        .when(F.col("match_count").isNull(), F.lit("null_count"))
        .when(F.col("match_count") < 0, F.lit("negative_count"))
    )


def is_valid() -> Column:
    return F.col("ngram").isNotNull() & F.col("match_count").isNotNull() & (F.col("match_count") >= 0)


def valid_records(records: DataFrame, mode: str = DROP) -> DataFrame:
    """Records the model may use.

    ``drop`` keeps the valid rows.  ``strict`` keeps every row but raises
    while the rows are read as soon as one is invalid, so the job fails
    instead of silently changing N.
    """
    if mode == DROP:
        return records.where(is_valid())
    if mode != STRICT:
        raise ValueError(f"unknown mode {mode!r}; use 'strict' or 'drop'")
    return records.where(_no_error(invalid_reason()))


def _no_error(reason: Column) -> Column:
    """True, or a failure of the job where there is a reason. As a filter it cannot be pruned."""
    message = F.concat(F.lit("invalid record "), F.coalesce(F.col("record_id").cast("string"), F.lit("")), F.lit(": "), reason)
    return F.when(reason.isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))


def validate_records(records: DataFrame, mode: str = DROP) -> DataFrame:
    """One row per invalid record (repeats kept) with its first failing reason.

    In strict mode the job fails when any row is invalid.
    """
    bad = records.select("record_id", invalid_reason().alias("reason")).where(F.col("reason").isNotNull())
    if mode == STRICT:
        return bad.where(_no_error(F.col("reason")))
    return bad
