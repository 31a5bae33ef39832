"""Raw counted lines: ``ngram<TAB>year<TAB>match_count<TAB>volume_count``.

A line is split on TAB with trailing empty fields dropped.  It is valid when
at least three fields remain and field 2 is a plain non-negative base-10
integer that fits in 64 bits.  The n-gram is field 0 exactly as stored; the
year and any other field are ignored.  A TAB inside the n-gram shifts the
fields, and the line is judged by the shifted fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twofold.functions.text import is_plain_uint64, tab_fields
from twofold.sources.records import DROP, STRICT

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def read_record_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_record_values(lines: DataFrame) -> DataFrame:
    """The stored lines as they are, keyed by line id; nothing is trimmed or split."""
    return lines.select("line_id", "line")


def _line_reason(fields: Column) -> Column:
    return F.when(F.size(fields) < 3, F.lit("too_few_fields")).when(
        ~is_plain_uint64(F.get(fields, 2)), F.lit("bad_count")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed n-gram and count, or the reason it fails."""
    fields = tab_fields("line")
    return (
        lines.withColumn("_f", fields)
        .withColumn("reason", _line_reason(F.col("_f")))
        .withColumn("ngram", F.get(F.col("_f"), 0))
        .withColumn("cnt", F.when(F.col("reason").isNull(), F.get(F.col("_f"), 2).try_cast("bigint")))
        .drop("_f")
    )


def parse_ngram_records(lines: DataFrame, mode: str = DROP) -> DataFrame:
    """Typed records ``(line_id, shard, line_no, ngram, cnt)`` from raw lines.

    ``drop`` leaves invalid lines out (see :func:`quarantine_bad_lines` for
    them); ``strict`` fails the job on the first invalid line it meets.
    """
    typed = classify_lines(lines)
    if mode == STRICT:
        fail = F.raise_error(
            F.concat(F.lit("unparsable line "), F.col("line_id").cast("string"), F.lit(": "), F.col("reason"))
        )
        typed = typed.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(fail.cast("boolean")))
    elif mode == DROP:
        typed = typed.where(F.col("reason").isNull())
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'strict' or 'drop'")
    return typed.select("line_id", "shard", "line_no", "ngram", "cnt")


def marked_line_split(lines: DataFrame) -> DataFrame:
    """``(ngram, cnt, half)`` per line, half by line position; ``cnt`` is null on an invalid line.

    For :func:`twofold.operators.counts.half_counts_of_marked`, which parses
    every line once and drops n-grams that only invalid lines carry.
    """
    typed = classify_lines(lines)
    return typed.select(
        "ngram",
        F.when(F.col("reason").isNull(), F.col("cnt")).alias("cnt"),
        F.pmod(F.col("line_no"), F.lit(2)).cast("int").alias("half"),
    )


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """The lines :func:`parse_ngram_records` leaves out, unchanged, with the reason."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(
        "line_id", "shard", "line_no", "line", "reason"
    )
