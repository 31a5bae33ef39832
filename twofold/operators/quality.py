"""Data-quality reports over counted records.

Rows that share a ``record_id`` are copies left by retried loads: equal in
every column, nulls included.  Counting distinct ids is therefore the same
as counting distinct rows, and one row per id is the deduplicated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.functions.text import has_line_break, has_tab, word_count
from twofold.operators.counts import zero
from twofold.session import spread
from twofold.sources.records import invalid_reason, is_valid


def _n(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def record_quality_report(records: DataFrame) -> DataFrame:
    """Per shard: rows, repeats, invalid rows by reason, zero counts, valid rows, count sum.

    Repeats are rows minus distinct ids; the distinct count is exact, and
    grouping by ``(shard, record_id)`` first keeps it a two-step aggregate.
    """
    reason = invalid_reason()
    per_id = records.groupBy("shard", "record_id").agg(
        F.count(F.lit(1)).alias("copies"),
        _n(reason == "null_ngram").alias("null_ngram"),
        _n(reason == "null_count").alias("null_count"),
        _n(reason == "negative_count").alias("negative_count"),
        _n(F.col("match_count") == 0).alias("zero_count"),
        _n(is_valid()).alias("valid"),
        F.sum(F.when(is_valid(), F.col("match_count"))).alias("count_sum"),
    )
    return per_id.groupBy("shard").agg(
        F.sum("copies").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated"),
        F.sum("null_ngram").alias("null_ngram"),
        F.sum("null_count").alias("null_count"),
        F.sum("negative_count").alias("negative_count"),
        F.sum("zero_count").alias("zero_count"),
        F.sum("valid").alias("valid"),
        F.coalesce(F.sum("count_sum"), zero()).alias("count_sum"),
    )


def duplicate_records(records: DataFrame) -> DataFrame:
    """``(record_id, copies)`` for ids stored on more than one row."""
    return (
        records.groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per ``record_id``, all columns unchanged; invalid rows are kept."""
    return records.dropDuplicates(["record_id"])


def shard_completeness(records: DataFrame) -> DataFrame:
    """Per shard: distinct line positions, the largest, how many are missing, repeats."""
    rows = spread(records.select("shard", "line_no", "record_id"), "shard", "line_no")
    per_id = rows.groupBy("shard", "line_no", "record_id").agg(F.count(F.lit(1)).alias("_rows"))
    per_line = per_id.groupBy("shard", "line_no").agg(F.sum("_rows").alias("_rows"), F.count("record_id").alias("_ids"))
    return per_line.groupBy("shard").agg(
        F.count(F.lit(1)).alias("positions"),
        F.max("line_no").alias("max_line_no"),
        (F.max("line_no") + 1 - F.count(F.lit(1))).alias("missing"),
        (F.sum("_rows") - F.sum("_ids")).alias("repeated"),
    )


def ngram_length_histogram(valid: DataFrame) -> DataFrame:
    """``(words, ngrams, occurrences)``: distinct n-grams and counts per word count."""
    per_ngram = valid.groupBy("ngram").agg(F.sum("match_count").alias("_occ"))
    return (
        per_ngram.withColumn("words", word_count("ngram").cast("int"))
        .groupBy("words")
        .agg(F.count(F.lit(1)).alias("ngrams"), F.sum("_occ").alias("occurrences"))
    )


def text_unsafe_ngrams(halves: DataFrame) -> DataFrame:
    """N-grams a tab-separated text file cannot hold, with their whole count."""
    return halves.where(has_tab("ngram") | has_line_break("ngram")).select(
        "ngram",
        has_tab("ngram").alias("has_tab"),
        has_line_break("ngram").alias("has_newline"),
        (F.col("c0") + F.col("c1")).alias("r"),
    )


def yearly_totals(valid: DataFrame) -> DataFrame:
    """Per year (null year as its own row): occurrences, volumes and records."""
    return valid.groupBy("year").agg(
        F.sum("match_count").alias("match_total"),
        F.sum("volume_count").alias("volume_total"),
        F.count(F.lit(1)).alias("records"),
    )


def ngram_year_counts(valid: DataFrame) -> DataFrame:
    """One row per ``(ngram, year)``: summed count and number of records."""
    return valid.groupBy("ngram", "year").agg(
        F.sum("match_count").alias("match_total"),
        F.count(F.lit(1)).alias("records"),
    )
