"""Half counts, corpus total and frequency-of-frequency statistics.

All sums are 64-bit.  Spark runs with ANSI mode on, so a sum that would
leave the long range fails the job instead of wrapping.

Every aggregation here is a plain ``groupBy().agg()``: Spark pre-aggregates
inside each map task before the shuffle, so a hot n-gram or a hot class
(most n-grams have count 1) reaches the reducers as one partial row per map
task rather than as all of its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zero() -> F.Column:
    """A bigint 0, for sums over no rows."""
    return F.lit(0).cast("bigint")


def half_counts(split: DataFrame) -> DataFrame:
    """``(ngram, c0, c1)``: summed count of each n-gram in each half, 0 when absent."""
    return split.groupBy("ngram").agg(
        F.coalesce(F.sum(F.when(F.col("half") == 0, F.col("cnt"))), zero()).alias("c0"),
        F.coalesce(F.sum(F.when(F.col("half") == 1, F.col("cnt"))), zero()).alias("c1"),
    )


def half_counts_of_marked(split: DataFrame) -> DataFrame:
    """:func:`half_counts` over rows whose ``cnt`` is null when the row must not count.

    N-grams without a counted row are left out after the aggregation.  This
    lets a parser mark bad rows instead of filtering them: a filter on parsed
    fields is pushed below the parsing projection, which then runs twice.
    """
    counted = split.groupBy("ngram").agg(
        F.coalesce(F.sum(F.when(F.col("half") == 0, F.col("cnt"))), zero()).alias("c0"),
        F.coalesce(F.sum(F.when(F.col("half") == 1, F.col("cnt"))), zero()).alias("c1"),
        F.count("cnt").alias("_counted"),
    )
    return counted.where(F.col("_counted") > 0).select("ngram", "c0", "c1")


def corpus_total(halves: DataFrame) -> DataFrame:
    """One row, ``n_total``: occurrences over all n-grams; 0 on empty input."""
    return halves.agg(F.coalesce(F.sum(F.col("c0") + F.col("c1")), zero()).alias("n_total"))


def corpus_total_from_classes(stats: DataFrame) -> DataFrame:
    """N from the per-half class statistics: the sum of ``r * n_r`` over both halves.

    Each half's total is the sum of ``r * N_r`` over its classes, so this
    equals :func:`corpus_total` while reading only the small class table.
    """
    return stats.agg(F.coalesce(F.sum(F.col("r") * F.col("n_r")), zero()).alias("n_total"))


def total_frequency(halves: DataFrame) -> DataFrame:
    """``(ngram, r)`` with ``r = c0 + c1``; n-grams with ``r = 0`` are kept."""
    return halves.select("ngram", (F.col("c0") + F.col("c1")).alias("r"))


def unpivot_halves(halves: DataFrame) -> DataFrame:
    """``(ngram, half, r, other)``: one row per half in which the n-gram has a count."""
    return (
        halves.select("ngram", F.expr("stack(2, 0, c0, c1, 1, c1, c0) AS (half, r, other)"))
        .where(F.col("r") != 0)
        .select("ngram", F.col("half").cast("int").alias("half"), "r", "other")
    )


def class_stats(unpivoted: DataFrame) -> DataFrame:
    """``(half, r, t_r, n_r)``: n-grams with count r in a half, and their mass in the other."""
    return unpivoted.groupBy("half", "r").agg(
        F.sum("other").alias("t_r"),
        F.count(F.lit(1)).alias("n_r"),
    )


def pool_class_stats(stats: DataFrame) -> DataFrame:
    """``(r, t_r, n_r)``: both directions added; a one-half class keeps its values."""
    return stats.groupBy("r").agg(F.sum("t_r").alias("t_r"), F.sum("n_r").alias("n_r"))


def frequency_of_frequencies(freq: DataFrame) -> DataFrame:
    """``(r, n_r, mass)``: distinct n-grams with whole count r, and ``r * n_r``."""
    return (
        freq.where(F.col("r") > 0)
        .groupBy("r")
        .agg(F.count(F.lit(1)).alias("n_r"))
        .select("r", "n_r", (F.col("r") * F.col("n_r")).alias("mass"))
    )
