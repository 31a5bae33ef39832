"""Health checks of a built model and of its class statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twofold.operators.context import extract_context
from twofold.operators.counts import zero
from twofold.operators.estimate import attach_probability


def model_summary(scored: DataFrame, probs: DataFrame, n_total: int) -> DataFrame:
    """One row: N, model rows, rows with r = 1, classes, largest r, unclassed and zero-class rows, score sum.

    ``scored`` is ``(ngram, r, p)`` for every n-gram; the model rows are
    those of two or more words.  A row is unclassed when no class has its r.
    The rows are summed up per r first, so that the join has one row per class
    on either side.
    """
    classes = probs.select("r", F.col("p").alias("_cp"), F.lit(True).alias("_has"))
    per_r = extract_context(scored).groupBy("r").agg(F.count(F.lit(1)).alias("_n"), F.sum("p").alias("_p"))
    agg = per_r.join(classes, "r", "left").agg(
        F.coalesce(F.sum("_n"), zero()).alias("model_rows"),
        F.coalesce(F.sum(F.when(F.col("r") == 1, F.col("_n"))), zero()).alias("rows_r1"),
        F.max("r").alias("max_r"),
        F.coalesce(F.sum(F.when(F.col("_has").isNull(), F.col("_n"))), zero()).alias("unclassed_rows"),
        F.coalesce(F.sum(F.when(F.col("_cp") == 0.0, F.col("_n"))), zero()).alias("zero_class_rows"),
        F.coalesce(F.sum("_p"), F.lit(0.0)).alias("p_sum"),
    )
    return agg.select(
        F.lit(int(n_total)).cast("bigint").alias("n_total"),
        "model_rows",
        "rows_r1",
        probs.agg(F.count(F.lit(1))).scalar().alias("classes"),
        "max_r",
        "unclassed_rows",
        "zero_class_rows",
        "p_sum",
    )


def unclassed_ngrams(halves: DataFrame, probs: DataFrame) -> DataFrame:
    """``(ngram, c0, c1, r)`` with ``r > 0`` and no pooled class equal to r."""
    freq = halves.select("ngram", "c0", "c1", (F.col("c0") + F.col("c1")).alias("r")).where(F.col("r") > 0)
    marked = attach_probability(freq, probs.select("r", F.lit(1.0).alias("p")))
    return marked.where("p = 0").select("ngram", "c0", "c1", "r")


def frequent_ngrams_top(scored: DataFrame, top: int = 100) -> DataFrame:
    """``(rank, ngram, r, p)``: the ``top`` most frequent n-grams, ties by n-gram bytes."""
    order = [F.col("r").desc(), F.col("ngram").asc()]
    best = scored.orderBy(*order).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint")).select(
        "rank", "ngram", "r", "p"
    )


def half_balance_check(halves: DataFrame, stats: DataFrame) -> DataFrame:
    """One row per half: its total, class mass, held-out mass, the other half's total, ok."""
    totals = halves.agg(
        F.coalesce(F.sum("c0"), zero()).alias("t0"),
        F.coalesce(F.sum("c1"), zero()).alias("t1"),
    )
    per = stats.groupBy("half").agg(
        F.sum(F.col("r") * F.col("n_r")).alias("class_mass"),
        F.sum("t_r").alias("held_out"),
    )
    halves_df = halves.sparkSession.range(2).select(F.col("id").cast("int").alias("half"))
    t0 = totals.select("t0").scalar()
    t1 = totals.select("t1").scalar()
    rows = halves_df.join(F.broadcast(per), "half", "left").select(
        "half",
        F.when(F.col("half") == 0, t0).otherwise(t1).alias("half_total"),
        F.coalesce("class_mass", zero()).alias("class_mass"),
        F.coalesce("held_out", zero()).alias("held_out"),
        F.when(F.col("half") == 0, t1).otherwise(t0).alias("other_total"),
    )
    return rows.withColumn(
        "ok", (F.col("class_mass") == F.col("half_total")) & (F.col("held_out") <= F.col("other_total"))
    )
