"""Class probabilities and their assignment to n-grams.

Deleted estimation gives one probability per class r, the count an n-gram
has in the whole corpus:

    p(r) = ((T_r^0 + T_r^1) / (N_r^0 + N_r^1)) / N

computed as doubles in exactly that order.  Scores sit near 1/N, so the
order of the divisions matters for bit-equal results and no rounding is
applied.  The one-direction held-out estimate uses a single half's T and N_r.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The class table has one row per distinct positive count.  k distinct
# positive counts add up to at least k(k+1)/2 <= N, so k < sqrt(2N): about
# 1.4 million rows at N = 10^12.  Below this many rows it is broadcast to the
# n-gram side; above it the join splits hot classes from the rest.
BROADCAST_CLASS_ROWS = 2_000_000
# A class is hot when more than 1/(HOT_FACTOR * shuffle partitions) of the
# n-grams have its count; there are at most HOT_FACTOR * partitions of them.
HOT_FACTOR = 4


def _n_total_column(n_total: DataFrame | Column | int) -> Column:
    if isinstance(n_total, DataFrame):
        return n_total.select(F.col("n_total")).scalar()
    if isinstance(n_total, Column):
        return n_total
    return F.lit(int(n_total)).cast("bigint")


def class_probability(t_r: Column, n_r: Column, n_total: Column) -> Column:
    """``(t_r / n_r) / n_total`` in this order; 0.0 when a divisor is 0 or the class is missing."""
    per_class = F.try_divide(t_r.cast("double"), n_r.cast("double"))
    return F.coalesce(F.try_divide(per_class, n_total.cast("double")), F.lit(0.0))


def deleted_estimate(pooled: DataFrame, n_total: DataFrame | Column | int) -> DataFrame:
    """``(r, p)`` from pooled class statistics; 0.0 when ``n_r`` or N is 0.

    ``n_total`` may be a one-row DataFrame (used as a scalar subquery), a
    column or a number.
    """
    n = _n_total_column(n_total)
    return pooled.select("r", class_probability(F.col("t_r"), F.col("n_r"), n).alias("p"))


def held_out_estimate(stats: DataFrame, n_total: DataFrame | Column | int) -> DataFrame:
    """``(half, r, p)``: one-direction estimate for each half's own classes."""
    n = _n_total_column(n_total)
    return stats.select("half", "r", class_probability(F.col("t_r"), F.col("n_r"), n).alias("p"))


def attach_probability(
    freq: DataFrame,
    probs: DataFrame,
    class_rows: int | None = None,
    broadcast_rows: int = BROADCAST_CLASS_ROWS,
    hot_factor: int = HOT_FACTOR,
) -> DataFrame:
    """Every row of ``freq`` with ``p`` of the class equal to its ``r``, else 0.0.

    A many-to-one left join on ``r``: one output row per input row, and
    classes no n-gram matches give nothing.  Most n-grams share r = 1, so a
    plain shuffle on r would put most of the corpus in one task.  The class
    table is broadcast when it has at most ``broadcast_rows`` rows
    (``class_rows`` if the caller knows it, else counted here).  Beyond that
    the counts that many n-grams share (hot, see ``HOT_FACTOR``; a bounded
    number) are looked up in a broadcast table and the n-grams stay where
    they are; only the other n-grams are shuffled on r, and no r holds more
    than a fraction of one task's share of them.
    """
    probs = probs.select("r", "p")
    if class_rows is None:
        class_rows = probs.count()
    cols = [c for c in freq.columns if c != "r"]
    if class_rows <= broadcast_rows:
        joined = freq.join(F.broadcast(probs), "r", "left")
        return joined.select(*cols, "r", F.coalesce(F.col("p"), F.lit(0.0)).alias("p"))
    parts = int(freq.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_r = freq.groupBy("r").agg(F.count(F.lit(1)).alias("_n"))
    total = per_r.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("double")).scalar()
    hot_r = per_r.where(F.col("_n").cast("double") * F.lit(float(hot_factor * parts)) > total).select("r")
    hot_p = probs.join(F.broadcast(hot_r), "r")
    hot = hot_r.join(hot_p, "r", "left").select("r", "p", F.lit(True).alias("_hot"))
    marked = freq.join(F.broadcast(hot), "r", "left")
    hot_rows = marked.where(F.col("_hot").isNotNull()).select(*cols, "r", "p")
    cold = marked.where(F.col("_hot").isNull()).select(*cols, "r").join(probs, "r", "left")
    joined = hot_rows.unionByName(cold.select(*cols, "r", "p"))
    return joined.select(*cols, "r", F.coalesce(F.col("p"), F.lit(0.0)).alias("p"))


def estimator_comparison(probs: DataFrame, held_out: DataFrame) -> DataFrame:
    """``(r, p_pooled, p_half0, p_half1)``; a half without class r gives null."""
    per_half = held_out.groupBy("r").agg(
        F.max(F.when(F.col("half") == 0, F.col("p"))).alias("p_half0"),
        F.max(F.when(F.col("half") == 1, F.col("p"))).alias("p_half1"),
    )
    return probs.select("r", F.col("p").alias("p_pooled")).join(per_half, "r", "left")
