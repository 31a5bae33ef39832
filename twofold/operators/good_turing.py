"""Simple Good-Turing estimates (Gale and Sampson, 1995): a positive score for every n-gram that occurs.

The share of the n-grams seen once is left for those never seen. The count r of the
others is lowered to r*: by the counts of counts themselves while these are dense,
and by a line through their logarithms from the first count on where both agree or
the next count is missing.

The table of counts has one row per distinct count, fewer than ``sqrt(2N)`` of them,
so its windows run in one task by design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def adjusted_counts(freq: DataFrame) -> DataFrame:
    """``(r, n_r, r_star, p, unseen)`` for each count r > 0 of ``freq`` (ngram, r).

    ``p`` is the probability of one n-gram with this count, and ``unseen`` the share that
    is left for all n-grams without a record, the same in every row.
    """
    classes = freq.where("r > 0").groupBy("r").agg(F.count(F.lit(1)).cast("double").alias("n_r"))
    by_count, everything = Window.orderBy("r"), Window.partitionBy()
    r, n = F.col("r").cast("double"), F.col("n_r")
    lower, higher = F.coalesce(F.lag("r").over(by_count), F.lit(0)), F.lead("r").over(by_count)
    ahead = F.when(higher == F.col("r") + 1, F.lead("n_r").over(by_count)).otherwise(F.lit(0.0))
    spread = F.coalesce(higher, 2 * F.col("r") - lower) - lower
    rows = classes.select("r", "n_r", ahead.alias("ahead"), F.log(2 * n / spread).alias("log_z"), F.log(r).alias("log_r"))
    slope = F.coalesce(F.regr_slope("log_z", "log_r").over(everything), F.lit(-1.0))
    turing = (r + 1) * F.col("ahead") / n
    error = (r + 1) / n * F.sqrt(F.col("ahead") * (1 + F.col("ahead") / n))
    rows = rows.withColumn("line", r * F.pow(1 + 1 / r, slope + 1)).withColumn("turing", turing)
    agrees = (F.col("ahead") == 0) | (F.abs(F.col("turing") - F.col("line")) <= 1.65 * error)
    rows = rows.withColumn("switch", F.min(F.when(agrees, F.col("r"))).over(everything))
    rows = rows.withColumn("r_star", F.when(F.col("r") < F.col("switch"), F.col("turing")).otherwise(F.col("line")))
    once = F.coalesce(F.sum(F.when(F.col("r") == 1, n)).over(everything), F.lit(0.0))
    rows = rows.withColumn("unseen", once / F.sum(r * n).over(everything)).withColumn("mass", F.sum(n * F.col("r_star")).over(everything))
    return rows.select("r", n.cast("bigint").alias("n_r"), "r_star", ((1 - F.col("unseen")) * F.col("r_star") / F.col("mass")).alias("p"), "unseen")
