"""One-pass approximate summaries of the corpus.

All three are mergeable sketches that Spark combines per map task before
the shuffle: HyperLogLog for distinct n-grams, Greenwald-Khanna quantiles
for the count distribution, and Misra-Gries counters for heavy hitters.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.session import materialize

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_ngrams(valid: DataFrame, lg_config_k: int = 17) -> DataFrame:
    """``(distinct_estimate, exact_known)`` from a mergeable HyperLogLog sketch.

    Each task builds one Apache DataSketches HLL sketch of 2^lg_config_k
    buckets (64 KiB at the default), and the sketches are unioned.  The
    relative standard error is about 1.04 / sqrt(2^17) = 0.29%, so a 3%
    bound holds with ten standard errors of margin.  The sketch is one
    binary aggregation buffer, which makes it several times cheaper per row
    than ``approx_count_distinct``, whose registers are separate buffer
    fields.
    """
    sketch = F.hll_sketch_agg("ngram", lg_config_k)
    return valid.agg(F.hll_sketch_estimate(sketch).cast("double").alias("distinct_estimate")).withColumn(
        "exact_known", F.lit(False)
    )


def approx_count_quantiles(freq: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """``(q, r_q)`` over whole-corpus counts ``r > 0``; rank error at most ``n / accuracy``."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = freq.where(F.col("r") > 0).agg(F.percentile_approx("r", qs, accuracy).alias("_v"))
    return est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("r_q"))).alias("_z")).select(
        F.col("_z.q").alias("q"), F.col("_z.r_q").cast("bigint").alias("r_q")
    )


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count from all."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _partition_summary(k: int):
    def summarize(batches):
        parts, held, total = [], 0, 0
        acc = pd.Series(dtype="int64")
        for pdf in batches:
            part = pdf.groupby("ngram", sort=False)["match_count"].sum()
            total += int(part.sum())
            parts.append(part)
            held += len(part)
            if held > 4 * k:
                acc = _misra_gries(pd.concat([acc, *parts]).groupby(level=0, sort=False).sum(), k)
                parts, held = [], len(acc)
        acc = _misra_gries(pd.concat([acc, *parts]).groupby(level=0, sort=False).sum(), k)
        if len(acc):
            yield pd.DataFrame({"ngram": acc.index.astype(object), "cnt": acc.to_numpy().astype("int64")})
        yield pd.DataFrame({"ngram": pd.Series([None], dtype=object), "cnt": [total]})

    return summarize


def approx_heavy_hitters(valid: DataFrame, share: float = 0.001, counters: int = 20_000) -> DataFrame:
    """``(ngram, r_estimate)`` for n-grams holding at least ``share`` of the corpus.

    Each task summarises its records into at most ``counters`` Misra-Gries
    counters; the summaries are added n-gram by n-gram.  A merged estimate
    lies in ``[r - N / (counters + 1), r]``, so with the default 20,000
    counters the error is at most 0.00005 N.  An n-gram is reported when its
    estimate reaches ``share * N`` minus that error: every n-gram at or above
    the share is found, and none below 0.95 of it.  Per-batch sums are
    buffered and compacted only when they hold more than 4 x counters
    n-grams, so each row is aligned against the counters a bounded number
    of times.  Only the summaries, not the records, are shuffled.  Each task
    adds its share of N in a row without an n-gram, so the records are read once.
    """
    rows = valid.select("ngram", "match_count")
    summaries = rows.mapInPandas(_partition_summary(counters), "ngram string, cnt bigint")
    merged = materialize(summaries.groupBy("ngram").agg(F.sum("cnt").alias("_est")))
    total = merged.where("ngram is null").agg(F.coalesce(F.sum("_est"), F.lit(0))).first()[0]
    floor = F.lit(total * share - total / (counters + 1))
    return merged.where(F.col("ngram").isNotNull() & (F.col("_est") >= floor) & (F.col("_est") > 0)).select(
        "ngram", F.col("_est").cast("double").alias("r_estimate")
    )
