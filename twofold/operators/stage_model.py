"""Model steps that start from a run's stored stage files.

A run's half-count file may list the same n-gram text on several lines (a
re-listed part file, or two reducers); each distinct line position is one
entry.  Class statistics count entries, exactly as the legacy job counted
the lines it read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twofold.operators import counts, estimate
from twofold.operators.context import extract_context, sort_model
from twofold.sources.stage import CLASS_PROBS, HALF_COUNTS, SCORED, scan_stage


def first_run(stage_lines: DataFrame) -> Column:
    """The smallest run id present, as a scalar subquery."""
    return stage_lines.agg(F.min("run_id")).scalar()


def run_entries(stage_lines: DataFrame, run_id: str | Column) -> DataFrame:
    """``(part_file, line_no, ngram, c0, c1)``: the run's well-formed half-count lines."""
    return scan_stage(stage_lines, HALF_COUNTS, run_id).drop("run_id")


def entry_class_stats(entries: DataFrame) -> DataFrame:
    """Per-half class statistics over entries (``ngram`` text is not grouped)."""
    unpivoted = entries.select(F.expr("stack(2, 0, c0, c1, 1, c1, c0) AS (half, r, other)")).where(F.col("r") != 0)
    return counts.class_stats(unpivoted.select(F.col("half").cast("int").alias("half"), "r", "other"))


def estimate_classes(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(stats, classes)``: per-half statistics and ``(r, t_r, n_r, p)`` pooled."""
    stats = entry_class_stats(entries)
    n_total = entries.agg(F.coalesce(F.sum(F.col("c0") + F.col("c1")), F.lit(0).cast("bigint"))).scalar()
    pooled = counts.pool_class_stats(stats)
    probs = estimate.deleted_estimate(pooled, n_total)
    return stats, pooled.join(probs, "r")


def stored_class_probs(stage_lines: DataFrame, run_id: str | Column) -> DataFrame:
    """``(r, p)`` from the run's class-probability lines, one value per class.

    Non-finite values are dropped; repeated positions count once.  If one
    class still has two different values the job fails.
    """
    rows = scan_stage(stage_lines, CLASS_PROBS, run_id).where(~F.isnan("p") & (F.abs("p") != F.lit(float("inf"))))
    per = rows.groupBy("r").agg(F.min("p").alias("_lo"), F.max("p").alias("_hi"))
    clash = F.raise_error(F.concat(F.lit("class "), F.col("r").cast("string"), F.lit(" has two probabilities")))
    return per.select("r", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(clash.cast("double")).alias("p"))


def score_entries(entries: DataFrame, probs: DataFrame, class_rows: int | None = None) -> DataFrame:
    """Each entry with the probability of the class equal to ``c0 + c1`` (else 0.0)."""
    freq = entries.select("part_file", "line_no", "ngram", (F.col("c0") + F.col("c1")).alias("r"))
    return estimate.attach_probability(freq, probs, class_rows=class_rows)


def ordered_entries(scored: DataFrame) -> DataFrame:
    """``(ngram, w1, w2, p)`` per scored entry of two or more words, in model order."""
    return sort_model(extract_context(scored).select("ngram", "w1", "w2", "p"))


def merge_half_counts(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Add two half-count tables n-gram by n-gram; a missing side counts 0."""
    zero = F.lit(0).cast("bigint")
    p = prior.groupBy("ngram").agg(F.sum("c0").alias("p0"), F.sum("c1").alias("p1"))
    n = new.groupBy("ngram").agg(F.sum("c0").alias("n0"), F.sum("c1").alias("n1"))
    return p.join(n, "ngram", "full").select(
        "ngram",
        (F.coalesce("p0", zero) + F.coalesce("n0", zero)).alias("c0"),
        (F.coalesce("p1", zero) + F.coalesce("n1", zero)).alias("c1"),
    )


def old_scores(stage_lines: DataFrame, run_id: str | Column) -> DataFrame:
    """``(ngram, old_p)``: a run's scored n-grams of two or more words, largest p per text."""
    scored = scan_stage(stage_lines, SCORED, run_id)
    return extract_context(scored).groupBy("ngram").agg(F.max("p").alias("old_p"))


def model_diff(old: DataFrame, model: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """``(ngram, old_p, new_p, status)``: added, removed, changed or same."""
    new = model.select("ngram", F.col("p").alias("new_p"))
    both = old.join(new, "ngram", "full")
    differs = F.abs(F.col("old_p") - F.col("new_p")) > F.lit(rel_tol) * F.greatest(F.abs("old_p"), F.abs("new_p"))
    status = (
        F.when(F.col("old_p").isNull(), F.lit("added"))
        .when(F.col("new_p").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return both.select("ngram", "old_p", "new_p", status.alias("status"))
