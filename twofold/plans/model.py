"""The whole estimation job as one chain of DataFrame steps.

    records -> split halves -> half counts -> class stats -> (pooled) class
    probabilities -> scores by whole count -> contexts -> ordered model

Two tables are computed once and kept: the half counts, which feed both the
class statistics and the scoring, and the class statistics, from which N
and the class table are read.  Keeping them (a reliable checkpoint in the
shared checkpoint folder by default) means the records are read and
shuffled once, a lost executor does not send Spark back to the records,
and the driver learns N and the class-table size before it plans the join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.operators.context import extract_context, order_model, sort_model
from twofold.operators.counts import (
    class_stats,
    half_counts,
    pool_class_stats,
    total_frequency,
    unpivot_halves,
)
from twofold.operators.estimate import attach_probability, deleted_estimate, held_out_estimate
from twofold.session import materialize, store

POOLED = "pooled"
HELD_OUT = "held_out"

MODEL_COLUMNS = ["ngram", "w1", "w2", "p"]


def keep(df: DataFrame, how: str = "checkpoint") -> DataFrame:
    """Compute a stage once: ``checkpoint`` (lineage cut), ``persist`` or ``none``."""
    if how == "checkpoint":
        return materialize(df)
    if how == "persist":
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    if how == "none":
        return df
    raise ValueError(f"unknown keep mode {how!r}")


@dataclass
class ModelStages:
    """Every stage of one model build; all but ``n_total`` are DataFrames."""

    halves: DataFrame
    stats: DataFrame
    n_total: int
    probs: DataFrame
    class_rows: int
    scored: DataFrame

    def rows(self) -> DataFrame:
        """``(ngram, w1, w2, p)``, unordered: for lookups and per-context aggregates."""
        return extract_context(self.scored).select(*MODEL_COLUMNS)

    def model(self) -> DataFrame:
        """``(ngram, w1, w2, p)`` in model order."""
        return sort_model(self.rows())

    def ranked(self) -> DataFrame:
        """``(ngram, w1, w2, p, rank)`` in model order."""
        return order_model(self.scored)


def class_probabilities(stats: DataFrame, n_total: int, estimator: str = POOLED, half: int = 0) -> DataFrame:
    """``(r, p)`` by the pooled deleted estimate or one half's held-out estimate."""
    if estimator == POOLED:
        return deleted_estimate(pool_class_stats(stats), n_total)
    if estimator == HELD_OUT:
        if half not in (0, 1):
            raise ValueError("half must be 0 or 1")
        return held_out_estimate(stats, n_total).where(F.col("half") == half).select("r", "p")
    raise ValueError(f"unknown estimator {estimator!r}")


def stages_from_halves(
    halves: DataFrame,
    estimator: str = POOLED,
    half: int = 0,
    keep_mode: str = "checkpoint",
    halves_stored: bool = False,
) -> ModelStages:
    """Estimate and score from half counts ``(ngram, c0, c1)``.

    ``halves_stored`` says the half counts are already a stored table (read
    from files), so they are not kept a second time.
    """
    if not halves_stored:
        halves = store(halves) if keep_mode == "checkpoint" else keep(halves, keep_mode)
    stats = keep(class_stats(unpivot_halves(halves)), keep_mode)
    # N, and the class-table size for the join, in one pass over the small class table.
    summary = stats.agg(
        F.coalesce(F.sum(F.col("r") * F.col("n_r")), F.lit(0).cast("bigint")).alias("n_total"),
        F.count_distinct("r").alias("pooled_rows"),
        F.count(F.when(F.col("half") == half, F.lit(1))).alias("half_rows"),
    ).first()
    n_total = int(summary["n_total"])
    probs = class_probabilities(stats, n_total, estimator, half)
    class_rows = int(summary["pooled_rows"] if estimator == POOLED else summary["half_rows"])
    scored = attach_probability(total_frequency(halves), probs, class_rows=class_rows)
    return ModelStages(halves, stats, n_total, probs, class_rows, scored)


def build_stages(split: DataFrame, estimator: str = POOLED, half: int = 0, keep_mode: str = "checkpoint") -> ModelStages:
    """All stages from split records ``(ngram, cnt, half)``."""
    return stages_from_halves(half_counts(split), estimator, half, keep_mode)


def build_model(split: DataFrame, estimator: str = POOLED, half: int = 0, keep_mode: str = "checkpoint") -> DataFrame:
    """Split records in, ordered prediction table ``(ngram, w1, w2, p)`` out."""
    return build_stages(split, estimator, half, keep_mode).model()
