"""Model health day by day, as the records load, without recounting.

For every UTC day with rows, the model built from all valid records loaded
up to the end of that day is summarised as :func:`model_summary` does.

Nothing is rebuilt per day.  Each n-gram's half counts are carried from
day to day by a running sum over its per-day totals; every day on which an
n-gram's counts change moves it from one count to another.  Those moves are
summed per count and day.  A day's summary then follows from the day before
and from the counts that changed, so the work grows with the changes, not
with the number of days that a count stays as it is.

Shuffles: one on ``(ngram, day)`` with map-side combining (a hot n-gram
arrives as one partial row per task and day), one on ``ngram`` over the
per-day rows for the running sum, and small ones over the moves.
The per-day states are checkpointed once, since both kinds of moves read
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twofold.functions.text import word_count
from twofold.session import materialize

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def daily_states(split: DataFrame) -> DataFrame:
    """``(ngram, day, c0, c1, p0, p1, first, multi)`` per n-gram and day it changed.

    ``c0, c1`` are its half counts at the end of ``day``, ``p0, p1`` before
    it, ``first`` marks its first day, and ``multi`` n-grams of two or more
    words.  ``split`` is ``(ngram, cnt, half, day)``.
    """
    per_day = split.groupBy("ngram", "day").agg(
        F.coalesce(F.sum(F.when(F.col("half") == 0, F.col("cnt"))), F.lit(0).cast("bigint")).alias("a0"),
        F.coalesce(F.sum(F.when(F.col("half") == 1, F.col("cnt"))), F.lit(0).cast("bigint")).alias("a1"),
    )
    w = Window.partitionBy("ngram").orderBy("day")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "ngram",
        "day",
        F.sum("a0").over(running).alias("c0"),
        F.sum("a1").over(running).alias("c1"),
        "a0",
        "a1",
        F.lag("day").over(w).isNull().alias("first"),
    ).select(
        "ngram",
        "day",
        "c0",
        "c1",
        (F.col("c0") - F.col("a0")).alias("p0"),
        (F.col("c1") - F.col("a1")).alias("p1"),
        "first",
        (word_count("ngram") >= 2).alias("multi"),
    )


def _moves(states: DataFrame, entries: list[tuple[Column, ...]], names: list[str]) -> DataFrame:
    """Explode each state row into the given signed entries, dropping null ones."""
    structs = [F.struct(*[c.alias(n) for c, n in zip(e, names)]) for e in entries]
    return states.select("day", F.explode(F.array(*structs)).alias("m")).select("day", "m.*").where(F.col(names[0]).isNotNull())


def class_moves(states: DataFrame) -> DataFrame:
    """``(day, r, dn, dt)``: per-day change of each class's size and held-out mass, both halves pooled."""
    entries = []
    for cur, cur_o, prev, prev_o in [("c0", "c1", "p0", "p1"), ("c1", "c0", "p1", "p0")]:
        entries.append((F.when(F.col(cur) != 0, F.col(cur)), F.lit(1).cast("bigint"), F.col(cur_o)))
        entries.append(
            (F.when(~F.col("first") & (F.col(prev) != 0), F.col(prev)), F.lit(-1).cast("bigint"), -F.col(prev_o))
        )
    moved = states.where(F.col("first") | (F.col("c0") != F.col("p0")) | (F.col("c1") != F.col("p1")))
    return (
        _moves(moved, entries, ["r", "dn", "dt"])
        .groupBy("day", "r")
        .agg(F.sum("dn").alias("dn"), F.sum("dt").alias("dt"))
    )


def bucket_moves(states: DataFrame) -> DataFrame:
    """``(day, r, dm)``: per-day change of the number of model rows with whole count r."""
    r_now = F.col("c0") + F.col("c1")
    r_before = F.col("p0") + F.col("p1")
    entries = [
        (r_now, F.lit(1).cast("bigint")),
        (F.when(~F.col("first"), r_before), F.lit(-1).cast("bigint")),
    ]
    moved = states.where(F.col("multi") & (F.col("first") | (r_now != r_before)))
    return _moves(moved, entries, ["r", "dm"]).groupBy("day", "r").agg(F.sum("dm").alias("dm"))


def count_shares(moves: DataFrame) -> DataFrame:
    """What each count r adds to the summary, at the end of every day on which it changed.

    ``moves`` is ``(day, r, dn, dt, dm)``. Every column but ``day``, ``r`` and ``top_r``
    adds up over the counts; ``mass`` is the sum of p times the corpus total.
    """
    running = Window.partitionBy("r").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = moves.select("day", "r", *[F.sum(f"d{c}").over(running).alias(c) for c in ("n", "t", "m")])
    r, n, t, m = (F.col(c) for c in ("r", "n", "t", "m"))
    zero = F.lit(0).cast("bigint")
    return totals.select(
        "day",
        "r",
        F.when(m > 0, r).alias("top_r"),
        (r * n).alias("n_total"),
        m.alias("model_rows"),
        F.when(r == 1, m).otherwise(zero).alias("rows_r1"),
        (n > 0).cast("bigint").alias("classes"),
        F.when(n == 0, m).otherwise(zero).alias("unclassed_rows"),
        F.when((n > 0) & (t == 0), m).otherwise(zero).alias("zero_class_rows"),
        ((m > 0) & (t > 0)).cast("bigint").alias("scored_classes"),
        F.coalesce(F.try_divide(m.cast("double") * t.cast("double"), n.cast("double")), F.lit(0.0)).alias("mass"),
    )


def daily_model_summaries(records: DataFrame, split: DataFrame) -> DataFrame:
    """``(day, n_total, model_rows, rows_r1, classes, max_r, unclassed_rows, zero_class_rows, p_sum)``.

    ``records`` gives the days (every UTC day of ``loaded_at`` with rows);
    ``split`` is the valid records as ``(ngram, cnt, half, day)``. Records
    without a load time belong to no day and are left out.
    """
    days = records.select(utc_day(F.col("loaded_at")).alias("day")).where("day IS NOT NULL").distinct()
    # The per-day states feed both kinds of moves; keep them once in shared storage.
    states = materialize(daily_states(split.where("day IS NOT NULL")))
    moves = class_moves(states).unionByName(bucket_moves(states), allowMissingColumns=True)
    shares = count_shares(
        moves.groupBy("day", "r").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("dn", "dt", "dm")])
    )
    added = [c for c in shares.columns if c not in ("day", "r", "top_r")]
    before = Window.partitionBy("r").orderBy("day")
    changes = shares.select("day", "top_r", *[(F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0))).alias(c) for c in added])
    per_day = changes.groupBy("day").agg(F.max("top_r").alias("top_r"), *[F.sum(c).alias(c) for c in added])
    # One row a day. An n-gram's count never falls, so neither does the largest.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = days.join(per_day, "day", "left").select(
        "day", F.max("top_r").over(so_far).alias("max_r"), *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in added]
    )
    return summary.select(
        "day",
        "n_total",
        "model_rows",
        "rows_r1",
        "classes",
        "max_r",
        "unclassed_rows",
        "zero_class_rows",
        F.when(F.col("scored_classes") > 0, F.col("mass") / F.col("n_total")).otherwise(F.lit(0.0)).alias("p_sum"),
    )
