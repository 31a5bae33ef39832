"""The legacy five-job Hadoop pipeline's output, reproduced with its quirks.

The default model fixes the legacy job's defects; this module keeps them,
for users who must match files the legacy job produced:

* counts are parsed as Java ``int`` (an optional sign, ASCII digits, 32-bit
  range), so negative counts pass and every per-n-gram and per-class sum
  wraps at 32 bits; N adds the wrapped per-n-gram totals as a long;
* the half of a line is its position in its shard;
* pooling is defeated: a class found in both halves takes one half's
  ``T/N_r`` (``last_half``; the later line of the sorted class file);
* the join on the whole count only works for counts in the boxed-``Long``
  cache, -128 to 127; outside it the probability row is taken to arrive
  after the n-grams, so they score 0.0;
* the final order is the byte order of the text key ``w1 w2 (1-p)``, with
  ``1-p`` printed the Java way, then of the n-gram; each output line is the
  n-gram and its score text re-split on the two characters ``/t``.

Lines the legacy job cannot get through (fewer than three fields, a count
that is not a Java int, an n-gram holding a line break that would split the
text stages) are left out here; the legacy job stops at them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twofold.functions.text import context_parts, has_line_break, java_double_text, tab_fields
from twofold.operators.estimate import attach_probability
from twofold.sources.model_text import number_rows

# Java's Integer.parseInt on ASCII input: an optional sign, then digits.
JAVA_INT_PATTERN = r"\A[+-]?[0-9]+\z"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
# Long.valueOf returns one shared object for each value in this range, so
# only these counts compare equal by reference in the join's key.
BOXED_CACHE_LOW, BOXED_CACHE_HIGH = -128, 127


def java_int(text: Column) -> Column:
    """``text`` as ``Integer.parseInt`` reads it (bigint), or null if it would throw."""
    as_long = text.try_cast("bigint")
    ok = text.rlike(JAVA_INT_PATTERN) & as_long.between(INT_MIN, INT_MAX)
    return F.when(F.coalesce(ok, F.lit(False)), as_long)


def wrap_int32(x: Column) -> Column:
    """A long reduced to the value a Java ``int`` holding the same sum would have."""
    return F.pmod(x + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)


def counts_by_half(lines: DataFrame) -> DataFrame:
    """``(ngram, a, b)`` per line: its contribution to half 0 and half 1.

    ``a`` and ``b`` are null on a line the legacy job cannot read.  Such lines
    are marked, not filtered, so that the parsing expressions are evaluated
    once per line: a filter here would be pushed below the projection and
    repeat them.
    """
    f = tab_fields("line")
    fields = lines.select(
        F.get(f, 0).alias("ngram"),
        F.when(F.size(f) >= 3, java_int(F.get(f, 2))).alias("_cnt"),
        (F.pmod(F.col("line_no"), F.lit(2)) == 0).alias("_even"),
    )
    cnt, zero = F.when(~has_line_break("ngram"), F.col("_cnt")), F.lit(0).cast("bigint")
    a, b = F.when(F.col("_even"), cnt), F.when(~F.col("_even"), cnt)
    known = cnt.isNotNull()
    return fields.select("ngram", F.when(known, F.coalesce(a, zero)).alias("a"), F.when(known, F.coalesce(b, zero)).alias("b"))


def wrapped_half_counts(by_half: DataFrame) -> DataFrame:
    """``(ngram, c0, c1, n_part)``: 32-bit wrapped half sums and the n-gram's share of N.

    N-grams with no readable line are dropped after the aggregation.
    """
    sums = (
        by_half.groupBy("ngram")
        .agg(F.sum("a").alias("s0"), F.sum("b").alias("s1"), F.count("a").alias("_used"))
        .where(F.col("_used") > 0)
    )
    c0, c1 = wrap_int32(F.col("s0")), wrap_int32(F.col("s1"))
    return sums.select("ngram", c0.alias("c0"), c1.alias("c1")).withColumn(
        "n_part", wrap_int32(F.col("c0") + F.col("c1"))
    )


def wrapped_class_stats(halves: DataFrame) -> DataFrame:
    """``(half, r, t_r, n_r)`` with 32-bit wrapped sums; negative classes are kept."""
    unpivoted = halves.select(F.expr("stack(2, 0, c0, c1, 1, c1, c0) AS (half, r, other)")).where(F.col("r") != 0)
    return unpivoted.groupBy("half", "r").agg(
        wrap_int32(F.sum("other")).alias("t_r"), wrap_int32(F.count(F.lit(1))).alias("n_r")
    )


def _java_divide(num: Column, den: Column) -> Column:
    """Java double division: x/0 is +-Infinity, 0/0 is NaN (Spark's ANSI ``/`` raises)."""
    inf = F.lit(float("inf"))
    by_zero = F.when(num > 0, inf).when(num < 0, -inf).otherwise(F.lit(float("nan")))
    return F.when(den == 0, by_zero).otherwise(F.try_divide(num, den))


def last_half_probs(stats: DataFrame, n_total: Column, last_half: int = 1) -> DataFrame:
    """``(r, p)``: per class, ``T/N_r/N`` of ``last_half`` when both halves have it."""
    pick = F.max_by(F.struct("t_r", "n_r"), F.when(F.col("half") == last_half, 1).otherwise(0))
    chosen = stats.groupBy("r").agg(pick.alias("s"))
    t, n = F.col("s.t_r").cast("double"), F.col("s.n_r").cast("double")
    p = F.when(n == 0, F.lit(0.0)).otherwise(_java_divide(t / n, n_total.cast("double")))
    return chosen.select("r", p.alias("p"))


def join_by_boxed_key(halves: DataFrame, probs: DataFrame) -> DataFrame:
    """``(ngram, p_text)``: each n-gram's class score, looked up by ``c0 + c1``.

    The lookup only succeeds inside the boxed-``Long`` cache; elsewhere, and
    for counts without a class, the score is ``0.0``.  The class table is
    joined as in the default model: broadcast when its row count allows,
    else with the crowded classes (r = 1 above all) looked up by broadcast.
    """
    freq = halves.select("ngram", (F.col("c0") + F.col("c1")).alias("r"))
    scored = attach_probability(freq, probs)
    in_cache = F.col("r").between(BOXED_CACHE_LOW, BOXED_CACHE_HIGH)
    p = F.when(in_cache, F.col("p")).otherwise(F.lit(0.0))
    return scored.select("ngram", java_double_text(p).alias("p_text"))


def output_rows(scored: DataFrame) -> DataFrame:
    """``(position, ngram, p)`` of n-grams with two or more words, as the legacy job writes them.

    ``ngram`` and ``p`` are the first two pieces of the scored line re-split on
    ``/t``, so an n-gram that holds these characters loses its score.
    """
    w = context_parts("ngram")
    key = F.concat_ws(" ", F.get(w, 0), F.get(w, 1), java_double_text(F.lit(1.0) - F.col("p_text").cast("double")))
    pieces = F.split(F.concat(F.col("ngram"), F.lit("/t"), F.col("p_text")), "/t", -1)
    written = scored.where(F.size(w) >= 2).select(key.alias("_key"), F.col("ngram").alias("_whole"), F.get(pieces, 0).alias("ngram"), F.get(pieces, 1).alias("p"))
    return number_rows(written.orderBy("_key", "_whole")).select("position", "ngram", "p")


def write_output(rows: DataFrame, path: str) -> None:
    """Write :func:`output_rows` as ``ngram<TAB>p`` text; the files in name order hold the lines in order.

    ``path`` must not exist. No n-gram holds a TAB or line break: the lines they
    come from could not be read otherwise.
    """
    rows.select(F.concat_ws("\t", "ngram", "p").alias("value")).write.mode("error").text(path)
