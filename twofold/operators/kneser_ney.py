"""Interpolated Kneser-Ney estimates for three words, backing off to two and to one.

A word's weight after a shorter context is the number of different words it follows
there, not how often it occurs. What the discount takes from the words seen in a
context is spread over all words by the next shorter one, so the scores of all known
words sum to 1 in every context, whether they were seen there or not.

A few contexts and words hold a large share of the rows. All joins are plain equi-joins
without an aggregate on the same key above them, which lets adaptive execution split
their partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twofold.functions.text import context_parts
from twofold.session import materialize


def trigram_counts(records: DataFrame) -> DataFrame:
    """``(w1, w2, w3, c)`` of valid records whose n-gram has exactly three parts and occurs."""
    parts = records.select(context_parts("ngram").alias("w"), "match_count").where((F.size("w") == 3) & (F.col("match_count") > 0))
    return parts.groupBy(*(F.get("w", F.lit(i)).alias(f"w{i + 1}") for i in range(3))).agg(F.sum("match_count").alias("c"))


def _discount(counts: DataFrame, column: str) -> Column:
    """``n1 / (n1 + 2 n2)`` from how many counts are 1 and 2; 0 if none is 1."""
    once, twice = F.count_if(F.col(column) == 1), F.count_if(F.col(column) == 2)
    return counts.agg(F.coalesce(F.try_divide(once.cast("double"), once + 2 * twice), F.lit(0.0))).scalar()


@dataclass
class BackoffModel:
    """All that scoring any known word in any context needs.

    ``model`` has (w1, w2, w3, p) for trigrams that occur. ``contexts`` (w1, w2, left) and
    ``middles`` (w2, left) have the share of a context that goes to the shorter one,
    ``pairs`` (w2, w3, p) the scores after one word, and ``words`` (w3, p) those after none.
    """

    model: DataFrame
    contexts: DataFrame
    pairs: DataFrame
    middles: DataFrame
    words: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return dict(self.__dict__)


def estimate(trigrams: DataFrame) -> BackoffModel:
    """The model of ``trigrams`` (w1, w2, w3, c), one row each. Words match byte for byte."""
    trigrams = materialize(trigrams)
    followed = materialize(trigrams.groupBy("w2", "w3").agg(F.count(F.lit(1)).alias("n")))
    d3, d2 = _discount(trigrams, "c"), _discount(followed, "n")

    words = followed.groupBy("w3").agg(F.count(F.lit(1)).alias("u"))
    words = words.select("w3", (F.col("u") / followed.agg(F.count(F.lit(1)).cast("double")).scalar()).alias("p"))

    # Sums are 64-bit; the shares are taken as doubles.
    middles = followed.groupBy("w2").agg(F.sum("n").cast("double").alias("total"), F.count(F.lit(1)).alias("k"))
    middles = middles.select("w2", "total", (d2 * F.col("k") / F.col("total")).alias("left"))
    pairs = followed.join(words, "w3").join(middles, "w2")
    pairs = materialize(pairs.select("w2", "w3", (F.greatest(F.col("n") - d2, F.lit(0.0)) / F.col("total") + F.col("left") * F.col("p")).alias("p")))

    contexts = trigrams.groupBy("w1", "w2").agg(F.sum("c").cast("double").alias("total"), F.count(F.lit(1)).alias("k"))
    contexts = contexts.select("w1", "w2", "total", (d3 * F.col("k") / F.col("total")).alias("left"))
    model = trigrams.join(pairs, ["w2", "w3"]).join(contexts, ["w1", "w2"])
    p = F.greatest(F.col("c") - d3, F.lit(0.0)) / F.col("total") + F.col("left") * F.col("p")
    return BackoffModel(model.select("w1", "w2", "w3", p.alias("p")), contexts.drop("total"), pairs, middles.drop("total"), words)


def score_words(asked: DataFrame, known: BackoffModel) -> DataFrame:
    """``asked`` (w1, w2, w3 and any other columns) with the score ``p`` of w3 after w1 and w2.

    The longest known part of the context counts; a word that no trigram ends in scores 0.
    """
    after_none = known.words.withColumnRenamed("p", "_p1")
    after_one = known.pairs.withColumnRenamed("p", "_p2")
    after_two = known.model.withColumnRenamed("p", "_p3")
    found = asked.join(after_none, "w3", "left").join(after_one, ["w2", "w3"], "left").join(after_two, ["w1", "w2", "w3"], "left")
    found = found.join(known.middles.withColumnRenamed("left", "_l2"), "w2", "left").join(known.contexts.withColumnRenamed("left", "_l3"), ["w1", "w2"], "left")
    one = F.coalesce("_p2", F.coalesce("_l2", F.lit(1.0)) * F.col("_p1"))
    two = F.coalesce("_p3", F.coalesce("_l3", F.lit(1.0)) * one, F.lit(0.0))
    return found.select(*asked.columns, two.alias("p"))
