"""Whole phrases that continue a two-word context.

The best phrase of n words starts with a word whose new context has the best phrase of
n - 1 words, weighed by the word's own score. So the phrases of each length follow from
those one word shorter with one join, and there is one row per context throughout,
however many phrases are possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.operators.context import CONTEXT
from twofold.session import materialize


def best_phrases(model: DataFrame, n: int = 3) -> DataFrame:
    """``(w1, w2, words, phrase, p)``: the longest phrases of up to ``n`` words, of these the most probable one.

    ``model`` has (w1, w2, w3, p); each word of a phrase follows the two words before it in
    some row. ``p`` is the product of these rows' scores.
    """
    if n < 1:
        raise ValueError("a phrase has at least one word")
    rows = materialize(model.select("w1", "w2", "w3", "p"))
    best = F.max_by(F.struct("phrase", "p"), F.struct("p", "phrase")).alias("best")
    found, longest = None, None
    for words in range(1, n + 1):
        if found is None:
            longer = rows.withColumn("phrase", F.col("w3"))
        else:
            ahead = found.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("best.phrase").alias("_rest"), F.col("best.p").alias("_p"))
            longer = rows.join(ahead, ["w2", "w3"]).withColumn("phrase", F.concat_ws(" ", "w3", "_rest")).withColumn("p", F.col("p") * F.col("_p"))
        found = materialize(longer.groupBy(*CONTEXT).agg(best))
        level = found.withColumn("words", F.lit(words))
        longest = level if longest is None else longest.unionByName(level)
    top = longest.groupBy(*CONTEXT).agg(F.max_by(F.struct("words", "best"), "words").alias("top"))
    return top.select(*CONTEXT, "top.words", "top.best.phrase", "top.best.p")


def complete_phrases(requests: DataFrame, model: DataFrame, n: int = 3) -> DataFrame:
    """``(request_id, words, phrase, p)``: each request's best phrase; 0 words and nulls if nothing is known to follow."""
    asked = requests.select("request_id", *CONTEXT)
    found = asked.join(best_phrases(model, n), CONTEXT, "left")
    return found.select("request_id", F.coalesce("words", F.lit(0)).alias("words"), "phrase", "p")
