"""The corpus over time and by its parts: moving shares of n-grams, and totals by every combination of columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twofold.functions.text import word_count


def year_trends(counts: DataFrame, span: int = 3) -> DataFrame:
    """``(ngram, year, occurrences, corpus, share)`` over the years from ``span`` before to ``span`` after.

    ``counts`` has one row (ngram, year, match_total) per n-gram and year. Windows go by
    the calendar, so missing years count as empty. The corpus totals have one row per
    year and are looked up by broadcast; an n-gram's window has one row per year, too.
    """
    if span < 0:
        raise ValueError("span must not be negative")
    near = Window.orderBy("year").rangeBetween(-span, span)
    dated = counts.where("year is not null").select("ngram", "year", "match_total")
    years = dated.groupBy("year").agg(F.sum("match_total").alias("total")).select("year", F.sum("total").over(near).alias("corpus"))
    moving = dated.select("ngram", "year", F.sum("match_total").over(near.partitionBy("ngram")).alias("occurrences"))
    share = F.try_divide(F.col("occurrences").cast("double"), F.col("corpus").cast("double"))
    return moving.join(F.broadcast(years), "year").select("ngram", "year", "occurrences", "corpus", share.alias("share"))


def corpus_cube(records: DataFrame) -> DataFrame:
    """Records, occurrences and distinct n-grams by year, shard and number of words, and by every subset of these.

    ``by_year``, ``by_shard`` and ``by_words`` tell which columns a row is grouped by; the
    others are null. There is always a grand total.

    The records are first summed per n-gram, year and shard. These sums are then brought
    together by n-gram, so that all groupings are counted where they lie. An n-gram has one
    number of words, so groupings by words add up to those without.
    """
    parts = records.groupBy("year", "shard", "ngram").agg(F.count(F.lit(1)).alias("n"), F.sum("match_count").alias("m")).repartition("ngram")
    wide = ["by_year", "by_shard", "year", "shard"]
    sets = [
        F.struct(*(F.lit(use).alias(f"by_{x}") for x, use in used.items()), *((F.col(x) if use else F.lit(None)).cast(kind).alias(x) for (x, use), kind in zip(used.items(), ("int", "string"))))
        for used in ({"year": year, "shard": shard} for year in (False, True) for shard in (False, True))
    ]
    # Each n-gram gets one row per group, so that counting rows counts different n-grams.
    rows = parts.select("ngram", "n", "m", F.inline(F.array(*sets))).groupBy("ngram", *wide).agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    by_words = rows.groupBy(*wide, word_count("ngram").cast("int").alias("words")).agg(F.sum("n").alias("n"), F.sum("m").alias("m"), F.count(F.lit(1)).alias("ngrams"))
    either = F.array(*(F.struct(F.lit(use).alias("by_words"), (F.col("words") if use else F.lit(None).cast("int")).alias("words")) for use in (False, True)))
    both = by_words.select(*wide, "n", "m", "ngrams", F.inline(either))
    flags = ["by_year", "by_shard", "by_words"]
    nothing = records.sparkSession.range(1).select(*(F.lit(False).alias(x) for x in flags), *(F.lit(0).cast("long").alias(x) for x in ("n", "m", "ngrams")))
    every = both.unionByName(nothing, allowMissingColumns=True)
    return every.groupBy(*flags, "year", "shard", "words").agg(F.sum("n").alias("records"), F.sum("m").alias("occurrences"), F.sum("ngrams").alias("ngrams"))
