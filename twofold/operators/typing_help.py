"""Help for people who type: known contexts near a mistyped one, and words that begin as typed so far."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twofold.operators.context import CONTEXT, extract_context
from twofold.session import materialize, store


def known_contexts(records: DataFrame) -> DataFrame:
    """``(w1, w2, occurrences)`` of valid records: every two-word context with all that follows it counted."""
    return extract_context(records.select("ngram", "match_count")).groupBy(*CONTEXT).agg(F.sum("match_count").alias("occurrences"))


def _variants(word: Column) -> Column:
    """Hashes of a word and of the word without each of its characters.

    Words within one edit of each other always share one; a few others do, too.
    """
    size = F.length(word)
    places = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.xxhash64(F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, size))))
    return F.array_distinct(F.array_append(shorter, F.xxhash64(word)))


def _keyed(contexts: DataFrame, name: str) -> DataFrame:
    """``(key, name)``: each context's ``id``, as ``name``, once for every variant of one of its words beside the other word.

    Only two numbers, as there are many times more of these rows than contexts.
    """
    def keys(side: int, same: str, other: str) -> Column:
        return F.transform(_variants(F.col(other)), lambda x: F.xxhash64(F.lit(side), F.col(same), x))

    return contexts.select(F.explode(F.concat(keys(0, "w2", "w1"), keys(1, "w1", "w2"))).alias("key"), F.col("id").alias(name))


def correct_typos(requests: DataFrame, contexts: DataFrame) -> DataFrame:
    """``(request_id, near, edits, w1, w2)``: the known context that each request most likely means.

    ``near`` counts the known contexts within one inserted, deleted or replaced character
    in one of the two words. The best has the fewest edits, then the most
    ``occurrences``, then the smallest words. Contexts meet by a shared variant of one
    word, and each different pair of words is looked up once, however often it is asked
    for. Requests without near contexts have 0 and nulls.
    """
    asked = requests.select("request_id", F.col("w1").alias("a1"), F.col("w2").alias("a2"))
    number = F.xxhash64("w1", "w2").alias("id")  # two contexts may share one, so words are compared below
    known = store(contexts.select("w1", "w2", "occurrences", number))
    wanted = asked.where("a1 is not null and a2 is not null").select(F.col("a1").alias("w1"), F.col("a2").alias("w2")).distinct().select("w1", "w2", number)
    pairs = _keyed(wanted, "a").join(_keyed(known, "id"), "key").select("a", "id").distinct()
    met = pairs.join(wanted.withColumnsRenamed({"id": "a", "w1": "a1", "w2": "a2"}), "a").join(known, "id")
    edits = F.levenshtein("a1", "w1", 1), F.levenshtein("a2", "w2", 1)  # -1 for more than one
    near = met.withColumns({"e1": edits[0], "e2": edits[1]}).where("e1 >= 0 and e2 >= 0 and e1 + e2 <= 1").withColumn("edits", F.col("e1") + F.col("e2"))
    best = F.min_by(F.struct("edits", "w1", "w2"), F.struct("edits", -F.col("occurrences"), "w1", "w2"))
    found = near.groupBy("a1", "a2").agg(F.count(F.lit(1)).alias("near"), best.alias("best"))
    return asked.join(found, ["a1", "a2"], "left").select("request_id", F.coalesce("near", F.lit(0)).alias("near"), "best.edits", "best.w1", "best.w2")


def complete_words(requests: DataFrame, contexts: DataFrame) -> DataFrame:
    """``(request_id, rank, word, occurrences)``: the most frequent words that begin as typed.

    Requests have request_id, w1 (the word before), typed (the first characters, perhaps
    none) and k. Words are listed under each of their beginnings that somebody typed after
    w1, and only the best of each list are kept. Text is compared byte for byte. A request
    without an answer, without typed text (null) or with k = 0 gives one row of nulls.
    """
    asked = materialize(requests.select("request_id", "w1", "typed", "k"))
    able = asked.where("w1 is not null and typed is not null and k > 0")
    limits = able.agg(F.coalesce(F.max(F.length("typed")), F.lit(0)), F.coalesce(F.max("k"), F.lit(0))).first()
    sizes = F.sequence(F.lit(0), F.least(F.length("w2"), F.lit(limits[0])))
    begun = contexts.where("w2 <> ''").withColumn("size", F.explode(sizes)).withColumn("typed", F.substring("w2", F.lit(1), F.col("size")))
    begun = begun.join(able.select("w1", "typed").distinct(), ["w1", "typed"], "left_semi")
    best = Window.partitionBy("w1", "typed").orderBy(F.desc("occurrences"), "w2")
    ranked = begun.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= limits[1])
    words = ranked.select("w1", "typed", "rank", F.col("w2").alias("word"), "occurrences")
    found = able.join(words, ["w1", "typed"]).where("rank <= k").select("request_id", "rank", "word", "occurrences")
    # The first rank fits every request that can be answered.
    answered = able.select("request_id", "w1", "typed").join(words.select("w1", "typed").distinct(), ["w1", "typed"], "left_semi")
    unanswered = asked.join(answered.select("request_id"), "request_id", "left_anti").select("request_id")
    return found.unionByName(unanswered, allowMissingColumns=True)
