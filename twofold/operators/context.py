"""Two-word contexts: the model's ordering and the lookups built on it.

The model lists, for each context ``(w1, w2)``, its continuations from most
to least probable.  Order is by bytes (Spark's binary collation): ``w1``,
``w2`` ascending, ``p`` descending, ties broken by the n-gram.

A single context may hold a large share of all rows, so no operator here
gathers a whole context into one task.  Per-context totals (counts, sums,
best row) are grouped aggregates, pre-aggregated in each map task.  Totals
are joined back to the rows with hot contexts broadcast.  Full ranks are
counted in ranges of contexts, with hot contexts cut up.  Top-k lookups filter
a ``row_number`` window, which Spark turns into a group limit applied
before the shuffle as well as after it, so a context reaches its final
task as at most k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twofold.functions.text import context_parts
from twofold.session import materialize
from twofold.sources.model_text import number_rows

CONTEXT = ["w1", "w2"]


def _context_order() -> list[Column]:
    return [F.col("p").desc(), F.col("ngram").asc()]


def extract_context(df: DataFrame) -> DataFrame:
    """``df`` plus ``w1``, ``w2``; n-grams with fewer than two words are dropped.

    Trailing spaces are removed, then the text is split on each single space;
    leading or doubled spaces give empty words, which are kept.
    """
    parts = context_parts("ngram")
    return (
        df.withColumn("_w", parts)
        .where(F.size("_w") >= 2)
        .withColumn("w1", F.get(F.col("_w"), 0))
        .withColumn("w2", F.get(F.col("_w"), 1))
        .drop("_w")
    )


def sort_model(scored_with_context: DataFrame) -> DataFrame:
    """Global model order: ``w1, w2`` ascending, ``p`` descending, then ``ngram``.

    The range partitioner samples the whole sort key, n-gram included, so a
    context with very many continuations is split across tasks.
    """
    return scored_with_context.orderBy(F.col("w1").asc(), F.col("w2").asc(), *_context_order())


# A context is hot when it holds more than 1/(HOT_FACTOR * shuffle partitions)
# of all rows.  Row counts add up to the total, so there are at most
# HOT_FACTOR * partitions hot contexts: a table of them is small enough to
# broadcast, and no cold context fills more than a fraction of one task.
HOT_FACTOR = 4


def join_per_context(rows: DataFrame, per_context: DataFrame, count_col: str, hot_factor: int = HOT_FACTOR) -> DataFrame:
    """Inner-join a one-row-per-context table onto ``rows`` on ``(w1, w2)`` without skew.

    ``per_context`` carries ``count_col``, the context's number of rows in
    ``rows``.  Hot contexts (see ``HOT_FACTOR``) are joined by broadcast,
    so their rows stay where they are; the others by a shuffle join in
    which no key holds more than a fraction of one task's share.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = per_context.agg(F.coalesce(F.sum(count_col), F.lit(0)).cast("double")).scalar()
    is_hot = F.col(count_col).cast("double") * F.lit(float(hot_factor * parts)) > total
    hot = per_context.where(is_hot).withColumn("_hot", F.lit(True))
    cold = per_context.where(~is_hot)
    marked = rows.join(F.broadcast(hot), CONTEXT, "left")
    cols = [c for c in per_context.columns if c not in CONTEXT]
    hot_rows = marked.where(F.col("_hot").isNotNull()).drop("_hot")
    cold_rows = marked.where(F.col("_hot").isNull()).drop("_hot", *cols).join(cold, CONTEXT)
    return hot_rows.unionByName(cold_rows)


def rank_in_context(model: DataFrame) -> DataFrame:
    """``model`` in model order, plus ``rank``, each row's 1-based place inside its context.

    All rows are shuffled and sorted once, by ranges of contexts. Before that, hot
    contexts (see ``HOT_FACTOR``) are cut into cells no larger than an ordinary context,
    so that no task ever holds a whole one. Only their rows are sorted twice.
    """
    shares = HOT_FACTOR * int(model.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = materialize(model)
    total = stored.count()
    sizes = stored.groupBy(*CONTEXT).agg(F.count(F.lit(1)).alias("_n"))
    hot = materialize(sizes.where(F.col("_n") * shares > total).select(*CONTEXT, F.lit(True).alias("_hot")))
    marked = stored.join(F.broadcast(hot), CONTEXT, "left")
    numbered = number_rows(sort_model(marked.where("_hot")))
    starts = numbered.groupBy(*CONTEXT).agg(F.min("position").alias("_start"))
    placed = numbered.join(F.broadcast(starts), CONTEXT).withColumn("_place", F.col("position") - F.col("_start"))
    rows = marked.where("_hot IS NULL").unionByName(placed.drop("position", "_start"), allowMissingColumns=True)
    cell = F.coalesce(F.floor(F.col("_place") * shares / F.lit(max(total, 1))), F.lit(0))
    by_range = rows.withColumn("_cell", cell).repartitionByRange(*CONTEXT, "_cell")
    w = Window.partitionBy(*CONTEXT, "_cell").orderBy(*_context_order())
    ranked = by_range.withColumn("rank", F.coalesce(F.col("_place") + 1, F.row_number().over(w)).cast("bigint"))
    # The rows already lie in this order, so Spark adds neither a shuffle nor a sort.
    return ranked.orderBy(*CONTEXT, "_cell", *_context_order()).select(*model.columns, "rank")


def order_model(scored: DataFrame) -> DataFrame:
    """``(ngram, w1, w2, p, rank)`` for every n-gram of two or more words, in model order."""
    return rank_in_context(extract_context(scored).select("ngram", "w1", "w2", "p"))


def top_k_continuations(model: DataFrame, k: int = 5) -> DataFrame:
    """``(w1, w2, rank, ngram, p)``: each context's ``k`` best rows."""
    if k < 0:
        raise ValueError("k must not be negative")
    w = Window.partitionBy(*CONTEXT).orderBy(*_context_order())
    return (
        model.select("w1", "w2", "ngram", "p")
        .withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= F.lit(k))
        .select("w1", "w2", "rank", "ngram", "p")
    )


# Largest table of hot-context rows broadcast to the request side.
MAX_BROADCAST_ROWS = 2_000_000


def join_requests(requests: DataFrame, best: DataFrame, max_k: int | None = None) -> DataFrame:
    """``(request_id, rank, ngram, p)`` from requests and ranked rows ``(w1, w2, rank, ngram, p)``.

    Each request keeps the rows of its context with ``rank <= k``; a request
    with none (no ``w2``, ``k = 0``, unknown context) gives one row of nulls.

    When ``best`` holds at most ``max_k`` rows per context, contexts that
    many requests ask for are answered by a broadcast of their rows (at
    most ``max_k`` each, and few such contexts), so their requests stay in
    place instead of meeting in one task; the rest use a shuffle join.
    """
    all_req = requests.select("request_id", "w1", "w2", "k")
    best = best.select("w1", "w2", "rank", "ngram", "p")
    # Requests that can match nothing are answered without a join.
    can_match = F.col("w1").isNotNull() & F.col("w2").isNotNull() & (F.col("k") > 0)
    unanswered = all_req.where(~F.coalesce(can_match, F.lit(False))).select(
        "request_id",
        F.lit(None).cast("bigint").alias("rank"),
        F.lit(None).cast("string").alias("ngram"),
        F.lit(None).cast("double").alias("p"),
    )
    req = all_req.where(can_match)

    def lookup(left: DataFrame, right: DataFrame) -> DataFrame:
        cond = (left["w1"] == right["w1"]) & (left["w2"] == right["w2"]) & (right["rank"] <= left["k"])
        return left.join(right, cond, "left").select(left["request_id"], right["rank"], right["ngram"], right["p"])

    parts = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if max_k is None:
        return lookup(req, best).unionByName(unanswered)
    # Both lookups read the ranked rows of the requested contexts; compute them once.
    best = materialize(best.join(req.select(*CONTEXT).distinct(), CONTEXT, "left_semi"))
    # Contexts with over one in `shares` requests are hot, so there are fewer than `shares` of them.
    shares = max(1, min(HOT_FACTOR * parts, MAX_BROADCAST_ROWS // max(1, max_k)))
    per_context = req.groupBy(*CONTEXT).agg(F.count(F.lit(1)).alias("_n"))
    total = per_context.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("double")).scalar()
    hot = per_context.where(F.col("_n").cast("double") * F.lit(float(shares)) > total)
    hot = hot.select(*CONTEXT, F.lit(True).alias("_hot"))
    marked = req.join(F.broadcast(hot), CONTEXT, "left")
    hot_best = best.join(F.broadcast(hot.select(*CONTEXT)), CONTEXT, "left_semi")
    hot_req = marked.where(F.col("_hot").isNotNull()).drop("_hot")
    cold_req = marked.where(F.col("_hot").isNull()).drop("_hot")
    answered = lookup(hot_req, F.broadcast(hot_best)).unionByName(lookup(cold_req, best))
    return answered.unionByName(unanswered)


def answer_context_requests(requests: DataFrame, model: DataFrame, max_k: int | None = None) -> DataFrame:
    """``(request_id, rank, ngram, p)``: each request's ``k`` best continuations.

    Contexts match byte for byte.  A request with no ``w2``, ``k = 0`` or an
    unknown context gives one row with null rank, n-gram and p.  The model
    is first cut to the requested contexts, then to their ``max_k`` best rows
    (the largest ``k`` asked, looked up when not given), so only these
    contexts are ranked, and the join sees at most ``max_k`` rows of each.
    """
    if max_k is None:
        max_k = requests.agg(F.max("k")).first()[0] or 0
    asked = requests.where((F.col("k") > 0) & F.col("w2").isNotNull()).select(*CONTEXT).distinct()
    known = model.join(asked, CONTEXT, "left_semi")
    return join_requests(requests, top_k_continuations(known, int(max_k)), int(max_k))


def context_summary(model: DataFrame) -> DataFrame:
    """``(w1, w2, n_next, p_sum, p_max, best_ngram)`` per context."""
    return model.groupBy(*CONTEXT).agg(
        F.count(F.lit(1)).alias("n_next"),
        F.sum("p").alias("p_sum"),
        F.max("p").alias("p_max"),
        F.min_by("ngram", F.struct((-F.col("p")).alias("np"), F.col("ngram"))).alias("best_ngram"),
    )


def _context_totals(model: DataFrame) -> DataFrame:
    return model.groupBy(*CONTEXT).agg(F.sum("p").alias("_p_sum"), F.count(F.lit(1)).alias("n_next"))


def normalized_next_word(model: DataFrame) -> DataFrame:
    """``(ngram, w1, w2, p, q)``: ``q = p / sum(p)`` in the context; null when the sum is 0.

    The per-context sums are pre-aggregated and joined back with
    :func:`join_per_context`, so a context with most of the rows is not
    gathered into one task.
    """
    totals = _context_totals(model)
    rows = model.select("ngram", "w1", "w2", "p")
    return join_per_context(rows, totals, "n_next").select(
        "ngram",
        "w1",
        "w2",
        "p",
        F.when(F.col("_p_sum") > 0, F.col("p") / F.col("_p_sum")).alias("q"),
    )


def context_entropy(model: DataFrame) -> DataFrame:
    """``(w1, w2, n_next, entropy_bits)``; null entropy when the context's p sum is 0.

    With ``q = p / S`` and S the context's sum of p, ``-sum(q log2 q)`` equals
    ``log2 S - sum(p log2 p) / S``: one grouped aggregate, which Spark combines in
    each task before the shuffle. Rounding is kept within 0 and ``log2 n_next``.
    """
    positive = F.col("p") > 0
    sums = model.groupBy(*CONTEXT).agg(
        F.count(F.lit(1)).alias("n_next"),
        F.count(F.when(positive, F.lit(1))).alias("_n"),
        F.sum("p").alias("_s"),
        F.sum(F.when(positive, F.col("p") * F.log2("p"))).alias("_plogp"),
    )
    bits = F.greatest(F.lit(0.0), F.least(F.log2("_n"), F.log2("_s") - F.try_divide("_plogp", "_s")))
    return sums.select(*CONTEXT, "n_next", F.when(F.col("_s") > 0, bits).alias("entropy_bits"))


def hot_contexts(model: DataFrame, freq: DataFrame | None = None, top: int = 20) -> DataFrame:
    """``(rank, w1, w2, n_next, occurrences)``: the contexts with the most continuations.

    ``model`` rows carry each n-gram's whole count ``r`` already (scored
    rows with their context), or ``freq`` gives ``(ngram, r)`` to join in.
    """
    rows = model.select("w1", "w2", "r") if freq is None else model.select("ngram", "w1", "w2").join(
        freq.select("ngram", "r"), "ngram"
    )
    per = rows.groupBy(*CONTEXT).agg(F.count(F.lit(1)).alias("n_next"), F.sum("r").alias("occurrences"))
    w = Window.orderBy(F.col("n_next").desc(), F.col("w1").asc(), F.col("w2").asc())
    top_rows = per.orderBy(F.col("n_next").desc(), F.col("w1").asc(), F.col("w2").asc()).limit(top)
    return top_rows.withColumn("rank", F.row_number().over(w).cast("bigint")).select(
        "rank", "w1", "w2", "n_next", "occurrences"
    )
