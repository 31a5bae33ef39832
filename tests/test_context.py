"""Context lookups on a model where one context holds most of the rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from twofold.operators import context as ctx


def skewed_model(spark):
    # Made-up model rows: context ("of", "the") holds 300 of 400 rows, with tied scores.
    rows = [(f"of the w{i:03d}", "of", "the", float(i % 7) / 100) for i in range(300)]
    rows += [(f"c{j} d w{i}", f"c{j}", "d", float(i) / 100) for j in range(20) for i in range(5)]
    return spark.createDataFrame(rows, "ngram string, w1 string, w2 string, p double").repartition(5)


def window_rank(model):
    w = Window.partitionBy("w1", "w2").orderBy(F.col("p").desc(), F.col("ngram"))
    return {r.ngram: r.rank for r in model.withColumn("rank", F.row_number().over(w)).collect()}


def test_rank_with_a_hot_context_equals_window_rank(spark):
    model = skewed_model(spark)
    rows = ctx.rank_in_context(model).collect()
    assert {r.ngram: r.rank for r in rows} == window_rank(model)
    keys = [(r.w1, r.w2, r["rank"]) for r in rows]
    assert keys == sorted(keys)


def test_rank_without_rows_or_hot_contexts(spark):
    model = skewed_model(spark)
    assert ctx.rank_in_context(model.limit(0)).collect() == []
    # Made-up contexts of two rows each: none is hot.
    even = spark.createDataFrame([(f"a{i // 2} b {i}", f"a{i // 2}", "b", 0.5) for i in range(400)], model.schema)
    assert {r.ngram: r.rank for r in ctx.rank_in_context(even).collect()} == window_rank(even)


def test_ranks_come_from_one_shuffle_of_all_rows(spark):
    plan = ctx.rank_in_context(skewed_model(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1
    assert "Exchange" not in plan.split("Exchange rangepartitioning")[0] and "SortMergeJoin" not in plan


def test_order_model_is_in_model_order(spark):
    model = skewed_model(spark)
    scored = model.select("ngram", "p")
    rows = ctx.order_model(scored).collect()
    keys = [(r.w1.encode(), r.w2.encode(), -r.p, r.ngram.encode()) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == 400


def test_normalisation_with_a_hot_context(spark):
    model = skewed_model(spark)
    q = ctx.normalized_next_word(model).collect()
    assert len(q) == 400
    sums = {}
    for r in q:
        sums[(r.w1, r.w2)] = sums.get((r.w1, r.w2), 0.0) + (r.q or 0.0)
    assert abs(sums[("of", "the")] - 1.0) < 1e-9


def test_requests_for_a_hot_context(spark):
    model = skewed_model(spark)
    # Made-up requests: most ask for the hot context, some for none or with k = 0.
    reqs = [(i, "of", "the", 3) for i in range(60)]
    reqs += [(100 + j, f"c{j}", "d", 2) for j in range(20)]
    reqs += [(200, "of", None, 5), (201, "of", "the", 0), (202, "zz", "d", 4)]
    requests = spark.createDataFrame(reqs, "request_id bigint, w1 string, w2 string, k int")
    got = ctx.answer_context_requests(requests, model).collect()
    by_req = {}
    for r in got:
        by_req.setdefault(r.request_id, []).append((r.rank, r.ngram))
    assert len(by_req) == len(reqs)
    assert all(len(by_req[i]) == 3 for i in range(60))
    assert sorted(x[0] for x in by_req[0]) == [1, 2, 3]
    assert [x[0] for x in sorted(by_req[100])] == [1, 2]
    assert by_req[200] == [(None, None)] and by_req[201] == [(None, None)] and by_req[202] == [(None, None)]
    ranks = window_rank(model)
    assert all(ranks[ng] == rank for rows in by_req.values() for rank, ng in rows if ng is not None)


def test_hot_contexts_with_counts_joined_or_carried(spark):
    model = skewed_model(spark)
    freq = model.select("ngram", (F.length("ngram") % 5 + 1).cast("bigint").alias("r"))
    carried = model.join(freq, "ngram")
    joined = [tuple(r) for r in ctx.hot_contexts(model, freq, top=3).collect()]
    assert joined == [tuple(r) for r in ctx.hot_contexts(carried, top=3).collect()]
    assert joined[0][:4] == (1, "of", "the", 300)
