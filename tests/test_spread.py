"""Aggregates with nearly as many groups as rows, on more tasks for more rows."""

from twofold import session
from twofold.operators.quality import shard_completeness


def test_larger_tables_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    assert session.spread(spark.range(500), "id").rdd.getNumPartitions() == 50
    assert session.spread(spark.range(5), "id").rdd.getNumPartitions() == 8


def test_shards_are_complete_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    rows = [("a", i, i) for i in range(200) if i % 10] + [("a", 1, 1), ("a", 1, 900), ("b", 4, 901)]
    found = shard_completeness(spark.createDataFrame(rows, "shard string, line_no long, record_id long"))
    per_line = [x for x in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "RepartitionByExpression" in x]
    assert len(per_line) == 1 and per_line[0].rstrip().endswith("19")
    assert sorted(tuple(r) for r in found.collect()) == [("a", 180, 199, 20, 1), ("b", 1, 4, 4, 0)]
