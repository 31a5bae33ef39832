"""Physical plans: pushed-down scans, map-side combining, broadcast class join, no Python in the model."""

from tests.conftest import sf_dir
from twofold.operators.counts import half_counts
from twofold.operators.split import split_halves_by_id
from twofold.plans import model_queries as mq
from twofold.plans import quality_queries as qq
from twofold.plans import tables
from twofold.plans.model import build_stages
from twofold.sources.records import valid_records


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_record_scan_prunes_columns_and_pushes_the_validity_filter(spark):
    split = split_halves_by_id(valid_records(tables.records(spark, sf_dir("sf0.001"))))
    text = split._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ngram), IsNotNull(match_count), GreaterThanOrEqual(match_count,0)]" in text
    assert "ReadSchema: struct<record_id:bigint,ngram:string,match_count:bigint>" in text


def test_half_counts_combine_before_the_shuffle(spark):
    halves = half_counts(split_halves_by_id(valid_records(tables.records(spark, sf_dir("sf0.001")))))
    text = plan_text(halves)
    assert text.count("HashAggregate") == 2
    assert "partial_sum" in text


def test_class_join_is_broadcast_and_model_has_no_python(spark):
    stages = build_stages(split_halves_by_id(valid_records(tables.records(spark, sf_dir("sf0.001")))))
    scored = plan_text(stages.scored)
    assert "BroadcastHashJoin" in scored and "SortMergeJoin" not in scored
    model = plan_text(stages.model())
    assert "rangepartitioning" in model
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in model


def test_large_class_tables_split_hot_classes_from_the_rest(spark):
    from twofold.operators.estimate import attach_probability

    # Made-up scores: most n-grams share r = 1 (a hot class), one r has no class.
    rows = [(f"a b w{i}", 1) for i in range(200)] + [(f"c d w{i}", 2 + i % 30) for i in range(60)] + [("a b e", 700)]
    freq = spark.createDataFrame(rows, "ngram string, r bigint")
    probs = spark.createDataFrame([(r, 1.0 / (r + 1)) for r in range(1, 40)], "r bigint, p double")
    split = attach_probability(freq, probs, class_rows=39, broadcast_rows=5)
    want = sorted((g, r, 1.0 / (r + 1) if r < 40 else 0.0) for g, r in rows)
    assert sorted(tuple(r) for r in split.collect()) == want


def test_documents_query_plan_has_no_python(spark):
    text = plan_text(mq.extract_trigrams(spark, sf_dir("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_split_class_join_equals_broadcast_join_on_odd_rows(spark):
    from twofold.operators.counts import total_frequency
    from twofold.operators.estimate import attach_probability

    stages = build_stages(split_halves_by_id(valid_records(tables.records(spark, sf_dir("odd")))))
    freq = total_frequency(stages.halves)
    broadcast = sorted(tuple(r) for r in attach_probability(freq, stages.probs).collect())
    split = sorted(tuple(r) for r in attach_probability(freq, stages.probs, broadcast_rows=0).collect())
    assert split == broadcast


def test_half_counts_are_kept_as_compressed_files(spark):
    stages = build_stages(split_halves_by_id(valid_records(tables.records(spark, sf_dir("sf0.001")))))
    files = stages.halves.inputFiles()
    assert files and all(name.endswith(".parquet") for name in files)


def test_corpus_cube_moves_each_ngram_once_for_all_groupings(spark):
    text = plan_text(qq.corpus_cube(spark, sf_dir("sf0.001")))
    assert "Expand" not in text
    # By year, shard and n-gram, by n-gram, and twice the small totals.
    assert text.count("Exchange hashpartitioning") == 4
