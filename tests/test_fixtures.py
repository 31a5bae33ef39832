"""Hand-worked values for every stage, and the edge cases of the estimator."""

import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from twofold.operators import counts
from twofold.operators.context import extract_context, sort_model
from twofold.operators.estimate import held_out_estimate
from twofold.operators.split import split_halves_by_id
from tests.conftest import sf_dir
from twofold.plans import jobs
from twofold.plans import model_queries as mq
from twofold.plans.model import build_model, build_stages, stages_from_halves
from twofold.sources.records import RECORD_SCHEMA, valid_records

# A small made-up corpus, worked by hand: (record_id, ngram, year, count).
GOLDEN = [
    (0, "a b c", 2000, 2),
    (1, "a b c", 2001, 1),
    (2, "a b d", 2000, 1),
    (3, "a b d", 2001, 1),
    (4, "a b e", 2000, 1),
    (5, "a b f", 2000, 1),
    (6, "b c d", 2000, 3),
    (7, "b c d", 2001, 2),
    (8, "b c e", 2000, 4),
    (9, "z", 2000, 2),
    (10, "a b c", 2002, 1),
    (11, "c d", 2000, 1),
]
P1 = 0.04166666666666667


def records_df(spark, rows, partitions=1):
    full = [(rid, "shard-0", rid, ng, yr, cnt, 1, None) for rid, ng, yr, cnt in rows]
    return spark.createDataFrame(full, RECORD_SCHEMA).repartition(partitions)


def split_of(spark, rows, partitions=1):
    return split_halves_by_id(valid_records(records_df(spark, rows, partitions)))


def test_golden_stages(spark):
    stages = build_stages(split_of(spark, GOLDEN), keep_mode="none")
    assert stages.n_total == 20
    stats = {(r.half, r.r): (r.t_r, r.n_r) for r in stages.stats.collect()}
    assert stats == {(0, 1): (1, 2), (0, 3): (3, 2), (0, 4): (0, 1), (1, 1): (4, 4), (1, 2): (3, 2)}
    held = {(r.half, r.r): r.p for r in held_out_estimate(stages.stats, stages.n_total).collect()}
    assert held == {(0, 1): 0.025, (0, 3): 0.075, (0, 4): 0.0, (1, 1): 0.05, (1, 2): 0.075}
    pooled = {r.r: (r.t_r, r.n_r) for r in counts.pool_class_stats(stages.stats).collect()}
    assert pooled == {1: (5, 6), 2: (3, 2), 3: (3, 2), 4: (0, 1)}
    assert {r.r: r.p for r in stages.probs.collect()} == {1: P1, 2: 0.075, 3: 0.075, 4: 0.0}
    scored = {r.ngram: (r.r, r.p) for r in stages.scored.collect()}
    assert scored["z"] == (2, 0.075)
    assert scored["b c d"] == (5, 0.0)
    model = [(r.ngram, r.p) for r in stages.model().collect()]
    assert model == [
        ("a b d", 0.075),
        ("a b e", P1),
        ("a b f", P1),
        ("a b c", 0.0),
        ("b c d", 0.0),
        ("b c e", 0.0),
        ("c d", P1),
    ]


def test_class_lookup_is_by_value_for_large_counts(spark):
    halves = spark.createDataFrame([("x y a", 200, 50), ("x y b", 100, 100)], "ngram string, c0 bigint, c1 bigint")
    scored = {r.ngram: r.p for r in stages_from_halves(halves, keep_mode="none").scored.collect()}
    assert scored == {"x y b": (50 / 1) / 450, "x y a": 0.0}


def test_split_by_id_ignores_partitioning(spark):
    models = [[tuple(r) for r in build_model(split_of(spark, GOLDEN, n), keep_mode="none").collect()] for n in (1, 2, 7)]
    assert models[0] == models[1] == models[2]


def test_sums_are_64_bit(spark):
    rows = [(0, "big x y", 2000, 2_000_000_000), (2, "big x y", 2001, 2_000_000_000)]
    halves = counts.half_counts(split_of(spark, rows)).collect()
    assert [(r.c0, r.c1) for r in halves] == [(4_000_000_000, 0)]


def test_order_is_numeric_within_context_and_bytewise_across(spark):
    rows = [("c x " + str(i), "c", "x", p) for i, p in enumerate([0.0, 1e-17, 2e-17, 0.5, 0.9995])]
    rows += [("é w v", "é", "w", 0.1), ("a w v", "a", "w", 0.1), ("Z w v", "Z", "w", 0.1)]
    df = spark.createDataFrame(rows, "ngram string, w1 string, w2 string, p double")
    got = [(r.w1, r.p) for r in sort_model(df).collect()]
    assert got == [("Z", 0.1), ("a", 0.1), ("c", 0.9995), ("c", 0.5), ("c", 2e-17), ("c", 1e-17), ("c", 0.0), ("é", 0.1)]


def test_short_ngrams_count_but_leave_the_model(spark):
    rows = [(0, "a", 2000, 1), (1, "a ", 2000, 1), (2, "a b", 2000, 1), (3, "a b c d", 2000, 1)]
    stages = build_stages(split_of(spark, rows), keep_mode="none")
    assert stages.n_total == 4
    assert sorted(r.ngram for r in stages.model().collect()) == ["a b", "a b c d"]


def test_empty_input_gives_an_empty_model(spark):
    stages = build_stages(split_of(spark, []), keep_mode="none")
    assert stages.n_total == 0
    model = stages.model()
    assert model.columns == ["ngram", "w1", "w2", "p"]
    assert model.count() == 0


def test_context_keeps_leading_and_doubled_spaces(spark):
    df = spark.createDataFrame([(" a b",), ("a  b",), ("a b   ",), ("   ",)], "ngram string")
    got = sorted((r.ngram, r.w1, r.w2) for r in extract_context(df).collect())
    assert got == [(" a b", "", "a"), ("a  b", "a", ""), ("a b   ", "a", "b")]


def test_jobs_refuse_existing_output_and_missing_input(spark):
    base = tempfile.mkdtemp(prefix="twofold-test-")
    src = os.path.join(base, "records.parquet")
    records_df(spark, GOLDEN).write.parquet(src)
    out = os.path.join(base, "run")
    report = jobs.run_records_job(spark, src, out)
    assert report.n_total == 20
    model = sorted((r.ngram, r.p) for r in jobs.read_model_text(spark, out).collect())
    assert ("a b d", 0.075) in model and len(model) == 7
    with pytest.raises(Exception):
        jobs.run_records_job(spark, src, out)
    with pytest.raises(Exception):
        jobs.run_records_job(spark, os.path.join(base, "missing.parquet"), os.path.join(base, "run2"))


def test_strict_records_fail_and_drop_mode_reports(spark):
    base = tempfile.mkdtemp(prefix="twofold-test-")
    src = os.path.join(base, "records.parquet")
    records_df(spark, GOLDEN + [(12, "a b c", 2003, -1)]).write.parquet(src)
    with pytest.raises(Exception, match="negative_count"):
        jobs.run_records_job(spark, src, os.path.join(base, "strict"))
    report = jobs.run_records_job(spark, src, os.path.join(base, "drop"), mode="drop")
    assert (report.rejected, report.n_total) == (1, 20)


counts_strategy = st.lists(
    st.tuples(st.sampled_from(["a b c", "a b d", "b c d", "x", "c d e f"]), st.integers(0, 50)), max_size=40
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(counts_strategy)
def test_class_statistics_balance(spark, rows):
    records = [(i, ng, 2000, c) for i, (ng, c) in enumerate(rows)]
    halves = counts.half_counts(split_of(spark, records))
    stats = counts.class_stats(counts.unpivot_halves(halves)).collect()
    h = halves.collect()
    totals = [sum(r.c0 for r in h), sum(r.c1 for r in h)]
    for half in (0, 1):
        assert sum(r.r * r.n_r for r in stats if r.half == half) == totals[half]
        assert sum(r.t_r for r in stats if r.half == half) <= totals[1 - half]
    probs = build_stages(split_of(spark, records), keep_mode="none").probs.collect()
    assert all(0.0 <= r.p < 1.0 for r in probs)


def test_lines_job_in_drop_mode_matches_the_lines_model(spark):
    root = sf_dir("odd")
    out = os.path.join(tempfile.mkdtemp(prefix="twofold-test-"), "run")
    report = jobs.run_lines_job(spark, f"{root}/record_lines.parquet", out, mode="drop")
    assert report.rejected > 0
    written = sorted((r.ngram, r.p) for r in jobs.read_model_text(spark, out).collect())
    model = sorted((r.ngram, r.p) for r in mq.build_model_from_lines(spark, root).collect() if not any(ch in r.ngram for ch in "\t\n\r"))
    assert written == model
    with pytest.raises(Exception):
        jobs.run_lines_job(spark, f"{root}/record_lines.parquet", os.path.join(out + "-strict"))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a b c", "a b d", "b c d", "c d e"]), st.integers(0, 9), st.integers(0, 9)), max_size=12))
def test_swapping_halves_leaves_the_pooled_estimate_unchanged(spark, rows):
    halves = spark.createDataFrame(rows, "ngram string, c0 bigint, c1 bigint").groupBy("ngram").sum("c0", "c1")
    halves = halves.toDF("ngram", "c0", "c1")
    swapped = halves.select("ngram", halves["c1"].alias("c0"), halves["c0"].alias("c1"))
    a = stages_from_halves(halves, keep_mode="none")
    b = stages_from_halves(swapped, keep_mode="none")
    assert sorted(tuple(r) for r in a.probs.collect()) == sorted(tuple(r) for r in b.probs.collect())
    scored = a.scored.collect()
    assert len(scored) == len({r.ngram for r in scored}) == halves.count()


def test_count_overflow_fails_instead_of_wrapping(spark):
    rows = [(0, "big x y", 2000, 9_000_000_000_000_000_000), (2, "big x y", 2001, 9_000_000_000_000_000_000)]
    with pytest.raises(Exception, match="(?i)overflow"):
        counts.half_counts(split_of(spark, rows)).collect()


def test_resume_reuses_half_counts_and_supersedes_partial_stages(spark):
    base = tempfile.mkdtemp(prefix="twofold-test-")
    src = os.path.join(base, "records.parquet")
    records_df(spark, GOLDEN).write.parquet(src)
    out = os.path.join(base, "run")
    jobs.run_records_job(spark, src, out)
    first = sorted((r.ngram, r.p) for r in jobs.read_model_text(spark, out).collect())
    # A stop during a later write leaves an attempt folder without its _SUCCESS marker.
    os.makedirs(os.path.join(out, "model", "attempt=0001"))
    report = jobs.resume_run(spark, out)
    assert report.stages["half_counts"].endswith("half_counts/attempt=0000")
    assert report.stages["model"].endswith("model/attempt=0002")
    assert sorted((r.ngram, r.p) for r in jobs.read_model_text(spark, out).collect()) == first
    stored = [(r.ngram, r.p) for r in jobs.read_run_model(spark, out).collect()]
    assert sorted(stored) == first and stored[0] == ("a b d", 0.075)
