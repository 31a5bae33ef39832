"""Jobs that store their result: new paths only, one commit per merge, replay adds nothing."""

import os
import tempfile

import pytest

from tests.conftest import sf_dir
from twofold.plans import jobs, stage_queries, table_jobs, tables
from twofold.plans.run_store import RunStore
from twofold.sources.records import RECORD_SCHEMA


def fresh():
    return tempfile.mkdtemp(prefix="twofold-test-")


def halves(spark, rows):
    return spark.createDataFrame(rows, "ngram string, c0 bigint, c1 bigint")


def test_strict_parse_job_fails_without_writing_a_quarantine(spark):
    base = fresh()
    lines = tables.lines(spark, sf_dir("odd"))
    with pytest.raises(Exception):
        table_jobs.parse_lines_job(lines, f"{base}/records", f"{base}/quarantine", "strict")
    assert not os.path.exists(f"{base}/quarantine")
    parsed = table_jobs.parse_lines_job(lines, f"{base}/records2", f"{base}/quarantine2", "drop")
    bad = spark.read.parquet(f"{base}/quarantine2")
    assert parsed.count() + bad.count() == lines.count()


def test_table_jobs_refuse_existing_paths(spark):
    base = fresh()
    records = tables.records(spark, sf_dir("sf0.001"))
    table_jobs.dedupe_records_job(records, f"{base}/deduped")
    with pytest.raises(FileExistsError):
        table_jobs.dedupe_records_job(records, f"{base}/deduped")


def test_a_resumed_held_out_run_keeps_its_estimator(spark):
    # The second n-gram cannot be written as a text line.
    rows = [(i, g, 1990, c) for i, (g, c) in enumerate([("a b c", 3), ("a b c", 2), ("a b d", 1), ("a b d", 4), ("a b e", 2), ("x\ty z", 5)])]
    source, run = fresh() + "/in", fresh() + "/run"
    spark.createDataFrame([(i, "s", i, g, y, c, 1, None) for i, g, y, c in rows], RECORD_SCHEMA).write.parquet(source)
    jobs.run_records_job(spark, source, run, estimator="held_out", half=1)
    before = sorted(tuple(r) for r in jobs.read_model_text(spark, run).collect())
    for _ in range(2):
        assert jobs.resume_run(spark, run).unwritable == 1
        assert sorted(tuple(r) for r in jobs.read_model_text(spark, run).collect()) == before
    with pytest.raises(FileExistsError):
        jobs.run_records_job(spark, source, run)


def test_a_model_comes_out_of_sequencefiles(spark):
    # Made-up counted lines; the third has no readable count but still takes a position.
    lines = ["a b c\t1990\t3\t1", "a b c\t1991\t2\t1", "a b d\t1990\tmany\t1", "a b d\t1990\t4\t1", "a b e\t1990\t2\t1"]
    base = fresh()
    spark.sparkContext.parallelize(list(enumerate(lines)), 1).saveAsSequenceFile(f"{base}/seq")
    with pytest.raises(Exception, match="unparsable line 2"):
        jobs.run_sequencefiles_job(spark, f"{base}/seq", f"{base}/strict")
    report = jobs.run_sequencefiles_job(spark, f"{base}/seq", f"{base}/run", "drop", "held_out", 0)
    assert (report.n_total, report.rejected) == (11, 1)
    halves = spark.read.parquet(RunStore(spark, f"{base}/run").complete("half_counts"))
    assert sorted(tuple(r) for r in halves.collect()) == [("a b c", 3, 2), ("a b d", 0, 4), ("a b e", 2, 0)]
    assert jobs.read_model_text(spark, f"{base}/run").count() == 3


def test_unwritable_ngrams_are_stored_beside_the_text(spark):
    base = fresh()
    # The second n-gram is made up to hold a TAB, which a text line cannot keep.
    rows = [(1, "s", 1, "a b c", 1990, 3, 1, None), (2, "s", 2, "x\ty z", 1990, 5, 1, None)]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{base}/ngram_records.parquet")
    assert stage_queries.write_model_tsv(spark, base, f"{base}/model").count() == 1
    assert [r.ngram for r in spark.read.parquet(f"{base}/model-rejected").collect()] == ["x\ty z"]
