"""Round trips through the file formats the model reads and writes."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from twofold.sources import records, stage
from twofold.sources.lines import parse_ngram_records, read_record_lines
from twofold.sources.model_text import read_model_folder, report_model_lines, scan_model_lines, write_model_tsv
from twofold.sources.sequence import read_sequencefile_lines, read_sequencefile_values
from twofold.sources.stage import read_stage_text, write_stage


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="twofold-test-"), name)


def test_sequencefile_values_round_trip(spark):
    lines = read_record_lines(spark, f"{sf_dir('odd')}/record_lines.parquet")
    path = fresh("seq")
    # Counted shard files as SequenceFiles of (LongWritable id, Text line).
    lines.select("line_id", "line").rdd.map(lambda r: (int(r[0]), r[1])).saveAsSequenceFile(path)
    back = read_sequencefile_values(spark, path)
    assert sorted(r.value for r in back.collect()) == sorted(r.line for r in lines.collect())


def test_sequencefile_positions_count_within_each_file_whatever_the_splits(spark):
    path = fresh("seq")
    # Large enough for several tasks to share each of the two files.
    rows = spark.sparkContext.parallelize(range(60_000), 2).map(lambda i: (i, f"{i}\tsome words"))
    rows.saveAsSequenceFile(path)
    back = read_sequencefile_lines(spark, path)
    assert back.rdd.getNumPartitions() > 2
    places = back.select("line_no", F.split("line", "\t")[0].cast("long").alias("i"))
    assert back.count() == 60_000
    assert places.where("line_no <> i % 30000").count() == 0


def test_half_count_stage_round_trip_keeps_odd_text(spark):
    # Made-up n-grams with separators the stage layout must keep intact.
    rows = [("and/the x y", 3, 1), ('" a b', 0, 2), ("a:b c d", 5, 0), (" lead", 1, 1), ("é Z a", 2, 2)]
    halves = spark.createDataFrame(rows, "ngram string, c0 bigint, c1 bigint")
    path = fresh("halves")
    write_stage(halves, path, "half_counts")
    back = read_stage_text(spark, path, "half_counts")
    assert sorted(tuple(r) for r in back.select("ngram", "c0", "c1").collect()) == sorted(rows)


def test_strict_line_parsing_fails_on_a_bad_line(spark):
    # A made-up line whose count is not an integer.
    df = spark.createDataFrame([(1, "s", 0, "a b c\t2000\t5.0\t1")], "line_id bigint, shard string, line_no bigint, line string")
    try:
        parse_ngram_records(df, mode="strict").collect()
    except Exception as exc:
        assert "unparsable line 1" in str(exc)
    else:
        raise AssertionError("strict parsing accepted a bad line")
    assert parse_ngram_records(df, mode="drop").count() == 0


def test_numbers_followed_by_line_breaks_are_malformed(spark):
    lines = [(1, "s", 0, "a b\t1990\t5\r\t1"), (2, "s", 1, "a b\t1990\t5\n\t1"), (3, "s", 2, "a b\t1990\t5\t1")]
    table = spark.createDataFrame(lines, "line_id long, shard string, line_no long, line string")
    assert [r.line_id for r in parse_ngram_records(table).collect()] == [3]
    with pytest.raises(Exception, match="unparsable line"):
        parse_ngram_records(table, "strict").count()
    half_counts = spark.createDataFrame([("a b\t3:5\r",), ("a b\t3:5",)], "line string")
    ok, _ = stage.parse_layout_columns(F.col("line"), stage.HALF_COUNTS)
    assert [r.ok for r in half_counts.select(ok.alias("ok")).collect()] == [False, True]


def test_strict_record_checks_fail_on_a_count(spark):
    rows = spark.createDataFrame([(1, None, 2), (2, "a b", 3)], "record_id long, ngram string, match_count long")
    for check in (records.valid_records, records.validate_records):
        with pytest.raises(Exception, match="invalid record 1"):
            check(rows, "strict").count()


def test_model_folders_are_read_back_in_order(spark, tmp_path):
    rows = [(f"a b w{i:04}", "a", "b", i / 5000) for i in range(1, 3000)] + [("x", None, None, 0.5), (' "q/t  x ', "", '"q/t', 1e-9)]
    model = spark.createDataFrame(rows, "ngram string, w1 string, w2 string, p double").repartitionByRange(3, "ngram").sortWithinPartitions("ngram")
    write_model_tsv(model, f"{tmp_path}/model")
    # Made-up faults: no score, an extra field and no number.
    (tmp_path / "model" / "part-99999.txt").write_text("\na b\na\tb\t0.1\na b c\tNaN\na b d\t0.25\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        lines = read_model_folder(spark, f"{tmp_path}/model", "today")
        found = scan_model_lines(lines).orderBy("position").collect()
        report = report_model_lines(lines).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r) for r in found] == [("today", i + 1, *r) for i, r in enumerate(sorted(rows))] + [("today", 3006, "a b d", "a", "b", 0.25)]
    assert [tuple(r) for r in report] == [("today", 3006, 2, 1, 1)]
