"""Lookups against SQL over the small tables, and their laws."""

import datetime
import random

import duckdb
import pytest
from twofold.operators import typing_help
from twofold.plans import tables
from twofold.sources import model_index
from twofold.sources.records import valid_records


def test_small_batches_read_few_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(model_index, "PAGE", 10)
    rows = [(f"a b {i:03}", "a", "b", (i + 1) / 1000) for i in range(300)] + [(f"c{i} d e", f"c{i}", "d", 0.5) for i in range(300)]
    path = f"{tmp_path}/index"
    model_index.write_model_index(spark.createDataFrame([*rows, ("a b 000", "a", "b", 0.9)], "ngram string, w1 string, w2 string, p double"), path, rows_per_block=10)
    asked = spark.createDataFrame([(1, "a", "b", 12), (2, "c7", "d", 3), (3, "x", "y", 1), (4, "a", None, 5), (5, "a", "b", 0)], "request_id long, w1 string, w2 string, k int")
    needed = model_index.needed_blocks(spark, path, asked)
    assert len(needed) <= 4 < 60 <= len(list((tmp_path / "index" / "rows").glob("block=*")))
    found = {(r.request_id, r.rank): (r.ngram, r.p) for r in model_index.look_up(spark, path, asked).collect()}
    best = [("a b 000", 0.9)] + [(f"a b {i:03}", (i + 1) / 1000) for i in range(299, 0, -1)]
    assert found == {(1, i + 1): x for i, x in enumerate(best[:12])} | {(2, 1): ("c7 d e", 0.5)} | {(i, None): (None, None) for i in (3, 4, 5)}


def test_typos_of_any_kind(spark):
    known = spark.createDataFrame([("the", "cat", 5), ("the", "cats", 9), ("thé", "cat", 7), ("", "x", 1), ("the", "act", 3)], "w1 string, w2 string, occurrences long")
    asked = [("the", "cat"), ("th", "cat"), ("the", "cta"), ("the", "ca"), ("a", "x"), ("then", "cats"), ("the", None), ("tha", "cot")]
    requests = spark.createDataFrame([(i, *x, 1) for i, x in enumerate(asked)], "request_id long, w1 string, w2 string, k int")
    found = {r.request_id: tuple(r)[1:] for r in typing_help.correct_typos(requests, known).collect()}
    assert found == {
        0: (3, 0, "the", "cat"), 1: (2, 1, "thé", "cat"), 2: (0, None, None, None), 3: (1, 1, "the", "cat"),
        4: (1, 1, "", "x"), 5: (1, 1, "the", "cats"), 6: (0, None, None, None), 7: (0, None, None, None),
    }


def test_typo_variants_are_kept_as_numbers(spark):
    known = spark.createDataFrame([("the", "cat", 1)], "w1 string, w2 string, id long")
    keyed = typing_help._keyed(known, "found")
    assert keyed.dtypes == [("key", "bigint"), ("found", "bigint")] and keyed.distinct().count() == 8


def test_started_words(spark):
    known = spark.createDataFrame([("a", "bee", 3), ("a", "bed", 3), ("a", "b", 9), ("a", "", 50), ("a", "été", 1), ("z", "bee", 8)], "w1 string, w2 string, occurrences long")
    asked = [("a", "be", 5), ("a", "", 2), ("a", "é", 1), ("a", "x", 1), ("a", None, 1), ("a", "be", 0), ("a", "b", 2)]
    requests = spark.createDataFrame([(i, *x) for i, x in enumerate(asked)], "request_id long, w1 string, typed string, k int")
    found = sorted((tuple(r) for r in typing_help.complete_words(requests, known).collect()), key=lambda r: (r[0], r[1] or 0))
    assert found == [
        (0, 1, "bed", 3), (0, 2, "bee", 3), (1, 1, "b", 9), (1, 2, "bed", 3), (2, 1, "été", 1),
        (3, None, None, None), (4, None, None, None), (5, None, None, None), (6, 1, "b", 9), (6, 2, "bed", 3),
    ]
