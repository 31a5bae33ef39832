"""Queries without an exact SQL statement, checked against exact answers or round trips."""

import glob
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from twofold.plans import context_queries as cq
from twofold.plans import model_queries as mq
from twofold.plans import stage_queries as sq
from twofold.plans import tables
from twofold.sources.records import valid_records

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def exact_counts(spark, root):
    valid = valid_records(tables.records(spark, root))
    return {r.ngram: r.r for r in valid.groupBy("ngram").agg(F.sum("match_count").alias("r")).collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_estimate_within_three_percent(spark, folder):
    root = sf_dir(folder)
    exact = len(exact_counts(spark, root))
    row = cq.approx_distinct_ngrams(spark, root).collect()[0]
    assert row.exact_known is False
    assert abs(row.distinct_estimate - exact) <= 0.03 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_against_exact_counts(spark, folder):
    root = sf_dir(folder)
    counts = exact_counts(spark, root)
    n = sum(counts.values())
    got = {r.ngram: r.r_estimate for r in cq.approx_heavy_hitters(spark, root).collect()}
    assert {g for g, r in counts.items() if r >= 0.001 * n} <= set(got)
    for g, est in got.items():
        assert counts[g] >= 0.0009 * n
        assert abs(est - counts[g]) <= 0.0001 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_count_quantiles_rank_error(spark, folder):
    root = sf_dir(folder)
    rs = sorted(r for r in exact_halves_r(spark, root) if r > 0)
    n = len(rs)
    got = cq.approx_count_quantiles(spark, root).orderBy("q").collect()
    assert [r.q for r in got] == [0.5, 0.9, 0.99, 0.999]
    assert [r.r_q for r in got] == sorted(r.r_q for r in got)
    for row in got:
        lo = next(i for i, v in enumerate(rs) if v == row.r_q)
        hi = max(i for i, v in enumerate(rs) if v == row.r_q) + 1
        target = row.q * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def exact_halves_r(spark, root):
    return list(exact_counts(spark, root).values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_full_sample_equals_the_model_and_part_sample_is_a_model(spark, folder):
    root = sf_dir(folder)
    full = [tuple(r) for r in mq.build_model(spark, root).collect()]
    assert [tuple(r) for r in cq.sampled_model_estimate(spark, root, fraction=1.0).collect()] == full
    part = cq.sampled_model_estimate(spark, root, fraction=0.5).collect()
    names = {r[0] for r in full}
    assert 0 < len(part) < len(full)
    assert all(r.ngram in names and 0.0 <= r.p < 1.0 for r in part)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_model_text_files_read_back_in_order(spark, folder):
    root = sf_dir(folder)
    out = os.path.join(tempfile.mkdtemp(prefix="twofold-test-"), "model")
    lines = sq.write_model_tsv(spark, root, out).orderBy("position").collect()
    assert [r.position for r in lines] == list(range(1, len(lines) + 1))
    written = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        with open(part, encoding="utf-8", newline="") as fh:
            written.extend(fh.read().split("\n")[:-1])
    assert written == [r.line for r in lines]
    model = mq.build_model(spark, root).collect()
    writable = [r for r in model if not any(ch in r.ngram for ch in "\t\n\r")]
    assert len(writable) == len(lines)
    for r, line in zip(writable, written):
        ngram, p = line.rsplit("\t", 1)
        assert ngram == r.ngram and float(p) == r.p and not math.isnan(float(p))
    with pytest.raises(Exception):
        sq.write_model_tsv(spark, root, out).count()


def test_heavy_hitter_bounds_hold_when_counters_are_scarce(spark):
    from twofold.operators.sketches import approx_heavy_hitters

    # Made-up counts: a few heavy n-grams among thousands of light ones, over several tasks.
    rows = [(f"w{i} x y", 1 + i % 3) for i in range(6000)]
    rows += [("hot a b", 500)] * 20 + [("warm a b", 300)] * 10 + [("mild a b", 40)] * 10
    valid = spark.createDataFrame(rows, "ngram string, match_count bigint").repartition(6)
    k, share = 40, 0.02
    n = sum(c for _, c in rows)
    exact = {}
    for g, c in rows:
        exact[g] = exact.get(g, 0) + c
    got = {r.ngram: r.r_estimate for r in approx_heavy_hitters(valid, share=share, counters=k).collect()}
    assert {g for g, r in exact.items() if r >= share * n} <= set(got)
    for g, est in got.items():
        assert exact[g] - n / (k + 1) <= est <= exact[g]
