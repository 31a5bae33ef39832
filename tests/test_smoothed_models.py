"""Models whose scores add up, against plain Python and their own laws."""

import json
import math
import random
from collections import Counter

import pytest

from tests.conftest import assert_same_rows, sf_dir
from twofold.operators import good_turing, kneser_ney, phrases
from twofold.plans import jobs, smoothed_jobs, smoothed_queries
from twofold.sources.records import RECORD_SCHEMA


def plain_good_turing(counts):
    """p of each count, and the share left for unseen n-grams."""
    n = Counter(counts)
    rs = sorted(n)
    z = {r: 2 * n[r] / ((rs[i + 1] if i + 1 < len(rs) else 2 * r - q) - q) for i, (q, r) in enumerate(zip([0, *rs], rs))}
    xs, ys = [math.log(r) for r in rs], [math.log(z[r]) for r in rs]
    mx, my = sum(xs) / len(rs), sum(ys) / len(rs)
    b = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs) if len(rs) > 1 else -1
    star, line = {}, False
    for r in rs:
        x, y, m = (r + 1) * n[r + 1] / n[r], r * (1 + 1 / r) ** (b + 1), n[r + 1]
        line = line or m == 0 or abs(x - y) <= 1.65 * (r + 1) / n[r] * math.sqrt(m * (1 + m / n[r]))
        star[r] = y if line else x
    p0, mass = n[1] / sum(counts), sum(n[r] * star[r] for r in rs)
    return {r: (1 - p0) * star[r] / mass for r in rs}, p0


@pytest.mark.parametrize("seed", range(4))
def test_good_turing_equals_plain_python(spark, seed):
    draw = random.Random(seed)
    counts = [[1, 1, 1, 1, 2, 2, 3, 9], [4, 4], [1, 2], [int(draw.paretovariate(0.9)) for _ in range(3000)]][seed]
    rows = spark.createDataFrame([(str(i), c) for i, c in enumerate([*counts, 0])], "ngram string, r long")
    found = good_turing.adjusted_counts(rows).collect()
    p, unseen = plain_good_turing(counts)
    assert {r.r: r.p for r in found} == pytest.approx(p, rel=1e-9)
    assert all(r.unseen == pytest.approx(unseen) and r.p > 0 for r in found)
    assert sum(r.n_r * r.p for r in found) + unseen == pytest.approx(1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_smoothed_models_match_sql(spark, folder):
    root = sf_dir(folder)
    assert_same_rows(smoothed_queries.good_turing_model(spark, root), root, smoothed_queries.GOOD_TURING_MODEL_SQL)
    assert_same_rows(smoothed_queries.kneser_ney_model(spark, root), root, smoothed_queries.KNESER_NEY_MODEL_SQL)


def records(spark, counts):
    rows = [(i, "s", i, ngram, 2000, c, 1, None) for i, (ngram, c) in enumerate(counts)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_good_turing_job_stores_the_model_and_the_unseen_share(spark, tmp_path):
    out = f"{tmp_path}/run"
    smoothed_jobs.good_turing_job(records(spark, [("a b c", 1), ("a b d", 3), ("b", 1), ("a b d", 2), ("a b e", 0), (None, 4)]), out)
    summary = json.loads("".join(x.read_text() for x in (tmp_path / "run" / "summary").glob("part-*")))
    assert summary == {"n_total": 7, "unseen": 2 / 7}
    lines = "".join(x.read_text() for x in sorted((tmp_path / "run" / "model").glob("part-*"))).splitlines()
    assert [x.split("\t")[0] for x in lines] == ["a b d", "a b c"]
    with pytest.raises(FileExistsError):
        smoothed_jobs.good_turing_job(records(spark, []), out)


def test_scores_of_all_known_words_sum_to_one_in_every_context(spark, tmp_path):
    draw = random.Random(5)
    counts = [(" ".join(draw.choice("abcdefg") for _ in range(draw.choice([2, 3, 3, 3, 4]))), draw.randrange(4)) for _ in range(150)]
    smoothed_jobs.kneser_ney_job(records(spark, [*counts, (" x a", 1), ("a b c  ", 2)]), f"{tmp_path}/run")
    known = smoothed_jobs.read_backoff_model(spark, f"{tmp_path}/run")
    seen = known.contexts.select("w1", "w2")
    new = spark.createDataFrame([("never", "a"), ("a", "never"), ("never", "never")], "w1 string, w2 string")
    asked = seen.union(new).crossJoin(known.words.select("w3"))
    sums = kneser_ney.score_words(asked, known).groupBy("w1", "w2").sum("p").collect()
    assert len(sums) == seen.count() + 3 and all(r[2] == pytest.approx(1) for r in sums)
    unknown = spark.createDataFrame([("a", "b", "never")], "w1 string, w2 string, w3 string")
    assert kneser_ney.score_words(unknown, known).first().p == 0


def test_models_of_no_records(spark, tmp_path):
    assert smoothed_jobs.good_turing_job(records(spark, []), f"{tmp_path}/a").collect() == []
    assert smoothed_jobs.kneser_ney_job(records(spark, []), f"{tmp_path}/b").collect() == []


def test_jobs_run_from_the_command_line(spark, tmp_path):
    records(spark, [("a b c", 1), ("a b d", 3), ("a b d", 2)]).write.parquet(f"{tmp_path}/in")
    for job in ("good_turing", "kneser_ney"):
        assert jobs.main([job, f"{tmp_path}/in", f"{tmp_path}/{job}"]) == 0
    assert smoothed_jobs.read_backoff_model(spark, f"{tmp_path}/kneser_ney").model.count() == 2
    assert (tmp_path / "good_turing" / "model" / "_SUCCESS").exists()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_phrases_match_sql(spark, folder):
    root = sf_dir(folder)
    assert_same_rows(smoothed_queries.complete_phrases(spark, root).drop("phrase"), root, smoothed_queries.COMPLETE_PHRASES_SQL)


def test_phrases_equal_trying_every_path(spark):
    draw = random.Random(6)
    model = {(a, b, c): draw.random() for a in "abcde" for b in "abcde" for c in "abcdez" if draw.random() < 0.15}
    contexts = [(a, b) for a in "abcdez" for b in "abcdez"]
    requests = spark.createDataFrame([(i, *x) for i, x in enumerate([*contexts, ("a", None)])], "request_id long, w1 string, w2 string")
    rows = spark.createDataFrame([(*k, p) for k, p in model.items()], "w1 string, w2 string, w3 string, p double")
    found = {r.request_id: r for r in phrases.complete_phrases(requests, rows).collect()}
    for i, (a, b) in enumerate(contexts):
        paths = [((a, b), 1.0)]
        for size in range(4):
            longer = [((*path, c), p * q) for path, p in paths for (x, y, c), q in model.items() if (x, y) == path[-2:]]
            if not longer or size == 3:
                break
            paths = longer
        best = max(paths, key=lambda x: x[1])
        expected = (size, " ".join(best[0][2:]) or None, pytest.approx(best[1]) if size else None)
        assert (found[i].words, found[i].phrase, found[i].p) == expected
    assert tuple(found[len(contexts)])[1:] == (0, None, None)
