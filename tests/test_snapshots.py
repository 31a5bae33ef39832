"""Daily model summaries against models counted anew for every day."""

import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest

from twofold.operators.snapshots import daily_model_summaries

DAY_ONE = date(2024, 2, 27)


def summary(day, rows):
    halves = [Counter(), Counter()]
    for ngram, cnt, half in rows:
        halves[half][ngram] += cnt
    total = sum(sum(h.values()) for h in halves)
    size, mass = Counter(), Counter()
    for a, b in (halves, halves[::-1]):
        for ngram, r in a.items():
            if r:
                size[r] += 1
                mass[r] += b[ngram]
    model = [halves[0][g] + halves[1][g] for g in halves[0] | halves[1] | {r[0]: 1 for r in rows} if " " in g]
    p_sum = sum(mass[r] / size[r] / total for r in model if size[r])
    return (
        day,
        total,
        len(model),
        model.count(1),
        len(size),
        max(model, default=None),
        sum(not size[r] for r in model),
        sum(size[r] > 0 and mass[r] == 0 for r in model),
        pytest.approx(p_sum, rel=1e-12, abs=0),
    )


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_new_count_for_each_day(spark, seed):
    # Made-up records with counts of zero, days without valid rows and rows without a load time.
    rng = random.Random(seed)
    days = [DAY_ONE + timedelta(d) for d in (0, 1, 4, 5, 9)]
    rows = [(rng.choice("abc") + rng.choice(["", " d", " e f"]), rng.choice([0, 1, 1, 2]), rng.randrange(2), rng.choice(days[1:])) for _ in range(60)]
    split = spark.createDataFrame([*rows, ("a d", 5, 0, None)], "ngram string, cnt long, half int, day date")
    loaded = [(datetime(d.year, d.month, d.day, 12, tzinfo=timezone.utc),) for d in days]
    records = spark.createDataFrame([*loaded, (None,)], "loaded_at timestamp")
    got = sorted(tuple(r) for r in daily_model_summaries(records, split).collect())
    assert got == [summary(d, [r[:3] for r in rows if r[3] <= d]) for d in days]


def test_scores_can_vanish(spark):
    # "a b" occurs twice and scores only while some half holds "c d" twice.
    first = [("a b", 1, 0), ("a b", 1, 1), ("c d", 2, 0), ("c d", 1, 1)]
    later = ("c d", 7, 0)
    split = spark.createDataFrame(
        [(*r, DAY_ONE) for r in first] + [(*later, DAY_ONE + timedelta(1))], "ngram string, cnt long, half int, day date"
    )
    records = spark.createDataFrame([(datetime(2024, 2, d, 12, tzinfo=timezone.utc),) for d in (27, 28)], "loaded_at timestamp")
    got = sorted(tuple(r) for r in daily_model_summaries(records, split).collect())
    assert got == [summary(DAY_ONE, first), summary(DAY_ONE + timedelta(1), [*first, later])]
    assert got[0][-1] > 0 and got[1][-1] == 0
