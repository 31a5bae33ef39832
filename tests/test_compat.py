"""The quirk-compatible model against a line-by-line Python rendering of the five jobs."""

import math
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from twofold.operators import compat
from twofold.plans import model_queries as mq


def java_double(d):
    """``Double.toString`` from Python's shortest round-trip digits."""
    if math.isnan(d):
        return "NaN"
    if math.isinf(d):
        return "Infinity" if d > 0 else "-Infinity"
    if d == 0:
        return "-0.0" if math.copysign(1.0, d) < 0 else "0.0"
    sign, digits, exp = Decimal(repr(d)).as_tuple()
    digits = list(digits)
    while len(digits) > 1 and digits[-1] == 0:
        digits.pop()
        exp += 1
    s = "".join(map(str, digits))
    point = len(s) + exp  # digits before the decimal point
    neg = "-" if sign else ""
    if 1e-3 <= abs(d) < 1e7:
        if point <= 0:
            return f"{neg}0.{'0' * -point}{s}"
        if point >= len(s):
            return f"{neg}{s}{'0' * (point - len(s))}.0"
        return f"{neg}{s[:point]}.{s[point:]}"
    frac = s[1:] or "0"
    return f"{neg}{s[0]}.{frac}E{point - 1}"


def java_split(s, sep):
    if sep not in s:
        return [s]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_int(s):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def wrap(x):
    return (x + 2**31) % 2**32 - 2**31


def brute_force(lines):
    """``[(position, ngram, p)]`` from ``[(line_no, line)]``."""
    halves = {}
    for line_no, line in lines:
        row = java_split(line, "\t")
        count = java_int(row[2]) if len(row) >= 3 else None
        if count is None or "\n" in row[0] or "\r" in row[0]:
            continue
        both = halves.setdefault(row[0], [0, 0])
        both[line_no % 2] = wrap(both[line_no % 2] + count)
    n_total = sum(wrap(c0 + c1) for c0, c1 in halves.values())
    stats = {}
    for c0, c1 in halves.values():
        for half, r, other in ((0, c0, c1), (1, c1, c0)):
            if r != 0:
                t, n = stats.get((half, r), (0, 0))
                stats[(half, r)] = (wrap(t + other), wrap(n + 1))
    out = []
    for ngram, (c0, c1) in halves.items():
        r = c0 + c1
        t, n = stats.get((1, r)) or stats.get((0, r)) or (0, 1)
        p_text = java_double(t / n / n_total) if -128 <= r <= 127 else "0.0"
        words = java_split(ngram, " ")
        if len(words) >= 2:
            key = f"{words[0]} {words[1]} {java_double(1 - float(p_text))}"
            out.append((key.encode(), ngram.encode(), *f"{ngram}/t{p_text}".split("/t")[:2]))
    return [(i + 1, ngram, p) for i, (_, _, ngram, p) in enumerate(sorted(out))]


# Made-up counted lines, each exercising one behaviour of the legacy job.
ODD_LINES = [
    "a b c\t2000\t3\t1",
    "a b c\t2001\t1\t1",
    "a b d\t2000\t1\t1",
    "a b d\t2001\t1\t1",
    "a b e\t2000\t-5\t1",  # negative counts pass
    "a b e\t2001\t+7\t1",  # so does a plus sign
    "and/the x y\t2000\t1\t1",  # the output split on /t cuts this n-gram
    " lead x y\t2000\t1\t1",  # leading space: empty first word
    "x y z  \t2000\t2\t1",  # trailing spaces
    "big x y\t2000\t2147483647\t1",
    "big x y\t2001\t5\t1",
    "big x y\t2002\t2147483647\t1",  # same half as two lines up: the sum wraps
    "wide x y\t2000\t100\t1",
    "wide x y\t2001\t100\t1",  # whole count 200, outside the boxed cache
    "wide x z\t2000\t100\t1",
    "wide x z\t2001\t100\t1",
    "colon x y\t2000\t4:3\t1",  # not a number, nor is the next one
    "return x y\t2000\t5\r\t1",
    "broken\nx y\t2000\t1\t1",  # a line break the text stages cannot hold
    "short\t2000",  # too few fields
    "bad x y\t2000\t5.0\t1",
    "bad x y\t2000\t 5\t1",
    "huge x y\t2000\t99999999999\t1",
    "unigram\t2000\t4\t1",
    "",
    "trail x y\t2000\t1\t\t",
]


def test_compat_matches_brute_force_on_odd_lines(spark, tmp_path):
    rows = list(enumerate(ODD_LINES))
    out = mq.legacy_output(spark.createDataFrame(rows, "line_no bigint, line string"))
    got = [tuple(r) for r in out.collect()]
    assert got == brute_force(rows)
    scores = {ngram: p for _, ngram, p in got}
    assert scores["and"] == "he x y" and scores["wide x y"] == "0.0" and not {"colon x y", "return x y"} & scores.keys()
    compat.write_output(out, f"{tmp_path}/out")
    written = "".join(x.read_text() for x in sorted((tmp_path / "out").glob("part-*")))
    assert written == "".join(f"{ngram}\t{p}\n" for _, ngram, p in got)


def test_java_double_text_matches_java_format(spark):
    values = [0.0, 1.0, 0.075, 0.001, 0.000999, 1e-7, 2.5329280648429586e-4, 1e7, 9999999.0, 0.04166666666666667]
    got = spark.createDataFrame([(v,) for v in values], "p double").select(F.col("p").cast("string")).collect()
    assert [r[0] for r in got] == [java_double(v) for v in values]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compat_query_matches_brute_force(spark, folder):
    root = sf_dir(folder)
    table = pq.read_table(f"{root}/record_lines.parquet", columns=["shard", "line_no", "line"]).to_pylist()
    want = brute_force([(r["line_no"], r["line"]) for r in table])
    assert [tuple(r) for r in mq.legacy_compatible_model(spark, root).orderBy("position").collect()] == want
