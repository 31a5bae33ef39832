import random
import re

import pyarrow as pa
import pytest

from twofold.llm import periodic_runs
from twofold.llm.text import utf8, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_runs(text, least, times):
    """All runs by trying every period at every place."""
    found, seen, runs = WORD.findall(text or ""), set(), []
    for period in range(1, len(found) // times + 1):
        start = 0
        while start + period < len(found):
            end = start
            while end + period < len(found) and found[end] == found[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, times * period) and (start, length) not in seen:
                seen.add((start, length))
                runs.append((start, length, period))
            start = end + 1
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return sorted(runs), " ".join(w for i, w in enumerate(found) if i not in gone)


def texts(draw, n):
    """Random texts over few words, many with a periodic part."""
    for _ in range(n):
        found = [draw.choice("abc") for _ in range(draw.randrange(40))]
        for _ in range(draw.randrange(4)):
            base = [draw.choice("abxy") for _ in range(draw.randrange(1, 7))]
            found += (base * 20)[: draw.randrange(60)] + [draw.choice("abz") for _ in range(draw.randrange(4))]
        yield draw.choice([" ", "\n", " \t "]).join(found)


@pytest.mark.parametrize("least, times", [(24, 3), (4, 2), (1, 2), (7, 4)])
def test_runs_equal_brute_force(least, times):
    made = list(texts(random.Random(least), 1500))
    found = words(*utf8(pa.array(made)))
    runs = {}
    for start, length, period in periodic_runs.find_runs(found, least, times).tolist():
        row = int((found.first <= start).sum()) - 1
        runs.setdefault(row, []).append((start - int(found.first[row]), length, period))
    assert runs == {i: r for i, t in enumerate(made) if (r := brute_runs(t, least, times)[0])}


def test_collapsed_documents(spark):
    draw = random.Random(5)
    odd = [None, "", " \n ", "é " * 30, "one", "w " * 50_000 + "end", " ".join(f"p{i}" for i in range(40)) * 2]
    rows = [(i, t, "x", 1) for i, t in enumerate([*odd, *texts(draw, 60), *odd])] + [(None, "a " * 30, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(3)
    found = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(table).collect()}
    assert found[5] == (50_001, [(0, 50_000, 1)], "w end")
    expected = {i: (len(WORD.findall(t or "")), *brute_runs(t, 24, 3)) for i, t, *_ in rows if i != 5 and i != len(rows) - 3}
    assert {i: found[i] for i in expected} == expected
    assert periodic_runs.collapse_runs(table.where("false")).collect() == []
