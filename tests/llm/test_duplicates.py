import hashlib
import random
import re

import pytest

from twofold.llm import jaccard_join, suffix_dedup

SCHEMA = "doc_id long, text string, size string, key int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n", "one", "One", "a b c d", "a b  c\td", "x" * 30_000, "É é"]


def frame(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "s", i) for i, t in enumerate(texts)], SCHEMA)


def near_copies():
    """Invented documents: unrelated ones, one crowded group of edited copies, and pairs at many similarities."""
    draw = random.Random(5)
    make = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    base, line = make(90), make(12)
    texts = []
    for _ in range(150):
        copy = base[:]
        for _ in range(draw.choice([0, 1, 2, 3])):
            copy[draw.randrange(90)] = f"new{draw.randrange(10**6)}"
        texts.append(" ".join(copy))
    for _ in range(60):
        words = make(draw.randrange(10, 60))
        texts.append(" ".join(words + line))
        texts.append(" ".join(words[: -draw.randrange(1, 8)] + line).upper())
    return texts + ODD


def expected_groups(texts):
    sets = []
    for text in texts:
        w = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    head = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(head[i], head[j]), min(head[i], head[j])
                head = [new if h == old else h for h in head]
    return {(i, len(s), h) for i, (s, h) in enumerate(zip(sets, head))}


@pytest.mark.parametrize("block_bytes", [jaccard_join.BLOCK_BYTES, 20_000])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", block_bytes)
    texts = near_copies()
    assert {tuple(r) for r in jaccard_join.near_duplicates(frame(spark, texts)).collect()} == expected_groups(texts)


def test_near_duplicates_of_an_empty_table(spark):
    assert jaccard_join.near_duplicates(frame(spark, ["a"]).where("false")).collect() == []


def expected_rest(texts, length=100):
    seen, found = set(), set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for at in range(len(raw) - length + 1):
            if raw[at : at + length] in seen:
                gone[at : at + length] = [True] * length
            seen.add(raw[at : at + length])
        runs = sum(x and not y for x, y in zip(gone, [False, *gone]))
        kept = bytes(b for b, x in zip(raw, gone) if not x)
        found.add((i, len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return found


def test_repeated_passages_equal_brute_force(spark):
    draw = random.Random(3)
    make = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    passages = [make(n) for n in (98, 99, 100, 101, 130, 400)]
    texts = [make(draw.randrange(80)) + draw.choice(passages) + make(draw.randrange(80)) + draw.choice(passages)[draw.randrange(30) :] for _ in range(80)]
    texts += [*ODD[:-2], "ab" * 200, "ab" * 200, "z" * 350, texts[0], texts[3]]
    rows = suffix_dedup.remove_repeats(frame(spark, texts)).collect()
    assert {(r.doc_id, r.n_bytes, r.n_removed, len(r.spans), hashlib.sha256(r.kept).hexdigest()) for r in rows} == expected_rest(texts)


def test_repeated_passages_of_an_empty_table(spark):
    assert suffix_dedup.remove_repeats(frame(spark, ["a"]).where("false")).collect() == []
