import os
import random
import tempfile
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from twofold.llm import packing
from twofold.llm.tokenizers import tokenizer_file


def filled(counts, capacity):
    """The lengths in each sequence of a plan; every place is checked."""
    plan = packing.Plan(counts, capacity)
    rows, spans = defaultdict(list), defaultdict(list)
    for length, first, *rest in plan.places:
        rows[length].append((first, *rest))
    for length, n in counts.items():
        starts = [x[0] for x in sorted(rows[length])] + [n]
        for (first, sequence, each, offset), end in zip(sorted(rows[length]), starts[1:]):
            for i in range(end - first):
                spans[sequence + i // each].append((offset + i % each * length, length))
    assert spans.keys() == set(range(plan.sequences))
    for held in spans.values():
        held.sort()
        assert [x[0] for x in held] == [sum(x[1] for x in held[:i]) for i in range(len(held))] and sum(held[-1]) <= capacity
    return [sorted(x[1] for x in held) for held in spans.values()]


def best_fit(counts, capacity):
    """Number of sequences when each piece in turn, longest first, goes where the least room is left."""
    rooms = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


def test_plans_hold_every_piece_in_few_sequences():
    draw = random.Random(8)
    for _ in range(300):
        capacity = draw.choice([7, 30, 100])
        counts = {draw.randint(1, capacity): draw.randint(1, 9) for _ in range(draw.randrange(1, 20))}
        held = filled(counts, capacity)
        assert Counter(x for y in held for x in y) == counts
        assert len(held) <= best_fit(counts, capacity)
    assert filled({}, 10) == []


def test_plans_grow_with_the_lengths_and_not_with_the_pieces():
    plan = packing.Plan({i: 10**9 + i * i % 1013 for i in range(1, 4097)}, 4096)
    volume = sum(i * (10**9 + i * i % 1013) for i in range(1, 4097))
    assert len(plan.places) < 30_000 and plan.sequences < 1.001 * volume / 4096


def test_packed_documents(spark):
    draw = random.Random(2)
    texts = [None, "", " ", "one <|endoftext|> two", "w " * 31, "w " * 32, "w " * 200, *(" ".join(f"x{draw.randrange(99)}" for _ in range(draw.randrange(30))) for _ in range(80))]
    rows = [(i, t, "n") for i, t in enumerate(texts)] + [(3, texts[3], "n"), (None, "x", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(4)
    content, path = tokenizer_file("word_bpe_49k.json"), os.path.join(tempfile.mkdtemp(prefix="pieces-"), "pieces")
    packing.write_pieces(table, path, content, end_id=1, capacity=32)
    found = packing.pack_pieces(spark.read.parquet(path), 32).collect()
    ids, spans = defaultdict(list), defaultdict(list)
    for r in sorted(found, key=lambda r: (r.doc_id or -1, r.start, r.sequence_id)):
        held = np.frombuffer(r.ids, "<u4").tolist()
        assert len(held) == r.length <= 32 and r.start == 32 * r.piece
        ids[r.doc_id] += held
        spans[r.sequence_id].append((r.offset, r.length))
    model = Tokenizer.from_str(content.decode())
    expected = {i: [*model.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in rows}
    assert ids == expected | {3: expected[3] * 2}
    for held in spans.values():
        held.sort()
        assert [x[0] for x in held] == [sum(x[1] for x in held[:i]) for i in range(len(held))] and sum(held[-1]) <= 32
    empty = os.path.join(tempfile.mkdtemp(prefix="pieces-"), "pieces")
    packing.write_pieces(table.where("false"), empty, content, end_id=1, capacity=32)
    assert packing.pack_pieces(spark.read.parquet(empty), 32).collect() == []
