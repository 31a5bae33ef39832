"""Repair of logged conversations whose turns were lost, repeated, emptied or cut short.

A repaired conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn. Repairs are deductions with a weight, its cost and the list of
its edits: from "the first i turns are repaired and leave the dialogue in state q" and
"turn i can become x" follows the same for i + 1 turns. An agenda hands out the
lightest item first, so each item is final when it is handed out, and the search
stops at the goal. Long conversations are repaired in stretches, whose lightest
repairs are deductions of the same kind.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Next state for each kind of turn. "a" is a complete pair, and "" the beginning.
STATES = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
COMPLETE = ("", "a")
LEGAL = {"su", "ua", "au"}
REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
STRETCH = 64
_COUNTS = ("conv_id", "n_turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_SCHEMA = pa.schema([*((x, pa.int64()) for x in _COUNTS), ("audit", pa.string()), ("repaired", _TURNS)])

Weight = tuple[int, str]
Steps = Callable[[int, str], Iterable[tuple[int, str, Weight]]]


def _agenda(start: str, steps: Steps) -> Iterator[tuple[int, str, Weight]]:
    """Items (turns done, state) with their lightest weight, lightest first.

    Costs add up and edits are appended. Two repairs of one item with equal cost have
    equally many insertions, so neither list of edits begins the other, and appending
    the same edits to both keeps their order.
    """
    open_, final = [(0, "", 0, start)], set()
    while open_:
        cost, audit, at, state = heappop(open_)
        if (at, state) in final:
            continue
        final.add((at, state))
        yield at, state, (cost, audit)
        for to, new, (more, edits) in steps(at, state):
            if (to, new) not in final:
                heappush(open_, (cost + more, audit + edits, to, new))


def _turn_edits(kind: str) -> dict[str, Weight]:
    """What one turn can become, with the lightest way there: "" is a deleted turn.

    A kind is the initial of the role and a mark: "-" must go, "~" is cut short.
    """
    role, mark = kind
    found = {"": (DELETE, "D")}
    if mark != "-":
        kept = CUT_SHORT if mark == "~" else 0
        found |= {x: (kept + REROLE, "R") for x in "ua"}
        found[role] = (kept, "K")
    return found


@lru_cache(1 << 16)
def _stretch(kinds: tuple[str, ...], start: str) -> dict[str, Weight]:
    """The lightest repair of a stretch of turns for each state in which it can leave the dialogue."""

    def steps(at: int, state: str) -> Iterator[tuple[int, str, Weight]]:
        for role, new in STATES[state].items():
            if role != "s":
                yield at, new, (INSERT, "I")
        for role, weight in _turn_edits(kinds[at]).items() if at < len(kinds) else ():
            if not role or role in STATES[state]:
                yield at + 1, STATES[state].get(role, state), weight

    return {state: weight for at, state, weight in _agenda(start, steps) if at == len(kinds)}


def lightest_repair(kinds: list[str]) -> Weight:
    """Cost and edits of the cheapest repair; of several, the one whose edits come first in ASCII order."""
    parts = [tuple(kinds[i : i + STRETCH]) for i in range(0, len(kinds), STRETCH)]

    def steps(at: int, state: str) -> Iterator[tuple[int, str, Weight]]:
        if at < len(parts):
            for new, weight in _stretch(parts[at], state).items():
                yield at + 1, new, weight

    return next(weight for at, state, weight in _agenda("", steps) if at == len(parts) and state in COMPLETE)


def apply_edits(audit: str, turns: list[tuple[str, str]]) -> list[dict[str, str]]:
    """The repaired turns. Their number tells whether a system turn comes first."""
    size, rest, repaired = len(audit) - audit.count("D"), iter(turns), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit != "D":
            expected = ("user", "assistant")[(len(repaired) - size) % 2]
            repaired.append({"role": role if edit == "K" else expected, "text": text})
    return repaired


def _repair(conv_id: int, rows: list[tuple]) -> dict:
    """One conversation: rows (turn, role, text, blank, cut) in order."""
    seen: set[tuple[str, str]] = set()
    kinds, numbers = [], {row[0] for row in rows} - {None}
    count = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text, blank, cut in rows:
        fault = "blank" if blank else "duplicate" if (role, text) in seen else "truncated" if cut else ""
        seen.add((role, text))
        if fault:
            count[fault] += 1
        kinds.append((role[:1] or " ") + {"": " ", "truncated": "~"}.get(fault, "-"))
    cost, audit = lightest_repair(kinds)
    return count | {
        "conv_id": conv_id,
        "n_turns": len(rows),
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a[0] + b[0] not in LEGAL for a, b in zip(kinds, kinds[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": apply_edits(audit, [row[1:3] for row in rows]),
    }


def repair_conversations(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation, its cheapest repair, and the repaired turns.

    Needs conv_id, turn, role and text; other columns are ignored. Turns follow
    ``turn``, nulls first, ties by role and text. The first fault of a turn counts:
    blank (no text), duplicate (role and text as before), truncated (no ``.``, ``!``
    or ``?`` at the end). ``gaps`` counts the missing turn numbers, and ``illegal`` the
    neighbours that can't follow each other. Edits, by their initials in ``audit``: keep
    a turn (0), rerole it to user or assistant (1), delete it (2), insert an empty one (5);
    a truncated turn that stays costs 5 more. Null roles and texts count as one
    space. Turns without a conv_id belong to no conversation and are left out. A
    conversation must fit in the memory of a task.

    ``expected`` may name all conversations (conv_id); those without turns then get
    a row with zeros and an empty repair.
    """
    text = F.coalesce("text", F.lit(" "))
    end = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    marked = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
        (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("cut"),
    )
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, done = None, [], []
        for batch in batches:
            for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if conv_id != current:
                    if rows:
                        done.append(_repair(current, rows))
                    current, rows = conv_id, []
                rows.append(tuple(row))
            if done:
                yield pa.RecordBatch.from_pylist(done, _SCHEMA)
                done = []
        if rows:
            yield pa.RecordBatch.from_pylist([_repair(current, rows)], _SCHEMA)

    found = ordered.mapInArrow(repair, ", ".join(f"{x} long" for x in _COUNTS) + ", audit string, repaired array<struct<role:string,text:string>>")
    if expected is None:
        return found
    names = expected.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    empty = {"audit": F.lit(""), "repaired": F.array().cast(found.schema["repaired"].dataType)}
    filled = [F.coalesce(x, empty.get(x, F.lit(0).cast("long"))).alias(x) for x in found.columns[1:]]
    return names.join(found, "conv_id", "left").select("conv_id", *filled)
