import random
import re
from itertools import product

from twofold.llm import turn_repair

GRAMMAR = re.compile("(s?(ua)+)?")


def brute_repair(turns):
    """The cheapest edits, by trying every way to treat each turn and up to three insertions at each place.

    ``turns`` has a role initial and a mark for each turn.
    """
    inserted = ["".join(x) for n in range(4) for x in product("ua", repeat=n)]
    ways = {("", 0, "")}
    for i in range(len(turns) + 1):
        ways = {(roles + x, cost + 5 * len(x), audit + "I" * len(x)) for roles, cost, audit in ways for x in inserted}
        # A beginning that no longer fits is given up, and each beginning is kept once for each last role.
        best = {}
        for roles, cost, audit in ways:
            if re.fullmatch("(s?(ua)*u?)?", roles):
                key = roles[-1:]
                best[key] = min(best.get(key, (99, "~", "")), (cost, audit, roles))
        ways = {(roles, cost, audit) for cost, audit, roles in best.values()}
        if i < len(turns):
            role, mark = turns[i]
            extra = 5 if mark == "~" else 0
            edits = [("", 2, "D")] + ([] if mark == "-" else [(role, extra, "K"), ("u", 1 + extra, "R"), ("a", 1 + extra, "R")])
            ways = {(roles + r, cost + c, audit + e) for roles, cost, audit in ways for r, c, e in edits}
    return min((cost, audit) for roles, cost, audit in ways if GRAMMAR.fullmatch(roles))


def test_repairs_are_the_cheapest(monkeypatch):
    draw = random.Random(3)
    for stretch in (64, 3):
        monkeypatch.setattr(turn_repair, "STRETCH", stretch)
        for _ in range(1500):
            turns = [draw.choice("uuaas x") + draw.choice("   ~-") for _ in range(draw.randrange(9))]
            assert turn_repair.lightest_repair(turns) == brute_repair(turns), turns


def test_long_conversations_are_repaired():
    turns = ["u ", "a "] * 20_000
    del turns[777]
    cost, audit = turn_repair.lightest_repair(turns)
    assert cost == 2 and audit.count("D") == 1 and len(audit) == len(turns)


def test_repaired_conversations(spark):
    # Invented chat turns.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"),
        (2, 5, "user", "One?"), (2, 5, "user", "One?"), (2, 8, "user", "Two."), (2, None, None, None),
        (3, 0, "user", "cut of"), (3, 1, "assistant", "Yes."), (None, 0, "user", "Hi!"), (5, None, "tool", "3!"),
    ]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, cost int").repartition(3)
    names = spark.createDataFrame([(i,) for i in (1, 2, 3, 3, 4, 5, None)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_conversations(table, names).collect()}
    assert found == {
        1: (3, 0, 0, 0, 0, 0, 0, "KKK", [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello. \n")]),
        2: (4, 2, 1, 1, 0, 3, 5, "DKDR", [("user", "One?"), ("assistant", "Two.")]),
        3: (2, 0, 0, 0, 1, 0, 4, "DD", []),
        4: (0, 0, 0, 0, 0, 0, 0, "", []),
        5: (1, 0, 0, 0, 0, 0, 2, "D", []),
    }
    assert {r.conv_id for r in turn_repair.repair_conversations(table).collect()} == {1, 2, 3, 5}
    assert turn_repair.repair_conversations(table.where("false")).collect() == []
