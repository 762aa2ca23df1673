"""Repairs are the cheapest of all possible edits."""

import random
import re
from itertools import product

from shoreline.llm import conversations as c

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def plain_repair(turns, faults, most_inserted=4):
    """Try every sequence of edits."""
    best = None
    for edits in product("KRD", repeat=len(turns)):
        if any(f in ("blank", "duplicate") and e != "D" for e, f in zip(edits, faults)):
            continue
        cost = sum(COSTS[e] + (e != "D" and f == "truncated") for e, f in zip(edits, faults))
        for inserted in product(range(3), repeat=len(turns) + 1):
            total = cost + 2 * sum(inserted)
            if sum(inserted) > most_inserted or (best and total > best[0]):
                continue
            audit = "".join("I" * n + e for n, e in zip(inserted, [*edits, ""]))
            roles = [[r[:1] or "?"] if e == "K" else ["u", "a"] for e, (r, _) in zip(edits, turns) if e != "D"]
            rest = iter(roles)
            choices = [["u", "a"] if e == "I" else next(rest) for e in audit if e != "D"]
            if any(re.fullmatch("(s?(ua)+)?", "".join(r)) for r in product(*choices)) and (best is None or (total, audit) < best):
                best = total, audit
    return best


def test_edits_are_the_cheapest_and_first_of_all():
    random.seed(14)
    for _ in range(250):  # made-up turns
        turns = [(random.choice(["user", "assistant", "system", "tool", ""]), random.choice(["Yes.", "No!", "well", " ", "Go."])) for _ in range(random.randint(0, 4))]
        faults = c.faults_of(turns)
        cost, audit = c.cheapest_edits(turns, faults)
        assert (cost, audit) == plain_repair(turns, faults), turns
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in c.edited(turns, audit)))


def test_faults_in_order():
    turns = [("user", "Hi."), ("user", "Hi."), ("assistant", "Hi."), ("user", "\t\n"), ("user", "so \n"), ("user", "so \n"), ("user", "\u00a0")]
    assert c.faults_of(turns) == [None, "duplicate", None, "blank", "truncated", "duplicate", "truncated"]


def test_table_with_odd_rows(spark):
    rows = [(1, 4, "assistant", "Fine."), (1, 1, "user", "How?"), (1, None, "system", "Rules."), (1, 4, "assistant", "Fine."),  # made-up turns
            (2, None, None, None), (None, 7, "user", "Well"), (3, 2, "assistant", "x" * 200_000 + "."), (3, 1, "user", "Go!")]
    table = spark.createDataFrame([(*r, 0, "k") for r in rows], "conv_id long, turn int, role string, text string, cost int, key string").repartition(4)
    found = {r.conv_id: r for r in c.repair(table).collect()}
    one, two, none, three = found[1], found[2], found[None], found[3]
    assert (one.gaps, one.duplicate, one.illegal, one.cost, one.audit) == (2, 1, 1, 3, "KKKD")
    assert (two.gaps, two.blank, two.audit, two.repaired) == (0, 1, "D", [])
    assert (none.truncated, none.cost, none.audit, [t.role for t in none.repaired]) == (1, 3, "D", [])
    assert (three.cost, three.audit, len(three.repaired[1].text)) == (0, "KK", 200_001)
    assert c.repair(table.limit(0)).count() == 0


def test_a_long_conversation(spark):
    turns = [("user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(5000)]  # made up
    del turns[1234]
    assert c.cheapest_edits(turns, c.faults_of(turns)) == (2, "K" * 1234 + "I" + "K" * 3765)
