"""Repairing the turn structure of conversations.

A well-formed conversation may open with the system's turn; then user and
assistant alternate, and the assistant has the last word.  Faulty ones are
repaired by the cheapest edits: a turn is kept, given the other role or deleted,
and empty turns are inserted.

The edits are found by parsing.  A span of turns is described by the first and
the last role that remain of it, and two neighbouring spans make a longer one if
the roles at their border may follow each other.  For each pair of roles the
cheapest edits are kept, shorter spans first.  A span's pairs don't depend on
where it is cut, so one cut in the middle is enough, and a conversation of n
turns takes n steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

SPACE = " \t\n\v\f\r"
FOLLOWS = {"su", "ua", "au"}  # roles, by their first letters, that may follow each other
COMPLETE = {"": 0, "ua": 0, "sa": 0}  # first and last role of a well-formed conversation
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1  # costs

# First and last role of what remains of a span, and its cheapest edits: their cost and initials.
Cell = dict[str, tuple[int, str]]


def _better(cell: Cell, roles: str, edits: tuple[int, str]) -> bool:
    if roles in cell and cell[roles] <= edits:
        return False
    cell[roles] = edits
    return True


def _join(left: Cell, right: Cell) -> Cell:
    """The span of two neighbouring spans."""
    cell: Cell = {}
    for a, (cost, audit) in left.items():
        for b, (more, rest) in right.items():
            if not a or not b or a[-1] + b[0] in FOLLOWS:
                _better(cell, (a + b)[:1] + (a + b)[-1:], (cost + more, audit + rest))
    return cell


def _closed(cell: Cell) -> Cell:
    """``cell`` with turns inserted before and after it for as long as that makes something cheaper."""
    inserted = {role + role: (INSERT, "I") for role in "ua"}
    todo = dict(cell)
    while todo:
        todo = {roles: edits for made in (_join(inserted, todo), _join(todo, inserted)) for roles, edits in made.items()
                if _better(cell, roles, edits)}
    return cell


def _turn(role: str, fault: str | None) -> Cell:
    """The span of one turn."""
    cell: Cell = {"": (DELETE, "D")}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        for other in "ua":
            cell[other + other] = REROLE + extra, "R"
        if role[:1] in ("s", "u", "a"):
            cell[2 * role[0]] = KEEP + extra, "K"
    return _closed(cell)


def faults_of(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn: blank, a duplicate of an earlier one, or truncated before its sentence ends."""
    seen: set[tuple[str, str]] = set()
    faults = []
    for role, text in turns:
        content = text.rstrip(SPACE)
        fault = "blank" if not content else "duplicate" if (role, text) in seen else "truncated" if content[-1] not in ".!?" else None
        faults.append(fault)
        seen.add((role, text))
    return faults


def cheapest_edits(turns: list[tuple[str, str]], faults: list[str | None]) -> tuple[int, str]:
    """Cost and initials of the edits that repair a conversation; of equally cheap ones the first in ASCII order."""
    spans = [_turn(role, fault) for (role, _), fault in zip(turns, faults)]
    while len(spans) > 1:
        spans = [_join(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return min((spans[0][roles] for roles in COMPLETE if roles in spans[0]), default=(0, "")) if spans else (0, "")


def edited(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits with these initials.  Roles follow from their places."""
    rest, out = iter(turns), []
    for edit in audit:
        role, text = next(rest) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if out and out[-1][0][0] == "u" else "user"
        out.append((role, text))
    return out


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Repair every conversation of ``turns``, which has a row per turn.

    A conversation's rows go by ``turn`` (NULLs first), then by role and text.
    NULL and empty roles are roles of no known kind, NULL texts are empty;
    rows with a NULL ``key`` form one conversation.  A repeated row is a duplicate
    turn.  Texts of any length stay whole; other columns may have any name; an
    empty table gives an empty table.

    Returns ``key``; ``gaps`` (turn numbers missing between the least and the
    greatest); turns that are ``blank``, ``duplicate`` or ``truncated``;
    ``illegal`` (neighbours whose roles may not follow each other); the ``cost``
    of the repair; ``audit``, a letter per edit (Keep, Rerole, Delete, Insert) in
    order; and the ``repaired`` conversation, a list of ``role`` and ``text``.
    """
    row = turns.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps")
    chats = row.groupBy("key").agg(gaps, F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), "role", "text"))).alias("turns"))

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for of_one in batch["turns"]:
                listed = [(t["role"], t["text"]) for t in of_one]
                faults = faults_of(listed)
                cost, audit = cheapest_edits(listed, faults)
                illegal = sum(a[:1] + b[:1] not in FOLLOWS for (a, _), (b, _) in zip(listed, listed[1:]))
                out.append((*map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
                            [{"role": r, "text": t} for r, t in edited(listed, audit)]))
            names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
            yield pd.concat([batch[["key", "gaps"]].reset_index(drop=True), pd.DataFrame(out, columns=names)], axis=1)

    result = (f"key {turns.schema[key].dataType.simpleString()}, gaps long, blank long, duplicate long, truncated long, illegal long,"
              " cost long, audit string, repaired array<struct<role: string, text: string>>")
    return chats.select("key", "gaps", "turns").mapInPandas(repaired, result).withColumnRenamed("key", key)


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair ``turns`` and describe the results, with a digest in place of the repaired texts.

    There is a row for each ``conv_id`` in ``conversations``; those without
    turns have no faults and nothing to repair.
    """
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    found = repair(turns).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")
    count = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").select(
        "conv_id", *map(count, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
