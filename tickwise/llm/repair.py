"""Repair the turn order of conversations with the cheapest edits.

A sound conversation is an optional system turn, then user and assistant turns
by turns, ending with the assistant. Each turn is kept, given another role or
deleted, and empty turns can be inserted. Edits are deductions: from "these
rows are handled and the last role is r" follows the next such item at a cost.
Knuth's agenda pops items by cost, ties by the letters of the edits, so that an
item is final when it is popped. Every deduction makes both greater.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERT, DELETE, KEEP, REROLE = "IDKR"
CHANGE_COST, DELETE_COST, TRUNCATED_COST = 2, 3, 1
#: Role initials that may follow each initial; the empty one stands for the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: Rows whose edits are found together. Longer conversations are put together from such blocks.
BLOCK_ROWS = 200
NOT_BLANK = r"[^\x20\x09-\x0D]"


def lightest(start, edges: Callable[[object], Iterable[tuple[int, str, object]]], goal=None) -> dict:
    """(cost, edits) of the lightest derivation of every item, or of those up to ``goal``.

    ``edges`` gives the (cost, edits, item) that follow from an item.
    """
    final: dict = {}
    agenda = [(0, "", start)]
    while agenda and goal not in final:
        cost, edits, item = heapq.heappop(agenda)
        if item not in final:
            final[item] = cost, edits
            for more, letters, following in edges(item):
                if following not in final:
                    heapq.heappush(agenda, (cost + more, edits + letters, following))
    return final


def _edits_of(rows: str, item: tuple[int, str]) -> Iterable[tuple[int, str, tuple[int, str]]]:
    """All single edits after the first ``item[0]`` rows; see :func:`cheapest_edits` for the letters of rows."""
    done, last = item
    for role in FOLLOWS[last]:
        if role in ROLES:
            yield CHANGE_COST, INSERT, (done, role)
    if done == len(rows):
        return
    yield DELETE_COST, DELETE, (done + 1, last)
    row = rows[done]
    if row != "x":
        truncated = TRUNCATED_COST * row.isupper()
        for role in FOLLOWS[last]:
            if role == row.lower():
                yield truncated, KEEP, (done + 1, role)
            elif role in ROLES:
                yield CHANGE_COST + truncated, REROLE, (done + 1, role)


@functools.lru_cache(maxsize=20_000)
def _block(rows: str, last: str) -> list[tuple[int, str, str]]:
    """(cost, edits, last role after them) of the cheapest ways through some rows."""
    final = lightest((0, last), functools.partial(_edits_of, rows))
    return [(*found, role) for (done, role), found in final.items() if done == len(rows)]


def cheapest_edits(rows: str) -> tuple[int, str]:
    """(cost, edits) that make a conversation sound; among the cheapest edits, the first in ASCII order.

    ``rows`` has one letter per turn: its role initial, or ``o`` for any other
    role, as a capital if the text is truncated, or ``x`` if the turn must go.
    """
    blocks = [rows[k:k + BLOCK_ROWS] for k in range(0, len(rows), BLOCK_ROWS)]

    def follow(item):
        at, last = item
        if at < len(blocks):
            return [(cost, edits, (at + 1, role)) for cost, edits, role in _block(blocks[at], last)]
        return [(0, "", (at + 1, ""))] if last in ENDS else []

    goal = (len(blocks) + 1, "")
    return lightest((0, ""), follow, goal)[goal]


def apply_edits(rows: str, edits: str) -> list[tuple[int, str | None]]:
    """(row, new role) of each turn of the result; row -1 for an inserted turn, role None for a kept one."""
    turns, at, last = [], 0, ""
    for edit in edits:
        if edit == KEEP:
            last = rows[at].lower()
            turns.append((at, None))
        elif edit != DELETE:
            last = "a" if last == "u" else "u"
            turns.append((-1 if edit == INSERT else at, ROLES[last]))
        at += edit != INSERT
    return turns


def _repairs(codes: pd.Series) -> pd.DataFrame:
    found = []
    for code in codes:
        cost, edits = cheapest_edits(code)
        turns = apply_edits(code, edits)
        found.append((cost, edits, [r for r, _ in turns], [r for _, r in turns]))
    return pd.DataFrame(found, columns=["cost", "audit", "rows", "roles"])


def _initial(turn: Column) -> Column:
    return F.substring(turn["role"], 1, 1)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its faults and its repaired turns.

    Turns are taken in the order of ``turn`` (nulls first), then role and text.
    The first fault of a turn counts: ``blank`` text, ``duplicate`` of an
    earlier turn's role and text, or ``truncated`` text, which doesn't end with
    a full stop, an exclamation mark or a question mark. Blank and duplicate
    turns are always deleted. ``gaps`` counts missing turn numbers, ``illegal``
    neighbours whose roles may not follow each other. ``audit`` has one letter
    per edit: I(nsert), D(elete), K(eep) or R(erole). ``repaired`` holds the
    roles and texts of the result. Null roles and texts count as empty.
    A conversation becomes one row, so it must fit into one (2 GB).
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    # Partitioned by conversation once, for the window and for the aggregate.
    numbered = rows.repartition("conv_id").withColumn("nth", F.row_number().over(same))
    whole = numbered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "nth"))).alias("turns"))

    def fault(t: Column) -> Column:
        return (F.when(~t["text"].rlike(NOT_BLANK), "blank").when(t["nth"] > 1, "duplicate")
                .when(~t["text"].rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise(""))

    def code(t: Column, fault: Column) -> Column:
        role = F.when(_initial(t).isin("s", "u", "a"), _initial(t)).otherwise("o")
        return F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", F.upper(role)).otherwise(role)

    def count(name: str) -> Column:
        return F.size(F.filter("faults", lambda f: f == name)).cast("long").alias(name)

    pairs = F.filter(F.transform("turns", lambda t, k: F.concat(_initial(F.get("turns", k - 1)), F.lit(">"), _initial(t))),
                     lambda p: p.isNotNull() & ~p.isin("s>u", "u>a", "a>u"))
    repairs = F.pandas_udf(_repairs, "cost long, audit string, rows array<int>, roles array<string>")
    checked = (whole.withColumn("faults", F.transform("turns", fault))
               .withColumn("fix", repairs(F.array_join(F.zip_with("turns", "faults", code), ""))))
    repaired = F.zip_with("fix.rows", "fix.roles", lambda row, role: F.struct(
        F.coalesce(role, F.get("turns", row)["role"]).alias("role"), F.coalesce(F.get("turns", row)["text"], F.lit("")).alias("text")))
    return checked.select("conv_id", "gaps", count("blank"), count("duplicate"), count("truncated"),
                          F.size(pairs).cast("long").alias("illegal"), "fix.cost", "fix.audit", repaired.alias("repaired"))
