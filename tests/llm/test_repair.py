"""Cheapest edits of conversations against a search through all edits."""

import itertools
import re

import pytest

from tickwise.llm import repair


def all_edits(rows: str) -> tuple[int, str]:
    """Cheapest edits by trying every series of edits with up to two inserted turns in each place."""
    best = None
    for edits in itertools.product("KRD", repeat=len(rows)):
        if any(e != "D" and r == "x" for e, r in zip(edits, rows)):
            continue
        for inserts in itertools.product(("", "I", "II"), repeat=len(rows) + 1):
            audit = inserts[0] + "".join(e + i for e, i in zip(edits, inserts[1:]))
            roles, at = "", 0
            for edit in audit:
                if edit in "RI":
                    roles += "a" if roles[-1:] == "u" else "u"
                elif edit == "K":
                    roles += rows[at].lower()
                at += edit != "I"
            if re.fullmatch("(s?(ua)+)?", roles):
                cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[e] for e in audit) + sum(r.isupper() and e != "D" for e, r in zip(edits, rows))
                best = min(best or (cost, audit), (cost, audit))
    return best


@pytest.mark.parametrize("rows", ["", "ua", "x", "o", "au", "sua", "us", "uu", "Uax", "suA", "aou", "sSuu", "xaUa"])
def test_cheapest_edits_equal_a_full_search(rows):
    assert repair.cheapest_edits(rows) == all_edits(rows)


def test_blocks_give_the_same_edits(monkeypatch):
    rows = "suaUaaoxuAusauuaxo" * 3
    whole = repair.cheapest_edits(rows)
    monkeypatch.setattr(repair, "BLOCK_ROWS", 4)
    assert repair.cheapest_edits(rows) == whole
    assert re.fullmatch("(s?(ua)+)?", "".join((role or {"s": "s", "u": "u", "a": "a"}[rows[at].lower()])[0] for at, role in repair.apply_edits(rows, whole[1])))


def test_odd_conversations(spark):
    # Made-up turns with nulls, copies, ties and a column whose name the operator uses itself.
    turns = [(1, None, None, None), (1, 0, "user", "Hello."), (1, 0, "user", "Hello."), (1, 3, "assistant", "Yes"), (2, None, "tool", " \n"),
             (3, 5, "user", "a" * 100_000 + "?"), (3, 6, "user", "b!")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' as fix")
    rows = {r["conv_id"]: r for r in repair.repair_conversations(table).collect()}
    one, two, three = rows[1], rows[2], rows[3]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"], one["cost"], one["audit"]) == (2, 1, 1, 1, 2, 7, "DKDK")
    assert [tuple(t) for t in one["repaired"]] == [("user", "Hello."), ("assistant", "Yes")]
    assert (two["audit"], two["repaired"], two["gaps"]) == ("D", [], 0)
    assert (three["audit"], three["cost"], [t["role"] for t in three["repaired"]]) == ("KR", 2, ["user", "assistant"])
    assert repair.repair_conversations(table.limit(0)).count() == 0
