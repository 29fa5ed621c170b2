"""Repair of conversations against all possible edits, and of whole tables against plain Python."""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import functions as F

from blotter.llm import conversation_repair as repair

TURNS = "conv_id long, turn long, role string, text string"


def every_edit(turns: str, inserts: int = 2):
    """(cost, audit) of all edits with so many inserted turns at most that make a whole conversation."""

    def go(place: int, left: int, roles: str, cost: int, audit: str):
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, audit
        if left:
            for role in "ua":
                yield from go(place, left - 1, roles + role, cost + 5, audit + "I")
        if place < len(turns):
            turn = turns[place]
            yield from go(place + 1, left, roles, cost + 2, audit + "D")
            if turn != "-":
                stays = cost + 5 * turn.isupper()
                yield from go(place + 1, left, roles + turn.lower(), stays, audit + "K")
                for role in "ua":
                    yield from go(place + 1, left, roles + role, stays + 1, audit + "R")

    return go(0, inserts, "", 0, "")


def test_cheapest_edits_are_those_of_all_possible_ones():
    for length in range(4):
        for turns in product("suaxUA-", repeat=length):
            assert repair.lightest_repair("".join(turns)) == min(every_edit("".join(turns))), turns


def test_spans_of_a_long_conversation_join_to_the_same_repair(monkeypatch):
    turns = ["suauaxaU-ussauua" * 3, "ua" * 30, "a-XuS" * 9, "s" * 40]
    whole = [repair.lightest_repair(t) for t in turns]
    monkeypatch.setattr(repair, "SPAN", 7)
    repair.lightest_repair.cache_clear()
    assert [repair.lightest_repair(t) for t in turns] == whole
    repair.lightest_repair.cache_clear()
    assert repair.lightest_repair("ua" * 50_000) == (0, "K" * 100_000)


def test_repaired_conversations(spark):
    rows = [  # made up
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi. "), (1, 9, "user", " \t"),
        (2, None, "assistant", "First!"), (2, 4, None, "No role."), (2, 6, "assistant", "Broken off"),
        (3, None, None, None), (None, 1, "user", "Nobody's."),
        (5, 1, "user", "a." * 50_000), (5, 2, "assistant", "é?"),
    ]
    table = spark.createDataFrame(rows, TURNS).withColumn("audit", F.lit("x"))
    keys = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,), (5,), (None,)], "conv_id long")
    found = {r["conv_id"]: r for r in repair.repair(table, keys).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5]
    counts = lambda key: tuple(found[key][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    said = lambda key: [(t["role"], t["text"]) for t in found[key]["turns"]]
    assert counts(1) == (6, 1, 1, 0, 1, 4, "KKDKD")
    assert said(1) == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi. ")]
    assert counts(2) == (1, 0, 0, 1, 2, 4, "RRD") and said(2) == [("user", "First!"), ("assistant", "No role.")]
    assert counts(3) == (0, 1, 0, 0, 0, 2, "D") and said(3) == []
    assert counts(4) == (0, 0, 0, 0, 0, 0, "") and said(4) == []
    assert counts(5)[-2:] == (0, "KK") and len(said(5)[0][1]) == 100_000
    assert repair.repair(table.limit(0), keys.limit(0)).count() == 0
