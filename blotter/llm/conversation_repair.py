"""Repairing the structure of conversations at the least cost.

A whole conversation is an optional system turn and then user and assistant turns that
alternate, with an assistant turn last; an empty one is whole too. Edits bring a damaged
conversation there: keep a turn (free), give it the role that is due (1), delete it (2) or
insert an empty turn (5). Blank and repeated turns have to go, and a turn that breaks off
costs 5 more if it stays.

Each item "the first i turns are done and the last kept role is r" is derived from others by
one edit. Knuth's generalisation of Dijkstra's algorithm pops items from an agenda, lightest
first, so that each is final when it is popped, and stops at the first that completes the
conversation. Items weigh (cost, audit), the audit being the initials of the edits, and both
only grow with every edit. Long conversations are cut into spans, whose derivations are
joined two by two.

What the cheapest edits are depends on roles and faults alone, one character a turn, so most
conversations of a batch share one derivation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
# Where a conversation stands: nothing yet, or the role of its last turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (NOTHING, ASSISTANT)
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The turn that a new role or an inserted turn makes there.
DUE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Stands for a turn that has to go. Other turns are the initial of their role, "x" if that
# fits nowhere, in upper case if the turn breaks off.
GONE = "-"
SPAN = 64

EDITS = "cost long, audit string, edits array<struct<place: int, role: string>>"
WORD = r"[^\x20\x09-\x0D]"


def derive(turns: str, start: int) -> Iterator[tuple[int, str, int]]:
    """The lightest (cost, audit) by which ``turns`` lead from ``start`` to each state,
    lightest first."""
    agenda, final = [(0, "", 0, start)], set()
    while agenda:
        cost, audit, done, state = heappop(agenda)
        if (done, state) in final:
            continue
        final.add((done, state))
        heappush(agenda, (cost + INSERT, audit + "I", done, DUE[state]))
        if done == len(turns):
            yield cost, audit, state
            continue
        turn = turns[done]
        heappush(agenda, (cost + DELETE, audit + "D", done + 1, state))
        if turn != GONE:
            stays = cost + (BROKEN_OFF if turn.isupper() else 0)
            heappush(agenda, (stays + REROLE, audit + "R", done + 1, DUE[state]))
            if (kept := FOLLOWS.get((state, turn.lower()))) is not None:
                heappush(agenda, (stays, audit + "K", done + 1, kept))


@lru_cache(4096)
def _span(turns: str) -> dict[tuple[int, int], tuple[int, str]]:
    return {(start, end): (cost, audit) for start in range(4) for cost, audit, end in derive(turns, start)}


def _joined(left: dict, right: dict) -> dict:
    lightest = {}
    for (start, middle), (cost, audit) in left.items():
        for end in range(4):
            if (middle, end) in right:
                more, rest = right[middle, end]
                found = (cost + more, audit + rest)
                lightest[start, end] = min(found, lightest.get((start, end), found))
    return lightest


@lru_cache(4096)
def lightest_repair(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest edits; of equally cheap ones, those whose audit is
    first in ASCII order."""
    if len(turns) <= SPAN:
        return next((cost, audit) for cost, audit, state in derive(turns, NOTHING) if state in COMPLETE)
    spans = [_span(turns[i : i + SPAN]) for i in range(0, len(turns), SPAN)]
    while len(spans) > 1:
        pairs = [_joined(*spans[i : i + 2]) for i in range(0, len(spans) - 1, 2)]
        spans = pairs + spans[2 * len(pairs) :]
    return min(spans[0][NOTHING, state] for state in COMPLETE if (NOTHING, state) in spans[0])


def edited(turns: str, audit: str) -> list[tuple[int | None, str | None]]:
    """For each turn of the repaired conversation its place in ``turns``, null if it is
    inserted, and its new role, null if it keeps its own."""
    state, place, result = NOTHING, 0, []
    for edit in audit:
        if edit in "RI":
            state = DUE[state]
            result.append((place if edit == "R" else None, ROLES[state]))
        elif edit == "K":
            state = FOLLOWS[state, turns[place].lower()]
            result.append((place, None))
        place += edit != "I"
    return result


def _repaired(turns: pd.Series) -> pd.DataFrame:
    found = [(cost, audit, edited(t, audit)) for t in turns for cost, audit in [lightest_repair(t)]]
    return pd.DataFrame(found, columns=["cost", "audit", "edits"])


def with_faults(rows: DataFrame) -> DataFrame:
    """``rows`` (_key, _turn, role, text) with their place from 0 and what is wrong with them."""
    order = [F.asc_nulls_first("_turn"), "role", "text"]
    within = Window.partitionBy("_key").orderBy(*order)
    initial = lambda role: F.substring(role, 1, 1)
    placed = rows.select(
        "*", F.row_number().over(within).alias("_place"), F.lag("_turn").over(within).alias("_turn_before"),
        F.lag("role").over(within).alias("_role_before"),
    )
    seen = F.row_number().over(Window.partitionBy("_key", "role", "text").orderBy("_place")) > 1
    blank = ~F.col("text").rlike(WORD)
    fault = F.when(blank, "blank").when(seen, "duplicate").when(~F.col("text").rlike(rf"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    return placed.select(
        "_key", "_turn", "_place", "role", "text", fault.alias("fault"),
        (F.col("_turn").isNotNull() & ~F.col("_turn").eqNullSafe(F.col("_turn_before"))).alias("_new_turn"),
        (~F.concat(initial("_role_before"), initial("role")).isin("su", "ua", "au")).alias("_illegal"),
    )


def _count(condition: Column | str) -> Column:
    return F.count_if(F.expr(condition) if isinstance(condition, str) else condition)


def repair(turns: DataFrame, keys: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """What was wrong with each conversation, and its turns after the cheapest repair.

    Rows of a conversation are taken by turn, null turns first, equal ones by role and text.
    ``keys`` lists the conversations to return, so that one without any row is reported
    too. Returns the key, gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated (turns, each counted by its first fault), illegal (neighbours whose
    roles may not follow each other), cost, audit and turns (role and text). A null role or
    text is empty, rows and keys that are null are left out, and repeated keys count once.
    Other columns are ignored. A conversation is one row of the result, so its texts have to
    fit in a task."""
    rows = turns.select(
        F.col(key).alias("_key"), F.col(turn).cast("long").alias("_turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    ).filter("_key is not null")
    first = F.substring("role", 1, 1)
    sign = F.when(first.isin("s", "u", "a"), first).otherwise("x")
    sign = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(sign)).otherwise(sign)
    whole = with_faults(rows).groupBy("_key").agg(
        (F.max("_turn") - F.min("_turn") + 1 - _count("_new_turn")).alias("gaps"),
        *[_count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")], _count("_illegal").alias("illegal"),
        F.sort_array(F.collect_list(F.struct("_place", "role", "text", sign.alias("sign")))).alias("_rows"),
    )
    found = whole.withColumn("_repair", F.pandas_udf(_repaired, EDITS)(F.array_join("_rows.sign", "")))
    new = F.transform("_repair.edits", lambda e: F.struct(
        F.coalesce(e["role"], F.get("_rows", e["place"])["role"]).alias("role"),
        F.coalesce(F.get("_rows", e["place"])["text"], F.lit("")).alias("text"),
    ))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = found.select("_key", "gaps", "blank", "duplicate", "truncated", "illegal", "_repair.cost", "_repair.audit", new.alias("turns"))
    every = keys.select(F.col(key).alias("_key")).filter("_key is not null").distinct().join(found, "_key", "left")
    nothing = F.array().cast("array<struct<role: string, text: string>>")
    return every.select(
        F.col("_key").alias(key), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("turns", nothing).alias("turns"),
    )
