"""Distinct counts over any span of days, from one small summary a day.

Daily distinct counts can't be added up, as an id may come on several days. Sketches can be
merged: each keeps a few thousand hash values at most, whatever it has seen, and gives the
number of distinct ids with a standard error of 0.8 percent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers a sketch.
REGISTERS = 14


def daily_sketches(events: DataFrame, groups: list[str], day: str = "day", key: str = "id") -> DataFrame:
    """One row per group and day with ids: the groups, day and sketch."""
    return events.groupBy(*groups, day).agg(F.hll_sketch_agg(key, F.lit(REGISTERS)).alias("sketch"))


def distinct_in_last_days(sketches: DataFrame, groups: list[str], spans: list[int], day: str = "day") -> DataFrame:
    """The groups, days (the span's length) and n, the distinct ids of each span of days that
    ends with the latest day of all. Groups without ids in a span have no row for it."""
    last = sketches.agg(F.max(day)).first()[0]
    ago = F.datediff(F.lit(last).cast("date"), F.col(day))
    within = F.filter(F.array(*[F.lit(s) for s in spans]), lambda s: s > ago)
    merged = sketches.select(*groups, "sketch", F.explode(within).alias("days")).groupBy(*groups, "days").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(*groups, "days", F.hll_sketch_estimate("sketch").cast("double").alias("n"))
