"""Monthly series: yearly cycles, shifts of level and forecasts.

Months are numbered from 0, the first month of a table. Only months with events have rows;
the others count as zero."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_number(date: Column) -> Column:
    """Months since year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def seasonality(counts: DataFrame, group: str, first: int, months: int) -> DataFrame:
    """``group``, month (1 to 12), incidents (all of that calendar month), seasonal and
    trend_per_year: the least-squares fit of a level per calendar month and one trend.

    ``counts`` has group, t (0 to months - 1) and n; ``first`` is the month number of t = 0.
    The fit follows from sums over the months with events: within a calendar month t rises by
    12, so its mean and the sum of its squares are known. Null below 13 months, where cycle
    and trend can't be told apart."""
    years = lambda k: F.floor((F.lit(months - 1) - k) / 12) + 1
    start = lambda month: F.pmod(month - 1 - F.lit(first), F.lit(12))
    centre = lambda month: start(month) + 6.0 * (years(start(month)) - 1)
    # Squares of 0, 12, 24, ... from their mean add up to 12 * (n**3 - n).
    squares = sum(12 * (n**3 - n) for k in range(12) for n in [max(0, (months - 1 - k) // 12 + 1)])
    calendar = F.pmod(F.lit(first) + F.col("t"), F.lit(12)) + 1
    dated = counts.withColumn("_month", calendar)
    monthly = [F.sum(F.when(F.col("_month") == k, F.col("n")).otherwise(0)).alias(f"_{k}") for k in range(1, 13)]
    slope = F.sum((F.col("t") - centre(F.col("_month"))) * F.col("n")) / F.nullif(F.lit(float(squares)), F.lit(0.0))
    fitted = dated.groupBy(group).agg(*monthly, slope.alias("_slope"))
    level = lambda k: F.col(f"_{k}") / years(start(F.lit(k))) - F.col("_slope") * centre(F.lit(k))
    levels = fitted.withColumn("_levels", F.when(F.col("_slope").isNotNull(), F.array(*[level(k) for k in range(1, 13)])))
    mean = F.aggregate("_levels", F.lit(0.0), lambda s, x: s + x) / 12
    rows = levels.withColumn("_mean", mean).select(
        group, "_slope", "_mean", "_levels", F.posexplode(F.array(*[F.col(f"_{k}") for k in range(1, 13)])).alias("_at", "incidents")
    )
    return rows.select(
        group, (F.col("_at") + 1).alias("month"), "incidents", (F.get("_levels", F.col("_at")) - F.col("_mean")).alias("seasonal"),
        (12 * F.col("_slope")).alias("trend_per_year"),
    )


def level_runs(counts: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Start and end of the runs of steady level that explain monthly counts best.

    They minimise -2 * S * ln(S / L), summed over runs of L months with S events, plus
    2 * ln(months) per cut; of equally good ones the fewest, then the earliest cuts count. For
    each month the best runs up to it follow from those up to every possible last cut."""
    months = len(counts)
    if months < 2 * shortest:
        return [(0, months)]
    total = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    best = {0: (-2 * log(months), ())}
    for end in range(shortest, months + 1):
        starts = np.array([s for s in best if end - s >= shortest])
        events, length = total[end] - total[starts], end - starts
        costs = -2 * events * np.log(np.where(events > 0, events / length, 1.0)) + [best[s][0] + 2 * log(months) for s in starts]
        lowest = costs.min()
        equal = starts[costs <= lowest + 1e-9 * max(1.0, abs(lowest))]
        cuts = min((best[s][1] + (int(s),) for s in equal), key=lambda c: (len(c), c))
        best[end] = (float(lowest), cuts)
    cuts = [*best[months][1], months]
    return list(zip(cuts, cuts[1:]))


def level_shifts(counts: DataFrame, group: str, months: int, shortest: int = 12) -> DataFrame:
    """``group``, start (t of the first month), months, incidents, level and change (percent of
    the previous run's level) of every run. ``counts`` as for ``seasonality``: a group has one
    row a month at most, so its series is short however many events it has."""
    runs_type = "array<struct<start: int, months: int, incidents: long>>"

    def runs(series: pd.Series) -> pd.Series:
        found = []
        for pairs in series:
            counts = np.zeros(months, np.int64)
            for pair in pairs:
                counts[pair["t"]] = pair["n"]
            found.append([{"start": a, "months": b - a, "incidents": int(counts[a:b].sum())} for a, b in level_runs(counts, shortest)])
        return pd.Series(found)

    series = counts.groupBy(group).agg(F.collect_list(F.struct("t", "n")).alias("_series"))
    found = series.withColumn("_runs", F.pandas_udf(runs, runs_type)("_series"))
    level = lambda run: run["incidents"] / run["months"]
    rows = found.select(group, "_runs", F.posexplode("_runs").alias("_at", "_run"))
    before = F.when(F.col("_at") > 0, level(F.get("_runs", F.col("_at") - 1)))
    change = (level(F.col("_run")) - before) * 100.0 / F.nullif(before, F.lit(0.0))
    return rows.select(group, "_run.*", level(F.col("_run")).alias("level"), change.alias("change"))


def forecast_year(counts: DataFrame, group: str, year: int) -> DataFrame:
    """``group``, month (1 to 12) and forecast for ``year``, from earlier years alone.

    ``counts`` has group, year, month and n. A group's level is the mean of its last two years,
    each carried on by how much all groups together changed from year to year; its share of a
    month is that of all groups over the last five years, as a single group's months are too few
    events to tell a cycle from chance. A group without events in these two years gets zeros."""
    total = lambda back: F.sum(F.when(F.col("year") == year - back, F.col("n")).otherwise(0))
    past = counts.filter(F.col("year").between(year - 5, year - 1))
    one, two = past.agg(total(1), total(2)).first()
    growth = one / two if one and two else 1.0
    known = [(1, growth), (2, growth * growth)] if two else [(1, growth)]
    expected = sum((total(back) * factor for back, factor in known), F.lit(0.0)) / len(known)
    levels = counts.groupBy(group).agg(expected.alias("_level"))
    shares = {r["month"]: r["n"] for r in past.groupBy("month").agg(F.sum("n").alias("n")).collect()}  # twelve rows
    every = sum(shares.values()) or 1
    share = F.array(*[F.lit(shares.get(k, 0) / every) for k in range(1, 13)])
    return levels.select(group, "_level", F.posexplode(share).alias("_at", "_share")).select(
        group, (F.col("_at") + 1).alias("month"), (F.col("_level") * F.col("_share")).alias("forecast")
    )
