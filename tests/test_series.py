"""Seasonality, level shifts and forecasts against least squares and all possible cuts."""

from __future__ import annotations

from itertools import combinations
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.operators import series
from blotter.plans import series as plans
from oracle import assert_same, duck


def test_seasonality_equals_reference_sql(spark, sf001, odd):
    for root in (sf001, odd):
        rounded = plans.type_seasonality(spark, root).withColumns({c: F.round(c, 6) for c in ("seasonal", "trend_per_year")})
        assert_same(rounded, duck(root), plans.TYPE_SEASONALITY_SQL)


@pytest.mark.parametrize("months", [12, 13, 31])
def test_seasonality_equals_least_squares(spark, months):
    counts = np.random.default_rng(1).integers(0, 9, months)
    rows = [("a", t, int(n)) for t, n in enumerate(counts) if n]
    found = series.seasonality(spark.createDataFrame(rows, "kind string, t int, n long"), "kind", 2001 * 12 + 4, months).orderBy("month").collect()
    calendar = (np.arange(months) + 4) % 12
    assert [r["incidents"] for r in found] == [counts[calendar == k].sum() for k in range(12)]
    if months == 12:
        assert all(r["seasonal"] is None and r["trend_per_year"] is None for r in found)
        return
    design = np.column_stack([*(calendar == k for k in range(12)), np.arange(months)]).astype(float)
    fit = np.linalg.lstsq(design, counts, rcond=None)[0]
    assert np.allclose([r["seasonal"] for r in found], fit[:12] - fit[:12].mean())
    assert np.allclose([r["trend_per_year"] for r in found], 12 * fit[12])


def test_runs_of_level_equal_the_best_of_all_cuts():
    rng = np.random.default_rng(5)
    for levels in ([2, 2, 2], [1, 9, 1], [0, 0, 4], [0, 0, 0], [30, 25, 1]):
        counts = np.concatenate([rng.poisson(level, 7) for level in levels])
        months, total = len(counts), np.concatenate([[0], np.cumsum(counts)])

        def cost(cuts: tuple[int, ...]) -> float:
            ends = [0, *cuts, months]
            sums = [(total[b] - total[a], b - a) for a, b in zip(ends, ends[1:])]
            return sum(-2 * s * log(s / n) for s, n in sums if s) + 2 * log(months) * len(cuts)

        allowed = [c for k in range(4) for c in combinations(range(1, months), k) if min(np.diff([0, *c, months])) >= 5]
        lowest = min(map(cost, allowed))
        best = min((c for c in allowed if cost(c) <= lowest + 1e-9), key=lambda c: (len(c), c))
        assert series.level_runs(counts, 5) == list(zip([0, *best], [*best, months]))


def test_shifts_of_level(spark):
    rows = [("a", t, 10 if t < 20 else 40) for t in range(60)] + [("b", 50, 7)]
    found = series.level_shifts(spark.createDataFrame(rows, "kind string, t int, n long"), "kind", 60).collect()
    assert [tuple(r) for r in found if r["kind"] == "a"] == [("a", 0, 20, 200, 10.0, None), ("a", 20, 40, 1600, 40.0, 300.0)]
    assert sum(r["incidents"] for r in found if r["kind"] == "b") == 7
    short = series.level_shifts(spark.createDataFrame(rows[:23], "kind string, t int, n long"), "kind", 23).collect()
    assert [tuple(r) for r in short] == [("a", 0, 23, 320, 320 / 23, None)]


def test_forecast_follows_level_growth_and_cycle(spark):
    rows = [(d, y, m, n * (2 if m == 7 else 1) * (y - 2010)) for d, n in ((1, 10), (None, 30)) for y in range(2015, 2021) for m in range(1, 13)]
    rows.append((9, 2030, 1, 5))  # only later
    found = series.forecast_year(spark.createDataFrame(rows, "district int, year int, month int, n long"), "district", 2020).collect()
    values = {(r["district"], r["month"]): r["forecast"] for r in found}
    assert len(values) == 36 and values[9, 3] == 0
    assert values[1, 7] == pytest.approx(2 * values[1, 3]) and values[None, 3] == pytest.approx(3 * values[1, 3])
    assert values[1, 3] == pytest.approx(10 * (9 * 9 / 8))


def test_district_forecast_beats_last_year_again(spark, data_root_large):
    rows = plans.district_demand_forecast(spark, data_root_large).toPandas()
    past = rows[rows["incidents"].notna()]
    before = duck(data_root_large).sql(f"""
        WITH latest AS (SELECT arg_max({{'s': district, 'd': date_text}}, updated_on) AS v FROM crime_records GROUP BY id),
        dated AS (SELECT v.s AS district, {plans.parse_ts('v.d')} AS ts FROM latest)
        SELECT district, CAST(date_trunc('month', ts) + INTERVAL 1 YEAR AS DATE) AS month, count(*) AS n FROM dated WHERE year(ts) = 2024 GROUP BY ALL""").df()
    past = past.assign(month=past["month"].astype("datetime64[us]"))
    both = past.merge(before.assign(month=before["month"].astype("datetime64[us]")), on=["district", "month"], how="left").fillna({"n": 0})
    assert both["incidents"].sum() >= 1000 and len(rows) == 2 * len(past)
    assert (both["forecast"] - both["incidents"]).abs().sum() <= (both["n"] - both["incidents"]).abs().sum()
