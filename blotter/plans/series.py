"""How monthly incidents of types and districts move, and what the next year may bring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.series import forecast_year, level_shifts, month_number, seasonality
from blotter.plans.incidents import dated_incidents
from blotter.plans.sqltext import parse_ts
from blotter.session import use_shared_checkpoints

FORECAST_YEARS = (2025, 2026)

TYPE_SEASONALITY_SQL = f"""
WITH latest AS (SELECT arg_max({{'p': primary_type, 'd': date_text}}, updated_on) AS v FROM crime_records GROUP BY id),
dated AS (SELECT v.p AS p, year(ts) * 12 + month(ts) - 1 AS m FROM (SELECT v, {parse_ts('v.d')} AS ts FROM latest) WHERE ts IS NOT NULL),
months AS (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM dated),
counts AS (SELECT t.p, s.m, s.m % 12 + 1 AS month, count(d.m) AS n
           FROM (SELECT DISTINCT p FROM dated) t CROSS JOIN months s LEFT JOIN dated d ON d.p IS NOT DISTINCT FROM t.p AND d.m = s.m GROUP BY ALL),
centred AS (SELECT *, m - avg(m) OVER (PARTITION BY p, month) AS dm, m - min(m) OVER () AS t FROM counts),
slopes AS (SELECT p, sum(dm * n) / nullif(sum(dm * dm), 0) AS b FROM centred GROUP BY p),
levels AS (SELECT c.p, month, sum(n) AS incidents, avg(n) - any_value(b) * avg(t) AS level, any_value(b) AS b
           FROM centred c JOIN slopes s ON s.p IS NOT DISTINCT FROM c.p GROUP BY c.p, month)
SELECT p AS primary_type, CAST(month AS INTEGER) AS month, CAST(incidents AS BIGINT) AS incidents,
       round(level - avg(level) OVER (PARTITION BY p), 6) AS seasonal, round(12 * b, 6) AS trend_per_year FROM levels
"""


def monthly_counts(spark: SparkSession, root: str, group: str) -> tuple[DataFrame, int, int]:
    """Incidents per group and month t, the month number of t = 0 and the number of months."""
    use_shared_checkpoints(spark)
    dated = dated_incidents(spark, root, group).select(group, month_number(F.col("occurred")).alias("m"))
    counts = dated.groupBy(group, "m").agg(F.count("*").alias("n")).checkpoint()
    first, last = counts.agg(F.min("m"), F.max("m")).first()
    if first is None:
        return counts.select(group, F.col("m").alias("t"), "n"), 0, 0
    return counts.select(group, (F.col("m") - first).alias("t"), "n"), first, last - first + 1


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def type_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """The trend and the yearly cycle of every offence type."""
    counts, first, months = monthly_counts(spark, root, "primary_type")
    return seasonality(counts, "primary_type", first, months)


def count_change_points(spark: SparkSession, root: str) -> DataFrame:
    """The runs of months in which an offence type kept its level, and by how much it shifted."""
    counts, first, months = monthly_counts(spark, root, "primary_type")
    return level_shifts(counts, "primary_type", months).select(
        "primary_type", _first_day(F.col("start") + first).alias("start_month"), "months", "incidents",
        F.col("level").alias("monthly_level"), F.col("change").alias("change_pct"),
    )


def district_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected monthly incidents per district for the last full year, beside what came, and the next."""
    use_shared_checkpoints(spark)
    dated = dated_incidents(spark, root, "district")
    counts = dated.groupBy("district", F.year("occurred").alias("year"), F.month("occurred").alias("month")).agg(F.count("*").alias("n")).checkpoint()
    past, coming = FORECAST_YEARS
    actual = counts.filter(F.col("year") == past).select(F.col("district").alias("_district"), F.col("month").alias("_month"), "n")
    back = forecast_year(counts, "district", past)
    checked = back.join(actual, back["district"].eqNullSafe(F.col("_district")) & (back["month"] == F.col("_month")), "left")
    rows = checked.select("district", F.lit(past).alias("year"), "month", "forecast", F.coalesce("n", F.lit(0)).cast("long").alias("incidents"))
    rows = rows.unionByName(forecast_year(counts, "district", coming).withColumns({"year": F.lit(coming), "incidents": F.lit(None).cast("long")}))
    return rows.select("district", F.make_date("year", "month", F.lit(1)).alias("month"), "forecast", "incidents")
