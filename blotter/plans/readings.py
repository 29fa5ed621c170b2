"""Profiles of the weather-station readings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.profiling import approx_quantiles, describe_numeric, full_profile, table_shape
from blotter.sources.tables import READINGS, read_table

READING_COLUMNS = ("temperature", "humidity", "wind_speed")


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, READINGS)


def _describe_sql() -> str:
    parts = []
    for c in READING_COLUMNS:
        v = f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"
        parts.append(
            f"SELECT '{c}' AS column_name, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, "
            f"min({v}) AS min, quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, "
            f"quantile_cont({v}, 0.75) AS q75, max({v}) AS max FROM weather_readings"
        )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_READINGS_SQL = _describe_sql()


def describe_readings(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each reading column;
    NaN counts as missing."""
    return describe_numeric(readings(spark, root), list(READING_COLUMNS))


def approx_reading_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of each reading column within a rank error of 0.001 * count, from
    fixed-size mergeable sketches: the form to use on very large tables."""
    return approx_quantiles(readings(spark, root), list(READING_COLUMNS), relative_error=0.001)


def _profile_sql() -> str:
    cols = [("station_id", "bigint"), ("reading_ts", "timestamp"), ("temperature", "double"),
            ("humidity", "double"), ("wind_speed", "double")]
    parts = []
    for i, (c, t) in enumerate(cols):
        if t == "double":
            v = f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"
            stats = (
                f"avg({v}) AS mean, stddev_samp({v}) AS std, min({v}) AS min, quantile_cont({v}, 0.25) AS q25, "
                f"quantile_cont({v}, 0.5) AS q50, quantile_cont({v}, 0.75) AS q75, max({v}) AS max"
            )
        else:
            v = c
            stats = ", ".join(f"CAST(NULL AS DOUBLE) AS {s}" for s in ("mean", "std", "min", "q25", "q50", "q75", "max"))
        parts.append(
            f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS type, count(*) AS rows, "
            f"count(*) - count({v}) AS missing, count({v}) AS count, {stats} FROM weather_readings"
        )
    return "\nUNION ALL\n".join(parts)


READING_PROFILE_JOB_SQL = _profile_sql()


@dataclass(frozen=True)
class ReadingProfile:
    shape: DataFrame
    columns: DataFrame
    preview: DataFrame


def profile_readings(df: DataFrame) -> ReadingProfile:
    """The profile job's three tables: shape (rows, columns), one row per column with type,
    missing values and statistics, and the first five rows by station and time."""
    return ReadingProfile(
        shape=table_shape(df),
        columns=full_profile(df),
        preview=df.orderBy("station_id", "reading_ts").limit(5),
    )


def reading_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-column profile of the sensor readings (position, type, rows, missing, count and
    statistics of the reading columns); prints the table's shape and its first five rows."""
    profile = profile_readings(readings(spark, root))
    profile.shape.show()
    profile.preview.show(truncate=False)
    return profile.columns
