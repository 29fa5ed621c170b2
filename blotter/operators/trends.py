"""Yearly series: gap filling and year-over-year change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def fill_year_gaps(
    spark: SparkSession, counts: DataFrame, first: int = 2001, last: int = 2026, year: str = "year", n: str = "n"
) -> DataFrame:
    """One row per year of [first, last]: its count, or 0. Years outside are dropped.

    The counts are cut to the range before the join, which bounds the broadcast side
    at last - first + 1 rows whatever the data holds."""
    years = spark.range(first, last + 1).select(F.col("id").cast("int").alias(year))
    in_range = counts.filter(F.col(year).between(first, last)).select(F.col(year).cast("int").alias(year), n)
    return years.join(F.broadcast(in_range), year, "left").select(
        year, F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
    )


def year_over_year(filled: DataFrame, year: str = "year", n: str = "n") -> DataFrame:
    """prev_n, change and pct_change over a gap-filled series (one row per year of a fixed
    range, so the ordering window holds only that many rows)."""
    w = Window.orderBy(year)
    prev = F.lag(n).over(w)
    return (
        filled.withColumn("prev_n", prev)
        .withColumn("change", F.col(n) - F.col("prev_n"))
        .withColumn(
            "pct_change",
            F.when(F.col("prev_n") != 0, F.col("change") * F.lit(100.0) / F.col("prev_n")),
        )
    )
