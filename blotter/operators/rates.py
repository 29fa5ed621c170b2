"""Outcome rates: rows, positive rows and their percentage, overall or per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rate_columns(
    flag: str, total: str = "total", positives: str = "arrests", pct: str = "arrest_pct"
) -> list[Column]:
    """Aggregates for a rate: every row counts in ``total`` (a null flag included), true
    flags in ``positives``; the percentage is unrounded and null for an empty input."""
    n = F.count(F.lit(1))
    p = F.count_if(F.col(flag))
    return [
        n.alias(total),
        p.alias(positives),
        F.try_divide(p * F.lit(100.0), n).alias(pct),
    ]


def flag_rate(df: DataFrame, flag: str, **names: str) -> DataFrame:
    """One row with the overall rate; an empty input gives (0, 0, null)."""
    return df.agg(*rate_columns(flag, **names))


def flag_rate_by(df: DataFrame, key: str | Column, flag: str, **names: str) -> DataFrame:
    """One row per key (null a key of its own) with its rate."""
    return df.groupBy(key).agg(*rate_columns(flag, **names))


def rate_extremes(
    rates: DataFrame,
    key: str,
    k: int = 10,
    pct: str = "arrest_pct",
    total: str = "total",
) -> DataFrame:
    """The k keys with the highest and the k with the lowest rate, tagged by ``side`` and
    ranked from 1; ties by volume descending, then key. Each side is a top-k of at most
    k rows, so the rank windows stay tiny."""
    sides = []
    for side, rate_order in (("highest", F.col(pct).desc()), ("lowest", F.col(pct).asc())):
        order = [rate_order, F.col(total).desc(), F.col(key).asc_nulls_last()]
        top = rates.orderBy(*order).limit(k)
        sides.append(
            top.withColumn("side", F.lit(side)).withColumn(
                "rank", F.row_number().over(Window.orderBy(*order))
            )
        )
    return sides[0].unionByName(sides[1])
