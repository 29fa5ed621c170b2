"""Exact quantiles without gathering a column in one task.

The values of all columns are unpivoted to (column, value) rows and counted per distinct
value (partial aggregation first). Running counts in (column, value) order, computed with
range partitioning, give every distinct value the interval of ranks it covers. Only the
values whose interval holds one of the wanted ranks survive the filter: at most two per
quantile and column. Linear interpolation between them gives the quantile at position
p * (count - 1) of the ascending values, the rule of pandas and of Spark's percentile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.ranking import running_totals_before


def exact_quantiles(cells: DataFrame, probabilities: tuple[float, ...], column: str = "column_name", value: str = "value") -> DataFrame:
    """Per column of ``cells`` (rows of column name and non-null double value): count and
    one ``q{i}`` column per probability, in the given order; null quantiles for a column
    without values do not arise because such a column has no cells."""
    weighted = cells.groupBy(column, value).agg(F.count(F.lit(1)).alias("w"))
    ordered = running_totals_before(weighted, [F.col(column).asc(), F.col(value).asc()], ["w"])
    # Per column: its number of values and the running count where it starts (one row per column).
    bounds = ordered.groupBy(column).agg(F.sum("w").alias("count"), F.min("before_w").alias("_start"))
    ranked = ordered.join(F.broadcast(bounds), column).select(
        column,
        value,
        "count",
        (F.col("before_w") - F.col("_start")).alias("_lo"),
        (F.col("before_w") - F.col("_start") + F.col("w") - 1).alias("_hi"),
    )

    def covers(rank):
        return (F.col("_lo") <= rank) & (rank <= F.col("_hi"))

    positions = [(F.col("count") - 1) * F.lit(p) for p in probabilities]
    floors = [F.floor(pos) for pos in positions]
    ceils = [F.ceil(pos) for pos in positions]
    wanted = None
    for lo, hi in zip(floors, ceils):
        cond = covers(lo) | covers(hi)
        wanted = cond if wanted is None else wanted | cond
    picked = ranked.filter(wanted)
    aggs = [F.first("count").alias("count")]
    for i, (lo, hi) in enumerate(zip(floors, ceils)):
        aggs.append(F.max(F.when(covers(lo), F.col(value))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(covers(hi), F.col(value))).alias(f"_hi{i}"))
        aggs.append(F.first(positions[i] - lo).alias(f"_frac{i}"))
    found = picked.groupBy(column).agg(*aggs)
    return found.select(
        column,
        "count",
        *[
            (F.col(f"_lo{i}") + F.col(f"_frac{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}")
            for i in range(len(probabilities))
        ],
    )
