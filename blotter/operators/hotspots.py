"""Grid cells with more events around them than chance explains."""

from __future__ import annotations

from math import erfc, sqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.ranking import positions_in_order


def _exceeding(z: pd.Series) -> pd.Series:
    """The chance that a standard normal value exceeds z."""
    return z.map(lambda value: 0.5 * erfc(value / sqrt(2)), na_action="ignore").astype(float)


def neighbourhood_scores(cells: DataFrame) -> DataFrame:
    """``cells`` (cell_x, cell_y, incidents) with z: by how many standard deviations the
    events of a cell and the existing ones of the eight around it exceed what cells have on
    average. Null where all cells have the same or each has all others around it."""
    total = cells.agg(F.count("*").alias("n"), F.avg("incidents").alias("mean"), F.stddev_pop("incidents").alias("deviation")).first()
    steps = [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    # Each cell adds its events to the cells around it; only those that exist are kept.
    around = F.array(*[F.struct((F.col("cell_x") + i).alias("cell_x"), (F.col("cell_y") + j).alias("cell_y")) for i, j in steps])
    sums = cells.select(F.inline(around), "incidents").groupBy("cell_x", "cell_y").agg(F.count("*").alias("_w"), F.sum("incidents").alias("_s"))
    n, w = F.lit(float(total["n"])), F.col("_w")
    spread = F.lit(total["deviation"]).cast("double") * F.sqrt((n * w - w * w) / F.nullif(n - 1, F.lit(0.0)))
    z = (F.col("_s") - F.lit(total["mean"]).cast("double") * w) / F.nullif(spread, F.lit(0.0))
    return cells.join(sums, ["cell_x", "cell_y"]).select("cell_x", "cell_y", "incidents", z.alias("z"))


def significant(scored: DataFrame, false_share: float = 0.05) -> DataFrame:
    """``scored`` with significant: at most ``false_share`` of the cells marked so are
    expected to be mere chance, however many cells were looked at."""
    chance = F.pandas_udf(_exceeding, "double")(F.col("z"))
    rated = scored.withColumn("_p", chance).checkpoint()
    n = rated.count()
    ranked = positions_in_order(rated.filter("_p is not null").select("_p", "cell_x", "cell_y"), [F.col("_p"), F.col("cell_x"), F.col("cell_y")], "_k")
    bound = ranked.filter(F.col("_p") <= F.lit(false_share) * F.col("_k") / F.lit(max(n, 1))).agg(F.max("_p")).first()[0]
    return rated.withColumn("significant", F.coalesce(F.col("_p") <= F.lit(bound).cast("double"), F.lit(False))).drop("_p")
