"""Setting published counts beside current ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_with_prior(prior: DataFrame, current: DataFrame, current_key: str, current_n: str = "n") -> DataFrame:
    """One row per published row (rank, key, prior_n) with the current count of the same
    key, exact text, or null; ``matches`` is true only when both counts exist and agree.
    Keys found only in the current result are not listed."""
    cur = current.select(F.col(current_key).alias("_cur_key"), F.col(current_n).alias("current_n"))
    joined = prior.join(cur, prior["key"] == cur["_cur_key"], "left")
    return joined.select(
        F.col("rank").cast("int").alias("rank"),
        "key",
        F.col("n").alias("prior_n"),
        "current_n",
        F.coalesce(F.col("n") == F.col("current_n"), F.lit(False)).alias("matches"),
    )
