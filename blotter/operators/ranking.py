"""Running totals and positions in a global order, computed without a single-task window.

A window with an ORDER BY and no PARTITION BY moves every row into one task. Here the
rows are range-partitioned on the order instead: each range partition computes its own
running totals, the per-partition sums (one row per partition) are turned into offsets,
and the offsets are broadcast back. Work per task stays proportional to rows/partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import use_shared_checkpoints


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_totals_before(
    df: DataFrame,
    order: list[Column],
    values: list[str],
    prefix: str = "before_",
    num_partitions: int | None = None,
) -> DataFrame:
    """For every row, add ``prefix + v``: the sum of ``v`` over all rows earlier in ``order``.

    ``order`` must be a total order (unique per row) for the result to be exact; callers
    aggregate to one row per ordered key first.
    """
    parts = _partitions(df, num_partitions)
    # Range boundaries are sampled each time they are computed. Rows and totals must agree on
    # them, so the partitioned rows are written once and read by both.
    use_shared_checkpoints(df.sparkSession)
    ranged = df.repartitionByRange(parts, *order).withColumn("_range_part", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_range_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias(f"_local_{v}") for v in values]
    )
    totals = ranged.groupBy("_range_part").agg(*[F.sum(v).alias(f"_total_{v}") for v in values])
    earlier_parts = Window.orderBy("_range_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range_part",
        *[F.coalesce(F.sum(f"_total_{v}").over(earlier_parts), F.lit(0)).alias(f"_offset_{v}") for v in values],
    )
    # offsets holds one row per range partition: a bound fixed by `parts`, not by the data.
    joined = local.join(F.broadcast(offsets), "_range_part")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_offset_{v}") + F.col(f"_local_{v}")).alias(prefix + v) for v in values],
    )
    return out


def positions_in_order(
    df: DataFrame, order: list[Column], name: str = "position", num_partitions: int | None = None
) -> DataFrame:
    """Number the rows 1..N in ``order`` (a total order), distributed."""
    with_one = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_totals_before(with_one, order, ["_one"], prefix="_before", num_partitions=num_partitions)
    return ranked.withColumn(name, (F.col("_before_one") + 1).cast("int")).drop("_one", "_before_one")
