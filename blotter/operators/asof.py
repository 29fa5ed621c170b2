"""As-of joins: for every event the latest earlier one of some kind in its group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import kept

GROUP = ["_absent", "_group"]
PART = [*GROUP, "_period"]


def in_parts(events: DataFrame, group: str, time: str, period: int) -> DataFrame:
    """``events`` with the part each belongs to: its whole group or, if the group holds over
    a quarter of what an average shuffle partition gets, the group's events of one period.

    So the list of groups to cut is never longer than four times the number of partitions."""
    partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = events.withColumns({"_absent": F.col(group).isNull(), "_group": F.coalesce(group, F.lit(""))})
    sizes = grouped.groupBy(*GROUP).agg(F.count("*").alias("_size"))
    large = sizes.filter(F.col("_size") > events.count() / (4 * partitions)).select(*GROUP, F.lit(True).alias("_cut"))
    found = grouped.join(F.broadcast(large), GROUP, "left").withColumn("_cut", F.coalesce("_cut", F.lit(False)))
    return found.withColumn("_period", F.when(F.col("_cut"), F.floor(F.col(time) / period).cast("long")).otherwise(0))


def latest_before(events: DataFrame, group: str, time: str, wanted: Column, period: int = 86400) -> DataFrame:
    """``events`` with last_id and last_time: of the events for which ``wanted`` holds, in
    the same group and strictly earlier, the latest; of several at that time the smallest id.

    ``events`` has id and whole seconds in ``time``; a null group is one of its own. One
    running maximum over the time-sorted events of a group gives the answer. Large groups are
    sorted in as many parts as they have periods; where a period has no answer, the maxima of
    the group's earlier periods give it."""
    timed = in_parts(kept(events.withColumn("_wanted", wanted), "timed-events"), group, time, period)
    found = F.when(F.col("_wanted"), F.struct(F.col(time).alias("t"), (-F.col("id")).alias("i")))
    earlier = Window.partitionBy(*GROUP).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    periods = timed.filter("_cut").groupBy(*PART).agg(F.max(found).alias("_most")).select(*PART, F.max("_most").over(earlier).alias("_carried"))
    within = Window.partitionBy(*PART).orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    # Events are moved before the structs to compare are added, and joined in the order they are sorted in.
    compared = timed.repartition(*PART).withColumn("_own", F.max(found).over(within))
    joined = compared.join(periods, PART, "left").withColumn("_last", F.coalesce("_own", "_carried"))
    return joined.select(*events.columns, (-F.col("_last.i")).alias("last_id"), F.col("_last.t").alias("last_time"))
