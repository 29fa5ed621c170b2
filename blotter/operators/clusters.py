"""Density clusters of events in place and time.

Two events of a kind are neighbours if they are at most ``distance`` and ``span`` apart. One
with enough neighbours is core; cores that a chain of neighbouring cores joins are a cluster,
and a core's other neighbours belong to it.

Space is cut into cells and time into spans so small that all events of one kind in a cell
and span are neighbours. A full cell therefore needs no comparison: all its events are core
and in one cluster. Only the few events of thin cells are compared with those around, and
of their neighbours only the number is kept. All cores of a cell are in one cluster, so
clusters are joined cell by cell, by places and their first and last times: more events in
the same cells make no more links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.components import connected_by_area
from blotter.operators.nearby import BLOCK, in_block, in_reach
from blotter.session import kept

CELL = ["kind", "cx", "cy", "span"]
# Blocks in each direction whose cells are joined in one task; they have no more links however many events happen.
AREA = 4


def density_clusters(events: DataFrame, distance: int, span: int, least: int) -> DataFrame:
    """id, cluster (its smallest core id), kind and core of every event in a cluster.

    ``events`` has id (unique), kind, x, y (finite) and t (whole seconds); kind may be null.
    ``least`` is the number of neighbours, without itself, that make an event core."""
    side = int(distance / 2**0.5)  # the diagonal of a cell is no longer than the distance
    cell = {"cx": F.floor(F.col("x") / side), "cy": F.floor(F.col("y") / side), "span": F.floor(F.col("t") / span)}
    # A null kind is one of its own.
    kind = F.coalesce(F.concat(F.lit("="), "kind"), F.lit("")).alias("kind")
    placed = kept(events.select("id", kind, "x", "y", "t"), "placed-events").withColumns(cell)
    full = placed.groupBy(*CELL).count().filter(F.col("count") > least).select(*CELL, F.lit(True).alias("full"))
    marked = kept(placed.join(full, CELL, "left").select("id", "kind", "x", "y", "t", "full"), "marked-events")

    near = (F.pow(F.col("x") - F.col("_x"), 2) + F.pow(F.col("y") - F.col("_y"), 2)) <= distance**2
    close = near & (F.abs(F.col("t") - F.col("_t")) <= span)
    renamed = {c: f"_{c}" for c in ("id", "x", "y", "t")}
    few = marked.filter("full is null").drop("full")
    met = in_reach(few, distance, span).join(in_block(marked.drop("full"), distance, span).withColumnsRenamed(renamed), ["kind", *BLOCK])
    dense = met.filter(close & (F.col("id") != F.col("_id"))).groupBy("id").count().filter(F.col("count") >= least).select("id", F.lit(True).alias("dense"))
    told = kept(few.join(dense, "id", "left"), "compared-events")

    cores = marked.filter("full").drop("full").unionByName(told.filter("dense").drop("dense")).withColumns(cell)
    lowest = cores.groupBy(*CELL).agg(F.min("id").alias("lowest"))
    cores = kept(cores.join(lowest, CELL).select("id", "kind", "x", "y", "t", "span", "lowest"), "core-events")
    places = cores.groupBy("kind", "span", "lowest", "x", "y").agg(F.min("t").alias("t"), F.max("t").alias("last"))
    there = in_block(places, distance, span).select("kind", *BLOCK, *[F.col(c).alias(f"_{c}") for c in ("span", "lowest", "x", "y", "t")])
    # In one span all times are close; in the next, the last of one and the first of the other decide.
    here = in_reach(places.withColumn("t", F.col("last")), distance, span, back=False)
    later = (F.col("_span") > F.col("span")) & (F.col("_t") - F.col("last") <= span)
    beside = (F.col("_span") == F.col("span")) & (F.col("_lowest") > F.col("lowest"))
    across = here.join(there, ["kind", *BLOCK]).filter(near & (later | beside))
    areas = [F.floor(F.col(c) / AREA).alias(c) for c in BLOCK]
    clusters = connected_by_area(across.select("kind", *areas, F.col("lowest").alias("a"), F.col("_lowest").alias("b")), "kind", *BLOCK)
    member = kept(
        cores.join(clusters, cores["lowest"] == clusters["node"], "left").select("id", F.coalesce("component", "lowest").alias("cluster"), "kind", "x", "y", "t"),
        "clustered-events",
    )

    others = in_block(member, distance, span).withColumnsRenamed(renamed)
    joining = in_reach(told.filter("dense is null").drop("dense"), distance, span).join(others, ["kind", *BLOCK]).filter(close)
    border = joining.groupBy("id", "kind").agg(F.min("cluster").alias("cluster")).withColumn("core", F.lit(False))
    found = member.select("id", "kind", "cluster", F.lit(True).alias("core")).unionByName(border)
    return found.select("id", "cluster", F.when(F.col("kind") != "", F.substring("kind", 2, 1 << 30)).alias("kind"), "core")
