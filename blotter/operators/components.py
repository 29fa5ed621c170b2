"""Union-find over tables: the connected components of any number of links."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import kept, use_shared_checkpoints


def _hang_on_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Every node's neighbours linked to the smallest of them and the node.

    ``larger``: only the neighbours larger than the node move; otherwise the smaller ones
    and the node itself do. Alternating both flattens every component to a star."""
    if larger:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = sides.groupBy("a").agg(F.min("b").alias("low"))
        moved = sides.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
    else:
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(lowest, "a").select(F.explode(F.array(F.struct("b", "low"), F.struct(F.col("a").alias("b"), "low"))).alias("m"))
        moved = moved.select(F.col("m.b").alias("a"), F.col("m.low").alias("b"))
    return moved.filter("a != b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """node, component: for each node of ``links`` (columns a and b) the smallest one it is
    connected with, for all nodes but those smallest ones themselves.

    Null ends, links of a node to itself and repeated links don't matter."""
    use_shared_checkpoints(links.sparkSession)
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), F.lit(0).alias("_")).filter("a != b")
    now = ends.select("a", "b").distinct().checkpoint()
    digest = F.struct(F.count("*"), F.sum(F.hash("a", "b").cast("long")))
    before, state = None, now.agg(digest).first()[0]
    while state != before:
        now = _hang_on_smallest(_hang_on_smallest(now, larger=True), larger=False).checkpoint()
        before, state = state, now.agg(digest).first()[0]
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _joined(links: pd.DataFrame) -> pd.DataFrame:
    """Each node of one area's links with the smallest one they connect it with."""
    up: dict[int, int] = {}

    def top(node: int) -> int:
        while up.setdefault(node, node) != node:
            up[node] = node = up[up[node]]
        return node

    for a, b in zip(links["a"].tolist(), links["b"].tolist()):
        low, high = sorted((top(a), top(b)))
        up[high] = low
    return pd.DataFrame({"node": list(up), "low": [top(node) for node in list(up)]}, dtype="int64")


def connected_by_area(links: DataFrame, *area: str) -> DataFrame:
    """The same as ``connected``, for links between things that lie near each other; the columns
    ``area`` name where. Links are joined within each area first, which must fit in one task,
    and only what several areas share is joined in rounds over the whole table."""
    within = links.filter("a != b").select(*area, "a", "b").distinct().groupBy(*area).applyInPandas(lambda rows: _joined(rows), "node long, low long")
    nodes = kept(within.groupBy("node").agg(F.min("low").alias("low"), F.collect_set("low").alias("lows")), "joined-areas")
    shared = connected(nodes.filter("size(lows) > 1").select(F.col("low").alias("a"), F.explode("lows").alias("b"))).withColumnRenamed("node", "low")
    return nodes.join(shared, "low", "left").select("node", F.coalesce("component", "low").alias("component")).filter("node != component")
