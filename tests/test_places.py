"""Clusters, hotspots, earlier arrests and recurring orders, by hand and against all pairs."""

from __future__ import annotations

import random
from math import erfc, sqrt
from statistics import mean, pstdev

import pandas as pd
from pyspark.sql import functions as F

from blotter.operators.asof import in_parts, latest_before
from blotter.operators.clusters import density_clusters
from blotter.operators.components import connected_by_area
from blotter.operators.hotspots import neighbourhood_scores, significant
from blotter.operators.nearby import BLOCK, in_block, in_reach


def clusters_by_hand(events: list[tuple], distance: int, span: int, least: int) -> dict[int, tuple[int, bool]]:
    close = {a[0]: {b[0] for b in events if a[0] != b[0] and a[1] == b[1] and (a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2 <= distance**2 and abs(a[4] - b[4]) <= span} for a in events}
    cores = {i for i, around in close.items() if len(around) >= least}
    cluster = {}
    for start in sorted(cores):
        ahead = [] if start in cluster else [start]
        while ahead:
            i = ahead.pop()
            if i not in cluster:
                cluster[i] = start
                ahead += close[i] & cores
    border = {i: min(cluster[j] for j in around & cores) for i, around in close.items() if i not in cores and around & cores}
    return {i: (c, True) for i, c in cluster.items()} | {i: (c, False) for i, c in border.items()}


def test_clusters_equal_those_of_all_pairs(spark):
    rng = random.Random(1)
    events = [(i, rng.choice(["A", "B", None]), float(rng.randrange(-3000, 9000)), float(rng.randrange(9000)), rng.randrange(600)) for i in range(700)]
    events += [(1000 + i, "A", 100_000.0 + i % 7, 5.0, i) for i in range(300)]  # one crowded place
    events += [(2000 + i, "C", 700.0 * i, 0.0, 90 * i) for i in range(40)]  # a chain through many cells
    events += [(3000, "D", 0.0, 0.0, 0), (3001, "D", 1000.0, 0.0, 100), (3002, "D", -1000.0, 0.0, -100), (3003, "D", 2000.1, 0.0, 100)]  # on the edge
    table = spark.createDataFrame(events, "id long, kind string, x double, y double, t long")
    found = {r["id"]: (r["cluster"], r["core"]) for r in density_clusters(table, 1000, 100, 2).collect()}
    assert found == clusters_by_hand(events, 1000, 100, 2)
    assert found[3000] == (3000, True) and found[3002] == (3000, False) and 3003 not in found
    assert density_clusters(table.limit(0), 1000, 100, 2).count() == 0


def test_events_meet_all_near_them_with_few_copies(spark):
    rng = random.Random(4)
    rows = [(i, float(rng.randrange(-9000, 9000)), float(rng.randrange(9000)), rng.randrange(900)) for i in range(600)]
    rows += [(1000 + i, 4000.0 * i, 3000.0 + 1000 * (i % 2), 400 * i - i % 2) for i in range(9)]  # on the edges of blocks
    events = spark.createDataFrame(rows, "id long, x double, y double, t long")
    reach = in_reach(events, 1000, 100)
    assert reach.count() <= 5 * len(rows)
    met = reach.join(in_block(events, 1000, 100).withColumnsRenamed({c: f"_{c}" for c in ("id", "x", "y", "t")}), BLOCK)
    close = met.filter("pow(x - _x, 2) + pow(y - _y, 2) <= 1000000 and abs(t - _t) <= 100").select("id", "_id").collect()
    expected = {(a[0], b[0]) for a in rows for b in rows if (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2 <= 1000**2 and abs(a[3] - b[3]) <= 100}
    assert len(close) == len(expected) and {tuple(r) for r in close} == expected


def test_components_reach_over_areas(spark):
    links = [(i // 5, i + 1, i) for i in range(23)] + [(7, 40, 41), (7, 41, 42), (8, 50, 50), (9, 60, 42), (9, 60, 42)]
    found = connected_by_area(spark.createDataFrame(links, "area long, a long, b long"), "area").collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(1, 24)} | {(41, 40), (42, 40), (60, 40)} and len(found) == 26


def test_hotspots_equal_the_formula(spark):
    rng = random.Random(2)
    cells = {(x, y): rng.randrange(1, 5) for x in range(-6, 12) for y in range(12) if rng.random() < 0.7} | {(3, 3): 40, (4, 3): 35}
    n, m, d = len(cells), mean(cells.values()), pstdev(cells.values())
    expected = {}
    for x, y in cells:
        around = [cells[x + i, y + j] for i in (-1, 0, 1) for j in (-1, 0, 1) if (x + i, y + j) in cells]
        w = len(around)
        expected[x, y] = (sum(around) - m * w) / (d * sqrt((n * w - w * w) / (n - 1)))
    chances = sorted(0.5 * erfc(z / sqrt(2)) for z in expected.values())
    k = max((k for k, p in enumerate(chances, 1) if p <= 0.05 * k / n), default=0)
    table = spark.createDataFrame([(*c, i) for c, i in cells.items()], "cell_x long, cell_y long, incidents long")
    found = {(r["cell_x"], r["cell_y"]): r for r in significant(neighbourhood_scores(table)).collect()}
    assert 0 < k == sum(r["significant"] for r in found.values()) < n and found[3, 3]["significant"]
    assert all(abs(found[c]["z"] - z) < 1e-9 for c, z in expected.items())
    alone = significant(neighbourhood_scores(table.limit(1))).collect()
    assert [(r["z"], r["significant"]) for r in alone] == [(None, False)]
    assert significant(neighbourhood_scores(table.limit(0))).count() == 0


def test_latest_arrest_strictly_before(spark):
    rows = [
        (1, "a", 100, True), (2, "a", 100, True), (3, "a", 100, False), (4, "a", 101, False), (5, "a", 90_000, False),
        (6, "a", 900_000, True), (7, "a", 900_001, False), (8, "b", 500, False), (9, None, 5, True), (10, None, 6, False), (11, "", 7, False),
    ]
    events = spark.createDataFrame(rows, "id long, block string, t long, arrest boolean")
    found = {r["id"]: (r["last_id"], r["last_time"]) for r in latest_before(events, "block", "t", F.col("arrest")).collect()}
    first = (1, 100)
    assert found == {1: (None, None), 2: (None, None), 3: (None, None), 4: first, 5: first, 6: first, 7: (6, 900_000), 8: (None, None), 9: (None, None), 10: (9, 5), 11: (None, None)}


def test_only_large_groups_are_cut_by_time(spark):
    events = spark.createDataFrame([("large", 10 * i) for i in range(900)] + [(None, 10 * i) for i in range(90)] + [(f"{i % 10}", 1000 * i) for i in range(50)], "block string, t long")
    parts = {(r["block"], r["_period"]) for r in in_parts(events, "block", "t", 1000).collect()}
    assert parts == {("large", i) for i in range(9)} | {(None, 0)} | {(f"{i}", 0) for i in range(10)}
    assert in_parts(events, "block", "t", 10).filter("block is null").select("_period").distinct().count() == 90


def test_latest_before_equals_that_of_all_pairs(spark):
    rng = random.Random(5)
    group = lambda: rng.choice(["a"] * 12 + ["b", "c", "", None, *"defghijklmnop"])
    events = [(i, group(), rng.randrange(-300, 900), rng.choice([True, False, False, None])) for i in range(600)]
    events += events[:20]
    expected = {}
    for i, block, t, _ in events:
        earlier = [(s, -j) for j, other, s, wanted in events if wanted and other == block and s < t]
        expected[i] = (-max(earlier)[1], max(earlier)[0]) if earlier else (None, None)
    table = spark.createDataFrame(events, "id long, block string, t long, arrest boolean")
    found = latest_before(table, "block", "t", F.col("arrest"), period=50).collect()
    assert sorted(r["id"] for r in found) == sorted(e[0] for e in events)
    assert {r["id"]: (r["last_id"], r["last_time"]) for r in found} == expected
    assert latest_before(table.limit(0), "block", "t", F.col("arrest")).count() == 0
