"""Versions that arrive in any order, with restarts between, give the same district figures."""

from __future__ import annotations

import tempfile

import pytest

from blotter.streaming.current_districts import district_figures, start_district_stream

# Incident versions made up for the test: id, day of publication, district, arrest.
ARRIVALS = [
    [(1, 1, 5, False), (2, 1, 5, True), (3, 4, None, None)],
    [(1, 2, 6, True), (1, 1, 5, False), (3, 2, 7, True)],
    [(2, 3, 6, True), (2, 3, 6, True), (4, 1, 5, False)],
]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_revisions_move_incidents_between_districts(spark, order):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in order:
        rows = [(a, f"2024-01-0{day} 00:00:00", d, arrest) for a, day, d, arrest in ARRIVALS[i]]
        batch = spark.createDataFrame(rows, "id long, updated_on string, district int, arrest boolean")
        batch.withColumn("updated_on", batch["updated_on"].cast("timestamp")).write.mode("append").parquet(f"{work}/in")
        start_district_stream(spark, f"{work}/in", f"{work}/out", f"{work}/progress").awaitTermination()
    got = {tuple(r) for r in district_figures(spark, f"{work}/out").collect()}
    assert got == {(5, 1, 0, 0.0), (6, 2, 2, 100.0), (None, 1, 0, 0.0)}
