"""Versions that arrive in any order, with a restart after each file, give the same days."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from blotter.streaming.daily_incidents import daily_figures, start_daily_stream

# Incident versions made up for the test: id, publication day in March 2024, day of occurrence.
ARRIVALS = [
    [(1, 20, "03/02/2024 01:00:00 AM"), (2, 5, "03/04/2024 11:59:59 PM"), (3, 9, "UNKNOWN"), (4, 31, "02/29/2024 01:00:00 AM")],
    [(1, 10, "03/01/2024 01:00:00 AM"), (2, 6, "03/05/2024 01:00:00 AM"), (3, 8, "03/03/2024 01:00:00 AM"), (5, 31, "03/01/2024 01:00:00 PM")],
    [(1, 12, "03/07/2024 01:00:00 AM"), (1, 20, "03/02/2024 01:00:00 AM"), (3, 7, None), (6, 31, "02/28/2024 01:00:00 AM"), (None, 1, "03/01/2024 01:00:00 AM")],
]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_first_publications_count_whatever_comes_first(spark, order):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in order:
        rows = [(a, f"2024-03-{day:02} 00:00:00", text) for a, day, text in ARRIVALS[i]]
        batch = spark.createDataFrame(rows, "id long, updated_on string, date_text string")
        batch.withColumn("updated_on", batch["updated_on"].cast("timestamp")).write.mode("append").parquet(f"{work}/in")
        start_daily_stream(spark, f"{work}/in", f"{work}/out", f"{work}/progress").awaitTermination()
    found = {tuple(r) for r in daily_figures(spark, f"{work}/out").collect()}
    assert found == {(dt.date(2024, 3, 1), 2, 0), (dt.date(2024, 3, 4), 1, 0), (dt.date(2024, 2, 29), 0, 1), (dt.date(2024, 2, 28), 0, 1)}
