"""Hand-worked rows for the comparison of both ways of counting export lines."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from blotter.plans.reports import REPEAT_SECONDS, followed_in_cell, near_repeats, reconcile_methods


def line(place: str, date: str = "01/05/2020 01:00:00 AM", year: str = "2020") -> str:
    fields = ["1", "HX1", date, "B", "0110", "THEFT", "OVER", place] + ["x"] * 9 + [year] + ["x"] * 4
    return ",".join(fields)


def test_methods_differ_where_text_is_quoted(spark):
    # Export lines made up for the test.
    rows = [
        line("Location Description", "Date", "Year"), line("STREET"), line("STREET") + "\r", line('"HOTEL, MOTEL"'), line(" STREET"),
        line(""), "1,2,3", "", line("ALLEY") + ",extra",
    ]
    lines = spark.createDataFrame([("full-1.csv", i, r) for i, r in enumerate(rows)], "file_name string, line_no long, line string")
    got = {(r["analysis"], r["key"]): (r["text_n"], r["csv_n"], r["matches"]) for r in reconcile_methods(lines).collect()}
    assert got == {
        ("location", "STREET"): (3, 2, False), ("location", " STREET"): (0, 1, False), ("location", '"HOTEL'): (1, 0, False),
        ("location", "HOTEL, MOTEL"): (0, 1, False), ("location", "ALLEY"): (1, 0, False), ("year", "2020"): (6, 5, False),
    }


def test_near_repeats_of_hand_worked_incidents(spark, tmp_path):
    # Incidents made up for the test: kind, place and day of March 2020.
    incidents = [
        ("A", 3990.0, 0.0, 1), ("A", 4990.0, 0.0, 15), ("A", 5991.0, 0.0, 16), ("A", 4990.0, 1000.5, 16),  # 14 days and 1,000 units, then more
        ("B", 0.0, 0.0, 1), ("B", 0.0, 0.0, 1), ("B", -5.0, 0.0, 2), ("B", -5.0, 0.0, 2), ("B", -5.0, 0.0, 17), ("C", 0.0, 0.0, 3), ("C", None, 0.0, 4),
    ]
    rows = [(i, datetime(2021, 1, 1), k, x, y, f"03/{d:02d}/2020 01:00:00 AM") for i, (k, x, y, d) in enumerate(incidents)]
    table = spark.createDataFrame(rows, "id long, updated_on timestamp, primary_type string, x_coordinate double, y_coordinate double, date_text string")
    table.write.parquet(f"{tmp_path}/crime_records.parquet")
    assert {tuple(r)[:3] for r in near_repeats(spark, str(tmp_path)).collect()} == {("A", 4, 1), ("B", 5, 2), ("C", 1, 0)}


def test_incidents_followed_in_their_cell_are_found_in_one_shuffle(spark):
    spots = [
        ("A", 0.0, 0.0, 0), ("A", 699.0, 0.0, 0), ("A", 5.0, 5.0, REPEAT_SECONDS), ("A", 5.0, 5.0, 2 * REPEAT_SECONDS - 1),
        ("A", 5.0, 5.0, 2 * REPEAT_SECONDS), ("A", 5.0, 5.0, 2 * REPEAT_SECONDS + 1), ("A", 700.0, 0.0, 1), ("B", 0.0, 0.0, 1), ("B", 0.0, 0.0, REPEAT_SECONDS + 2),
    ]
    marked = followed_in_cell(spark.createDataFrame(spots, "kind string, x double, y double, t long"))
    assert marked._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {tuple(r)[:4] for r in marked.collect() if r["inside"]} == {spots[2], spots[3], spots[5]}


def test_near_repeats_equal_those_of_all_pairs(spark, tmp_path):
    # Incidents made up for the test; some lack a type or a place, some share both and their time.
    rng = random.Random(4)
    place = lambda: rng.choice([None, float("nan"), *[float(rng.randrange(-2500, 2500))] * 18])
    made = [(rng.choice(["A", "B", "", None]), place(), place(), datetime(2020, 1, 1) + timedelta(hours=rng.randrange(4000))) for _ in range(250)]
    made += made[:40] + [("C", 10.0, 10.0, datetime(2020, 1, 1) + timedelta(hours=5 * i)) for i in range(300)]
    rows = [(i, datetime(2021, 1, 1), k, x, y, t.strftime("%m/%d/%Y %I:%M:%S %p")) for i, (k, x, y, t) in enumerate(made)]
    table = spark.createDataFrame(rows, "id long, updated_on timestamp, primary_type string, x_coordinate double, y_coordinate double, date_text string")
    table.write.parquet(f"{tmp_path}/crime_records.parquet")
    placed = [r for r in made if all(c is not None and c == c for c in r[1:3])]
    near = lambda a, b: a[0] == b[0] and timedelta(0) < b[3] - a[3] <= timedelta(days=14) and (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2 <= 1000**2
    expected = {}
    for b in placed:
        n, again = expected.get(b[0], (0, 0))
        expected[b[0]] = n + 1, again + any(near(a, b) for a in placed)
    assert {r["primary_type"]: (r["incidents"], r["near_repeats"]) for r in near_repeats(spark, str(tmp_path)).collect()} == expected
    assert all(0 < again < n for n, again in expected.values())
