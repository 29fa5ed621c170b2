"""Streaming jobs stopped and restarted part-way give exactly the batch result."""

from __future__ import annotations

import tempfile
import time

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from blotter.plans import exports
from blotter.sources.tables import read_table
from blotter.streaming.ingest import ingested, quarantined, start_ingest_stream
from blotter.streaming.location_counts import current_counts, start_location_count_stream


def _land(spark, sf001):
    """The export-line table, its export file names and an empty landing folder."""
    lines = read_table(spark, sf001, "crime_csv_lines")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return lines, names, landing


def _drop(sf001, landing, name, i):
    """Deliver one export file into the landing folder, as an export writer would."""
    table = pq.read_table(f"{sf001}/crime_csv_lines.parquet", filters=[("file_name", "=", name)])
    pq.write_table(table, f"{landing}/export-{i:03d}.parquet")


def _run_until_batches(query, n, timeout=120):
    start = time.time()
    while time.time() - start < timeout:
        progress = query.recentProgress
        if len([p for p in progress if p.get("numInputRows", 0) > 0]) >= n:
            break
        time.sleep(0.5)
    query.stop()


def test_ingest_stream_restart_neither_loses_nor_repeats(spark, sf001):
    lines, names, landing = _land(spark, sf001)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, name in enumerate(names[:3]):
        _drop(sf001, landing, name, i)
    # first run: stopped after the first micro-batch
    q = start_ingest_stream(spark, landing, f"{work}/out", f"{work}/ck", available_now=False, interval="1 second")
    _run_until_batches(q, 1)
    # more files arrive while stopped
    for i, name in enumerate(names[3:], start=3):
        _drop(sf001, landing, name, i)
    start_ingest_stream(spark, landing, f"{work}/out", f"{work}/ck").awaitTermination()
    # a third run with nothing new changes nothing
    start_ingest_stream(spark, landing, f"{work}/out", f"{work}/ck").awaitTermination()

    batch = f"{work}/batch"
    report = exports.ingest_exports(spark, lines, batch)
    streamed = ingested(spark, f"{work}/out")
    assert streamed.count() == report.accepted
    assert streamed.select("source_file", "line_no").distinct().count() == report.accepted
    assert streamed.exceptAll(exports.read_accepted(spark, batch)).count() == 0
    assert quarantined(spark, f"{work}/out").count() == report.rejected


def test_location_stream_restart_counts_each_line_once(spark, sf001):
    lines, names, landing = _land(spark, sf001)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, name in enumerate(names[:4]):
        _drop(sf001, landing, name, i)
    q = start_location_count_stream(spark, landing, f"{work}/out", f"{work}/ck", available_now=False, interval="1 second")
    _run_until_batches(q, 2)
    for i, name in enumerate(names[4:], start=4):
        _drop(sf001, landing, name, i)
    start_location_count_stream(spark, landing, f"{work}/out", f"{work}/ck").awaitTermination()
    got = {r.location: r.n for r in current_counts(spark, f"{work}/out").collect()}
    expected = {r.location: r.n for r in exports.location_count_text_job(spark, sf001).collect()}
    assert got == expected


def test_ingest_stream_takes_an_export_file_in_pieces_and_in_any_order(spark, sf001):
    lines, _, landing = _land(spark, sf001)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pieces = pq.read_table(f"{sf001}/crime_csv_lines.parquet")
    size = -(-pieces.num_rows // 6)
    for i, part in enumerate((5, 2, 0, 4, 1, 3)):  # headers arrive after some of their lines
        pq.write_table(pieces.slice(part * size, size), f"{landing}/part-{i}.parquet")
        if i in (1, 3, 5):  # stopped in between
            start_ingest_stream(spark, landing, f"{work}/out", f"{work}/ck", files_per_batch=1).awaitTermination()
    exports.ingest_exports(spark, lines, f"{work}/batch")
    for streamed, whole in (
        (ingested(spark, f"{work}/out"), exports.read_accepted(spark, f"{work}/batch")),
        (quarantined(spark, f"{work}/out"), exports.read_rejected(spark, f"{work}/batch")),
    ):
        assert streamed.exceptAll(whole).isEmpty() and whole.exceptAll(streamed).isEmpty() and not whole.isEmpty()


def test_lines_of_a_file_without_header_are_quarantined(spark):
    rows = [("x/full-9.csv", 1, "1,a,b"), ("x/full-9.csv", 2, "")]  # made up
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    exports.ingest_exports(spark, spark.createDataFrame(rows, "file_name string, line_no bigint, line string"), f"{work}/batch")
    assert [tuple(r) for r in exports.read_rejected(spark, f"{work}/batch").collect()] == [("x/full-9.csv", 1, "1,a,b", "no_header")]
