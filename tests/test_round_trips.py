"""Round trips and error bounds for queries whose result SQL cannot state exactly."""

from __future__ import annotations

import bisect
import tempfile

import numpy as np
import pyarrow.parquet as pq

from blotter.operators.counts import count_by
from blotter.plans import readings, records
from blotter.sources.key_counts import read_key_counts, write_key_counts


def test_key_count_text_reads_back_the_same_counts(spark, sf001):
    counts = count_by(records.records(spark, sf001), "location_description").withColumnRenamed(
        "location_description", "key"
    )
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/counts"
    write_key_counts(counts, path)
    back = {r.key: r.n for r in read_key_counts(spark, path).collect()}
    expected = {
        r.key: r.n
        for r in counts.collect()
        if r.key is not None and not any(c in r.key for c in "\t\n\r")
    }
    assert back == expected


def test_approximate_quartiles_are_within_the_stated_rank_error(spark, sf001, odd):
    for root in (sf001, odd):
        table = pq.read_table(f"{root}/weather_readings.parquet").to_pandas()
        got = {r.column_name: r for r in readings.approx_reading_quartiles(spark, root).collect()}
        for column in readings.READING_COLUMNS:
            values = np.sort(table[column].dropna().to_numpy())
            values = values[~np.isnan(values)]
            r = got[column]
            assert r["count"] == len(values)
            assert r.q25 <= r.q50 <= r.q75
            for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
                lo = bisect.bisect_left(values, q)
                hi = bisect.bisect_right(values, q) - 1
                target = p * len(values)
                # q is a value of the column; some rank it occupies is close enough to p * count.
                assert lo <= hi
                assert min(abs(k - target) for k in (lo, hi, min(max(int(target), lo), hi))) <= 0.01 * len(values) + 1
