"""Table operators on small built tables, checked against brute-force Python."""

from __future__ import annotations

import itertools
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.ml.evaluation import roc_auc, roc_auc_binned
from blotter.operators.compare import compare_with_prior
from blotter.operators.counts import ranked_top_k
from blotter.operators.profiling import approx_quantiles, column_profile, describe_numeric
from blotter.operators.ranking import positions_in_order, running_totals_before
from blotter.operators.rates import flag_rate, rate_extremes
from blotter.operators.trends import fill_year_gaps, year_over_year
from blotter.sources.key_counts import parse_key_count_lines


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(-5, 5)), min_size=1, max_size=60, unique_by=lambda t: t[0]))
def test_running_totals_match_prefix_sums(spark, rows):
    df = spark.createDataFrame(rows, "k int, v long")
    got = {r.k: r.before_v for r in running_totals_before(df, [F.col("k")], ["v"], num_partitions=5).collect()}
    expected, acc = {}, 0
    for k, v in sorted(rows):
        expected[k] = acc
        acc += v
    assert got == expected


def test_positions_follow_count_then_key(spark):
    rows = [("b", 5), ("a", 5), (None, 5), ("c", 9), ("d", 1)]
    df = spark.createDataFrame(rows, "key string, n long")
    got = positions_in_order(df, [F.col("n").desc(), F.col("key").asc_nulls_last()], num_partitions=3)
    assert sorted((r.position, r.key) for r in got.collect()) == [(1, "c"), (2, "a"), (3, "b"), (4, None), (5, "d")]


def test_ranked_top_k_breaks_ties_by_key_null_last(spark):
    df = spark.createDataFrame([("x", 3), (None, 3), ("a", 3), ("z", 7)], "key string, n long")
    got = [(r.rank, r.key) for r in ranked_top_k(df, "key", 3).orderBy("rank").collect()]
    assert got == [(1, "z"), (2, "a"), (3, "x")]


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10).map(lambda i: i / 10), st.integers(0, 1)), min_size=1, max_size=80))
def test_exact_auc_matches_pairwise_count(spark, pairs):
    df = spark.createDataFrame(pairs, "score double, label int")
    row = roc_auc(df, "score").first()
    assert row.positives == sum(y for _, y in pairs)
    expected = brute_auc(pairs)
    if expected is None:
        assert row.auc is None
    else:
        assert abs(row.auc - expected) < 1e-12


def test_binned_auc_is_close_to_exact(spark):
    rnd = random.Random(7)
    pairs = [(rnd.random(), int(rnd.random() < 0.3)) for _ in range(2000)]
    df = spark.createDataFrame(pairs, "score double, label int")
    exact = roc_auc(df, "score").first().auc
    binned = roc_auc_binned(df, "score", bins=1000).first().auc
    assert abs(exact - binned) < 0.01


def test_rate_of_empty_input_is_zero_zero_null(spark):
    df = spark.createDataFrame([], "arrest boolean")
    row = flag_rate(df, "arrest").first()
    assert (row.total, row.arrests, row.arrest_pct) == (0, 0, None)


def test_rate_counts_null_flags_in_total_only(spark):
    df = spark.createDataFrame([(True,), (None,), (False,), (True,)], "arrest boolean")
    row = flag_rate(df, "arrest").first()
    assert (row.total, row.arrests, row.arrest_pct) == (4, 2, 50.0)


def test_rate_extremes_rank_both_sides(spark):
    rates = spark.createDataFrame(
        [("a", 10, 5.0), ("b", 20, 5.0), ("c", 10, 90.0), ("d", 10, 1.0)], "primary_type string, total long, arrest_pct double"
    )
    got = {(r.side, r.rank): r.primary_type for r in rate_extremes(rates, "primary_type", k=2).collect()}
    assert got == {("highest", 1): "c", ("highest", 2): "b", ("lowest", 1): "d", ("lowest", 2): "b"}


def test_fill_year_gaps_fills_and_drops(spark):
    counts = spark.createDataFrame([(1995, 4), (1996, 3), (1998, 2), (2005, 9)], "year int, n long")
    got = [tuple(r) for r in fill_year_gaps(spark, counts, 1993, 2000).orderBy("year").collect()]
    assert got == [(1993, 0), (1994, 0), (1995, 4), (1996, 3), (1997, 0), (1998, 2), (1999, 0), (2000, 0)]
    change = {r.year: (r.prev_n, r.change, r.pct_change) for r in year_over_year(fill_year_gaps(spark, counts, 1993, 1997)).collect()}
    assert change[1993] == (None, None, None)
    assert change[1994] == (0, 0, None)
    assert change[1996] == (4, -1, -25.0)


def test_compare_with_prior_left_join_semantics(spark):
    prior = spark.createDataFrame([(1, "THEFT", 5), (2, "ARSON ", 2), (3, "X", None)], "rank int, key string, n long")
    current = spark.createDataFrame([("THEFT", 5), ("ARSON", 2), ("NEW", 1)], "k string, n long")
    got = sorted(tuple(r) for r in compare_with_prior(prior, current, "k").collect())
    assert got == [(1, "THEFT", 5, 5, True), (2, "ARSON ", 2, None, False), (3, "X", None, None, False)]


def test_partial_count_lines(spark):
    lines = ["A\t2", "B\t1", "A\t3", "B\t-1", "C\tx", "D\t1.5", "E\t1\t1", "\t4", "", " F\t+2 ", "G\t99999999999999999999"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no long, line string")
    parsed = parse_key_count_lines(df)
    merged = {r.key: r.n for r in parsed.groupBy("key").agg(F.sum("n").alias("n")).collect()}
    assert merged == {"A": 5, "B": 0, "F": 2}


def test_describe_matches_worked_example(spark):
    rows = [(22.0, 55.0, 12.0), (24.0, 60.0, 14.0), (19.0, 58.0, 10.0), (23.0, None, 11.0), (None, 65.0, 13.0)]
    df = spark.createDataFrame(rows, "temperature double, humidity double, wind_speed double")
    got = {r.column_name: r for r in describe_numeric(df).collect()}
    t = got["temperature"]
    assert (t["count"], t.mean, round(t.std, 6), t["min"], t.q25, t.q50, t.q75, t["max"]) == (
        4, 22.0, 2.160247, 19.0, 21.25, 22.5, 23.25, 24.0)
    h = got["humidity"]
    assert (h["count"], h.mean, round(h.std, 6), h.q25, h.q50, h.q75) == (4, 59.5, 4.203173, 57.25, 59.0, 61.25)
    w = got["wind_speed"]
    assert (w["count"], w.mean, round(w.std, 6), w.q25, w.q50, w.q75) == (5, 12.0, 1.581139, 11.0, 12.0, 13.0)


def test_nan_is_missing_and_single_value_has_no_std(spark):
    df = spark.createDataFrame([(float("nan"),), (3.0,), (None,)], "x double")
    row = describe_numeric(df).first()
    assert (row["count"], row.mean, row.std, row["max"]) == (1, 3.0, None, 3.0)
    prof = column_profile(df).first()
    assert (prof.missing, prof.present, prof.type) == (2, 1, "double")
    empty = describe_numeric(spark.createDataFrame([(None,)], "x double")).first()
    assert (empty["count"], empty.mean, empty.q50) == (0, None, None)


def test_approx_quantiles_within_rank_error(spark):
    rnd = random.Random(3)
    values = [rnd.gauss(0, 1) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = approx_quantiles(df, ["x"], relative_error=0.01).first()
    ordered = sorted(values)
    for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        rank = ordered.index(q)
        assert abs(rank - p * len(values)) <= 0.01 * len(values) + 1
    assert row.q25 <= row.q50 <= row.q75


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.integers(-20, 20), min_size=1, max_size=60),
    st.lists(st.integers(0, 3), min_size=1, max_size=30),
)
def test_exact_quantiles_match_numpy(spark, xs, ys):
    import numpy as np

    from blotter.operators.quantiles import exact_quantiles

    rows = [("x", float(v)) for v in xs] + [("y", float(v)) for v in ys]
    cells = spark.createDataFrame(rows, "column_name string, value double")
    got = {r.column_name: r for r in exact_quantiles(cells, (0.0, 0.25, 0.5, 0.75, 1.0)).collect()}
    for name, values in (("x", xs), ("y", ys)):
        expected = np.percentile(np.array(values, dtype=float), [0, 25, 50, 75, 100])
        r = got[name]
        assert r["count"] == len(values)
        assert np.allclose([r.q0, r.q1, r.q2, r.q3, r.q4], expected)


def test_materialized_column_is_filtered_above_its_definition(spark):
    from blotter.functions.timestamps import parse_us_timestamp
    from blotter.operators.materialize import materialize

    df = spark.createDataFrame([("03/04/2020 01:05:00 PM",), ("junk",), (None,)], "d string")
    got = materialize(df, ts=parse_us_timestamp("d")).filter(F.col("ts").isNotNull())
    assert [r.d for r in got.collect()] == ["03/04/2020 01:05:00 PM"]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    filter_line = next(line for line in plan.splitlines() if "Filter" in line)
    assert "from_csv" not in filter_line
