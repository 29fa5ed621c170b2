"""Run reference SQL in DuckDB over the same Parquet tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("crime_records", "crime_csv_lines", "count_shards", "prior_results", "weather_readings")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same(spark_df, con, sql: str) -> None:
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = rows_of_duck(con, sql)
    assert scols == dcols, (scols, dcols)
    key = repr
    srows.sort(key=key)
    drows.sort(key=key)
    if srows != drows:
        only_s = [r for r in srows if r not in drows][:5]
        only_d = [r for r in drows if r not in srows][:5]
        raise AssertionError(f"{len(srows)} vs {len(drows)} rows; spark only {only_s}; duckdb only {only_d}")
