"""Queries over the partial-count files earlier map/reduce runs left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.counts import merge_counts
from blotter.plans.sqltext import strip
from blotter.sources.key_counts import parse_key_count_lines
from blotter.sources.tables import COUNT_SHARDS, read_table

_FIELDS = f"string_split({strip('line')}, chr(9))"

SCAN_KEY_COUNTS_SQL = f"""
SELECT run_id, shard, line_no, {_FIELDS}[1] AS key, TRY_CAST({_FIELDS}[2] AS BIGINT) AS n
FROM count_shards
WHERE len({_FIELDS}) = 2 AND regexp_full_match({_FIELDS}[2], '[+-]?[0-9]+')
  AND TRY_CAST({_FIELDS}[2] AS BIGINT) IS NOT NULL
"""


def scan_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every shard line that is exactly key, tab and a 64-bit integer count."""
    parsed = parse_key_count_lines(read_table(spark, root, COUNT_SHARDS))
    return parsed.select("run_id", "shard", "line_no", "key", "n")


MERGE_PARTIAL_COUNTS_SQL = f"""
SELECT key, CAST(sum(n) AS BIGINT) AS n FROM ({SCAN_KEY_COUNTS_SQL}) GROUP BY key
"""


def merge_partial_counts(spark: SparkSession, root: str) -> DataFrame:
    """The final reduce: partial counts summed per key over all runs and shards, in any
    order. Sums are combined map-side first, so a hot key adds no skew to the shuffle."""
    return merge_counts(scan_key_counts(spark, root), "key", "n")
