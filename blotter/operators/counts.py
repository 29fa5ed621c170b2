"""Row counts per key, top-k lists, partial-count merging and shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Rows per key; a null key is a group of its own. Partial aggregation runs map-side,
    so a key holding a third of all rows is reduced before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_order(key: str, count_col: str = "n") -> list[Column]:
    """Report order: count descending, then key ascending with null last."""
    return [F.col(count_col).desc(), F.col(key).asc_nulls_last()]


def top_k(counts: DataFrame, key: str, k: int = 10, count_col: str = "n") -> DataFrame:
    """The k largest counts, ties by key ascending, null last. Plans as a per-partition
    top-k followed by a merge of k rows per partition (TakeOrderedAndProject)."""
    return counts.orderBy(*count_order(key, count_col)).limit(k)


def ranked_top_k(
    counts: DataFrame, key: str, k: int = 10, count_col: str = "n", rank_col: str = "rank"
) -> DataFrame:
    """top_k with its rank 1..k. The ranking window sees at most k rows."""
    top = top_k(counts, key, k, count_col)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*count_order(key, count_col))))


def merge_counts(df: DataFrame, key: str = "key", n: str = "n") -> DataFrame:
    """Sum partial counts per key in any order; negative counts subtract, zero sums stay."""
    return df.groupBy(key).agg(F.sum(n).alias(n))


def with_share(counts: DataFrame, total: Column, count_col: str = "n", name: str = "share") -> DataFrame:
    """Add count / total, where ``total`` is a scalar (for instance a scalar subquery)."""
    return counts.withColumn(name, F.col(count_col) / total)
