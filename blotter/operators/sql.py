"""Answering a question in SQL over named views of DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over(spark: SparkSession, views: dict[str, DataFrame], query: str) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run ``query``.
    Catalyst plans the SQL exactly as the equivalent DataFrame calls."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
