"""The tables a deployment keeps as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

RECORDS = "crime_records"
EXPORT_LINES = "crime_csv_lines"
COUNT_SHARDS = "count_shards"
PRIOR_RESULTS = "prior_results"
READINGS = "weather_readings"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``root/name.parquet``. Only the columns and rows a query uses are read:
    projections and filters reach the Parquet scan.

    Publication and reading times are instants: files written without a zone flag come
    back as zone-free timestamps and are cast to TIMESTAMP, read in the session zone.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if not any(isinstance(f.dataType, TimestampNTZType) for f in df.schema.fields):
        return df
    return df.select(
        *[
            F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, TimestampNTZType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def prior_list(spark: SparkSession, root: str, analysis: str) -> DataFrame:
    """Published rows of one analysis ('crime_type', 'location' or 'year'): rank, key, n."""
    prior = read_table(spark, root, PRIOR_RESULTS)
    return prior.filter(prior["analysis"] == analysis).select("rank", "key", "n")
