"""The streaming jobs run over a stored table as their source: every file present
is processed, the query stops, and the written result is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.sqltext import parse_ts
from blotter.session import fresh_path
from blotter.sources.tables import EXPORT_LINES, RECORDS
from blotter.streaming.current_districts import district_figures, start_district_stream
from blotter.streaming.daily_incidents import LATE_AFTER, daily_figures, start_daily_stream
from blotter.streaming.ingest import ingested, start_ingest_stream
from blotter.streaming.location_counts import current_counts, start_location_count_stream


def _table_path(root: str) -> str:
    return f"{root.rstrip('/')}/{EXPORT_LINES}.parquet"


def incremental_csv_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the export files as a stream, conforming and quarantining like the batch
    ingest; returns the conformed rows written."""
    work = fresh_path(spark, "ingest-stream")
    query = start_ingest_stream(spark, _table_path(root), f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return ingested(spark, f"{work}/table")


def streaming_location_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running place counts over the export lines read as a stream; returns the final
    count of every place."""
    work = fresh_path(spark, "location-count-stream")
    query = start_location_count_stream(spark, _table_path(root), f"{work}/counts", f"{work}/checkpoint")
    query.awaitTermination()
    return current_counts(spark, f"{work}/counts")


CURRENT_DISTRICT_ARRESTS_SQL = """
SELECT v.d AS district, count(*) AS incidents, CAST(count_if(v.a) AS BIGINT) AS arrests, 100.0 * count_if(v.a) / count(*) AS arrest_pct
FROM (SELECT arg_max({'d': district, 'a': arrest}, updated_on) AS v FROM crime_records GROUP BY id) GROUP BY v.d
"""


def current_district_arrests(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and arrests per district after streaming in all incident versions."""
    work = fresh_path(spark, "district-stream")
    start_district_stream(spark, f"{root.rstrip('/')}/{RECORDS}.parquet", work, f"{work}-checkpoint").awaitTermination()
    return district_figures(spark, work)


DAILY_INCIDENTS_SQL = f"""
WITH first AS (SELECT min(updated_on) AS published, arg_min(date_text, updated_on) AS d FROM crime_records GROUP BY id),
dated AS (SELECT CAST({parse_ts('d')} AS DATE) AS day, CAST(published AS DATE) AS published FROM first)
SELECT day, CAST(count_if(published - day <= {LATE_AFTER}) AS BIGINT) AS on_time, CAST(count_if(published - day > {LATE_AFTER}) AS BIGINT) AS late
FROM dated WHERE day IS NOT NULL GROUP BY day
"""


def daily_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per day of occurrence, on time and late, after streaming in all incident versions."""
    work = fresh_path(spark, "daily-stream")
    start_daily_stream(spark, f"{root.rstrip('/')}/{RECORDS}.parquet", work, f"{work}-checkpoint").awaitTermination()
    return daily_figures(spark, work)
