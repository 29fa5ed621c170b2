"""Queries over the typed incident table (one row per incident record version).

Every count keeps repeated rows and repeated ids: the table is analysed as delivered.
``latest_incident_versions`` gives the merged current table for analyses that want one
row per incident.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.text import strip_ws, upper_full
from blotter.functions.timestamps import format_us_timestamp, parse_us_timestamp, year_token
from blotter.operators.compare import compare_with_prior
from blotter.operators.counts import count_by, ranked_top_k, top_k
from blotter.operators.materialize import materialize
from blotter.operators.profiling import column_profile, table_shape as shape_of
from blotter.operators.ranking import positions_in_order
from blotter.operators.sql import sql_over
from blotter.operators.rates import flag_rate, flag_rate_by, rate_columns, rate_extremes
from blotter.operators.trends import fill_year_gaps as fill_gaps, year_over_year
from blotter.operators.versions import latest_versions
from blotter.plans.sqltext import parse_ts, strip, year_token as year_token_sql
from blotter.session import fresh_path
from blotter.sources.key_counts import key_count_lines, read_key_counts, write_key_counts
from blotter.sources.tables import RECORDS, prior_list, read_table

FIRST_YEAR, LAST_YEAR = 2001, 2026
log = logging.getLogger(__name__)


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RECORDS)


# --- shape and simple counts ------------------------------------------------------------

TABLE_SHAPE_SQL = "SELECT count(*) AS rows, CAST(21 AS INTEGER) AS columns FROM crime_records"


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of the incident table."""
    return shape_of(records(spark, root))


COUNTS_BY_TYPE_SQL = "SELECT primary_type, count(*) AS n FROM crime_records GROUP BY primary_type"


def counts_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Rows per offence type, exact text."""
    return count_by(records(spark, root), "primary_type")


COUNTS_BY_LOCATION_SQL = (
    "SELECT location_description, count(*) AS n FROM crime_records GROUP BY location_description"
)


def counts_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Rows per place description, exact text; null and empty text are separate keys."""
    return count_by(records(spark, root), "location_description")


COUNTS_BY_DISTRICT_SQL = "SELECT district, count(*) AS n FROM crime_records GROUP BY district"


def counts_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Rows per police district, null district as its own group."""
    return count_by(records(spark, root), "district")


SORTED_TYPE_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, primary_type ASC NULLS LAST) AS INTEGER) AS position,
       primary_type, n
FROM (SELECT primary_type, count(*) AS n FROM crime_records GROUP BY primary_type)
"""


def sorted_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Offence-type counts with their report position (count descending, then type)."""
    counts = count_by(records(spark, root), "primary_type")
    ordered = positions_in_order(counts, [F.col("n").desc(), F.col("primary_type").asc_nulls_last()])
    return ordered.select("position", "primary_type", "n")


TOP_CRIME_TYPES_SQL = """
SELECT primary_type, count(*) AS n FROM crime_records GROUP BY primary_type
ORDER BY n DESC, primary_type ASC NULLS LAST LIMIT 10
"""


def top_crime_types(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent offence types."""
    return top_k(count_by(records(spark, root), "primary_type"), "primary_type", 10)


TOP_LOCATIONS_SQL = """
SELECT location_description, count(*) AS total FROM crime_records GROUP BY location_description
ORDER BY total DESC, location_description ASC NULLS LAST LIMIT 10
"""

# The same question in Spark SQL over a named view of the incident table.
TOP_LOCATIONS_SPARK_SQL = """
SELECT location_description, count(*) AS total FROM incident_records
GROUP BY location_description
ORDER BY total DESC, location_description ASC NULLS LAST LIMIT 10
"""


def top_locations_sql(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent place descriptions, answered in SQL over a temporary view."""
    return sql_over(spark, {"incident_records": records(spark, root)}, TOP_LOCATIONS_SPARK_SQL)


PREVIEW_INCIDENTS_SQL = "SELECT * FROM crime_records ORDER BY id, updated_on LIMIT 5"


def preview_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The first five rows by id, then publication time."""
    return records(spark, root).orderBy("id", "updated_on").limit(5)


# --- rates ------------------------------------------------------------------------------

def _rate_sql(flag: str, pos: str, pct: str, group: str | None = None) -> str:
    keys = f", {group}" if group else ""
    tail = f" GROUP BY {group}" if group else ""
    return (
        f"SELECT count(*) AS total, CAST(count_if({flag}) AS BIGINT) AS {pos}, "
        f"100.0 * count_if({flag}) / nullif(count(*), 0) AS {pct}{keys} FROM crime_records{tail}"
    )


OVERALL_ARREST_RATE_SQL = _rate_sql("arrest", "arrests", "arrest_pct")


def overall_arrest_rate(spark: SparkSession, root: str) -> DataFrame:
    """Rows, arrests and the arrest percentage over all rows (null arrest counts in total only)."""
    return flag_rate(records(spark, root), "arrest")


DOMESTIC_RATE_SQL = _rate_sql("domestic", "positives", "pct")


def domestic_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows flagged domestic."""
    return flag_rate(records(spark, root), "domestic", positives="positives", pct="pct")


ARREST_RATE_BY_TYPE_SQL = _rate_sql("arrest", "arrests", "arrest_pct", "primary_type")


def arrest_rate_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Arrest rate and volume per offence type."""
    return flag_rate_by(records(spark, root), "primary_type", "arrest").select(
        "total", "arrests", "arrest_pct", "primary_type"
    )


ARREST_RATE_BY_DISTRICT_SQL = _rate_sql("arrest", "arrests", "arrest_pct", "district")


def arrest_rate_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Arrest rate per district, null district as its own group."""
    return flag_rate_by(records(spark, root), "district", "arrest").select(
        "total", "arrests", "arrest_pct", "district"
    )


ARREST_RATE_BY_LOCATION_SQL = _rate_sql("arrest", "arrests", "arrest_pct", "location_description")


def arrest_rate_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Arrest rate per place description, exact text, null as its own group."""
    return flag_rate_by(records(spark, root), "location_description", "arrest").select(
        "total", "arrests", "arrest_pct", "location_description"
    )


ARREST_RATE_BY_HOUR_SQL = f"""
SELECT count(*) AS total, CAST(count_if(arrest) AS BIGINT) AS arrests,
       100.0 * count_if(arrest) / count(*) AS arrest_pct, CAST(hour(ts) AS INTEGER) AS hour
FROM (SELECT arrest, {parse_ts('date_text')} AS ts FROM crime_records)
WHERE ts IS NOT NULL GROUP BY hour(ts)
"""


def arrest_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Arrest rate per hour of day of the parsed occurrence; unparsable dates are dropped."""
    hours = materialize(records(spark, root).select("date_text", "arrest"), hour=F.hour(parse_us_timestamp("date_text")))
    return flag_rate_by(hours.filter(F.col("hour").isNotNull()), "hour", "arrest").select(
        "total", "arrests", "arrest_pct", "hour"
    )


ARREST_RATE_EXTREMES_SQL = """
WITH rates AS (
  SELECT count(*) AS total, CAST(count_if(arrest) AS BIGINT) AS arrests,
         100.0 * count_if(arrest) / count(*) AS arrest_pct, primary_type
  FROM crime_records GROUP BY primary_type),
hi AS (SELECT *, 'highest' AS side, CAST(row_number() OVER (ORDER BY arrest_pct DESC, total DESC, primary_type ASC NULLS LAST) AS INTEGER) AS rank FROM rates),
lo AS (SELECT *, 'lowest' AS side, CAST(row_number() OVER (ORDER BY arrest_pct ASC, total DESC, primary_type ASC NULLS LAST) AS INTEGER) AS rank FROM rates)
SELECT total, arrests, arrest_pct, side, rank, primary_type FROM hi WHERE rank <= 10
UNION ALL
SELECT total, arrests, arrest_pct, side, rank, primary_type FROM lo WHERE rank <= 10
"""


def arrest_rate_extremes(spark: SparkSession, root: str) -> DataFrame:
    """The ten offence types with the highest and the ten with the lowest arrest rate."""
    rates = flag_rate_by(records(spark, root), "primary_type", "arrest")
    return rate_extremes(rates, "primary_type", 10).select(
        "total", "arrests", "arrest_pct", "side", "rank", "primary_type"
    )


ARREST_RATE_ANALYSIS_JOB_SQL = """
SELECT 'overall' AS scope, CAST(NULL AS VARCHAR) AS primary_type, count(*) AS total,
       CAST(count_if(arrest) AS BIGINT) AS arrests, 100.0 * count_if(arrest) / nullif(count(*), 0) AS arrest_pct
FROM crime_records
UNION ALL
SELECT 'type', primary_type, count(*), CAST(count_if(arrest) AS BIGINT), 100.0 * count_if(arrest) / count(*)
FROM crime_records GROUP BY primary_type
"""


def arrest_rate_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    """The arrest-rate analysis: the overall rate plus the rate of every offence type.

    Both are computed in one pass with GROUPING SETS ((), (primary_type)); the grouping
    id tells the overall row from a type whose text is null."""
    df = records(spark, root)
    grouped = (
        df.rollup("primary_type")
        .agg(*rate_columns("arrest"), F.grouping_id().alias("_g"))
    )
    return grouped.select(
        F.when(F.col("_g") == 1, "overall").otherwise("type").alias("scope"),
        F.when(F.col("_g") == 1, F.lit(None).cast("string")).otherwise(F.col("primary_type")).alias("primary_type"),
        "total",
        "arrests",
        "arrest_pct",
    )


# --- years ------------------------------------------------------------------------------

FILL_YEAR_GAPS_SQL = """
SELECT CAST(y.year AS INTEGER) AS year, coalesce(c.n, 0) AS n
FROM range(2001, 2027) AS y(year)
LEFT JOIN (SELECT year, count(*) AS n FROM crime_records GROUP BY year) c ON c.year = y.year
"""


def fill_year_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Rows per stored year for every year 2001..2026, zero where none."""
    counts = count_by(records(spark, root).filter(F.col("year").isNotNull()), "year")
    return fill_gaps(spark, counts, FIRST_YEAR, LAST_YEAR)


YEARLY_CHANGE_SQL = """
WITH filled AS (
  SELECT CAST(y.year AS INTEGER) AS year, coalesce(c.n, 0) AS n
  FROM range(2001, 2027) AS y(year)
  LEFT JOIN (SELECT year, count(*) AS n FROM crime_records GROUP BY year) c ON c.year = y.year)
SELECT year, n, lag(n) OVER (ORDER BY year) AS prev_n, n - lag(n) OVER (ORDER BY year) AS change,
       CASE WHEN lag(n) OVER (ORDER BY year) <> 0
            THEN 100.0 * (n - lag(n) OVER (ORDER BY year)) / lag(n) OVER (ORDER BY year) END AS pct_change
FROM filled
"""


def yearly_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of rows by stored year over the gap-filled 2001..2026 series."""
    return year_over_year(fill_year_gaps(spark, root))


YEARLY_COUNTS_STORED_SQL = (
    "SELECT year, count(*) AS n FROM crime_records WHERE year IS NOT NULL GROUP BY year"
)


def yearly_counts_stored(spark: SparkSession, root: str) -> DataFrame:
    """Rows per stored year; rows without a year are dropped."""
    return count_by(records(spark, root).filter(F.col("year").isNotNull()), "year")


YEARLY_COUNTS_PARSED_SQL = f"""
SELECT CAST(year(ts) AS INTEGER) AS year, count(*) AS n
FROM (SELECT {parse_ts('date_text')} AS ts FROM crime_records) WHERE ts IS NOT NULL GROUP BY year(ts)
"""


def yearly_counts_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Rows per calendar year of the parsed occurrence; unparsable dates are dropped."""
    years = materialize(records(spark, root).select("date_text"), year=F.year(parse_us_timestamp("date_text")))
    return count_by(years.filter(F.col("year").isNotNull()).select("year"), "year")


YEARLY_COUNTS_BY_TYPE_SQL = """
SELECT year, primary_type, count(*) AS n FROM crime_records WHERE year IS NOT NULL
GROUP BY year, primary_type
"""


def yearly_counts_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Rows per stored year and offence type."""
    return count_by(records(spark, root).filter(F.col("year").isNotNull()), "year", "primary_type")


# --- places -----------------------------------------------------------------------------

LOCATION_SHARES_SQL = """
SELECT location_description, count(*) AS n, count(*) / (SELECT count(*) FROM crime_records) AS share
FROM crime_records GROUP BY location_description
"""


def location_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each place description's share of all rows. The total is a scalar subquery, so no
    window or cross join gathers the counts in one task."""
    df = records(spark, root)
    total = df.select(F.count(F.lit(1))).scalar()
    counts = count_by(df, "location_description")
    return counts.withColumn("share", F.col("n") / total)


NORMALIZE_LOCATION_KEYS_SQL = f"""
SELECT location_description AS raw, count(*) AS n, {strip('location_description')} AS stripped,
       upper({strip('location_description')}) AS upper
FROM crime_records GROUP BY location_description
"""


def normalize_location_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct place text with its count, stripped and stripped upper-cased forms."""
    counts = count_by(records(spark, root), "location_description")
    return counts.select(
        F.col("location_description").alias("raw"),
        "n",
        strip_ws("location_description").alias("stripped"),
        upper_full(strip_ws("location_description")).alias("upper"),
    )


# --- comparisons with published lists ---------------------------------------------------

COMPARE_TYPE_COUNTS_WITH_PRIOR_SQL = """
WITH cur AS (SELECT primary_type, count(*) AS n FROM crime_records GROUP BY primary_type
             ORDER BY n DESC, primary_type ASC NULLS LAST LIMIT 10)
SELECT p.rank, p.key, p.n AS prior_n, cur.n AS current_n, coalesce(p.n = cur.n, false) AS matches
FROM prior_results p LEFT JOIN cur ON p.key = cur.primary_type WHERE p.analysis = 'crime_type'
"""


def compare_type_counts_with_prior(spark: SparkSession, root: str) -> DataFrame:
    """Each published offence-type count beside the current count among the current top ten."""
    current = top_k(count_by(records(spark, root), "primary_type"), "primary_type", 10)
    return compare_with_prior(prior_list(spark, root, "crime_type"), current, "primary_type")


COMPARE_LOCATION_COUNTS_WITH_PRIOR_SQL = """
WITH cur AS (SELECT location_description, count(*) AS n FROM crime_records GROUP BY location_description
             ORDER BY n DESC, location_description ASC NULLS LAST LIMIT 10)
SELECT p.rank, p.key, p.n AS prior_n, cur.n AS current_n, coalesce(p.n = cur.n, false) AS matches
FROM prior_results p LEFT JOIN cur ON p.key = cur.location_description WHERE p.analysis = 'location'
"""


def compare_location_counts_with_prior(spark: SparkSession, root: str) -> DataFrame:
    """Each published place count beside the current count among the current top ten."""
    current = top_k(count_by(records(spark, root), "location_description"), "location_description", 10)
    return compare_with_prior(prior_list(spark, root, "location"), current, "location_description")


COMPARE_YEARLY_COUNTS_WITH_PRIOR_SQL = """
WITH cur AS (SELECT CAST(year AS VARCHAR) AS y, count(*) AS n FROM crime_records
             WHERE year IS NOT NULL GROUP BY year)
SELECT p.rank, p.key, p.n AS prior_n, cur.n AS current_n, coalesce(p.n = cur.n, false) AS matches
FROM prior_results p LEFT JOIN cur ON p.key = cur.y WHERE p.analysis = 'year'
"""


def compare_yearly_counts_with_prior(spark: SparkSession, root: str) -> DataFrame:
    """Each published yearly count beside the current row count of that stored year."""
    df = records(spark, root).filter(F.col("year").isNotNull())
    current = count_by(df.select(F.col("year").cast("string").alias("year_text")), "year_text")
    return compare_with_prior(prior_list(spark, root, "year"), current, "year_text")


# --- occurrence times -------------------------------------------------------------------

def _distinct_date_texts(spark: SparkSession, root: str) -> DataFrame:
    return count_by(records(spark, root), "date_text")


PARSE_INCIDENT_TIMESTAMPS_SQL = f"""
SELECT date_text, count(*) AS n, {parse_ts('date_text')} AS ts FROM crime_records GROUP BY date_text
"""


def parse_incident_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct date text with its count and strictly parsed zone-free time.
    Texts are parsed once per distinct value, after the aggregation."""
    return _distinct_date_texts(spark, root).withColumn("ts", parse_us_timestamp("date_text"))


INCIDENT_YEARS_SQL = f"""
SELECT date_text, count(*) AS n, CAST(year({parse_ts('date_text')}) AS INTEGER) AS year
FROM crime_records GROUP BY date_text
"""


def incident_years(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct date text with its count and the year of its parsed time."""
    return _distinct_date_texts(spark, root).withColumn("year", F.year(parse_us_timestamp("date_text")))


INCIDENT_HOURS_SQL = f"""
SELECT date_text, count(*) AS n, CAST(hour({parse_ts('date_text')}) AS INTEGER) AS hour
FROM crime_records GROUP BY date_text
"""


def incident_hours(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct date text with its count and the hour (0-23) of its parsed time."""
    return _distinct_date_texts(spark, root).withColumn("hour", F.hour(parse_us_timestamp("date_text")))


YEAR_TOKENS_SQL = f"""
SELECT date_text, count(*) AS n, {year_token_sql('date_text')} AS token FROM crime_records GROUP BY date_text
"""


def year_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct date text with its count and unvalidated year token."""
    return _distinct_date_texts(spark, root).withColumn("token", year_token("date_text"))


FORMAT_TIMESTAMPS_SQL = f"""
SELECT ts, strftime(ts, '%m/%d/%Y %I:%M:00 %p') AS text
FROM (SELECT DISTINCT {parse_ts('date_text')} AS ts FROM crime_records) WHERE ts IS NOT NULL
"""


def format_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct parsed occurrence time written back as US 12-hour text."""
    times = materialize(_distinct_date_texts(spark, root).select("date_text"), ts=parse_us_timestamp("date_text"))
    distinct = times.filter(F.col("ts").isNotNull()).select("ts").distinct()
    return distinct.withColumn("text", format_us_timestamp("ts"))


CONFORM_INCIDENTS_SQL = f"""
SELECT id, {parse_ts('date_text')} AS ts, primary_type AS category, location_description AS location,
       arrest, domestic, district, year
FROM crime_records
"""


def conform(df: DataFrame) -> DataFrame:
    """The declared eight-column incident schema used by the analyses and models."""
    return df.select(
        F.col("id").cast("long").alias("id"),
        parse_us_timestamp("date_text").alias("ts"),
        F.col("primary_type").alias("category"),
        F.col("location_description").alias("location"),
        "arrest",
        "domestic",
        F.col("district").cast("int").alias("district"),
        F.col("year").cast("int").alias("year"),
    )


def conform_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The typed records in the eight-column incident schema; nothing trimmed or re-cased."""
    return conform(records(spark, root))


ARREST_LABELS_SQL = "SELECT id, updated_on, CAST(arrest AS INTEGER) AS label FROM crime_records"


def arrest_labels(spark: SparkSession, root: str) -> DataFrame:
    """The arrest outcome as a 0/1 label (null stays null), one row per record."""
    return records(spark, root).select("id", "updated_on", F.col("arrest").cast("int").alias("label"))


def column_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Name, Spark type and missing count (null, or NaN in double columns) per column."""
    return column_profile(records(spark, root))


def _column_missing_profile_sql() -> str:
    columns = [
        ("id", "bigint"), ("case_number", "string"), ("date_text", "string"), ("block", "string"),
        ("iucr", "string"), ("primary_type", "string"), ("description", "string"),
        ("location_description", "string"), ("arrest", "boolean"), ("domestic", "boolean"),
        ("beat", "int"), ("district", "int"), ("ward", "int"), ("community_area", "int"),
        ("fbi_code", "string"), ("x_coordinate", "double"), ("y_coordinate", "double"),
        ("year", "int"), ("updated_on", "timestamp"), ("latitude", "double"), ("longitude", "double"),
    ]
    parts = []
    for i, (name, typ) in enumerate(columns):
        missing = f"{name} IS NULL" + (f" OR isnan({name})" if typ == "double" else "")
        parts.append(
            f"SELECT CAST({i} AS INTEGER) AS position, '{name}' AS column_name, '{typ}' AS type, "
            f"CAST(count_if({missing}) AS BIGINT) AS missing, "
            f"CAST(count(*) - count_if({missing}) AS BIGINT) AS present FROM crime_records"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_MISSING_PROFILE_SQL = _column_missing_profile_sql()


# --- revisions, quality and exchange formats --------------------------------------------

LATEST_INCIDENT_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) AS rn FROM crime_records)
WHERE rn = 1
"""


def merge_revisions(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write the merged current table (latest version of each id) to ``path`` and return
    it as read back from storage."""
    latest_versions(df, "id", "updated_on").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def latest_incident_versions(spark: SparkSession, root: str) -> DataFrame:
    """The merged current incident table: the latest published version of every id."""
    path = fresh_path(spark, "current-incidents")
    log.info("merged current incident table: %s", path)
    return merge_revisions(spark, records(spark, root), path)


YEAR_CONSISTENCY_REPORT_SQL = f"""
WITH t AS (SELECT year, {parse_ts('date_text')} AS ts, {year_token_sql('date_text')} AS token FROM crime_records)
SELECT count(*) AS rows,
       CAST(count_if(ts IS NULL) AS BIGINT) AS unparsed,
       CAST(count_if(year IS NULL) AS BIGINT) AS null_years,
       CAST(count_if(ts IS NOT NULL AND year IS NOT NULL AND year <> year(ts)) AS BIGINT) AS parsed_mismatch,
       CAST(count_if(year IS NOT NULL AND token IS NOT NULL AND token <> CAST(year AS VARCHAR)) AS BIGINT) AS token_mismatch
FROM t
"""


def year_checks(df: DataFrame) -> DataFrame:
    """Per record: the parsed time, the year token and the four year-quality flags."""
    checked = materialize(df, _ts=parse_us_timestamp("date_text"), _token=year_token("date_text"))
    return checked.select(
        "*",
        F.col("_ts").isNull().alias("unparsed"),
        F.col("year").isNull().alias("null_year"),
        (F.col("_ts").isNotNull() & F.col("year").isNotNull() & (F.col("year") != F.year("_ts"))).alias(
            "parsed_mismatch"
        ),
        (F.col("year").isNotNull() & F.col("_token").isNotNull() & (F.col("_token") != F.col("year").cast("string"))).alias(
            "token_mismatch"
        ),
    )


def year_consistency(spark: SparkSession, df: DataFrame, failing_path: str | None) -> DataFrame:
    """Counts of year problems; when ``failing_path`` is given, every failing record is
    also written there, with its flags, for inspection."""
    checked = year_checks(df)
    if failing_path:
        flags = ["unparsed", "null_year", "parsed_mismatch", "token_mismatch"]
        failing = checked.filter(F.greatest(*[F.col(c) for c in flags]))
        failing.withColumnRenamed("_ts", "parsed_ts").withColumnRenamed("_token", "year_token").write.mode(
            "errorifexists"
        ).parquet(failing_path)
    return checked.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("unparsed").alias("unparsed"),
        F.count_if("null_year").alias("null_years"),
        F.count_if("parsed_mismatch").alias("parsed_mismatch"),
        F.count_if("token_mismatch").alias("token_mismatch"),
    )


def year_consistency_report(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality counts of occurrence years; failing rows are kept for inspection."""
    path = fresh_path(spark, "year-check-failures")
    log.info("records failing a year check: %s", path)
    return year_consistency(spark, records(spark, root), path)


WRITE_KEY_COUNTS_TEXT_SQL = """
SELECT location_description || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM crime_records
WHERE location_description IS NOT NULL AND NOT regexp_matches(location_description, '[\\t\\n\\r]')
GROUP BY location_description
"""


def write_key_counts_text(spark: SparkSession, root: str) -> DataFrame:
    """Write place counts as tab-separated text lines and return the lines written.
    Keys that are null or hold a tab or line break are rejected."""
    counts = count_by(records(spark, root), "location_description").withColumnRenamed(
        "location_description", "key"
    )
    path = fresh_path(spark, "location-counts-text")
    write_key_counts(counts, path)
    return spark.read.text(path).withColumnRenamed("value", "line")


# --- further analyses of the incident table --------------------------------------------

ARREST_RATE_BY_YEAR_SQL = """
SELECT year, count(*) AS total, CAST(count_if(arrest) AS BIGINT) AS arrests,
       100.0 * count_if(arrest) / count(*) AS arrest_pct
FROM crime_records WHERE year IS NOT NULL GROUP BY year
"""


def arrest_rate_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Arrest rate per stored year: the trend of outcomes beside the trend of volume."""
    rates = flag_rate_by(records(spark, root).filter(F.col("year").isNotNull()), "year", "arrest")
    return rates.select("year", "total", "arrests", "arrest_pct")


TOP_LOCATIONS_BY_DISTRICT_SQL = """
SELECT district, CAST(rank AS INTEGER) AS rank, location_description, n FROM (
  SELECT district, location_description, n,
         row_number() OVER (PARTITION BY district ORDER BY n DESC, location_description ASC NULLS LAST) AS rank
  FROM (SELECT district, location_description, count(*) AS n FROM crime_records
        GROUP BY district, location_description))
WHERE rank <= 10
"""


def top_locations_by_district(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most frequent place descriptions within each district (null district and
    null place are values of their own). Rows are counted per (district, place) first,
    so each district's ranking window holds only its distinct places, however many
    incidents a district has."""
    counts = count_by(records(spark, root), "district", "location_description")
    w = Window.partitionBy("district").orderBy(F.col("n").desc(), F.col("location_description").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("district", "rank", "location_description", "n")


REVISION_CHANGES_SQL = """
SELECT id, versions, first_updated_on, latest_updated_on,
       first_arrest IS DISTINCT FROM latest_arrest AS arrest_changed,
       first_location IS DISTINCT FROM latest_location AS location_changed,
       first_district IS DISTINCT FROM latest_district AS district_changed
FROM (
  SELECT id, count(DISTINCT updated_on) AS versions,
         min(updated_on) AS first_updated_on, max(updated_on) AS latest_updated_on,
         arg_min({'v': arrest}, updated_on).v AS first_arrest, arg_max({'v': arrest}, updated_on).v AS latest_arrest,
         arg_min({'v': location_description}, updated_on).v AS first_location,
         arg_max({'v': location_description}, updated_on).v AS latest_location,
         arg_min({'v': district}, updated_on).v AS first_district, arg_max({'v': district}, updated_on).v AS latest_district
  FROM crime_records GROUP BY id)
WHERE versions > 1
"""


def revision_changes(spark: SparkSession, root: str) -> DataFrame:
    """For every incident published in more than one version: the number of versions, the
    first and latest publication times, and whether the arrest flag, place or district
    differ between the first and the latest version. One aggregation per id (repeated
    rows of a version are equal, so they do not count as versions); partial aggregation
    keeps an id with very many copies cheap."""
    df = records(spark, root)
    fields = ["arrest", "location_description", "district"]
    # One row per version: copies of a version are equal, so any of them stands for it.
    versions = df.groupBy("id", "updated_on").agg(F.max(F.struct(*fields)).alias("_v"))
    flat = versions.select("id", "updated_on", *[F.col(f"_v.{f}").alias(f) for f in fields])
    per_id = flat.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct("updated_on", *fields)).alias("_first"),
        F.max(F.struct("updated_on", *fields)).alias("_latest"),
    )
    revised = per_id.filter(F.col("versions") > 1)
    return revised.select(
        "id",
        "versions",
        F.col("_first.updated_on").alias("first_updated_on"),
        F.col("_latest.updated_on").alias("latest_updated_on"),
        (~F.col("_first.arrest").eqNullSafe(F.col("_latest.arrest"))).alias("arrest_changed"),
        (~F.col("_first.location_description").eqNullSafe(F.col("_latest.location_description"))).alias(
            "location_changed"
        ),
        (~F.col("_first.district").eqNullSafe(F.col("_latest.district"))).alias("district_changed"),
    )


ARREST_RATE_BY_COMMUNITY_AREA_SQL = """
SELECT community_area, count(*) AS total, CAST(count_if(arrest) AS BIGINT) AS arrests,
       100.0 * count_if(arrest) / count(*) AS arrest_pct
FROM crime_records GROUP BY community_area
"""


def arrest_rate_by_community_area(spark: SparkSession, root: str) -> DataFrame:
    """Arrest rate per community area; area 0 (unknown) and a missing area are groups of
    their own, kept apart from the 77 named areas."""
    rates = flag_rate_by(records(spark, root), "community_area", "arrest")
    return rates.select("community_area", "total", "arrests", "arrest_pct")


WEEKDAY_HOUR_PROFILE_SQL = f"""
SELECT CAST(dayofweek(ts) + 1 AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n
FROM (SELECT {parse_ts('date_text')} AS ts FROM crime_records) WHERE ts IS NOT NULL
GROUP BY dayofweek(ts), hour(ts)
"""


def weekday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per weekday (1 = Sunday .. 7 = Saturday) and hour of the parsed occurrence time,
    the shape of a week's incidents; unparsable dates are left out."""
    times = materialize(records(spark, root).select("date_text"), ts=parse_us_timestamp("date_text"))
    parsed = times.filter(F.col("ts").isNotNull())
    return count_by(parsed.select(F.dayofweek("ts").alias("weekday"), F.hour("ts").alias("hour")), "weekday", "hour")


ARREST_RATE_BY_FBI_CODE_SQL = """
SELECT fbi_code, count(*) AS total, CAST(count_if(arrest) AS BIGINT) AS arrests,
       100.0 * count_if(arrest) / count(*) AS arrest_pct
FROM crime_records GROUP BY fbi_code
"""


def arrest_rate_by_fbi_code(spark: SparkSession, root: str) -> DataFrame:
    """Arrest rate per offence group code, a coarser grouping than the offence type."""
    rates = flag_rate_by(records(spark, root), "fbi_code", "arrest")
    return rates.select("fbi_code", "total", "arrests", "arrest_pct")


DISTRICT_YEAR_COUNTS_SQL = """
SELECT district, year, count(*) AS n FROM crime_records WHERE year IS NOT NULL GROUP BY district, year
"""


def district_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per district (null as its own group) and stored year: the per-district trend.
    Rows without a year are left out."""
    return count_by(records(spark, root).filter(F.col("year").isNotNull()), "district", "year")


BLOCK_HOTSPOTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, block) AS INTEGER) AS rank, block, n, n / total AS share, incidents
FROM (SELECT block, count(*) AS n, count(DISTINCT id) AS incidents, sum(count(*)) OVER () AS total FROM crime_records GROUP BY block)
ORDER BY n DESC, block LIMIT 10
"""


def block_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent street blocks, their share of all rows and the number of
    incidents behind them. Rows are counted per block and id first, so a block that holds
    a tenth of the table is no more work for one task than others."""
    rows = read_table(spark, root, RECORDS).select("block", "id")
    per_incident = rows.groupBy("block", "id").agg(F.count("*").alias("n"))
    per_block = per_incident.groupBy("block").agg(F.sum("n").alias("n"), F.count("*").alias("incidents"))
    top = per_block.orderBy(F.desc("n"), "block").limit(10)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), "block"))
    return top.select(rank.alias("rank"), "block", "n", (F.col("n") / F.lit(max(1, rows.count()))).alias("share"), "incidents")


LATE_DAYS = 365


def publication_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Incidents by the days from occurrence to first publication, with the share of those
    at most so late; arrivals more than a year late are a distribution of their own."""
    stored = spark.read.parquet(f"{root.rstrip('/')}/{RECORDS}.parquet")  # publication times as stored, in no zone
    first = stored.groupBy("id").agg(F.min_by("date_text", "updated_on").alias("date_text"), F.min("updated_on").alias("published"))
    delay = F.datediff(F.to_date("published"), F.to_date(parse_us_timestamp("date_text")))
    counts = first.select(delay.alias("delay_days")).groupBy("delay_days").agg(F.count("*").alias("incidents"))
    counts = counts.withColumn("late", F.col("delay_days") > LATE_DAYS)
    alike = Window.partitionBy("late")
    so_far = F.sum("incidents").over(alike.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, 0))
    return counts.select("delay_days", "late", "incidents", (so_far / F.sum("incidents").over(alike)).alias("cumulative_share"))
