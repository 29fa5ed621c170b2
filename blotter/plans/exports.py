"""Queries over the CSV export files, held as a table of lines.

The raw queries reproduce the map/reduce reading (strip, split on every comma, field by
position); the CSV queries read records quote-aware with columns found by header name.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.csvline import csv_tokens, csv_value, csv_value_or_null
from blotter.functions.flags import parse_flag
from blotter.functions.numbers import to_integer
from blotter.functions.text import drop_trailing_cr, strip_ws, upper_full
from blotter.functions.timestamps import parse_us_timestamp, year_token
from blotter.operators.counts import count_by, ranked_top_k
from blotter.operators.materialize import materialize
from blotter.operators.sql import sql_over
from blotter.operators.trends import fill_year_gaps
from blotter.plans.sqltext import (
    csv_tokens as tokens_sql,
    csv_value as value_sql,
    drop_cr,
    export_records,
    flag as flag_sql,
    parse_ts,
    strip,
    year_token as year_token_sql,
)
from blotter.session import fresh_path
from blotter.sources.csv_files import read_csv_inferred, write_csv
from blotter.sources.exports import (
    FILTERED,
    FULL,
    LOCATION_HEADER,
    csv_records,
    expected_fields,
    of_layout,
    raw_field,
    raw_location_lines,
    split_raw,
    token_at,
    value_at,
    well_formed,
)
from blotter.sources.tables import EXPORT_LINES, prior_list, read_table

FIRST_YEAR, LAST_YEAR = 2001, 2026
log = logging.getLogger(__name__)


def export_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EXPORT_LINES)


# --- raw reading ------------------------------------------------------------------------

SCAN_DELIMITED_FIELDS_SQL = f"""
SELECT file_name, line_no, {strip('line')} AS stripped, string_split({strip('line')}, ',') AS fields
FROM crime_csv_lines
"""


def scan_delimited_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every export line stripped of surrounding white space and split on every comma."""
    return split_raw(export_lines(spark, root))


PROJECT_FIELDS_SQL = f"""
SELECT file_name, line_no, string_split({strip('line')}, ',')[8] AS location,
       string_split({strip('line')}, ',')[3] AS date_text
FROM crime_csv_lines WHERE contains(file_name, 'full-')
"""


def project_fields(spark: SparkSession, root: str) -> DataFrame:
    """Place (field 7) and date (field 2) of every full-export line, by position."""
    split = split_raw(of_layout(export_lines(spark, root), FULL))
    return split.select("file_name", "line_no", raw_field(7).alias("location"), raw_field(2).alias("date_text"))


DROP_SHORT_RECORDS_SQL = f"""
SELECT file_name, line_no, CAST(len(string_split({strip('line')}, ',')) AS INTEGER) AS n_fields
FROM crime_csv_lines
WHERE contains(file_name, 'full-') AND {strip('line')} <> '' AND len(string_split({strip('line')}, ',')) >= 8
"""


def drop_short_records(spark: SparkSession, root: str) -> DataFrame:
    """Full-export lines that are not blank and have at least 8 raw fields."""
    split = split_raw(of_layout(export_lines(spark, root), FULL))
    kept = split.filter((F.col("stripped") != "") & (F.size("fields") >= 8))
    return kept.select("file_name", "line_no", F.size("fields").alias("n_fields"))


DROP_HEADER_RECORDS_SQL = f"""
SELECT file_name, line_no FROM crime_csv_lines
WHERE contains(file_name, 'full-')
  AND coalesce({strip("string_split(" + strip('line') + ", ',')[8]")} = 'Location Description', false) = false
"""


def drop_header_records(spark: SparkSession, root: str) -> DataFrame:
    """Full-export lines except header lines, wherever they occur: a header is a line whose
    stripped field 7 reads exactly 'Location Description'."""
    split = split_raw(of_layout(export_lines(spark, root), FULL))
    is_header = F.coalesce(strip_ws(raw_field(7)) == LOCATION_HEADER, F.lit(False))
    return split.filter(~is_header).select("file_name", "line_no")


DROP_EMPTY_KEYS_SQL = f"""
SELECT file_name, line_no, loc AS location FROM (
  SELECT file_name, line_no, {strip("string_split(" + strip('line') + ", ',')[8]")} AS loc
  FROM crime_csv_lines WHERE contains(file_name, 'full-'))
WHERE loc IS NOT NULL AND loc <> ''
"""


def drop_empty_keys(spark: SparkSession, root: str) -> DataFrame:
    """Full-export lines whose stripped place field exists and is not empty."""
    split = split_raw(of_layout(export_lines(spark, root), FULL))
    located = split.select("file_name", "line_no", strip_ws(raw_field(7)).alias("location"))
    return located.filter(F.col("location").isNotNull() & (F.col("location") != ""))


_RAW_KEYS = f"""
WITH k AS (
  SELECT {strip("string_split(" + strip('line') + ", ',')[8]")} AS loc
  FROM crime_csv_lines
  WHERE contains(file_name, 'full-') AND {strip('line')} <> '' AND len(string_split({strip('line')}, ',')) >= 8)
"""

LOCATION_COUNT_TEXT_JOB_SQL = _RAW_KEYS + """
SELECT loc AS location, count(*) AS n FROM k WHERE loc <> '' AND loc <> 'Location Description' GROUP BY loc
"""


def location_count_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Map/reduce place count over raw text: stripped field 7, case kept, without header,
    blank and short lines and empty keys."""
    keys = raw_location_lines(export_lines(spark, root))
    kept = keys.filter((F.col("location") != "") & (F.col("location") != LOCATION_HEADER))
    return count_by(kept, "location")


LOCATION_COUNT_UPPER_TEXT_JOB_SQL = _RAW_KEYS + """
SELECT upper(loc) AS location, count(*) AS n FROM k WHERE loc <> '' GROUP BY upper(loc)
"""


def location_count_upper_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Second map/reduce place count: keys stripped and upper-cased, header lines kept
    (so 'LOCATION DESCRIPTION' is counted), empty keys dropped."""
    keys = raw_location_lines(export_lines(spark, root)).filter(F.col("location") != "")
    return count_by(keys.select(upper_full("location").alias("location")), "location")


YEAR_TOKEN_COUNT_JOB_SQL = f"""
SELECT tok AS year_token, count(*) AS n FROM (
  SELECT {year_token_sql("string_split(" + strip('line') + ", ',')[3]")} AS tok
  FROM crime_csv_lines
  WHERE line_no <> 0 AND {strip('line')} <> '' AND len(string_split({strip('line')}, ',')) >= 3)
WHERE tok IS NOT NULL GROUP BY tok
"""


def year_token_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Records per unvalidated year token of raw field 2, over every file but each first
    line; impossible dates such as 02/30 still count."""
    split = split_raw(export_lines(spark, root).filter(F.col("line_no") != 0))
    kept = split.filter((F.col("stripped") != "") & (F.size("fields") >= 3))
    tokens = kept.select(year_token(raw_field(2)).alias("year_token"))
    return count_by(tokens.filter(F.col("year_token").isNotNull()), "year_token")


# --- CSV reading, fixed positions --------------------------------------------------------

def _filtered_body(spark: SparkSession, root: str) -> DataFrame:
    lines = of_layout(export_lines(spark, root), FILTERED).filter(F.col("line_no") != 0)
    return lines.select("file_name", "line_no", drop_trailing_cr("line").alias("line"))


KEEP_VALID_FLAGS_SQL = f"""
SELECT file_name, line_no, flag AS arrest FROM (
  SELECT file_name, line_no, {flag_sql(value_sql(tokens_sql(drop_cr('line')) + '[7]'))} AS flag
  FROM crime_csv_lines
  WHERE contains(file_name, 'filtered-') AND line_no <> 0 AND {strip(drop_cr('line'))} <> '')
WHERE flag IS NOT NULL
"""


def keep_valid_flags(spark: SparkSession, root: str) -> DataFrame:
    """Filtered-export records whose arrest flag (field 6) reads as true or false."""
    body = _filtered_body(spark, root).filter(strip_ws("line") != "")
    flags = materialize(body, arrest=parse_flag(csv_value(F.get(csv_tokens("line"), 6))))
    return flags.filter(F.col("arrest").isNotNull()).select("file_name", "line_no", "arrest")


PARSE_ARREST_FLAGS_SQL = f"""
SELECT text, count(*) AS n, {flag_sql('text')} AS flag FROM (
  SELECT {value_sql(tokens_sql(drop_cr('line')) + '[7]')} AS text, len({tokens_sql(drop_cr('line'))}) AS width
  FROM crime_csv_lines WHERE contains(file_name, 'filtered-') AND line_no <> 0)
WHERE width > 6 GROUP BY text
"""


def parse_arrest_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct arrest flag text of the filtered exports with its count and strict
    reading. The texts are aggregated first and each distinct text parsed once."""
    tokens = _filtered_body(spark, root).select(csv_tokens("line").alias("tokens"))
    texts = tokens.filter(F.size("tokens") > 6).select(csv_value(F.get(F.col("tokens"), 6)).alias("text"))
    return count_by(texts, "text").withColumn("flag", parse_flag("text"))


ARREST_PERCENTAGE_JOB_SQL = f"""
WITH {export_records('filtered-', 'Arrest', 'arrest')}
SELECT count(*) AS total, CAST(count_if({flag_sql(value_sql('tok[7]'))}) AS BIGINT) AS arrests,
       100.0 * count_if({flag_sql(value_sql('tok[7]'))}) / nullif(count(*), 0) AS arrest_pct
FROM rec
"""


def arrest_percentage_job(spark: SparkSession, root: str) -> DataFrame:
    """Records, arrests and arrest percentage of the filtered exports: every non-blank line
    that is not its file's header counts, whatever its width; the flag is field 6."""
    recs = csv_records(of_layout(export_lines(spark, root), FILTERED), {})
    arrested = F.coalesce(parse_flag(value_at(F.lit(6))), F.lit(False))
    n = F.count(F.lit(1))
    p = F.count_if(arrested)
    return recs.agg(n.alias("total"), p.alias("arrests"), F.try_divide(p * F.lit(100.0), n).alias("arrest_pct"))


# --- CSV reading, columns by header name ---------------------------------------------

ARREST_FLAG_COUNT_JOB_SQL = f"""
WITH {export_records('filtered-', 'Arrest', 'arrest', skip_header_repeats=False)},
f AS (SELECT {flag_sql(value_sql('tok[pos_arrest + 1]'))} AS arrest FROM rec)
SELECT arrest, count(*) AS n FROM f WHERE arrest IS NOT NULL GROUP BY arrest
"""


def arrest_flag_count_job(spark: SparkSession, root: str) -> DataFrame:
    """True and false arrest flags of the filtered exports, the column found by its header
    name in each file (the job fails when a header lacks it); unreadable flags ignored."""
    recs = csv_records(of_layout(export_lines(spark, root), FILTERED), {"arrest": "Arrest"}, skip_header_repeats=False)
    flags = recs.select(parse_flag(value_at(F.col("pos_arrest"))).alias("arrest"))
    return count_by(flags.filter(F.col("arrest").isNotNull()), "arrest")


SCAN_CSV_COLUMNS_SQL = f"""
WITH lines AS (SELECT file_name, line_no, {drop_cr('line')} AS line FROM crime_csv_lines WHERE contains(file_name, 'filtered-')),
hdr AS (SELECT file_name, list_transform({tokens_sql('line')}, lambda x: {strip(value_sql('x'))}) AS names FROM lines WHERE line_no = 0),
rec AS (SELECT l.file_name, l.line_no, {tokens_sql('l.line')} AS tok, names FROM lines l JOIN hdr USING (file_name)
        WHERE l.line_no <> 0 AND {strip('l.line')} <> '')
SELECT file_name, line_no,
       {value_sql("tok[list_position(names, 'ID')]")} AS id_text,
       {value_sql("tok[list_position(names, 'Date')]")} AS date_text,
       {value_sql("tok[list_position(names, 'Primary Type')]")} AS primary_type,
       {value_sql("tok[list_position(names, 'Arrest')]")} AS arrest_text
FROM rec
"""

SCANNED_COLUMNS = {"id": "ID", "date": "Date", "ptype": "Primary Type", "arrest": "Arrest"}


def scan_csv_columns(spark: SparkSession, root: str) -> DataFrame:
    """Quote-aware read of the filtered exports as text, picking ID, Date, Primary Type and
    Arrest by header name; fails when a header lacks one. Values are untrimmed."""
    recs = csv_records(of_layout(export_lines(spark, root), FILTERED), SCANNED_COLUMNS, skip_header_repeats=False)
    return recs.select(
        "file_name",
        "line_no",
        value_at(F.col("pos_id")).alias("id_text"),
        value_at(F.col("pos_date")).alias("date_text"),
        value_at(F.col("pos_ptype")).alias("primary_type"),
        value_at(F.col("pos_arrest")).alias("arrest_text"),
    )


# --- end-to-end jobs over the exports -------------------------------------------------

def _prior_by_key(spark: SparkSession, root: str, analysis: str) -> DataFrame:
    prior = prior_list(spark, root, analysis)
    return prior.groupBy("key").agg(F.min_by("n", "rank").alias("prior_n"))


TOP_CRIME_TYPES_JOB_SQL = f"""
WITH {export_records('full-', 'Primary Type', 'ptype')},
vals AS (SELECT CASE WHEN tok[pos_ptype + 1] = '' THEN NULL ELSE {value_sql('tok[pos_ptype + 1]')} END AS primary_type
         FROM rec WHERE len(tok) = width),
top AS (SELECT primary_type, count(*) AS n FROM vals GROUP BY primary_type
        ORDER BY n DESC, primary_type ASC NULLS LAST LIMIT 10),
prior AS (SELECT key, min_by(n, rank) AS prior_n FROM prior_results WHERE analysis = 'crime_type' GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY n DESC, primary_type ASC NULLS LAST) AS INTEGER) AS rank,
       primary_type, n, prior_n
FROM top LEFT JOIN prior ON top.primary_type = prior.key
"""


def top_crime_types_job(spark: SparkSession, root: str) -> DataFrame:
    """Offence-type job: read the full exports as CSV with their headers, reject records of
    the wrong width, count per Primary Type, rank the top ten and set each beside its
    published count."""
    recs = well_formed(csv_records(of_layout(export_lines(spark, root), FULL), {"ptype": "Primary Type"}))
    types = recs.select(csv_value_or_null(token_at(F.col("pos_ptype"))).alias("primary_type"))
    top = ranked_top_k(count_by(types, "primary_type"), "primary_type", 10)
    prior = _prior_by_key(spark, root, "crime_type")
    joined = top.join(prior, top["primary_type"] == prior["key"], "left")
    return joined.select(F.col("rank").cast("int").alias("rank"), "primary_type", "n", "prior_n")


LOCATION_HOTSPOTS_SQL_JOB_SQL = f"""
WITH {export_records('full-', 'Location Description', 'loc')},
vals AS (SELECT CASE WHEN tok[pos_loc + 1] = '' THEN NULL ELSE {value_sql('tok[pos_loc + 1]')} END AS location_description
         FROM rec WHERE len(tok) = width),
top AS (SELECT location_description, count(*) AS total FROM vals GROUP BY location_description
        ORDER BY total DESC, location_description ASC NULLS LAST LIMIT 10),
prior AS (SELECT key, min_by(n, rank) AS prior_n FROM prior_results WHERE analysis = 'location' GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY total DESC, location_description ASC NULLS LAST) AS INTEGER) AS rank,
       location_description, total, prior_n
FROM top LEFT JOIN prior ON top.location_description = prior.key
"""

# Spark SQL over the named views of the job.
HOTSPOTS_SPARK_SQL = """
WITH top AS (
  SELECT location_description, count(*) AS total FROM export_incidents
  GROUP BY location_description
  ORDER BY total DESC, location_description ASC NULLS LAST LIMIT 10),
prior AS (
  SELECT key, min_by(n, rank) AS prior_n FROM published_results
  WHERE analysis = 'location' GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY total DESC, location_description ASC NULLS LAST) AS INT) AS rank,
       location_description, total, prior_n
FROM top LEFT JOIN prior ON top.location_description = prior.key
"""


def location_hotspots_sql_job(spark: SparkSession, root: str) -> DataFrame:
    """Place job through SQL: the full exports read as CSV with headers are exposed as the
    view ``export_incidents``, and SQL lists the ten most frequent place descriptions
    beside their published counts."""
    recs = well_formed(
        csv_records(of_layout(export_lines(spark, root), FULL), {"loc": "Location Description"})
    )
    places = recs.select(csv_value_or_null(token_at(F.col("pos_loc"))).alias("location_description"))
    views = {"export_incidents": places, "published_results": read_table(spark, root, "prior_results")}
    return sql_over(spark, views, HOTSPOTS_SPARK_SQL)


YEARLY_TREND_JOB_SQL = f"""
WITH {export_records(None, 'Date', 'date')},
y AS (SELECT year({parse_ts(value_sql('tok[pos_date + 1]'))}) AS year FROM rec WHERE len(tok) = width),
c AS (SELECT year, count(*) AS n FROM y WHERE year IS NOT NULL GROUP BY year)
SELECT CAST(r.year AS INTEGER) AS year, coalesce(c.n, 0) AS n
FROM range(2001, 2027) AS r(year) LEFT JOIN c ON c.year = r.year
"""


def yearly_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Trend job: read both export layouts as CSV, parse occurrence dates, count records per
    year and fill 2001..2026 with zero where no record falls (chart-ready)."""
    recs = well_formed(csv_records(export_lines(spark, root), {"date": "Date"}))
    years = materialize(recs, year=F.year(parse_us_timestamp(value_at(F.col("pos_date"))))).select("year")
    counts = count_by(years.filter(F.col("year").isNotNull()), "year")
    return fill_year_gaps(spark, counts, FIRST_YEAR, LAST_YEAR)


# --- conforming ingest with quarantine ----------------------------------------------------

INCIDENT_HEADERS = {
    "id": "ID",
    "date": "Date",
    "category": "Primary Type",
    "location": "Location Description",
    "arrest": "Arrest",
    "domestic": "Domestic",
    "district": "District",
    "year": "Year",
}
ACCEPTED_COLUMNS = ["source_file", "line_no", "id", "ts", "category", "location", "arrest", "domestic", "district", "year"]
CLASSIFIED_SCHEMA = (
    "source_file string, line_no bigint, id bigint, ts timestamp_ntz, category string, location string, "
    "arrest boolean, domestic boolean, district int, year int, reason string, line string, status string"
)


def classify_export_records(lines: DataFrame) -> DataFrame:
    """Conform export lines of both layouts to the incident schema.

    Each record is found by the CSV reading (blank lines and header lines skipped) and is
    accepted when it has its layout's width and an integer ID; otherwise it is kept with
    its raw line and a reason ('no_header', 'field_count' or 'bad_id') for quarantine.
    """
    recs = csv_records(lines, INCIDENT_HEADERS, headless=True)
    # Stage 1: cut each wanted raw value out of the tokens once.
    raw = recs.select(
        "file_name",
        "line_no",
        "line",
        F.col("pos_id").isNotNull().alias("_headed"),
        F.coalesce(F.col("n_fields") == expected_fields(), F.lit(False)).alias("_width_ok"),
        *[value_at(F.col(f"pos_{alias}")).alias(f"_{alias}") for alias in INCIDENT_HEADERS],
    )
    # Stage 2: the accept decision.
    decided = raw.withColumn("_id", to_integer("_id", "bigint")).withColumn(
        "_accepted", F.col("_headed") & F.col("_width_ok") & F.col("_id").isNotNull()
    )

    def typed(c, name):
        return F.when(F.col("_accepted"), c).alias(name)

    def text(alias: str):
        return F.when(F.col(f"_{alias}") != "", F.col(f"_{alias}"))

    # Stage 3: typed values of accepted records, raw line and reason of rejected ones.
    return decided.select(
        F.col("file_name").alias("source_file"),
        "line_no",
        typed(F.col("_id"), "id"),
        typed(parse_us_timestamp("_date"), "ts"),
        typed(text("category"), "category"),
        typed(text("location"), "location"),
        typed(parse_flag("_arrest"), "arrest"),
        typed(parse_flag("_domestic"), "domestic"),
        typed(to_integer("_district"), "district"),
        typed(to_integer("_year"), "year"),
        F.when(~F.col("_headed"), "no_header").when(~F.col("_width_ok"), "field_count").when(F.col("_id").isNull(), "bad_id").alias("reason"),
        F.when(~F.col("_accepted"), F.col("line")).alias("line"),
        F.when(F.col("_accepted"), "accepted").otherwise("rejected").alias("status"),
    )


@dataclass(frozen=True)
class IngestReport:
    path: str
    accepted: int
    rejected: int


def write_classified(df: DataFrame, path: str) -> None:
    """Write accepted and rejected records in one pass, split into status=... folders."""
    df.write.mode("errorifexists").partitionBy("status").parquet(path)


def read_accepted(spark: SparkSession, path: str) -> DataFrame:
    """The conformed incident table of an ingest output folder."""
    table = spark.read.schema(CLASSIFIED_SCHEMA).parquet(path)
    return table.filter(F.col("status") == "accepted").select(*ACCEPTED_COLUMNS)


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined lines of an ingest output folder: file, line number, line, reason."""
    table = spark.read.schema(CLASSIFIED_SCHEMA).parquet(path)
    return table.filter(F.col("status") == "rejected").select("source_file", "line_no", "line", "reason")


def ingest_exports(spark: SparkSession, lines: DataFrame, path: str) -> IngestReport:
    """Conform, quarantine and write export lines to ``path``; report the counts, read from
    the written partitions."""
    write_classified(classify_export_records(lines), path)
    counts = {
        r["status"]: r["n"]
        for r in spark.read.schema(CLASSIFIED_SCHEMA).parquet(path).groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    return IngestReport(path, counts.get("accepted", 0), counts.get("rejected", 0))


def _ingest_sql() -> str:
    cols = ", ".join(
        f"list_position(names, '{name}') AS p_{alias}" for alias, name in INCIDENT_HEADERS.items()
    )

    def v(alias: str) -> str:
        return value_sql(f"tok[p_{alias}]")

    return f"""
WITH lines AS (SELECT file_name, line_no, {drop_cr('line')} AS line FROM crime_csv_lines),
hdr AS (SELECT file_name, line AS header, {cols} FROM (
          SELECT file_name, line, list_transform({tokens_sql('line')}, lambda x: {strip(value_sql('x'))}) AS names
          FROM lines WHERE line_no = 0)),
rec AS (SELECT l.file_name, l.line_no, {tokens_sql('l.line')} AS tok, hdr.*,
               CASE WHEN contains(l.file_name, 'full-') THEN 22 WHEN contains(l.file_name, 'filtered-') THEN 10 END AS width
        FROM lines l JOIN hdr USING (file_name)
        WHERE l.line_no <> 0 AND {strip('l.line')} <> '' AND l.line <> hdr.header)
SELECT file_name AS source_file, line_no, TRY_CAST({v('id')} AS BIGINT) AS id,
       {parse_ts(v('date'))} AS ts,
       nullif({v('category')}, '') AS category, nullif({v('location')}, '') AS location,
       {flag_sql(v('arrest'))} AS arrest, {flag_sql(v('domestic'))} AS domestic,
       TRY_CAST({v('district')} AS INTEGER) AS district, TRY_CAST({v('year')} AS INTEGER) AS year
FROM rec WHERE len(tok) = width AND TRY_CAST({v('id')} AS BIGINT) IS NOT NULL
"""


INGEST_INCIDENT_CSV_SQL = _ingest_sql()


def ingest_incident_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read both export layouts, conform records to the incident schema, quarantine lines
    that cannot be read, write both tables and return the conformed one."""
    report = ingest_exports(spark, export_lines(spark, root), fresh_path(spark, "incident-ingest"))
    log.info("ingest: %d records accepted, %d lines quarantined, written to %s", report.accepted, report.rejected, report.path)
    return read_accepted(spark, report.path)


# --- CSV reading with inferred column types ------------------------------------------


def scan_csv_inferred(spark: SparkSession, root: str) -> DataFrame:
    """The full exports as CSV with a header row and inferred column types.

    Their well-formed records, without repeated headers, are written as CSV files to the
    shared folder, where Spark's reader infers the types. Columns are named by the first
    file's header and found by name in the others; source_file and line_no tell where a
    record came from. White space around a whole line belongs to no value, or a padded line
    would turn the ids into decimals."""
    lines = of_layout(export_lines(spark, root), FULL).withColumn("line", strip_ws("line"))
    first_header = (
        lines.filter(F.col("line_no") == 0)
        .orderBy("file_name")
        .select(F.transform(csv_tokens(drop_trailing_cr("line")), lambda t: strip_ws(csv_value(t))).alias("names"))
        .first()
    )
    if first_header is None:
        return spark.createDataFrame([], "source_file string, line_no bigint")
    names = list(first_header["names"])
    recs = well_formed(csv_records(lines, {f"c{i}": n for i, n in enumerate(names)}))
    values = recs.select("file_name", "line_no", F.transform("tokens", csv_value_or_null).alias("_values"), *[f"pos_c{i}" for i in range(len(names))])
    text = values.select(
        F.col("file_name").alias("source_file"),
        "line_no",
        *[F.get(F.col("_values"), F.col(f"pos_c{i}")).alias(n) for i, n in enumerate(names)],
    )
    path = fresh_path(spark, "full-exports")
    write_csv(text, path)
    return read_csv_inferred(spark, path)
