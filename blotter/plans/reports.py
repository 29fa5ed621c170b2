"""Reports over revised incident records and export files: how figures grow as reports
come in, how often incidents follow each other nearby, and whether both ways of reading
an export count the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.csvline import csv_fields
from blotter.functions.text import drop_trailing_cr, strip_ws
from blotter.functions.timestamps import parse_us_timestamp, seconds, year_token
from blotter.operators.distinct_counts import daily_sketches, distinct_in_last_days
from blotter.operators.materialize import materialize
from blotter.operators.nearby import BLOCK, in_block, in_reach
from blotter.plans.incidents import dated_incidents
from blotter.plans.sqltext import parse_ts
from blotter.session import fresh_path, kept
from blotter.sources.exports import FULL, LAYOUT_FIELDS, LOCATION_HEADER, of_layout, raw_field, split_raw
from blotter.sources.tables import EXPORT_LINES, RECORDS, read_table

REPORTING_COMPLETENESS_SQL = f"""
WITH years AS (SELECT DISTINCT year(updated_on) AS as_of_year FROM crime_records WHERE updated_on IS NOT NULL),
known AS (SELECT id, as_of_year, arg_max({{'d': date_text, 'a': arrest}}, updated_on) AS v
          FROM crime_records JOIN years ON year(updated_on) <= as_of_year GROUP BY ALL),
parsed AS (SELECT as_of_year, {parse_ts('v.d')} AS ts, v.a AS arrest FROM known),
figures AS (SELECT year(ts) AS occurrence_year, as_of_year, count(*) AS incidents, count_if(arrest) AS arrests
            FROM parsed WHERE ts IS NOT NULL GROUP BY ALL)
SELECT CAST(f.occurrence_year AS INTEGER) AS occurrence_year, CAST(f.as_of_year AS INTEGER) AS as_of_year, f.incidents,
       CAST(f.arrests AS BIGINT) AS arrests, 100.0 * f.arrests / f.incidents AS arrest_pct, f.incidents / l.incidents AS completeness
FROM figures f LEFT JOIN figures l ON l.occurrence_year = f.occurrence_year AND l.as_of_year = (SELECT max(as_of_year) FROM years)
"""


def reporting_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and arrests per occurrence year as they were known at the end of each
    publication year, and their share of the incidents known at the end of the last one.

    A version stands from the year it was published in until the year of the next one.
    These spans are counted first, so only a small table is spread over the years."""
    stored = spark.read.parquet(f"{root.rstrip('/')}/{RECORDS}.parquet")  # publication times as stored, in no zone
    dated = stored.filter("updated_on is not null").withColumn("since", F.year("updated_on"))
    yearly = dated.groupBy("id", "since").agg(F.max(F.struct("updated_on", "date_text", "arrest")).alias("_v"))
    until = F.lead("since").over(Window.partitionBy("id").orderBy("since"))
    spans = yearly.select("since", until.alias("until"), F.year(parse_us_timestamp("_v.date_text")).alias("occurrence_year"), "_v.arrest")
    counted = spans.groupBy("occurrence_year", "since", "until").agg(F.count("*").alias("n"), F.count_if("arrest").alias("a"))
    years = dated.select(F.col("since").alias("as_of_year")).distinct()
    last = years.agg(F.max("as_of_year")).first()[0]
    standing = F.sequence("since", F.coalesce(F.col("until") - 1, F.lit(last)))
    known = counted.filter("occurrence_year is not null").withColumn("as_of_year", F.explode(standing)).join(years, "as_of_year", "left_semi")
    figures = known.groupBy("occurrence_year", "as_of_year").agg(F.sum("n").alias("incidents"), F.sum("a").alias("arrests"))
    final = F.max(F.when(F.col("as_of_year") == F.lit(last), F.col("incidents"))).over(Window.partitionBy("occurrence_year"))
    return figures.select(
        "occurrence_year", "as_of_year", "incidents", "arrests",
        (F.col("arrests") * 100.0 / F.col("incidents")).alias("arrest_pct"), (F.col("incidents") / final).alias("completeness"),
    )


# Near repeats: at most so many seconds later and so many coordinate units away.
REPEAT_SECONDS, REPEAT_DISTANCE = 14 * 86400, 1000
# Any two points of a square cell with this side are within the distance.
CELL = 700

NEAR_REPEATS_SQL = f"""
WITH latest AS (SELECT arg_max({{'p': primary_type, 'x': x_coordinate, 'y': y_coordinate, 'd': date_text}}, updated_on) AS v
                FROM crime_records GROUP BY id),
placed AS (SELECT row_number() OVER () AS k, v.p AS p, CAST(v.x AS DOUBLE) AS x, CAST(v.y AS DOUBLE) AS y, epoch({parse_ts('v.d')}) AS t FROM latest),
usable AS (SELECT * FROM placed WHERE isfinite(x) AND isfinite(y) AND t IS NOT NULL),
again AS (SELECT DISTINCT b.k FROM usable a JOIN usable b ON a.p IS NOT DISTINCT FROM b.p AND a.t < b.t AND b.t - a.t <= {REPEAT_SECONDS}
          AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= {REPEAT_DISTANCE} ** 2)
SELECT p AS primary_type, count(*) AS incidents, count(again.k) AS near_repeats, 100.0 * count(again.k) / count(*) AS near_repeat_pct
FROM usable LEFT JOIN again USING (k) GROUP BY p
"""


def followed_in_cell(spots: DataFrame) -> DataFrame:
    """``spots`` (kind, x, y, t) with inside: whether one of the kind lies in the same grid
    cell, earlier by at most the repeat time.

    Time is cut into slices of two repeat times, so that a busy cell is no single group. The
    first of a slice doesn't see the slice before: it counts as not followed here. Rows are
    moved by cell before the window adds the cell's numbers to them, so these don't travel."""
    cell = [F.floor(F.col("x") / CELL), F.floor(F.col("y") / CELL), F.floor(F.col("t") / (2 * REPEAT_SECONDS))]
    earlier = Window.partitionBy("kind", *cell).orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    return spots.repartition("kind", *cell).withColumn("inside", F.coalesce(F.col("t") - F.max("t").over(earlier) <= REPEAT_SECONDS, F.lit(False)))


def near_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per offence type, the incidents that follow an earlier one of that type within 14
    days and 1,000 coordinate units.

    Two incidents in one grid cell are always close enough, so the time of the one before
    decides there without comparing pairs. Only incidents without such a forerunner, at
    most a few per cell and fortnight, are compared with those around."""
    dated = dated_incidents(spark, root, "primary_type", "x_coordinate", "y_coordinate")
    timed = dated.select(
        F.coalesce(F.concat(F.lit("="), "primary_type"), F.lit("")).alias("kind"), F.col("x_coordinate").cast("double").alias("x"),
        F.col("y_coordinate").cast("double").alias("y"), seconds("occurred").alias("t"),
    )
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    spots = timed.filter(finite("x") & finite("y")).groupBy("kind", "x", "y", "t").agg(F.count("*").alias("n"))
    marked = kept(followed_in_cell(spots), "followed-incidents")
    earlier = in_block(marked, REPEAT_DISTANCE, REPEAT_SECONDS).select("kind", *BLOCK, F.col("x").alias("_x"), F.col("y").alias("_y"), F.col("t").alias("_t"))
    close = (F.col("_t") < F.col("t")) & (F.col("t") - F.col("_t") <= REPEAT_SECONDS)
    close &= F.pow(F.col("x") - F.col("_x"), 2) + F.pow(F.col("y") - F.col("_y"), 2) <= REPEAT_DISTANCE**2
    open_ones = in_reach(marked.filter("not inside").drop("inside"), REPEAT_DISTANCE, REPEAT_SECONDS, ahead=False)
    outside = open_ones.join(earlier, ["kind", *BLOCK]).filter(close).select("kind", "x", "y", "t", "n").distinct()
    repeats = marked.select("kind", "n", F.when(F.col("inside"), F.col("n")).otherwise(0).alias("again"))
    repeats = repeats.unionByName(outside.select("kind", F.lit(0).alias("n"), F.col("n").alias("again")))
    per_kind = repeats.groupBy("kind").agg(F.sum("n").alias("incidents"), F.sum("again").alias("near_repeats"))
    return per_kind.select(
        F.when(F.col("kind") != "", F.substring("kind", 2, 1 << 30)).alias("primary_type"), "incidents", "near_repeats",
        (F.col("near_repeats") * 100.0 / F.col("incidents")).alias("near_repeat_pct"),
    )


# The spans, in days, over which active incidents are counted.
SPANS = [7, 30, 365, 3650]


def distinct_incidents_by_range(spark: SparkSession, root: str) -> DataFrame:
    """Separate incidents that each district published or revised in the last week, month,
    year and ten years, answered from the stored sketches of its days."""
    stored = spark.read.parquet(f"{root.rstrip('/')}/{RECORDS}.parquet")  # publication times as stored, in no zone
    active = stored.filter("updated_on is not null").select("id", "district", F.to_date("updated_on").alias("day"))
    path = fresh_path(spark, "daily-incident-sketches")
    daily_sketches(active, ["district"]).write.parquet(path)
    return distinct_in_last_days(spark.read.parquet(path), ["district"], SPANS).withColumnRenamed("n", "incidents")


def reconcile_methods(lines: DataFrame) -> DataFrame:
    """Place and year counts of full-export lines by plain splitting (text_n) and by
    quote-aware reading (csv_n), side by side. Each line is split once per method, and
    its keys are counted before they are moved."""
    full = of_layout(lines, FULL)
    split = split_raw(full)
    text = split.filter((F.size("fields") >= 8) & (strip_ws(raw_field(7)) != LOCATION_HEADER)).select(
        strip_ws(raw_field(7)).alias("location"), year_token(raw_field(2)).alias("year"), F.lit(1).alias("text_n"), F.lit(0).alias("csv_n")
    )
    fields = materialize(full.select("line"), fields=csv_fields(drop_trailing_cr("line")))
    csv = fields.filter((F.size("fields") == LAYOUT_FIELDS[FULL]) & (F.coalesce(strip_ws(raw_field(7)), F.lit("")) != LOCATION_HEADER)).select(
        raw_field(7).alias("location"), raw_field(17).alias("year"), F.lit(0).alias("text_n"), F.lit(1).alias("csv_n")
    )
    keys = F.array(*[F.struct(F.lit(a).alias("analysis"), F.col(a).alias("key")) for a in ("location", "year")])
    each = text.unionByName(csv).select(F.inline(keys), "text_n", "csv_n").filter("key is not null and key != ''")
    counts = each.groupBy("analysis", "key").agg(F.sum("text_n").alias("text_n"), F.sum("csv_n").alias("csv_n"))
    return counts.withColumn("matches", F.col("text_n") == F.col("csv_n"))


def method_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Whether the text method and the CSV method agree on the export files, key by key."""
    return reconcile_methods(read_table(spark, root, EXPORT_LINES))
