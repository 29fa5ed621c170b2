"""Incidents per day of occurrence, kept up to date while their versions stream in.

An incident counts by its first publication. Versions may arrive in any order, so Spark's
state store keeps the earliest one seen of each incident and the batch it came in. An
incident that is new adds to its day. One that turns out to have been published earlier
also takes back what it counted before, which is looked up in what earlier batches wrote;
only batches with such incidents read that. Every batch replaces its own files, so a
replayed one changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.timestamps import parse_us_timestamp
from blotter.streaming.sources import stream_path

# Published more than so many days after it occurred, an incident counts as reported late.
LATE_AFTER = 30
FIRSTS = "id long, published timestamp_ntz, day date, late boolean, corrects boolean, batch_id long"
CHANGES = "day date, on_time long, late long"


def first_publications(versions: DataFrame) -> DataFrame:
    """id, first (the earliest publication so far, with the time of its batch), and the times
    of the first and the latest batch that had the incident."""
    published, day = F.col("updated_on").cast("timestamp_ntz"), F.to_date(parse_us_timestamp("date_text"))
    dated = versions.select("id", published.alias("published"), day.alias("day"), F.current_timestamp().alias("seen"))
    late = F.coalesce(F.datediff(F.to_date("published"), F.col("day")) > LATE_AFTER, F.lit(False))
    first = F.min(F.struct("published", "day", late.alias("late"), "seen")).alias("first")
    return dated.groupBy("id").agg(first, F.min("seen").alias("known_since"), F.max("seen").alias("now"))


def day_changes(now: DataFrame, before: DataFrame | None) -> DataFrame:
    """What incidents add to the figures of their days, and what they take from those before."""
    signed = lambda rows, sign: rows.select("day", "late", F.lit(sign).alias("sign"))
    both = signed(now, 1) if before is None else signed(now, 1).unionByName(signed(before, -1))
    of = lambda late: F.sum(F.when(F.col("late") == late, F.col("sign")).otherwise(0))
    return both.filter("day is not null").groupBy("day").agg(of(False).alias("on_time"), of(True).alias("late"))


def start_daily_stream(spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Process the versions that have arrived in ``source`` since the last start, then stop.
    Rows without an id or a publication time are left out."""

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        path = f"{output}/firsts/batch_id={batch_id}"
        newer = batch.filter("first.seen = now")
        newer.select("id", "first.published", "first.day", "first.late", (F.col("known_since") < F.col("now")).alias("corrects")).write.mode("overwrite").parquet(path)
        written = session.read.parquet(path)
        corrected, before = written.filter("corrects").select("id"), None
        if not corrected.isEmpty():
            earlier = session.read.schema(FIRSTS).parquet(f"{output}/firsts").filter(F.col("batch_id") < batch_id).join(corrected, "id", "left_semi")
            before = earlier.groupBy("id").agg(F.min(F.struct("published", "day", "late")).alias("v")).select("v.*")
        day_changes(written, before).write.mode("overwrite").parquet(f"{output}/changes/batch_id={batch_id}")

    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    versions = reader.parquet(stream_path(spark, source)).filter("id is not null and updated_on is not null")
    writer = first_publications(versions).writeStream.outputMode("update").foreachBatch(update)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def daily_figures(spark: SparkSession, output: str) -> DataFrame:
    """day, on_time and late of every day with incidents."""
    changes = spark.read.schema(CHANGES).parquet(f"{output}/changes")
    return changes.groupBy("day").agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late")).filter("on_time + late > 0")
