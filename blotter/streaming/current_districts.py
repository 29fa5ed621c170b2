"""Incidents and arrests per district, kept up to date while incident versions stream in.

Each micro-batch writes the versions that are newer than all known ones of their incident,
and by how much they change the figures of the districts: a revised incident leaves its old
district and enters the new one. A batch reads only what earlier batches wrote and replaces
its own files, so a replayed batch changes nothing. The known versions are read once a
batch; a stream with many small batches needs a longer interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.versions import latest_versions
from blotter.streaming.sources import stream_path

VERSION = ["id", "updated_on", "district", "arrest"]


def district_changes(newer: DataFrame) -> DataFrame:
    """district, incidents and arrests: what newer versions add to and take from each district."""
    entered = F.struct("district", F.lit(1).alias("incidents"), F.coalesce(F.col("arrest").cast("int"), F.lit(0)).alias("arrests"))
    left = F.struct(
        F.col("old_district").alias("district"), F.lit(-1).alias("incidents"), (-F.coalesce(F.col("old_arrest").cast("int"), F.lit(0))).alias("arrests")
    )
    moves = newer.select(F.inline(F.when(F.col("known"), F.array(entered, left)).otherwise(F.array(entered))))
    return moves.groupBy("district").agg(F.sum("incidents").alias("incidents"), F.sum("arrests").alias("arrests"))


def start_district_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Process the versions that have arrived in ``source`` since the last start, then stop."""
    schema = spark.read.parquet(source).schema
    # Something to read for the first batch.
    first = spark.createDataFrame([], schema).select(*VERSION)
    first.write.mode("ignore").parquet(f"{output}/versions/batch_id=-1")

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = session.read.schema(first.schema.add("batch_id", "long")).parquet(f"{output}/versions").filter(F.col("batch_id") < batch_id)
        known = latest_versions(earlier.select(*VERSION)).select(
            "id", F.col("updated_on").alias("old_updated_on"), F.col("district").alias("old_district"), F.col("arrest").alias("old_arrest"), F.lit(True).alias("known")
        )
        both = latest_versions(batch.select(*VERSION)).join(known, "id", "left")
        newer = both.filter(F.col("known").isNull() | (F.col("updated_on") > F.col("old_updated_on")))
        path = f"{output}/versions/batch_id={batch_id}"
        newer.write.mode("overwrite").parquet(path)
        district_changes(session.read.parquet(path)).write.mode("overwrite").parquet(f"{output}/changes/batch_id={batch_id}")

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(stream_path(spark, source)).writeStream.foreachBatch(update)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def district_figures(spark: SparkSession, output: str) -> DataFrame:
    """The current incidents, arrests and arrest percentage of every district that has incidents."""
    changes = spark.read.schema("district int, incidents long, arrests long").parquet(f"{output}/changes")
    now = changes.groupBy("district").agg(F.sum("incidents").alias("incidents"), F.sum("arrests").alias("arrests"))
    return now.filter("incidents > 0").withColumn("arrest_pct", F.col("arrests") * 100.0 / F.col("incidents"))
