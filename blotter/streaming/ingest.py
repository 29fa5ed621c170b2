"""Incremental ingest: export lines arriving in a folder are conformed like the batch
ingest and appended once each, with rejected lines quarantined beside them.

The lines of one export file may arrive in any order and in any number of Parquet files.
Header lines are kept beside the output for the batches to come, and lines whose header
hasn't arrived wait for the batch that brings it. A batch reads only what earlier batches
have left, so a replayed one writes the same rows again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.plans.exports import ACCEPTED_COLUMNS, CLASSIFIED_SCHEMA, classify_export_records
from blotter.sources.exports import LINES_SCHEMA
from blotter.streaming.sources import export_line_stream


def _write_batch(output: str):
    headers, waiting = f"{output}-headers", f"{output}-waiting"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.filter("line_no = 0").write.mode("overwrite").parquet(f"{headers}/batch_id={batch_id}")
        known = spark.read.schema(LINES_SCHEMA + ", batch_id bigint").parquet(headers).filter(F.col("batch_id") <= batch_id).drop("batch_id")
        lines = batch.filter("line_no <> 0")
        if batch_id > 0:
            lines = lines.unionByName(spark.read.schema(LINES_SCHEMA).parquet(f"{waiting}/batch_id={batch_id - 1}"))
        lines.join(known, "file_name", "left_anti").write.mode("overwrite").parquet(f"{waiting}/batch_id={batch_id}")
        ready = lines.join(known, "file_name", "left_semi").unionByName(known)
        classify_export_records(ready).write.mode("overwrite").partitionBy("status").parquet(f"{output}/batch_id={batch_id}")

    return write


def start_ingest_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the ingest of ``source`` into ``output``. With ``available_now`` the query
    processes every file present and stops; otherwise it polls every ``interval``."""
    writer = (
        export_line_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(_write_batch(output))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _classified(spark: SparkSession, output: str) -> DataFrame:
    schema = CLASSIFIED_SCHEMA + ", batch_id bigint"
    return spark.read.schema(schema).parquet(output)


def ingested(spark: SparkSession, output: str) -> DataFrame:
    """The conformed rows appended so far."""
    table = _classified(spark, output)
    return table.filter(F.col("status") == "accepted").select(*ACCEPTED_COLUMNS)


def quarantined(spark: SparkSession, output: str) -> DataFrame:
    """The rejected lines appended so far, with file, line number and reason."""
    table = _classified(spark, output)
    return table.filter(F.col("status") == "rejected").select("source_file", "line_no", "line", "reason")
