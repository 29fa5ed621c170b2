"""Running place counts over export lines arriving as a stream.

The stateful aggregation keeps one running count per place in the checkpointed state
store; each micro-batch appends only the places whose counts changed (update mode), and
the current table is, per place, the row of the latest batch. Nothing grows with the
number of batches except the appended history, and no task sees more than its share
of places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.sources.exports import LOCATION_HEADER, raw_location_lines
from blotter.streaming.sources import export_line_stream

COUNTS_SCHEMA = "location string, n bigint, batch_id bigint"


def place_keys(lines: DataFrame) -> DataFrame:
    """The map step: stripped field 7 of full-export lines, without header, blank, short
    and empty-key lines. Shared with the batch count."""
    keys = raw_location_lines(lines)
    return keys.filter((F.col("location") != "") & (F.col("location") != LOCATION_HEADER)).select("location")


def _append_changes(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


def start_location_count_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the running count of ``source`` into ``output``."""
    counts = place_keys(export_line_stream(spark, source, files_per_batch)).groupBy("location").agg(
        F.count(F.lit(1)).alias("n")
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_append_changes(output))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest count of every place: per place, the row of its most recent batch."""
    history = spark.read.schema(COUNTS_SCHEMA).parquet(output)
    return history.groupBy("location").agg(F.max_by("n", "batch_id").alias("n"))
