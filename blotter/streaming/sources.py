"""Stream sources of export-line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.exports import LINES_SCHEMA


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    A folder is used as it is. The file source needs a folder as its base, so a table
    held in a single file is addressed by a glob that matches exactly that file."""
    files = spark.read.schema(LINES_SCHEMA).parquet(path).inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        base = path.rstrip("/")
        return f"{base[:-1]}[{base[-1]}]"
    return path


def export_line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Export lines as a stream; each new Parquet file of lines is picked up once. A
    micro-batch takes all files that are there, or ``files_per_batch`` of them."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))
