"""CSV export files read straight from storage with Spark's CSV reader.

These are the readers for exports kept as files; the queries over the line table
(``sources.exports``) give the same records with file and line provenance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Quoting as in the exports: "..." with "" for a quote inside. Without escape='"' Spark
# would split "say ""hi"", ok" in two and shift later columns.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "false", "mode": "PERMISSIVE"}


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header row plus inferred column types (one extra pass over the files)."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files that ``read_csv_inferred`` reads back as they were, white space included."""
    df.write.options(**{k: v for k, v in CSV_OPTIONS.items() if k in ("header", "quote", "escape")}).options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)


def read_csv_columns(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """The named columns as text, found by header name; fails when one is missing.
    ``multiLine`` stays off so that large files split across tasks."""
    df = spark.read.options(**CSV_OPTIONS).csv(path)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} missing from the header of {path}")
    return df.select(*[df[f"`{n}`"] for n in names])
