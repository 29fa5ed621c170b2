"""The self-contained batch run: from the export files to the four published analyses,
then the arrest-model comparison, printing every table.

Run it with spark-submit (or python) as::

    python -m blotter full-analysis --tables <folder of tables>

The session comes from spark-submit's settings; ``spark.checkpoint.dir`` should name a
shared folder for the written model.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import exports, models

ANALYSES = (
    ("top_crime_types", exports.top_crime_types_job),
    ("location_hotspots", exports.location_hotspots_sql_job),
    ("yearly_trend", exports.yearly_trend_job),
    ("arrest_percentage", exports.arrest_percentage_job),
    ("model_comparison", models.arrest_model_comparison_job),
)


def full_analysis(spark: SparkSession, root: str, show: bool = True) -> DataFrame:
    """Run the four analyses over the export files and the model comparison; print each
    table when ``show``; return one row per table with its name and row count.

    Each result table is small (at most a few dozen rows); it is kept cached while it is
    printed and counted so that its job runs once."""
    sizes = []
    for name, job in ANALYSES:
        table = job(spark, root).cache()
        try:
            if show:
                print(f"== {name}")
                table.show(30, truncate=False)
            sizes.append((name, table.count()))
        finally:
            table.unpersist()
    return spark.createDataFrame(sizes, "analysis string, rows bigint")


def full_analysis_submit_run(spark: SparkSession, root: str) -> DataFrame:
    """The batch entry point's work as a query: the tables are printed and their sizes returned."""
    return full_analysis(spark, root, show=True)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blotter full-analysis", description=__doc__)
    parser.add_argument("--tables", required=True, help="folder holding the Parquet tables")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("blotter-full-analysis").getOrCreate()
    try:
        full_analysis(spark, args.tables, show=True).show()
    finally:
        spark.stop()
