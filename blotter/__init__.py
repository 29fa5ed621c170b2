"""blotter: Spark jobs for police incident records.

The package turns raw and typed incident exports into the reports an analytics team
publishes: counts by offence type, place and year, arrest rates, gap-filled trends,
column profiles, comparisons with earlier published lists, and MLlib models that
predict whether an incident ends in an arrest.

Layout:
    functions/  column expressions (text, CSV tokenising, timestamps, flags)
    sources/    readers and writers for the tables and export files
    operators/  table-level building blocks (counts, rates, trends, profiles, ranking)
    plans/      the named queries: each takes (spark, tables_root) and returns a DataFrame
    ml/         feature pipeline, models and evaluation
    streaming/  incremental ingest and running counts with Structured Streaming
"""

__version__ = "0.1.0"
