"""Table and column profiles: shape, missing values and descriptive statistics.

Each profile is one aggregation pass over the table (partial aggregates per task, one
small final merge) reshaped into one row per column with ``inline``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from blotter.operators.quantiles import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def missing_value(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into null for floating columns, so NaN counts as
    missing and does not spread through avg and max."""
    c = F.col(name)
    return F.nanvl(c, F.lit(None).cast("double")) if _is_floating(df, name) else c


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows and of columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, column_name, type, missing, present.
    Missing counts nulls and, in floating columns, NaN; empty text is not missing."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(df.columns):
        aggs.append(F.count_if(missing_value(df, name).isNull()).alias(f"_m{i}"))
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(df.schema[name].dataType.simpleString()).alias("type"),
            F.col(f"_m{i}").alias("missing"),
            (F.col("_rows") - F.col(f"_m{i}")).alias("present"),
        )
        for i, name in enumerate(df.columns)
    ]
    return row.select(F.inline(F.array(*entries)))


def _sketch_aggs(df: DataFrame, i: int, name: str, accuracy: int) -> list[Column]:
    v = missing_value(df, name)
    return [
        F.count(v).alias(f"_n{i}"),
        F.percentile_approx(v, F.array(*[F.lit(p) for p in QUARTILES]), accuracy).alias(f"_q{i}"),
    ]


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample std (null under two values), min, exact quartiles by linear
    interpolation at p * (count - 1), and max, per floating column; NaN is missing.

    The moments come from one aggregation pass. The quartiles are exact and distributed
    (operators.quantiles): no task holds more than its share of a column's values.
    """
    cols = columns or [c for c in df.columns if _is_floating(df, c)]
    moments = df.agg(
        *[
            agg
            for i, c in enumerate(cols)
            for agg in (
                F.count(missing_value(df, c)).alias(f"_n{i}"),
                F.avg(missing_value(df, c)).alias(f"_mean{i}"),
                F.stddev_samp(missing_value(df, c)).alias(f"_std{i}"),
                F.min(missing_value(df, c)).alias(f"_min{i}"),
                F.max(missing_value(df, c)).alias(f"_max{i}"),
            )
        ]
    )
    per_column = moments.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"_n{i}").alias("count"),
                        F.col(f"_mean{i}").cast("double").alias("mean"),
                        F.col(f"_std{i}").cast("double").alias("std"),
                        F.col(f"_min{i}").cast("double").alias("min"),
                        F.col(f"_max{i}").cast("double").alias("max"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    )
    quartiles = exact_quantiles(value_cells(df, cols), QUARTILES).select(
        "column_name", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75")
    )
    # Both sides have one row per column: a broadcast of a few rows.
    joined = per_column.join(F.broadcast(quartiles), "column_name", "left")
    return joined.select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def value_cells(df: DataFrame, cols: list[str]) -> DataFrame:
    """The non-missing values of ``cols`` unpivoted to (column_name, value) rows."""
    cells = df.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), missing_value(df, c).cast("double").alias("value")) for c in cols]
            )
        )
    )
    return cells.filter(F.col("value").isNotNull())


def approx_quantiles(df: DataFrame, columns: list[str] | None = None, relative_error: float = 0.001) -> DataFrame:
    """Approximate quartiles per floating column with a rank error of at most
    ``relative_error * count`` (Greenwald-Khanna sketches merged across tasks), so
    memory is fixed whatever the number of rows or distinct values."""
    cols = columns or [c for c in df.columns if _is_floating(df, c)]
    accuracy = int(round(1.0 / relative_error))
    aggs = [a for i, c in enumerate(cols) for a in _sketch_aggs(df, i, c, accuracy)]
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("count"),
            F.get(f"_q{i}", 0).cast("double").alias("q25"),
            F.get(f"_q{i}", 1).cast("double").alias("q50"),
            F.get(f"_q{i}", 2).cast("double").alias("q75"),
        )
        for i, c in enumerate(cols)
    ]
    return row.select(F.inline(F.array(*entries)))


def full_profile(df: DataFrame) -> DataFrame:
    """column_profile joined with describe_numeric: every column gets its position, type,
    rows, missing and non-missing count; floating columns also get their statistics."""
    shape_and_missing = column_profile(df)
    rows = F.col("missing") + F.col("present")
    stats = describe_numeric(df).drop("count")
    return (
        shape_and_missing.join(stats, "column_name", "left")
        .select(
            "position",
            "column_name",
            "type",
            rows.alias("rows"),
            "missing",
            F.col("present").alias("count"),
            "mean",
            "std",
            "min",
            "q25",
            "q50",
            "q75",
            "max",
        )
    )
