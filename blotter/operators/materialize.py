"""Computing a costly column once per row.

Catalyst pushes a filter below the projection that defines the columns it tests by
substituting their expressions, and generated code for a filter does not share common
subexpressions. A filter on a parsed timestamp would therefore parse the text again,
several times over. A column produced by a generator (``inline`` of a one-element array)
cannot be substituted: filters on it stay above it and read the computed value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with the named columns added, each evaluated once per row."""
    one_row = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(one_row))
