"""Adding several computed columns to a table at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_fields(df: DataFrame, computed: Column, *names: str) -> DataFrame:
    """``df`` with the named fields of a struct column, which is computed once per row.

    A field replaces a column of ``df`` that has its name in any case."""
    taken = {c.lower() for c in names}
    kept = [df[f"`{c}`"] for c in df.columns if c.lower() not in taken]
    one = df.select(*kept, F.inline(F.array(F.struct(computed.alias("_fields")))))
    return one.select(*[f"`{c}`" for c in one.columns if c != "_fields"], *[F.col("_fields")[n].alias(n) for n in names])
