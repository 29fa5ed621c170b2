"""Tab-separated ``KEY<TAB>COUNT`` text, the format earlier map/reduce runs exchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import split_plain, strip_ws

# A base-10 integer with an optional sign, nothing around it.
COUNT_PATTERN = r"^[+-]?[0-9]+\z"


def parse_key_count_lines(lines: DataFrame, line: str = "line", strip: bool = True) -> DataFrame:
    """Keep lines that are exactly key, tab, integer count; add ``key`` (as is, possibly
    empty) and ``n`` (64-bit). With ``strip`` (the rule for shard files left by earlier
    runs) surrounding white space of the line is removed first. Blank lines, a third
    field, a non-integer or an out-of-range count drop the line."""
    text = strip_ws(line) if strip else F.col(line)
    fields = split_plain(text, "\t")
    count_text = F.get(fields, 1)
    n = F.when(count_text.rlike(COUNT_PATTERN), count_text.try_cast("long"))
    parsed = lines.withColumn("_fields", fields).withColumn("n", n)
    kept = parsed.filter((F.size("_fields") == 2) & F.col("n").isNotNull())
    return kept.withColumn("key", F.get(F.col("_fields"), 0)).drop("_fields")


def key_count_lines(counts: DataFrame, key: str = "key", n: str = "n") -> DataFrame:
    """Render counts as ``key<TAB>n`` lines. Null keys and keys holding a tab or a line
    break cannot be read back as one key, so they are not written."""
    k = F.col(key)
    writable = counts.filter(k.isNotNull() & ~k.rlike("[\t\n\r]"))
    return writable.select(F.concat(k, F.lit("\t"), F.col(n).cast("string")).alias("line"))


def write_key_counts(counts: DataFrame, path: str, key: str = "key", n: str = "n") -> None:
    """Write counts as a text folder of tab-separated lines."""
    key_count_lines(counts, key, n).write.mode("errorifexists").text(path)


def read_key_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by write_key_counts back as (key, n). Lines are taken as
    written, so keys with surrounding spaces and the empty key come back unchanged."""
    return parse_key_count_lines(spark.read.text(path), "value", strip=False).select("key", "n")
