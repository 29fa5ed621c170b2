"""The portal's CSV export files, held as a table of lines (file_name, line_no, line).

Two file layouts exist: full exports (``full-*``, 22 fields) and filtered exports
(``filtered-*``, 10 fields). Line 0 of every file is its header. Two readings of a line
are offered:

* the raw map/reduce reading: strip white space and split on every comma, quotes
  ignored, fields taken by position;
* the CSV reading: one trailing carriage return dropped, fields split on commas outside
  double quotes, columns found by header name in each file's own header line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.csvline import csv_tokens, csv_value
from blotter.functions.text import drop_trailing_cr, split_plain, strip_ws
from blotter.operators.materialize import materialize

LINES_SCHEMA = "file_name string, line_no bigint, line string"
FULL = "full-"
FILTERED = "filtered-"
# Field count of a record in each layout.
LAYOUT_FIELDS = {FULL: 22, FILTERED: 10}
LOCATION_HEADER = "Location Description"


def of_layout(lines: DataFrame, layout: str) -> DataFrame:
    """Lines of files whose name contains ``layout`` ('full-' or 'filtered-')."""
    return lines.filter(F.col("file_name").contains(layout))


def expected_fields() -> Column:
    """The record width of a line's layout, from its file name; null for other files."""
    name = F.col("file_name")
    out = None
    for layout, n in LAYOUT_FIELDS.items():
        out = (F.when(name.contains(layout), n) if out is None else out.when(name.contains(layout), n))
    return out


# --- raw reading: strip, split on every comma ---------------------------------------

def split_raw(lines: DataFrame) -> DataFrame:
    """Add ``stripped`` (line without surrounding Unicode white space) and ``fields``
    (stripped split on every comma, quotes ignored; an empty line gives one empty field)."""
    stripped = strip_ws("line")
    cut = materialize(lines.select("file_name", "line_no", "line"), stripped=stripped).drop("line")
    return materialize(cut, fields=split_plain("stripped", ","))


def raw_field(i: int) -> Column:
    """Field i (0-based) of the raw split, or null past the end."""
    return F.get(F.col("fields"), i)


def raw_location_lines(lines: DataFrame) -> DataFrame:
    """The map step of the place counts: full-export lines that are not blank and have at
    least 8 fields, with ``location`` = field 7 stripped of white space."""
    split = split_raw(of_layout(lines, FULL))
    kept = split.filter((F.col("stripped") != "") & (F.size("fields") >= 8))
    return kept.withColumn("location", strip_ws(raw_field(7)))


# --- CSV reading: quote-aware, columns by header name ----------------------------------

def file_headers(lines: DataFrame, columns: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """The header of every file, in two tables.

    ``per_file`` has one slim row per file: its name, a hash of its header text and the
    0-based position of each wanted column (``columns`` maps an output alias to a header
    name; a file whose header lacks one makes the query fail with an error naming the
    file and the column). ``texts`` has one row per distinct header text with its hash:
    a handful of rows, one per layout, however many files there are.
    """
    header_line = drop_trailing_cr("line")
    heads = lines.filter(F.col("line_no") == 0).select("file_name", header_line.alias("header"))
    hashed = heads.withColumn("header_hash", F.xxhash64("header"))
    names = F.transform(csv_tokens("header"), lambda t: strip_ws(csv_value(t)))
    checked = []
    for alias, name in columns.items():
        pos = F.array_position(F.col("_names"), F.lit(name))
        message = F.concat(F.lit(f"column '{name}' missing from the header of "), F.col("file_name"))
        checked.append(F.when(pos == 0, F.raise_error(message)).otherwise(pos - 1).cast("int").alias(f"pos_{alias}"))
    per_file = hashed.withColumn("_names", names).select("file_name", "header_hash", *checked)
    texts = hashed.select("header_hash", "header").distinct()
    return per_file, texts


def csv_records(lines: DataFrame, columns: dict[str, str], skip_header_repeats: bool = True, headless: bool = False) -> DataFrame:
    """Records of the CSV reading with their raw tokens and the header positions.

    Drops line 0 of each file, blank lines and, when ``skip_header_repeats``, every line
    equal to its file's header. Lines of a file without a header line go too, or stay with
    null positions if ``headless``. Adaptive execution broadcasts the slim header tables
    when they are small, and splits a file that holds many lines when they are not.
    """
    per_file, texts = file_headers(lines, columns)
    body = lines.filter(F.col("line_no") != 0).select(
        "file_name", "line_no", drop_trailing_cr("line").alias("line")
    )
    body = body.filter(strip_ws("line") != "")
    joined = body.join(per_file, "file_name", "left" if headless else "inner")
    if skip_header_repeats:
        joined = joined.join(
            texts,
            (joined["header_hash"] == texts["header_hash"]) & (joined["line"] == texts["header"]),
            "left_anti",
        )
    # Tokenised once per line: the width filter and every field read use the same value.
    return materialize(joined.drop("header_hash"), tokens=csv_tokens("line")).withColumn("n_fields", F.size("tokens"))


def token_at(pos: Column) -> Column:
    """The raw token at a 0-based position (a column), or null past the end."""
    return F.get(F.col("tokens"), pos)


def value_at(pos: Column) -> Column:
    """The unquoted value at a 0-based position, or null past the end."""
    return csv_value(token_at(pos))


def well_formed(records: DataFrame) -> DataFrame:
    """Records whose field count is their layout's (22 full, 10 filtered)."""
    return records.filter(F.col("n_fields") == expected_fields())
