"""Column expressions built only from Spark's own functions, so they stay inside
whole-stage code generation."""

from blotter.functions.csvline import csv_fields, csv_tokens, csv_value, csv_value_or_null
from blotter.functions.flags import parse_flag
from blotter.functions.numbers import to_double, to_integer
from blotter.functions.text import drop_trailing_cr, split_plain, strip_ws, upper_full
from blotter.functions.timestamps import format_us_timestamp, parse_us_timestamp, year_token

__all__ = [
    "csv_fields",
    "csv_tokens",
    "csv_value",
    "csv_value_or_null",
    "drop_trailing_cr",
    "format_us_timestamp",
    "parse_flag",
    "parse_us_timestamp",
    "split_plain",
    "strip_ws",
    "to_double",
    "to_integer",
    "upper_full",
    "year_token",
]
