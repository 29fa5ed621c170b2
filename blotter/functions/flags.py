"""Strict reading of true/false flag texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import _col, strip_ws


def parse_flag(c: str | Column) -> Column:
    """True or false only for 'true'/'false' in any case with surrounding white space;
    anything else ('yes', '1', 'Y', 'N/A', empty) is null. A boolean cast would accept
    'yes', '1' and 't', so it is not used."""
    s = F.lower(strip_ws(_col(c)))
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))
