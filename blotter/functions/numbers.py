"""Text to numbers without the slow path.

Spark converts text to integers and doubles by catching parse exceptions, which costs
tens of microseconds per value that is not a number. Testing the shape with a regular
expression first keeps dirty columns cheap; only number-shaped text is converted, and
out-of-range values still come back null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import _col

# An integer with optional sign and surrounding ASCII white space.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# A decimal or scientific-notation number with optional sign and surrounding white space.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def to_integer(c: str | Column, type_name: str = "int") -> Column:
    """Integer-shaped text as ``type_name`` ('int' or 'bigint'); anything else is null."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def to_double(c: str | Column) -> Column:
    """Number-shaped text as double; anything else is null."""
    text = _col(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
