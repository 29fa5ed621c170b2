"""Finding events close to each other in place and time.

Place and time are cut into blocks a few times as wide as the distance looked for. An event
meets those of its own block and of the few others that its surroundings reach into, most
often none or one in each direction: it isn't copied to every block around its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = ["bx", "by", "bt"]
WIDTH = 4


def in_block(events: DataFrame, distance: int, span: int) -> DataFrame:
    """``events`` (x, y finite; t) with the block each lies in."""
    at = lambda c, by: F.floor(F.col(c) / (WIDTH * by))
    return events.select("*", at("x", distance).alias("bx"), at("y", distance).alias("by"), at("t", span).alias("bt"))


def in_reach(events: DataFrame, distance: int, span: int, back: bool = True, ahead: bool = True) -> DataFrame:
    """``events`` once for every block where others up to ``distance`` away can lie, up to
    ``span`` earlier (``back``) and later (``ahead``)."""
    def blocks(c: str, by: int, low: bool = True, high: bool = True):
        more = 1.001 * by  # rounding must not hide what lies on the edge
        return F.explode(F.sequence(F.floor((F.col(c) - more * low) / (WIDTH * by)), F.floor((F.col(c) + more * high) / (WIDTH * by))))

    wide = events.select("*", blocks("x", distance).alias("bx")).select("*", blocks("y", distance).alias("by"))
    return wide.select("*", blocks("t", span, back, ahead).alias("bt"))
