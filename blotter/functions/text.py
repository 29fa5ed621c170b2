"""White space, case and plain splitting of text columns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: the Unicode White_Space set
# (tab..carriage return, space, next line, no-break space, ogham space, the
# en quad..hair space block, line and paragraph separators, narrow no-break,
# medium mathematical and ideographic spaces) plus the ASCII separators 0x1C-0x1F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces and tabs included.

    ``btrim`` with a character set keeps this a single pass in generated code,
    where a regular expression would backtrack on long runs of spaces.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def upper_full(c: str | Column) -> Column:
    """Upper-case with full Unicode case mapping ('café' -> 'CAFÉ', 'ß' -> 'SS')."""
    return F.upper(_col(c))


def split_plain(c: str | Column, sep: str = ",") -> Column:
    """Split on every occurrence of ``sep``, quotes ignored; empty pieces are kept,
    so an empty text gives one empty field."""
    return F.split(_col(c), re.escape(sep), -1)


def drop_trailing_cr(c: str | Column) -> Column:
    """Remove exactly one trailing carriage return, as left by CRLF files."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def is_blank(c: str | Column) -> Column:
    """True for a line holding nothing but white space."""
    return strip_ws(c) == F.lit("")
