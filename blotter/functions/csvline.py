"""Quote-aware splitting of one CSV line (RFC 4180) as a column expression.

A field is either a quoted value, in which a doubled quote stands for one quote and
commas are data, or any run of characters without a comma. Matching ``,field``
against the line with a comma put in front means every match consumes its own
delimiter, so leading, trailing and adjacent empty fields all come out right.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import _col

# One delimiter followed by one field: a quoted value ("" escapes a quote; written as an
# unrolled loop so long quoted values do not backtrack) or an unquoted run.
CSV_FIELD_PATTERN = r',("[^"]*(?:""[^"]*)*"|[^,]*)'


def csv_tokens(line: str | Column) -> Column:
    """The raw fields of a line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(CSV_FIELD_PATTERN), 1)


def csv_value(token: Column) -> Column:
    """Unquote one raw field: strip the enclosing quotes and undouble inner quotes."""
    quoted = token.startswith('"') & token.endswith('"') & (F.length(token) >= 2)
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(token)


def csv_value_or_null(token: Column) -> Column:
    """Like csv_value, but an empty unquoted field is null (a quoted "" stays empty)."""
    return F.when(token == "", F.lit(None).cast("string")).otherwise(csv_value(token))


def csv_fields(line: str | Column) -> Column:
    """The unquoted fields of a line as array<string>."""
    return F.transform(csv_tokens(line), csv_value)
