"""US 12-hour occurrence texts: strict parsing, formatting and the year token."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import _col

# Whole text M/D/YYYY h:m:s AM|PM, each of month, day, hour, minute and second one or two digits.
US_DATETIME_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]\z"


# The same text as a java.time pattern: one or two digits per field, 12-hour clock.
US_DATETIME_FORMAT = "M/d/yyyy h:m:s a"


def parse_us_timestamp(c: str | Column) -> Column:
    """Parse ``M/D/YYYY h:m:s AM|PM`` into a zone-free timestamp; anything else is null.

    One regular expression checks the whole-text shape (the CSV reader alone would also
    take a quoted date or one followed by more fields); ``from_csv`` with a
    TIMESTAMP_NTZ field then parses it strictly in a single expression: 30 February,
    hour 13 or second 60 give null, and no session time zone takes part, so 02:30 on a
    daylight-saving day stays 02:30. Being one expression matters where the parse lands
    in a filter, whose generated code does not share repeated subexpressions.
    """
    text = _col(c)
    options = {"timestampNTZFormat": US_DATETIME_FORMAT, "mode": "PERMISSIVE"}
    parsed = F.from_csv(text, "t timestamp_ntz", options).getField("t")
    return F.when(text.rlike(US_DATETIME_PATTERN), parsed)


def seconds(ts: Column) -> Column:
    """Seconds of a zone-free time since 1970, whatever the session zone."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts).cast("long")


def format_us_timestamp(c: str | Column) -> Column:
    """Write ``MM/DD/YYYY hh:mm:00 AM|PM`` with seconds fixed at 00.

    The clock is built from hour and minute numbers rather than ``date_format``,
    which would apply daylight-saving rules of the session zone.
    """
    ts = _col(c)
    hour = F.hour(ts)
    text = F.format_string(
        "%02d/%02d/%04d %02d:%02d:00 %s",
        F.month(ts),
        F.dayofmonth(ts),
        F.year(ts),
        (hour + 11) % 12 + 1,
        F.minute(ts),
        F.when(hour < 12, "AM").otherwise("PM"),
    )
    return F.when(ts.isNotNull(), text)


def year_token(c: str | Column) -> Column:
    """The third '/'-piece of a date text up to its first space, without validation.

    Null when the text has fewer than three pieces; '02/30/2020 01:00:00 AM' gives '2020'.
    """
    pieces = F.split(_col(c), "/", -1)
    return F.when(F.size(pieces) >= 3, F.substring_index(F.get(pieces, 2), " ", 1))
