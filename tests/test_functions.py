"""Column expressions on small hand-built rows, including malformed ones, checked
against the expected values or a plain-Python reading of the same text."""

from __future__ import annotations

import csv
import datetime as dt
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions.csvline import csv_fields, csv_tokens, csv_value_or_null
from blotter.functions.flags import parse_flag
from blotter.functions.text import WHITESPACE, drop_trailing_cr, split_plain, strip_ws, upper_full
from blotter.functions.timestamps import format_us_timestamp, parse_us_timestamp, year_token


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


TIMESTAMP_CASES = {
    "03/04/2020 12:05:00 AM": dt.datetime(2020, 3, 4, 0, 5),
    "03/04/2020 12:05:00 PM": dt.datetime(2020, 3, 4, 12, 5),
    "3/4/2020 1:05:00 PM": dt.datetime(2020, 3, 4, 13, 5),
    "03/04/2020 01:05:00 pm": dt.datetime(2020, 3, 4, 13, 5),
    "02/29/2020 11:59:59 pm": dt.datetime(2020, 2, 29, 23, 59, 59),
    "02/30/2020 01:00:00 AM": None,
    "03/04/2020 13:05:00 PM": None,
    "03/04/2020 01:05:00 PM x": None,
    "03/04/2020 01:05:00 PM,x": None,
    '"03/04/2020 01:05:00 PM"': None,
    "03/04/2020": None,
    "junk": None,
    "UNKNOWN": None,
    "": None,
    " 03/04/2020 01:05:00 PM": None,
    "03/04/2020 01:05:00 PM\n": None,
    "03/04/2020 00:05:00 AM": None,
    "03/04/2020 01:60:00 AM": None,
    "03/04/2020 01:05:60 AM": None,
}


def test_parse_us_timestamp(spark):
    got = one_col(spark, list(TIMESTAMP_CASES), parse_us_timestamp)
    assert got == list(TIMESTAMP_CASES.values())


def test_parse_keeps_wall_clock_on_daylight_saving_day(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        got = one_col(spark, ["03/08/2020 02:30:00 AM"], lambda c: F.hour(parse_us_timestamp(c)))
        text = one_col(spark, ["03/08/2020 02:30:00 AM"], lambda c: format_us_timestamp(parse_us_timestamp(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [2]
    assert text == ["03/08/2020 02:30:00 AM"]


def test_format_round_trip(spark):
    texts = ["03/04/2020 12:05:59 AM", "12/31/1999 11:59:07 PM", "1/2/2003 4:05:06 pm", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(
        parse_us_timestamp("v").alias("ts"),
        format_us_timestamp(parse_us_timestamp("v")).alias("text"),
    ).select("ts", "text", parse_us_timestamp("text").alias("back")).collect()
    assert [r.text for r in rows] == ["03/04/2020 12:05:00 AM", "12/31/1999 11:59:00 PM", "01/02/2003 04:05:00 PM", None]
    for r in rows:
        if r.ts is not None:
            assert r.back == r.ts.replace(second=0)


def test_year_token(spark):
    cases = {
        "02/30/2020 01:00:00 AM": "2020",
        " 03/04/2020 01:00:00 AM": "2020",
        "03/04/2020": "2020",
        "03/04/ 2020 x": "",
        "03-04-2020": None,
        "": None,
        None: None,
    }
    assert one_col(spark, list(cases), year_token) == list(cases.values())


def test_parse_flag(spark):
    cases = {"true": True, " True ": True, "FALSE": False, "\tfalse\r": False, "yes": None, "1": None, "Y": None,
             "N/A": None, "": None, "t": None, None: None}
    assert one_col(spark, list(cases), parse_flag) == list(cases.values())


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list(WHITESPACE) + list("ab c,é​")), max_size=12), min_size=1, max_size=8))
def test_strip_and_upper_agree_with_python(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select(strip_ws("v"), upper_full(strip_ws("v"))).collect()
    assert [tuple(r) for r in rows] == [(t.strip(), t.strip().upper()) for t in texts]


def test_split_plain_keeps_empty_fields(spark):
    got = one_col(spark, ["a,,b,", "", ',"x,y"'], lambda c: split_plain(c, ","))
    assert got == [["a", "", "b", ""], [""], ["", '"x', 'y"']]


def test_drop_trailing_cr_removes_one(spark):
    assert one_col(spark, ["a\r", "a\r\r", "a", "\r"], drop_trailing_cr) == ["a", "a\r", "a", ""]


FIELD = st.text(alphabet=st.sampled_from(list('ab ,"é\t')), max_size=6)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=6))
def test_csv_fields_read_back_what_a_csv_writer_wrote(spark, records):
    lines = []
    for fields in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    got = one_col(spark, lines, csv_fields)
    expected = [next(csv.reader([line])) for line in lines]
    assert got == expected


def test_csv_empty_unquoted_field_is_null(spark):
    got = one_col(spark, ['a,,"",b'], lambda c: F.transform(csv_tokens(c), csv_value_or_null))
    assert got == [["a", None, "", "b"]]
