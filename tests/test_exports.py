"""Export-line queries on a small hand-built export with dirty lines (blank, short,
repeated header, quoted commas, odd flags, impossible dates)."""

from __future__ import annotations

import tempfile

import pytest

from blotter.plans import exports

# A made-up export in the full layout's place positions, with deliberately damaged lines.
DIRTY = [
    "ID,c1,Date,c3,c4,Primary Type,c6,Location Description,Arrest",
    "1,x,03/04/2020 12:05:00 AM,x,x,THEFT,x,STREET,true",
    "2,x,03/04/2020 12:05:00 PM,x,x,THEFT,x, street ,FALSE",
    '3,x,3/4/2022 1:05:00 PM,x,x,BATTERY,x,"SCHOOL, PUBLIC, BUILDING", True',
    '4,x,02/30/2020 01:00:00 AM,x,x,BATTERY,"a, b",ALLEY,yes',
    "5,x,01/01/1999 01:00:00 AM,x,x,ARSON,x,,",
    "",
    "6,x",
    "ID,c1,Date,c3,c4,Primary Type,c6,Location Description,Arrest",
]


@pytest.fixture(scope="module")
def dirty_root(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [("exports/full-001.csv", i, line) for i, line in enumerate(DIRTY)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(
        f"{root}/crime_csv_lines.parquet"
    )
    return root


def as_dict(df, key="location"):
    return {r[key]: r["n"] for r in df.collect()}


def test_stripped_place_count(spark, dirty_root):
    got = as_dict(exports.location_count_text_job(spark, dirty_root))
    assert got == {"STREET": 1, "street": 1, '"SCHOOL': 1, 'b"': 1}


def test_upper_place_count_keeps_headers(spark, dirty_root):
    got = as_dict(exports.location_count_upper_text_job(spark, dirty_root))
    assert got == {"STREET": 2, "LOCATION DESCRIPTION": 2, '"SCHOOL': 1, 'B"': 1}


def test_year_tokens_count_impossible_dates(spark, dirty_root):
    got = {r.year_token: r.n for r in exports.year_token_count_job(spark, dirty_root).collect()}
    assert got == {"2020": 3, "2022": 1, "1999": 1}


def test_header_lines_dropped_wherever_they_are(spark, dirty_root):
    kept = {r.line_no for r in exports.drop_header_records(spark, dirty_root).collect()}
    assert kept == {1, 2, 3, 4, 5, 6, 7}


def test_missing_header_column_fails(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up filtered export whose header lacks the Arrest column.
    rows = [("exports/filtered-001.csv", 0, "ID,Date,Primary Type"), ("exports/filtered-001.csv", 1, "1,x,y")]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(
        f"{root}/crime_csv_lines.parquet"
    )
    with pytest.raises(Exception, match="Arrest"):
        exports.arrest_flag_count_job(spark, root).collect()


def test_ingest_quarantines_and_conforms(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = "ID,Case Number,Date,Primary Type,Location Description,Description,Arrest,Domestic,District,Year"
    # Made-up export lines, damaged on purpose: a bad ID, a short line, a blank and a repeated header.
    lines = [
        header + "\r",
        '10,AA1,03/04/2020 01:05:00 PM,THEFT,"SCHOOL, PUBLIC",x, TRUE ,false,7,2020\r',
        "11,AA2,02/30/2020 01:00:00 AM,,,x,yes,false,,",
        "x12,AA3,03/04/2020 01:05:00 PM,THEFT,STREET,x,true,false,7,2020",
        "13,AA4,03/04/2020",
        "",
        header,
    ]
    rows = [("exports/filtered-001.csv", i, v) for i, v in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(
        f"{root}/crime_csv_lines.parquet"
    )
    out = f"{root}/ingest"
    report = exports.ingest_exports(spark, exports.export_lines(spark, root), out)
    assert (report.accepted, report.rejected) == (2, 2)
    got = {r.line_no: r for r in exports.read_accepted(spark, out).collect()}
    first = got[1]
    assert (first.id, first.category, first.location, first.arrest, first.domestic, first.district, first.year) == (
        10, "THEFT", "SCHOOL, PUBLIC", True, False, 7, 2020)
    second = got[2]
    assert (second.ts, second.category, second.location, second.arrest, second.district, second.year) == (
        None, None, None, None, None, None)
    reasons = {r.line_no: r.reason for r in exports.read_rejected(spark, out).collect()}
    assert reasons == {3: "bad_id", 4: "field_count"}


def test_inferred_scan_types_columns(spark, sf001):
    df = exports.scan_csv_inferred(spark, sf001)
    types = dict(df.dtypes)
    assert types["ID"] in ("int", "bigint")
    assert types["Primary Type"] == "string"
    assert types["Latitude"] == "double"
    assert df.count() > 0


def test_inferred_scan_of_quoted_commas_and_a_late_text_value(spark):
    # Export files made up for the test: the ward is a number but for the last of many rows.
    header = "ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,Beat,District,Ward,X,Y,Z,A,B,C,D,E,Location"
    line = lambda i, ward: f'{i},c,d, B,0110,THEFT,"say ""hi"", ok",,true,false,1,2,{ward},1.5,,,,,,,,"(1, 2)"'
    lines = [header, line(0, 3), header, "", "1,2", *[line(i, 4) for i in range(1, 300)], line(300, "none")]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [("x/full-001.csv", i, text) for i, text in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{root}/crime_csv_lines.parquet")
    df = exports.scan_csv_inferred(spark, root)
    types = dict(df.dtypes)
    assert (types["ID"], types["Ward"], types["X"], types["Arrest"], types["Location"]) == ("int", "string", "double", "boolean", "string")
    first = df.filter("ID = 0").first()
    assert df.count() == 301 and first["line_no"] == 1 and first["IUCR"] == 110
    assert (first["Description"], first["Location"], first["Block"], first["Location Description"]) == ('say "hi", ok', "(1, 2)", " B", None)


def test_csv_file_readers(spark):
    from blotter.sources.csv_files import read_csv_columns, read_csv_inferred

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up two-record export file.
    with open(f"{folder}/filtered-001.csv", "w") as f:
        f.write('ID,Date,Primary Type,Arrest\n1,03/04/2020 01:05:00 PM,"say ""hi"", ok",true\n2,x,THEFT,false\n')
    typed = read_csv_inferred(spark, folder)
    assert dict(typed.dtypes)["ID"] == "int" and dict(typed.dtypes)["Arrest"] == "boolean"
    rows = read_csv_columns(spark, folder, ["Primary Type", "ID"]).collect()
    assert [tuple(r) for r in rows] == [('say "hi", ok', "1"), ("THEFT", "2")]
    with pytest.raises(ValueError, match="Location"):
        read_csv_columns(spark, folder, ["Location Description"])
