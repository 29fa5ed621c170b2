"""SQL fragments (DuckDB dialect) shared by the reference SQL of the queries."""

from blotter.functions.text import WHITESPACE

# The white space set of strip_ws, spelled as DuckDB chr() calls.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def strip(expr: str) -> str:
    return f"trim({expr}, {WS})"


def parse_ts(expr: str) -> str:
    """Strict US 12-hour parse, same rules as parse_us_timestamp."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, "
        r"'\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]')"
        f" THEN try_strptime({expr}, '%m/%d/%Y %I:%M:%S %p') END)"
    )


def year_token(expr: str) -> str:
    return (
        f"(CASE WHEN len(string_split({expr}, '/')) >= 3 "
        f"THEN split_part(string_split({expr}, '/')[3], ' ', 1) END)"
    )


def csv_tokens(expr: str) -> str:
    return "regexp_extract_all(',' || " + expr + r""", ',("(?:[^"]|"")*"|[^,]*)', 1)"""


def csv_value(expr: str) -> str:
    return (
        f"(CASE WHEN starts_with({expr}, '\"') AND ends_with({expr}, '\"') AND length({expr}) >= 2 "
        f"THEN replace({expr}[2:-2], '\"\"', '\"') ELSE {expr} END)"
    )


def drop_cr(expr: str) -> str:
    return f"regexp_replace({expr}, '\\r$', '')"


def flag(expr: str) -> str:
    return (
        f"(CASE lower({strip(expr)}) WHEN 'true' THEN true WHEN 'false' THEN false END)"
    )


def export_records(layout: str | None, column: str, alias: str, skip_header_repeats: bool = True) -> str:
    """CTEs ``hdr`` and ``rec``: CSV records of the export lines (optionally of one
    layout) with the raw tokens and the header position (0-based) of ``column``."""
    where = f"WHERE contains(file_name, '{layout}')" if layout else ""
    value = csv_value("x")
    repeat = "AND l.line <> hdr.header" if skip_header_repeats else ""
    return f"""
lines AS (SELECT file_name, line_no, {drop_cr('line')} AS line FROM crime_csv_lines {where}),
hdr AS (SELECT file_name, line AS header,
               list_position(list_transform({csv_tokens('line')}, lambda x: {strip(value)}), '{column}') - 1 AS pos_{alias}
        FROM lines WHERE line_no = 0),
rec AS (SELECT l.file_name, l.line_no, l.line, {csv_tokens('l.line')} AS tok, hdr.pos_{alias},
               CASE WHEN contains(l.file_name, 'full-') THEN 22 WHEN contains(l.file_name, 'filtered-') THEN 10 END AS width
        FROM lines l JOIN hdr USING (file_name)
        WHERE l.line_no <> 0 AND {strip('l.line')} <> '' {repeat})"""
