"""Shared DuckDB SQL fragments for the reference queries that define each job's expected result."""

from collections.abc import Callable, Iterable

from gridflow.schema import (
    CALENDAR_COLUMNS,
    FIELDS,
    FILE_TYPES,
    HEADERS,
    MEASURES,
    NUMERIC_COLUMNS,
    READING_KEY,
    SUM_COLUMNS,
)


def format_each(
    names: Iterable[str],
    template: str | Callable[[str], str] = "{}",
    separator: str = ", ",
) -> str:
    """Render `template` for each name, substituting it for `{}` or `{0}`, and join the results with `separator`."""
    render = template if callable(template) else template.format
    return separator.join(render(name) for name in names)


ALL_FIELDS = format_each(FIELDS)
READING_KEY_LIST = format_each(READING_KEY)
HAS_READING_KEY = format_each(READING_KEY, "{} IS NOT NULL", " AND ")
TOTAL_AGGS = format_each(SUM_COLUMNS, "sum({0})::BIGINT AS total_{0}")
MIX_TOTAL_AGGS = format_each(SUM_COLUMNS[1:], "sum({0})::BIGINT AS total_{0}")

IS_VALID_DATE = (
    "(regexp_full_match(reading_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND reading_date >= '0001' "
    "AND try_strptime(reading_date, '%Y-%m-%d') IS NOT NULL)"
)
IS_VALID_TIME = "regexp_full_match(reading_time, '([01][0-9]|2[0-3]):[0-5][0-9]')"
TS_EXPR = f"""CASE WHEN {IS_VALID_DATE} AND {IS_VALID_TIME}
    THEN try_strptime(reading_date || ' ' || reading_time, '%Y-%m-%d %H:%M') END"""
CALENDAR_EXPRS = (
    "year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day, hour(ts)::INT AS hour, "
    "(isodow(ts) - 1)::INT AS day_of_week"
)
SPLIT_EXPR = (
    "CASE WHEN ts IS NOT NULL AND md5('42:' || reading_date || ' ' || reading_time) < '33333333' "
    "THEN 'test' ELSE 'train' END"
)
HAS_REGION_AND_TS = "region_code IS NOT NULL AND ts IS NOT NULL"
IS_MEASURED = f"{HAS_REGION_AND_TS} AND consumption_mw IS NOT NULL"

FEED_CTE = f"feed AS (SELECT *, {CALENDAR_EXPRS} FROM (SELECT *, {TS_EXPR} AS ts FROM feed_readings))"
HISTORY_CTE = f"""appended AS (
    SELECT 2020 AS source_year, * FROM history_2020
    UNION ALL BY NAME SELECT 2021 AS source_year, * FROM history_2021
    UNION ALL BY NAME SELECT 2022 AS source_year, * FROM history_2022
), history AS (SELECT *, {CALENDAR_EXPRS}, {SPLIT_EXPR} AS split FROM (SELECT *, {TS_EXPR} AS ts FROM appended))"""


def _number(name: str) -> str:
    if FILE_TYPES.get(name) == "string":
        return f"CASE WHEN regexp_full_match({name}, '[+-]?[0-9]+([.][0-9]+)?') THEN {name}::DOUBLE END AS {name}"
    return f"CASE WHEN NOT isnan({name}::DOUBLE) THEN {name}::DOUBLE END AS {name}"


NUMERIC_EXPRS = format_each(NUMERIC_COLUMNS, _number)
NUMERIC_HISTORY_CTE = f"""{HISTORY_CTE}, numbers AS (
    SELECT source_year, split, ts, region_code AS own_region, {NUMERIC_EXPRS} FROM history
)"""
UNPIVOTED_CTE = f"cells AS (FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN ({format_each(NUMERIC_COLUMNS)})))"
MEASURE_NAMES = format_each(MEASURES)
CALENDAR_NAMES = format_each(CALENDAR_COLUMNS)


def impute_medians_sql(columns: Iterable[str], fit_table: str = "numbers") -> str:
    """Build a select list that imputes nulls in `columns` with each column's median in `fit_table`."""
    return format_each(
        columns, f"coalesce({{0}}, (SELECT median({{0}}) FROM {fit_table})) AS {{0}}"
    )


PREPARED_CTE = f"{NUMERIC_HISTORY_CTE}, prepared AS (SELECT split, ts, {impute_medians_sql(NUMERIC_COLUMNS)} FROM numbers)"
REQUESTED_CTE = """requested AS (
    SELECT DISTINCT region_code, forecast_date FROM forecast_requests
    WHERE region_code IS NOT NULL AND forecast_date IS NOT NULL
)"""

_QUOTED_FIELD_PATTERN = '"(?:[^"]|"")*"'
DECIMAL_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
HEADER_LIST = "[" + format_each(HEADERS.values(), "'{}'") + "]"
HEADER_LINE_EXPR = "regexp_replace(line, '^' || chr(65279), '')"
IS_RECORD = "line_no <> 1 AND trim(line, ' ') <> ''"


def split_line_sql(line_expr: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line_expr} || ';', '({_QUOTED_FIELD_PATTERN}|[^;]*);', 1),
        lambda part: CASE WHEN regexp_full_match(part, '{_QUOTED_FIELD_PATTERN}') THEN replace(part[2:-2], '""', '"') ELSE part END
    )"""


def parse_value_sql(text_expr: str, data_type: str) -> str:
    """Build an expression that casts `text_expr` to `data_type`, yielding null for invalid values."""
    if data_type == "string":
        return text_expr
    pattern = DECIMAL_PATTERN if data_type == "double" else "[+-]?[0-9]+"
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') THEN try_cast({text_expr} AS {data_type}) END"


RECORDS_CTE = f"""split_lines AS (
    SELECT *, {split_line_sql("line")} AS parts FROM feed_lines WHERE {IS_RECORD}
), records AS (
    SELECT *, {format_each(FIELDS, lambda name: f"nullif(parts[{FIELDS.index(name) + 1}], '') AS {name}")} FROM split_lines
)"""
TYPED_RECORDS_CTE = f"""{RECORDS_CTE}, typed AS (
    SELECT file_name, {format_each(FIELDS, lambda name: f"{parse_value_sql(name, FILE_TYPES[name])} AS {name}")} FROM records
)"""
