"""Jobs that read, validate and write delimited files."""

from pyspark.sql import DataFrame, SparkSession

from gridflow.operators import lines
from gridflow.operators.features import union_readings, to_numeric_table
from gridflow.plans import sql_parts as sql
from gridflow.schema import (
    FIELDS,
    FILE_TYPES,
    HEADERS,
    MEASURES,
    READING_KEY,
    SUM_COLUMNS,
    TABLE_TYPES,
    YEARLY_PLACEHOLDER_HEADER,
)
from gridflow.sources.archive import (
    RESTORED_READ_OPTIONS,
    make_file_name_resolver,
    restore_files,
)
from gridflow.sources.delimited import (
    read_delimited,
    read_with_inferred_schema,
    read_raw,
    write_delimited,
)
from gridflow.sources.ingest import FileIngest
from gridflow.sources.quarantine import QuarantineLoader
from gridflow.sources.tables import FEED_TYPES, load_feed, load_lines
from gridflow.workspace import new_output_path

LOADED_COLUMNS = (
    "region_code",
    "region",
    "reading_date",
    "reading_time",
    *SUM_COLUMNS,
    "exchange_mw",
)


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source files as string columns mapped by position, adding each record's file name."""
    restore_dir = new_output_path(spark, "restored")
    lines_df = load_lines(spark, data_dir)
    restore_files(lines_df, restore_dir)
    return make_file_name_resolver(lines_df)(
        read_raw(spark, restore_dir, **RESTORED_READ_OPTIONS)
    ).select("file_name", *FIELDS)


RAW_RECORDS_SQL = (
    f"WITH {sql.RECORDS_CTE} SELECT file_name, {sql.ALL_FIELDS} FROM records"
)


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source file's column types, to reveal numeric columns that contain non-numeric values."""
    return lines.infer_column_types(load_lines(spark, data_dir))


_HEADERS_CTE = f"""headers AS (
    SELECT file_name, {sql.split_line_sql(sql.HEADER_LINE_EXPR)} AS names FROM feed_lines WHERE line_no = 1
)"""
COLUMN_TYPES_SQL = f"""
WITH {sql.RECORDS_CTE}, {_HEADERS_CTE}, columns AS (
    SELECT file_name, unnest(names) AS header_name, generate_subscripts(names, 1) AS position FROM headers
), cells AS (
    SELECT file_name, position, header_name, line_no, nullif(nullif(parts[position], ''), 'NA') AS value
    FROM columns LEFT JOIN split_lines USING (file_name)
)
SELECT file_name, position::INT AS position, header_name,
    CASE WHEN count(value) = 0 THEN 'empty'
        WHEN count(value) = count({sql.parse_value_sql("value", "bigint")}) THEN 'integer'
        WHEN bool_and(regexp_full_match(value, '{sql.DECIMAL_PATTERN}')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(value) AS n_values, count(line_no) - count(value) AS n_missing
FROM cells GROUP BY file_name, cells.position, header_name
"""


def records_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `LOADED_COLUMNS` from all source files, resolving columns by each file's own header."""
    return lines.load_by_header(load_lines(spark, data_dir), LOADED_COLUMNS)


def _field_by_header_sql(name: str) -> str:
    raw_expr = f"nullif(parts[list_position(names, '{HEADERS[name]}')], '')"
    return f"{sql.parse_value_sql(raw_expr, FILE_TYPES[name])} AS {name}"


RECORDS_BY_HEADER_SQL = f"""
WITH {sql.RECORDS_CTE}, {_HEADERS_CTE}
SELECT file_name, {sql.format_each(LOADED_COLUMNS, _field_by_header_sql)} FROM split_lines LEFT JOIN headers USING (file_name)
"""


def inferred_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source files as the model job would, using each file's own header and inferring numeric types."""
    restore_dir = new_output_path(spark, "restored")
    lines_df = load_lines(spark, data_dir)
    restore_files(lines_df, restore_dir)
    readings_df = union_readings(
        [
            read_with_inferred_schema(
                spark, restore_dir, with_path=True, **RESTORED_READ_OPTIONS
            )
        ]
    )
    numeric_df = make_file_name_resolver(lines_df)(
        to_numeric_table(readings_df, keep=["file_path", "ts"])
    )
    return numeric_df.select("file_name", "region_code", "ts", *MEASURES)


def _inferred_field_sql(name: str) -> str:
    raw_expr = (
        f"nullif(nullif(parts[list_position(names, '{HEADERS[name]}')], ''), 'NA')"
    )
    return f"{sql.parse_value_sql(raw_expr, 'string' if FILE_TYPES[name] == 'string' else 'double')} AS {name}"


INFERRED_MEASURES_SQL = f"""
WITH {sql.RECORDS_CTE}, {_HEADERS_CTE}, loaded AS (
    SELECT file_name, {sql.format_each([*READING_KEY, *MEASURES], _inferred_field_sql)} FROM split_lines LEFT JOIN headers USING (file_name)
), dated AS (SELECT *, {sql.CALENDAR_EXPRS} FROM (SELECT *, {sql.TS_EXPR} AS ts FROM loaded))
SELECT file_name, region_code, ts, {sql.MEASURE_NAMES} FROM (SELECT file_name, ts, {sql.NUMERIC_EXPRS} FROM dated)
"""


def ingest_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally ingest new source files into `output`, and return each file's record counts by status."""
    ingest = FileIngest(spark, output or new_output_path(spark, "ingested"))
    ingest.take_in(load_lines(spark, data_dir))
    return ingest.account()


FILE_ACCOUNTS_SQL = f"""
WITH {sql.RECORDS_CTE}, {_HEADERS_CTE}, contents AS (
    SELECT file_name, list((line_no, line) ORDER BY line_no) AS content FROM feed_lines GROUP BY ALL
), files AS (
    SELECT file_name, nullif(min(file_name) OVER (PARTITION BY content), file_name) AS duplicate_of FROM contents
), loaded AS (
    SELECT file_name, line_no, duplicate_of, {sql.format_each(LOADED_COLUMNS, _field_by_header_sql)}
    FROM split_lines LEFT JOIN headers USING (file_name) JOIN files USING (file_name)
), judged AS (
    SELECT * EXCLUDE (duplicate_of),
        CASE WHEN duplicate_of IS NOT NULL THEN 'skipped' WHEN region_code IS NULL OR ({sql.TS_EXPR}) IS NULL THEN 'rejected'
            WHEN row_number() OVER (
                PARTITION BY duplicate_of, {sql.READING_KEY_LIST} ORDER BY file_name DESC, line_no DESC
            ) > 1 THEN 'superseded' ELSE 'current' END AS fate
    FROM loaded
)
SELECT file_name, duplicate_of, count(fate) AS n_records,
    {sql.format_each(["skipped", "rejected", "superseded", "current"], "count(*) FILTER (fate = '{0}') AS n_{0}")},
    {sql.format_each(SUM_COLUMNS, "(sum({0}) FILTER (fate = 'current'))::BIGINT AS total_{0}")}
FROM files LEFT JOIN judged USING (file_name) GROUP BY ALL
"""


def header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source file's header against the expected header."""
    return lines.check_headers(load_lines(spark, data_dir))


HEADER_REPORT_SQL = f"""
WITH files AS (
    SELECT file_name, count(*) FILTER ({sql.IS_RECORD}) AS n_records, {sql.HEADER_LIST} AS expected,
        list_transform(
            coalesce(string_split(max({sql.HEADER_LINE_EXPR}) FILTER (line_no = 1), ';'), []),
            lambda name: if(name = '{YEARLY_PLACEHOLDER_HEADER}', '{HEADERS["trailing_empty"]}', name)
        ) AS names
    FROM feed_lines GROUP BY file_name
)
SELECT file_name,
    CASE WHEN names = expected THEN 'ok' WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
        ELSE 'mismatch' END AS status,
    len(names)::INT AS n_fields,
    list_filter(range(1, len(names) + 32), lambda place: names[place] IS DISTINCT FROM expected[place])[1]::INT
        AS first_difference,
    n_records
FROM files
"""


def quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid records from the source files into a typed table, and return the quarantined lines."""
    loader = QuarantineLoader(spark, output or new_output_path(spark, "strict-load"))
    loader.write(load_lines(spark, data_dir))
    return loader.rejected()


_HAS_INVALID_NUMBER = sql.format_each(
    (name for name in FIELDS if FILE_TYPES[name] != "string"),
    lambda name: f"({name} IS NOT NULL AND {sql.parse_value_sql(name, FILE_TYPES[name])} IS NULL)",
    " OR ",
)
REJECTED_LINES_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT file_name, line_no,
    CASE WHEN len(parts) <> {len(FIELDS)} THEN 'field_count' WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number'
        WHEN region_code IS NULL THEN 'no_region' WHEN {sql.TS_EXPR} IS NULL THEN 'bad_time' END AS reason,
    line
FROM records WHERE reason IS NOT NULL
"""


def write_and_read_back(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the feed through delimited files and return the result.

    The feed is written twice, so the result also shows that the second write overwrites the first.
    """
    output = output or new_output_path(spark, "delimited")
    feed_df = load_feed(spark, data_dir)
    write_delimited(feed_df, output)
    write_delimited(feed_df, output)
    return read_delimited(spark, output, FEED_TYPES)


_TEXT_FIELDS = [name for name in FIELDS if TABLE_TYPES[name] == "string"]
READ_BACK_SQL = f"""SELECT * REPLACE ({sql.format_each(_TEXT_FIELDS, "nullif({0}, '') AS {0}")}) FROM feed_readings"""
