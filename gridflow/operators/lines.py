"""Checks and loads over the lines of delivered files: a table of `file_name`, `line_no` and `line`.

Line 1 of a file is its header, and every other line that is not blank is a record. Records are handled one by one,
so a huge file is spread over as many tasks as a batch of small ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from gridflow.functions.fields import (
    SEPARATOR,
    field_at,
    is_blank,
    split_fields,
    strip_byte_order_mark,
)
from gridflow.functions.numbers import is_decimal, parse_integer
from gridflow.functions.timestamps import parse_timestamp
from gridflow.operators.features import count_nulls, cast_field_types
from gridflow.schema import FIELDS, FILE_TYPES, HEADERS, YEARLY_PLACEHOLDER_HEADER
from gridflow.workspace import lookup_table

MAX_COLUMNS = 4096

# Kinds of values from narrowest to widest: the name under which each is reported, and the type as which it is read.
# A column is of the widest kind among its values.
_TYPES_BY_KIND = {
    "missing": ("empty", None),
    "int": ("integer", "int"),
    "bigint": ("integer", "bigint"),
    "decimal": ("double", "double"),
    "not_finite": ("string", "double"),
    "text": ("string", "string"),
}
_NON_FINITE_PATTERN = r"(?i)\A(?:nan|[+-]?inf(?:inity)?)\z"


def _is_header() -> Column:
    return col("line_no") == 1


def is_record() -> Column:
    return ~_is_header() & ~is_blank(col("line"))


def header_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(_is_header())


def record_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(is_record())


def parse_header_names(line: Column) -> Column:
    return split_fields(strip_byte_order_mark(line))


def _parse_headers(lines: DataFrame) -> DataFrame:
    return header_lines(lines).select(
        "file_name", parse_header_names(col("line")).alias("names")
    )


def _split_records(lines: DataFrame) -> DataFrame:
    return record_lines(lines).withColumn("parts", split_fields(col("line")))


def _normalize_filler_header(header: Column) -> Column:
    return when(
        header == YEARLY_PLACEHOLDER_HEADER, HEADERS["trailing_empty"]
    ).otherwise(header)


def deduplicate_header_names(headers: DataFrame) -> DataFrame:
    """Give the filler one name in all `names`, and add `.<position>` to a name that its header has had before."""

    def numbered(name: Column, index: Column) -> Column:
        return when(array_position("names", name) > index, name).otherwise(
            concat_ws(".", name, index + 1)
        )

    unified = headers.withColumn("names", transform("names", _normalize_filler_header))
    return unified.withColumn("names", transform("names", numbered))


def check_headers(lines: DataFrame) -> DataFrame:
    """Per file, whether its header is 'ok', 'reordered' or a 'mismatch', and where it first differs.

    Loading by position takes a reordered file without complaint and puts its values into the wrong columns.
    """
    counts = lines.groupBy("file_name").agg(count_if(is_record()).alias("n_records"))
    split = transform(
        F.split(strip_byte_order_mark(col("line")), SEPARATOR), _normalize_filler_header
    )
    files = counts.join(
        header_lines(lines).select("file_name", split.alias("names")),
        "file_name",
        "left",
    )

    names = coalesce("names", array().cast("array<string>"))
    expected = lit(list(HEADERS.values()))
    differences = zip_with(
        names, expected, lambda found, wanted: ~found.eqNullSafe(wanted)
    )
    return files.select(
        "file_name",
        when(names == expected, "ok")
        .when(sort_array(names) == sort_array(expected), "reordered")
        .otherwise("mismatch")
        .alias("status"),
        size(names).alias("n_fields"),
        nullif(array_position(differences, True), lit(0))
        .cast("int")
        .alias("first_difference"),
        "n_records",
    )


def _infer_field_type_ranks(
    headers: DataFrame, records: DataFrame, missing: Sequence[str]
) -> DataFrame:
    """Per file and header field, the place in `_KINDS` of its widest value, and how many are present or missing."""
    value = col("value")
    place = list(_TYPES_BY_KIND).index
    is_missing = value.isNull() | value.isin("", *missing)
    kind = (
        when(is_missing, place("missing"))
        .when(col("whole").between(-(2**31), 2**31 - 1), place("int"))
        .when(col("whole").isNotNull(), place("bigint"))
        .when(expr(is_decimal("value")), place("decimal"))
        .when(value.rlike(_NON_FINITE_PATTERN), place("not_finite"))
        .otherwise(place("text"))
    )
    found = (
        records.select("file_name", posexplode_outer("parts").alias("index", "value"))
        .withColumn("whole", expr(parse_integer("value", "bigint")))
        .groupBy("file_name", "index")
        .agg(
            F.max(kind).alias("kind"),
            count_if(~is_missing).alias("n_values"),
            count("*").alias("n"),
        )
    )
    # Every record has a first field, so the largest count of a file is its number of records.
    n_records = F.max("n").over(Window.partitionBy("file_name"))
    return (
        headers.select("file_name", posexplode("names").alias("index", "header_name"))
        .join(found, ["file_name", "index"], "left")
        .fillna(0, ["kind", "n_values", "n"])
        .withColumns(
            {"position": col("index") + 1, "n_missing": n_records - col("n_values")}
        )
    )


def infer_column_types(lines: DataFrame, missing: Sequence[str] = ("NA",)) -> DataFrame:
    """Per file and header field, the narrowest type that fits all its values, and how many are present or missing."""
    reported = lit([name for name, _ in _TYPES_BY_KIND.values()])[col("kind")].alias(
        "inferred_type"
    )
    kinds = _infer_field_type_ranks(
        _parse_headers(lines), _split_records(lines), missing
    )
    return kinds.select(
        "file_name", "position", "header_name", reported, "n_values", "n_missing"
    )


def infer_common_types(
    headers: DataFrame, records: DataFrame, missing: Sequence[str]
) -> dict[str, str | None]:
    """For each header name, in order of position, the type that fits its values in all files; None if it has none.

    `headers` holds each `file_name` with its `names`, and `records` each record's `file_name` and `parts`.
    """
    kinds = (
        _infer_field_type_ranks(headers, records, missing)
        .groupBy("header_name")
        .agg(F.min("position"), F.max("kind"))
    )
    columns = kinds.limit(MAX_COLUMNS + 1).collect()
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"The headers name more than {MAX_COLUMNS} columns")
    types = [kind for _, kind in _TYPES_BY_KIND.values()]
    return {
        name: types[kind]
        for name, _, kind in sorted(columns, key=lambda column: (column[1], column[0]))
    }


def parse_fields_by_position(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The columns in `keep`, and each `line` as the thirty fields of text. Empty and absent ones are null."""
    texts = (f"{field_at('parts', at)} AS {name}" for at, name in enumerate(FIELDS))
    return lines.withColumn("parts", split_fields(col("line"))).selectExpr(
        *keep, *texts
    )


def parse_fields_by_header(
    headers: DataFrame,
    records: DataFrame,
    columns: Mapping[str, str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """`file_name`, `keep`, and for each column the text under the header name that `columns` gives it.

    The tables are as for `common_types`. A field is null where its file's header lacks the name.
    """
    wanted = lit(list(columns.values())).cast("array<string>")
    indexes = transform(
        wanted, lambda name: (array_position("names", name) - 1).cast("int")
    )
    texts = (
        f"{field_at('parts', f'indexes[{at}]')} AS {column}"
        for at, column in enumerate(columns)
    )
    located = records.join(
        lookup_table(headers.select("file_name", indexes.alias("indexes"))),
        "file_name",
        "left",
    )
    return located.selectExpr("file_name", *keep, *texts)


def load_by_header(
    lines: DataFrame, columns: Sequence[str] = FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """The typed records of all files, each field taken from where its own file's header has it; null if nowhere."""
    wanted = {name: HEADERS[name] for name in columns}
    return cast_field_types(
        parse_fields_by_header(
            deduplicate_header_names(_parse_headers(lines)),
            _split_records(lines),
            wanted,
            keep,
        )
    )


def validate_records(lines: DataFrame) -> DataFrame:
    """Every record with its origin, its fields bound by position and typed, and the `reason` to reject it, if any.

    The first of these applies: 'field_count', 'bad_number', 'no_region', 'bad_time'. An empty measure is no reason.
    """
    origin = ["file_name", "line_no", "line"]
    numbers = [name for name in FIELDS if FILE_TYPES[name] != "string"]
    texts = parse_fields_by_position(
        record_lines(lines), keep=[*origin, "size(parts) AS n_fields"]
    )
    typed = cast_field_types(texts.withColumn("n_empty", count_nulls(numbers)))
    reason = (
        when(col("n_fields") != len(FIELDS), "field_count")
        .when(count_nulls(numbers) > col("n_empty"), "bad_number")
        .when(col("region_code").isNull(), "no_region")
        .when(
            parse_timestamp(col("reading_date"), col("reading_time")).isNull(),
            "bad_time",
        )
    )
    return typed.select(*origin, reason.alias("reason"), *FIELDS)
