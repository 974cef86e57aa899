"""Feature engineering: convert readings into the numeric table used for model training."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from gridflow.functions.evaluation import evaluate_once
from gridflow.functions.numbers import parse_as, parse_decimal, parse_plain_decimal
from gridflow.functions.timestamps import calendar_parts, parse_timestamp
from gridflow.schema import FIELDS, FILE_TYPES, LABEL, NUMERIC_COLUMNS, TABLE_TYPES


def union_years(dfs_by_year: Mapping[int, DataFrame]) -> DataFrame:
    """Union yearly readings by column name and add `source_year`. Missing columns are filled with nulls."""
    tagged_dfs = (
        df.withColumn("source_year", lit(year)) for year, df in dfs_by_year.items()
    )
    return union_readings(list(tagged_dfs)).select("source_year", *FIELDS)


def union_readings(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union readings into one DataFrame with all 30 fields, keeping duplicates.

    A column that is a string in one input and numeric in another, as can happen with schema inference, is cast to string.
    """
    string_columns = {
        name for df in dfs for name, dtype in df.dtypes if dtype == "string"
    }

    def align_types(df: DataFrame) -> DataFrame:
        mismatched_columns = [
            name
            for name, dtype in df.dtypes
            if name in string_columns and dtype != "string"
        ]
        return df.withColumns(
            {name: col(name).cast("string") for name in mismatched_columns}
        )

    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(align_types, dfs),
    )
    missing_columns = [name for name in FIELDS if name not in union_df.columns]
    return union_df.withColumns(
        {name: lit(None).cast(TABLE_TYPES[name]) for name in missing_columns}
    )


def with_timestamp(readings_df: DataFrame) -> DataFrame:
    """Add `ts`, parsed from the date and time strings. Rows that fail to parse are kept with a null `ts`."""
    return readings_df.withColumn(
        "ts", parse_timestamp(col("reading_date"), col("reading_time"))
    )


def with_calendar(df: DataFrame) -> DataFrame:
    """Add the year, month, day, hour and day of week of `ts`."""
    return df.withColumns(calendar_parts(col("ts")))


def filter_valid_readings(readings_df: DataFrame) -> DataFrame:
    """Return the readings that have a region and a valid timestamp, adding the timestamp as `ts`."""
    ts = evaluate_once(parse_timestamp(col("reading_date"), col("reading_time")))
    return (
        readings_df.filter(col("region_code").isNotNull())
        .withColumn("ts", ts)
        .filter(col("ts").isNotNull())
    )


def filter_measured_readings(readings_df: DataFrame) -> DataFrame:
    """Return the valid readings that also have a non-null consumption."""
    return filter_valid_readings(readings_df.filter(col(LABEL).isNotNull()))


def _to_double_sql(name: str, dtype: str) -> str:
    if dtype == "string":
        return (
            parse_plain_decimal(name)
            if TABLE_TYPES[name] == "string"
            else parse_decimal(name)
        )
    return (
        f"nanvl(double({name}), NULL)"
        if dtype in ("double", "float")
        else f"double({name})"
    )


def to_numeric_table(
    readings_df: DataFrame, keep: Sequence[Column | str] = ("ts",)
) -> DataFrame:
    """Select the `keep` columns, followed by the label and the 28 features as doubles.

    NaNs, battery strings that are not plain decimals, and calendar features of invalid timestamps all become null.
    """
    calendar_df = with_calendar(with_timestamp(readings_df))
    dtypes = dict(calendar_df.dtypes)
    return calendar_df.select(
        *keep,
        *(
            expr(f"{_to_double_sql(name, dtypes[name])} AS {name}")
            for name in NUMERIC_COLUMNS
        ),
    )


def cast_field_types(records_df: DataFrame) -> DataFrame:
    """Cast string fields to their numeric types. An invalid value becomes null without affecting the other fields."""
    dtypes = {name: FILE_TYPES.get(name, "string") for name in records_df.columns}
    return records_df.selectExpr(
        *(f"{parse_as(name, dtype)} AS {name}" for name, dtype in dtypes.items())
    )


def fill_nulls(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls in double columns with the given values. Columns whose fill value is None are left unchanged."""
    existing_columns = set(df.columns)
    return df.fillna(
        {
            name: float(value)
            for name, value in fill_values.items()
            if value is not None and name in existing_columns
        }
    )


def count_nulls(columns: Sequence[str]) -> Column:
    """Return an expression that counts each row's nulls across the given columns."""
    return expr(" + ".join(f"int(`{name}` IS NULL)" for name in columns) or "0")
