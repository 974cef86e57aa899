"""Readers for the Parquet tables stored at `<data_dir>/<name>.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gridflow.operators.features import union_readings
from gridflow.schema import TABLE_TYPES, to_ddl
from gridflow.sources.delimited import read_with_inferred_schema

HISTORY_YEARS = (2020, 2021, 2022)
FEED_TYPES = {"row_id": "bigint", **TABLE_TYPES}


def _read(
    spark: SparkSession, data_dir: str, schema: str, *table_names: str
) -> DataFrame:
    # An explicit schema avoids an inference job per table. Columns are resolved by name; missing ones read as null.
    return spark.read.schema(schema).parquet(
        *(f"{data_dir}/{name}.parquet" for name in table_names)
    )


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the live feed: a unique `row_id` in arrival order, followed by the 30 feed fields."""
    return _read(spark, data_dir, to_ddl(FEED_TYPES), "feed_readings")


def load_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a later download of the feed, which has its own `row_id` sequence."""
    return _read(spark, data_dir, to_ddl(FEED_TYPES), "feed_refresh")


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive of delivered files, one row per line. Line 1 of each file is its header."""
    return _read(
        spark, data_dir, "file_name string, line_no bigint, line string", "feed_lines"
    )


def load_history(
    spark: SparkSession, data_dir: str, years: Iterable[int] = HISTORY_YEARS
) -> DataFrame:
    """Load the validated readings for the given years in a single scan, resolving columns by name."""
    return _read(
        spark, data_dir, to_ddl(TABLE_TYPES), *(f"history_{year}" for year in years)
    )


def load_history_by_year(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    """Load each year's history as a separate DataFrame, keyed by year."""
    return {year: load_history(spark, data_dir, [year]) for year in HISTORY_YEARS}


def read_history_files(
    spark: SparkSession, paths: Iterable[str], **csv_options
) -> DataFrame:
    """Read yearly history files and union them by name. Paths not ending in `.parquet` are read as delimited text."""

    def read_file(path: str) -> DataFrame:
        is_parquet = path.rstrip("/").endswith(".parquet")
        return (
            spark.read.parquet(path)
            if is_parquet
            else read_with_inferred_schema(spark, path, **csv_options)
        )

    return union_readings([read_file(path) for path in paths])


def load_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the regions and dates to forecast."""
    return _read(
        spark, data_dir, "region_code bigint, forecast_date date", "forecast_requests"
    )


def load_listed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the timestamps to look up in, or exclude from, the history tables."""
    return _read(spark, data_dir, "ts timestamp_ntz", "listed_times")
