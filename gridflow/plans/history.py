"""Jobs that prepare the yearly historical data for modelling and check its quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridflow.model.preparation import write_prepared
from gridflow.operators import completeness, estimates, medians
from gridflow.operators.features import (
    union_years,
    fill_nulls,
    to_numeric_table,
    with_calendar,
    with_timestamp,
)
from gridflow.operators.sampling import TRAIN, holdout_split_label
from gridflow.plans import sql_parts as sql
from gridflow.schema import CALENDAR_COLUMNS, MEASURES, NUMERIC_COLUMNS
from gridflow.sources.tables import (
    load_feed,
    load_history,
    load_refresh,
    load_history_by_year,
)
from gridflow.sources.yearly import YearlyFiles
from gridflow.workspace import new_output_path, store


def appended_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union the yearly tables, whose schemas differ in column count and order, and write them as one table."""
    return store(
        union_years(load_history_by_year(spark, data_dir)),
        output or new_output_path(spark, "history"),
    )


APPENDED_HISTORY_SQL = (
    f"WITH {sql.HISTORY_CTE} SELECT source_year, {sql.ALL_FIELDS} FROM history"
)


def history_from_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the yearly training files with the corrected feed resampled to half hours, and read them back."""
    yearly_files = YearlyFiles(spark, output or new_output_path(spark, "years"))
    yearly_files.replace([load_feed(spark, data_dir), load_refresh(spark, data_dir)])
    return yearly_files.read()


HISTORY_FROM_FEED_SQL = f"""
WITH arrivals AS (
    SELECT *, {sql.TS_EXPR} AS ts
    FROM (SELECT *, 1 AS download FROM feed_readings UNION ALL BY NAME SELECT *, 2 AS download FROM feed_refresh)
), current_rows AS (
    SELECT *, {sql.CALENDAR_EXPRS} FROM arrivals WHERE {sql.HAS_REGION_AND_TS}
    QUALIFY row_number() OVER (PARTITION BY region_code, ts ORDER BY download DESC, row_id DESC) = 1
), numbers AS (
    SELECT region_code AS code, ts - to_minutes(minute(ts) % 30) AS half_hour, {sql.NUMERIC_EXPRS} FROM current_rows
)
SELECT year(half_hour)::INT AS source_year, code AS region_code, half_hour AS ts,
    {sql.format_each(MEASURES, "avg({0}) AS {0}")}
FROM numbers GROUP BY code, half_hour
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed reading's timestamp from its date and time strings, and derive the five calendar features."""
    return with_calendar(with_timestamp(load_feed(spark, data_dir))).select(
        "row_id", "ts", *CALENDAR_COLUMNS
    )


CALENDAR_FEATURES_SQL = (
    f"WITH {sql.FEED_CTE} SELECT row_id, ts, {sql.CALENDAR_NAMES} FROM feed"
)


def prepared_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the historical data as one table of label and features, imputing nulls with column medians."""
    prepared_df, _ = write_prepared(
        load_history(spark, data_dir), output or new_output_path(spark, "prepared")
    )
    return prepared_df


PREPARED_HISTORY_SQL = f"WITH {sql.PREPARED_CTE} SELECT * EXCLUDE (split) FROM prepared"


def fill_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prepare the historical data, and report each column's fill value and null counts before and after imputation."""
    _, report_df = write_prepared(
        load_history(spark, data_dir), output or new_output_path(spark, "prepared")
    )
    return report_df


FILL_REPORT_SQL = f"""
WITH {sql.NUMERIC_HISTORY_CTE}, {sql.UNPIVOTED_CTE}
SELECT column_name, median(value) AS median, count(*) - count(value) AS n_missing_before, 0::BIGINT AS n_missing_after
FROM cells GROUP BY ALL
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per numeric column in the historical data, omitting columns that have none."""
    return completeness.null_profile(
        to_numeric_table(load_history(spark, data_dir)), NUMERIC_COLUMNS
    )


NULL_PROFILE_SQL = f"""
WITH {sql.NUMERIC_HISTORY_CTE}, {sql.UNPIVOTED_CTE}
SELECT column_name, count(*) AS n_null FROM cells WHERE value IS NULL GROUP BY ALL
"""


def null_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of the historical data and the total null count across its numeric columns."""
    return completeness.null_total(
        to_numeric_table(load_history(spark, data_dir)), NUMERIC_COLUMNS
    )


NULL_TOTAL_SQL = f"""
WITH {sql.NUMERIC_HISTORY_CTE}, {sql.UNPIVOTED_CTE}
SELECT (SELECT count(*) FROM numbers) AS n_rows, count(*) - count(value) AS n_null FROM cells
"""


def completeness_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that median imputation leaves no nulls, for each year and for all years combined."""
    dfs_by_year = {
        str(year): to_numeric_table(df)
        for year, df in load_history_by_year(spark, data_dir).items()
    }
    return completeness.check_completeness(dfs_by_year, NUMERIC_COLUMNS)


COMPLETENESS_BY_YEAR_SQL = f"""
WITH {sql.NUMERIC_HISTORY_CTE}, {sql.UNPIVOTED_CTE}, columns AS (
    SELECT scope, count(column_name) AS n, count(value) AS n_values
    FROM unnest(['2020', '2021', '2022', 'all']) AS scopes(scope) LEFT JOIN cells ON scope IN (source_year::TEXT, 'all')
    GROUP BY scope, column_name
)
SELECT scope, max(n) AS n_rows, sum(n - n_values)::BIGINT AS n_missing_before,
    sum(if(n_values = 0, n, 0))::BIGINT AS n_missing_after, n_missing_after = 0 AS passed
FROM columns GROUP BY scope
"""


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each numeric column in the historical data, for use in imputation."""
    return medians.compute_column_medians(
        to_numeric_table(load_history(spark, data_dir)), NUMERIC_COLUMNS
    )


COLUMN_MEDIANS_SQL = f"""
WITH {sql.NUMERIC_HISTORY_CTE}, {sql.UNPIVOTED_CTE}
SELECT column_name, count(value) AS n_values, median(value) AS median FROM cells GROUP BY ALL
"""


def estimate_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the historical column medians in a single pass, for when exact medians are too expensive."""
    return estimates.approx_column_medians(
        to_numeric_table(load_history(spark, data_dir)), NUMERIC_COLUMNS
    )


def filled_from_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the historical data with training split medians, to avoid leakage from the test split."""
    numeric_df = to_numeric_table(
        load_history(spark, data_dir), keep=[holdout_split_label(), "ts"]
    )
    return fill_nulls(
        numeric_df,
        medians.collect_medians(
            numeric_df.filter(col("split") == TRAIN), NUMERIC_COLUMNS
        ),
    )


FILLED_FROM_TRAINING_ROWS_SQL = f"""
WITH {sql.NUMERIC_HISTORY_CTE}, training AS (FROM numbers WHERE split = 'train')
SELECT split, ts, {sql.impute_medians_sql(NUMERIC_COLUMNS, "training")} FROM numbers
"""


def filled_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null measures with per-region medians, so large regions do not skew the fill values of small ones."""
    numeric_df = to_numeric_table(
        load_history(spark, data_dir),
        keep=[col("region_code").alias("own_region"), "ts"],
    )
    measures_df = numeric_df.select(
        col("own_region").alias("region_code"), "ts", *MEASURES
    )
    return medians.impute_group_medians(measures_df, MEASURES, "region_code")


_REGION_MEDIAN_TEMPLATE = (
    "if(own_region IS NULL, NULL, median({0}) OVER (PARTITION BY own_region))"
)
FILLED_BY_REGION_SQL = f"""
WITH {sql.NUMERIC_HISTORY_CTE}
SELECT own_region AS region_code, ts,
    {sql.format_each(MEASURES, f"coalesce({{0}}, {_REGION_MEDIAN_TEMPLATE}, median({{0}}) OVER ()) AS {{0}}")},
    {sql.format_each(MEASURES, "(numbers.{0} IS NULL AND count(numbers.{0}) OVER () > 0)::INT", " + ")} AS n_filled
FROM numbers
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's drift from history to the feed, to check that fill values and training means still apply."""
    history_df = to_numeric_table(load_history(spark, data_dir))
    feed_df = to_numeric_table(load_feed(spark, data_dir))
    return completeness.measure_drift(history_df, feed_df, MEASURES)


FEATURE_DRIFT_SQL = f"""
WITH {sql.NUMERIC_HISTORY_CTE}, {sql.UNPIVOTED_CTE}, {sql.FEED_CTE}, past AS (
    SELECT column_name, avg(value) AS history_mean, stddev_pop(value) AS history_stddev,
        avg((value IS NULL)::INT) AS history_missing_share
    FROM cells GROUP BY ALL
), recent AS (
    SELECT column_name, avg(value) AS feed_mean, avg((value IS NULL)::INT) AS feed_missing_share
    FROM (SELECT {sql.NUMERIC_EXPRS} FROM feed) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({sql.MEASURE_NAMES}))
    GROUP BY ALL
)
SELECT *, (feed_mean - history_mean) / nullif(history_stddev, 0) AS shift FROM past JOIN recent USING (column_name)
"""
