"""Incremental ingestion of a feed refresh (a later download of the feed)."""

from pyspark.sql import DataFrame, SparkSession

from gridflow.operators import repeats
from gridflow.plans import sql_parts as sql
from gridflow.schema import FIELDS, READING_KEY, SUM_COLUMNS
from gridflow.sources.current import CurrentReadings, DailyTotals
from gridflow.sources.tables import load_feed, load_refresh
from gridflow.workspace import new_output_path


def new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct records in the refresh that are not in the feed, comparing all fields."""
    return repeats.find_new_records(
        load_refresh(spark, data_dir), load_feed(spark, data_dir)
    )


NEW_RECORDS_SQL = f"SELECT {sql.ALL_FIELDS} FROM feed_refresh EXCEPT SELECT {sql.ALL_FIELDS} FROM feed_readings"


def merged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the feed's latest reading for each key, upsert the refresh, and return the merged table."""
    readings = CurrentReadings(spark, new_output_path(spark, "current"))
    readings.merge(load_feed(spark, data_dir))
    readings.merge(load_refresh(spark, data_dir))
    return readings.read()


_LATEST_VERSIONS_CTE = f"""versions AS (
    SELECT *, row({sql.ALL_FIELDS}) AS record
    FROM (SELECT *, false AS is_later FROM feed_readings UNION ALL BY NAME SELECT *, true AS is_later FROM feed_refresh)
    WHERE {sql.HAS_READING_KEY}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY is_later, {sql.READING_KEY_LIST})
), winners AS (
    SELECT *, lag(record) OVER slot AS replaced FROM versions
    WINDOW slot AS (PARTITION BY {sql.READING_KEY_LIST} ORDER BY is_later)
    QUALIFY lead(is_later) OVER slot IS NULL
)"""
MERGED_READINGS_SQL = f"""
WITH {_LATEST_VERSIONS_CTE}
SELECT {sql.format_each(FIELDS)},
    CASE WHEN NOT is_later THEN 'kept' WHEN replaced IS NULL THEN 'inserted'
        WHEN replaced IS NOT DISTINCT FROM record THEN 'unchanged' ELSE 'updated' END AS action
FROM winners
"""


def refreshed_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the feed's daily totals per region, then recompute only those affected by the refresh."""
    output_dir = new_output_path(spark, "daily-totals")
    readings = CurrentReadings(spark, output_dir)
    totals = DailyTotals(readings, f"{output_dir}/totals")
    for download in (load_feed(spark, data_dir), load_refresh(spark, data_dir)):
        readings.merge(download.select("row_id", *READING_KEY, *SUM_COLUMNS))
        totals.catch_up()
    return totals.read()


REFRESHED_DAILY_TOTALS_SQL = f"""
WITH {_LATEST_VERSIONS_CTE}
SELECT reading_date, region_code, count(*) AS n_slots, {sql.TOTAL_AGGS}, bool_or(is_later) AS refreshed
FROM winners GROUP BY ALL
"""
