"""Data quality checks for the feed and history tables."""

from pyspark.sql import DataFrame, SparkSession

from gridflow.operators import audits, estimates, repeats
from gridflow.operators.features import union_readings
from gridflow.plans import sql_parts as sql
from gridflow.schema import MIX_COLUMNS
from gridflow.sources.tables import (
    HISTORY_YEARS,
    load_feed,
    load_history,
    load_refresh,
    load_history_by_year,
)


def repeated_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate region and time keys in the feed, which inflate its totals."""
    return repeats.find_duplicate_keys(load_feed(spark, data_dir))


REPEATED_SLOTS_SQL = f"""
SELECT {sql.READING_KEY_LIST}, count(*) AS n_rows, count(DISTINCT row({sql.ALL_FIELDS})) AS n_versions,
    min(consumption_mw) AS min_consumption_mw, max(consumption_mw) AS max_consumption_mw, max(row_id) AS last_row_id
FROM feed_readings WHERE {sql.HAS_READING_KEY} GROUP BY ALL HAVING count(*) > 1
"""


def outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the feed: consecutive 15-minute intervals with no consumption value for a region."""
    return audits.find_outages(load_feed(spark, data_dir))


OUTAGES_SQL = f"""
WITH {sql.FEED_CTE}, neighbours AS (
    SELECT region_code, lag(ts) OVER (PARTITION BY region_code ORDER BY ts) AS last_seen, ts AS next_seen
    FROM feed WHERE {sql.IS_MEASURED}
)
SELECT *, ceil(date_diff('minute', last_seen, next_seen) / 15)::BIGINT - 1 AS n_missing
FROM neighbours WHERE n_missing > 0
"""


def timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timestamp parse failures and mismatches with `date_time_raw` for each readings table."""
    histories = {
        f"history_{year}": table
        for year, table in load_history_by_year(spark, data_dir).items()
    }
    downloads = {
        "feed_readings": load_feed(spark, data_dir),
        "feed_refresh": load_refresh(spark, data_dir),
    }
    return audits.audit_timestamps(downloads | histories)


_READING_TABLES = (
    "feed_readings",
    "feed_refresh",
    *(f"history_{year}" for year in HISTORY_YEARS),
)
TIMESTAMP_AUDIT_SQL = f"""
SELECT source_table,
    CASE WHEN reading_date IS NULL OR reading_time IS NULL THEN 'missing' WHEN NOT {sql.IS_VALID_DATE} THEN 'bad_date'
        WHEN NOT {sql.IS_VALID_TIME} THEN 'bad_time' WHEN date_time_raw IS NULL THEN 'raw_missing'
        WHEN NOT starts_with(date_time_raw, reading_date || 'T' || reading_time) THEN 'raw_differs'
        ELSE 'ok' END AS verdict,
    count(*) AS n_rows, count(DISTINCT region_code) AS n_regions
FROM ({sql.format_each(_READING_TABLES, "SELECT '{0}' AS source_table, * FROM {0}", " UNION ALL BY NAME ")}) GROUP BY ALL
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late readings and their delays per region, showing how long a day's running totals keep changing."""
    return audits.summarize_late_arrivals(load_feed(spark, data_dir))


LATE_ARRIVALS_SQL = f"""
WITH {sql.FEED_CTE}, delays AS (
    SELECT region_code, ts, max(ts) OVER (PARTITION BY region_code ORDER BY row_id) AS newest,
        date_diff('minute', ts, newest) AS delay
    FROM feed WHERE {sql.HAS_REGION_AND_TS}
)
SELECT region_code, count(*) AS n_rows, count(*) FILTER (delay > 0) AS n_late,
    count(*) FILTER (ts::DATE < newest::DATE) AS n_past_day, max(delay) AS max_delay_minutes,
    avg(delay) FILTER (delay > 0) AS avg_delay_minutes
FROM delays GROUP BY ALL
"""


def balance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile generation plus exchange with consumption, to catch bad values before they reach totals or a model."""
    return audits.audit_energy_balance(load_feed(spark, data_dir))


BALANCE_GAPS_SQL = f"""
SELECT reading_date, region_code, count(*) AS n_rows, count(gap) AS n_checked, max(gap) AS max_gap_mw,
    avg(gap) AS avg_gap_mw, first(row_id ORDER BY gap DESC, row_id) FILTER (gap IS NOT NULL) AS worst_row_id
FROM (
    SELECT *, abs(consumption_mw::BIGINT - exchange_mw - {sql.format_each(MIX_COLUMNS, "coalesce({}, 0)", " - ")}) AS gap
    FROM feed_readings
)
GROUP BY ALL
"""


def estimate_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and approximate distinct timestamps in all readings, as a cheap check of coverage and duplicates."""
    tables = [load(spark, data_dir) for load in (load_history, load_feed, load_refresh)]
    return estimates.approx_distinct_times(union_readings(tables))
