"""Reports on regional electricity consumption and generation."""

from pyspark.sql import DataFrame, SparkSession

from gridflow.operators import estimates, profiles
from gridflow.operators.features import union_readings
from gridflow.plans import sql_parts as sql
from gridflow.sources.tables import load_feed, load_history


def monthly_mix_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each energy source's share of generation per region and month."""
    return profiles.compute_monthly_mix_shares(load_history(spark, data_dir))


MONTHLY_MIX_SHARES_SQL = f"""
WITH {sql.HISTORY_CTE}, months AS (
    SELECT region_code, year, month, {sql.format_each(profiles.ENERGY_SOURCES, "sum({0}_mw)::BIGINT AS {0}")}
    FROM history WHERE {sql.HAS_REGION_AND_TS} GROUP BY ALL
)
SELECT *, total_mw / nullif(sum(total_mw) OVER (PARTITION BY region_code, year, month), 0) AS share
FROM months UNPIVOT INCLUDE NULLS (total_mw FOR source IN ({sql.format_each(profiles.ENERGY_SOURCES)}))
"""


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's mean monthly consumption with the same month of the previous year."""
    return profiles.compute_year_over_year(load_history(spark, data_dir))


YEAR_OVER_YEAR_SQL = f"""
WITH {sql.HISTORY_CTE}, months AS (
    SELECT region_code, year, month, count(*) AS n_rows, avg(consumption_mw) AS avg_consumption_mw
    FROM history WHERE {sql.IS_MEASURED} GROUP BY ALL
)
SELECT this.*, past.avg_consumption_mw AS previous_avg_mw, this.avg_consumption_mw / nullif(previous_avg_mw, 0) AS ratio
FROM months AS this LEFT JOIN months AS past
    ON past.region_code = this.region_code AND past.month = this.month AND past.year = this.year - 1
"""


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's weekly load profile: consumption statistics by day of week and hour."""
    return profiles.compute_weekly_profile(load_history(spark, data_dir))


WEEKLY_PROFILE_SQL = f"""
WITH {sql.HISTORY_CTE}
SELECT region_code, day_of_week, hour, count(*) AS n_rows, avg(consumption_mw) AS avg_mw,
    median(consumption_mw::DOUBLE) AS median_mw, min(consumption_mw) AS min_mw, max(consumption_mw) AS max_mw
FROM history WHERE {sql.IS_MEASURED} GROUP BY ALL
"""


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's daily consumption in MWh and peak load, deduplicating readings per 15-minute interval."""
    return profiles.compute_daily_energy(load_feed(spark, data_dir))


_LATEST_MEASURED_CTE = f"""{sql.FEED_CTE}, counted AS (
    FROM feed WHERE {sql.IS_MEASURED} QUALIFY row_id = max(row_id) OVER (PARTITION BY region_code, ts)
)"""
DAILY_ENERGY_SQL = f"""
WITH {_LATEST_MEASURED_CTE}
SELECT region_code, ts::DATE AS reading_day, count(*) AS n_slots, sum(consumption_mw) / 4 AS consumption_mwh,
    max(consumption_mw) AS peak_mw, first(ts ORDER BY consumption_mw DESC, ts) AS peak_ts
FROM counted GROUP BY ALL
"""


def total_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum consumption and generation by source across all regions for each timestamp."""
    return profiles.compute_total_load_curve(load_feed(spark, data_dir))


TOTAL_LOAD_CURVE_SQL = f"WITH {_LATEST_MEASURED_CTE} SELECT ts, count(*) AS n_regions, {sql.TOTAL_AGGS} FROM counted GROUP BY ALL"


def estimate_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each region's low, typical and peak load quantiles over the historical data and feed combined."""
    return estimates.approx_load_quantiles(
        union_readings([load_history(spark, data_dir), load_feed(spark, data_dir)])
    )
