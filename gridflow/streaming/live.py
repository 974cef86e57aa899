"""Streaming aggregates for live dashboards. Publish them with `RunningResult`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, struct

from gridflow.functions.timestamps import parse_date
from gridflow.model.forecast import REQUEST
from gridflow.operators.features import filter_measured_readings
from gridflow.operators.rollups import row_count
from gridflow.schema import LABEL, SUM_COLUMNS


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest measured reading for each region, breaking timestamp ties by last arrival (`row_id`)."""
    return (
        filter_measured_readings(readings)
        .groupBy("region_code")
        .agg(F.max(struct("ts", "row_id", *SUM_COLUMNS)).alias("latest"), row_count())
        .select("region_code", "latest.*", "n_rows")
    )


def aggregate_daily_actuals(
    readings: DataFrame, forecast_requests: DataFrame
) -> DataFrame:
    """Return the running count and mean of reported consumption for the requested regions and days only."""
    return (
        readings.withColumn("forecast_date", parse_date(col("reading_date")))
        .dropna(subset=["region_code", LABEL])
        .join(forecast_requests.select(*REQUEST), list(REQUEST), "left_semi")
        .groupBy(*REQUEST)
        .agg(row_count("n_readings"), avg(LABEL).alias("actual_avg_mw"))
    )


def join_actuals_to_forecasts(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Left-join each daily forecast, averaged over its hours, to that day's row from `aggregate_daily_actuals`."""
    forecast_avg = col("total_prediction") / col("n_hours")
    return forecasts.join(actuals, list(REQUEST), "left").select(
        *REQUEST,
        coalesce("n_readings", lit(0)).alias("n_readings"),
        "actual_avg_mw",
        forecast_avg.alias("forecast_avg_mw"),
        (forecast_avg - col("actual_avg_mw")).alias("error_mw"),
    )
