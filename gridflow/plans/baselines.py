"""Baseline predictions and model inputs that do not require a trained random forest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridflow.model import forecast, metrics
from gridflow.model.baseline import HourlyMeans
from gridflow.model.preparation import column_means
from gridflow.operators.features import (
    fill_nulls,
    filter_measured_readings,
    to_numeric_table,
)
from gridflow.operators.medians import collect_medians
from gridflow.operators.sampling import TRAIN, holdout_split_label
from gridflow.plans import sql_parts as sql
from gridflow.schema import FEATURES, FORECAST_TIME_FEATURES, LABEL
from gridflow.sources.tables import load_history, load_forecast_requests


def _score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = filter_measured_readings(load_history(spark, data_dir)).select(
        holdout_split_label(), "region_code", "ts", LABEL
    )
    return HourlyMeans(readings.filter(col("split") == TRAIN)).predict(readings)


_SCORED_CTE = f"""{sql.HISTORY_CTE}, scored AS (
    SELECT split, consumption_mw::DOUBLE AS actual,
        coalesce(
            avg(consumption_mw) FILTER (split = 'train') OVER (PARTITION BY region_code, hour),
            avg(consumption_mw) FILTER (split = 'train') OVER ()
        ) AS prediction
    FROM history WHERE {sql.IS_MEASURED}
)"""


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-split error metrics for the region-and-hour mean, the baseline for evaluating the random forest."""
    return metrics.regression_metrics(_score_history(spark, data_dir))


BASELINE_ERRORS_SQL = f"""
WITH {_SCORED_CTE}
SELECT split, count(*) AS n_rows, min(actual) AS min_actual, max(actual) AS max_actual,
    avg(abs(actual - prediction)) AS mae, avg((actual - prediction) ** 2) AS mse,
    CASE WHEN n_rows < 2 THEN NULL WHEN min_actual = max_actual THEN (mse = 0)::DOUBLE
        ELSE 1 - mse / var_pop(actual) END AS r2
FROM scored GROUP BY split
"""


def baseline_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual consumption with the region-and-hour mean in 20 equal-width bins per split."""
    return metrics.actual_vs_predicted(_score_history(spark, data_dir))


BASELINE_BANDS_SQL = f"""
WITH {_SCORED_CTE}
SELECT split, if(low = high, 1, least(20, 1 + floor(20 * (actual - low) / (high - low))))::INT AS bin,
    count(*) AS n_rows, avg(actual) AS mean_actual, avg(prediction) AS mean_predicted
FROM scored JOIN (SELECT split, min(actual) AS low, max(actual) AS high FROM scored GROUP BY split) USING (split)
GROUP BY ALL
"""


def baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each requested region and day as the sum of 24 hourly means computed over the full history."""
    requested_days = forecast.requested_days(
        load_forecast_requests(spark, data_dir)
    ).drop("n_requests")
    return HourlyMeans(
        filter_measured_readings(load_history(spark, data_dir))
    ).forecast_days(requested_days)


_REQUESTED_HOURS_CTE = f"{sql.REQUESTED_CTE}, hours AS (SELECT *, unnest(range(24))::INT AS hour FROM requested)"
BASELINE_FORECASTS_SQL = f"""
WITH {sql.HISTORY_CTE}, {_REQUESTED_HOURS_CTE}, used AS (FROM history WHERE {sql.IS_MEASURED})
SELECT region_code, forecast_date, sum(coalesce(mean, (SELECT avg(consumption_mw) FROM used))) AS total_prediction,
    (count(*) - count(mean))::INT AS n_fallback_hours
FROM hours LEFT JOIN (SELECT region_code, hour, avg(consumption_mw) AS mean FROM used GROUP BY ALL)
    USING (region_code, hour)
GROUP BY ALL
"""


def _compute_training_means(spark: SparkSession, data_dir: str) -> DataFrame:
    history = to_numeric_table(
        load_history(spark, data_dir), keep=[holdout_split_label()]
    )
    return column_means(
        fill_nulls(history, collect_medians(history, FEATURES)).filter(
            col("split") == TRAIN
        ),
        FEATURES,
    )


def feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean over the imputed training rows, used for measurements unknown at forecast time."""
    means = _compute_training_means(spark, data_dir).unpivot(
        "n_rows", list(FEATURES), "feature", "mean"
    )
    return means.select("feature", "n_rows", "mean")


FEATURE_MEANS_SQL = f"""
WITH {sql.PREPARED_CTE}
SELECT feature, count(*) AS n_rows, avg(value) AS mean
FROM prepared UNPIVOT INCLUDE NULLS (value FOR feature IN ({sql.format_each(FEATURES)})) WHERE split = 'train' GROUP BY ALL
"""


def future_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 24 hourly feature rows that a model needs for each requested region and day."""
    means = _compute_training_means(spark, data_dir).first().asDict()
    return forecast.future_features(
        forecast.requested_days(load_forecast_requests(spark, data_dir)), means
    )


_TRAINING_MEAN_EXPRS = sql.format_each(
    (name for name in FEATURES if name not in FORECAST_TIME_FEATURES),
    "(SELECT avg({0}) FROM prepared WHERE split = 'train') AS {0}",
)
FUTURE_FEATURES_SQL = f"""
WITH {sql.PREPARED_CTE}, {_REQUESTED_HOURS_CTE}
SELECT ts, region_code, {_TRAINING_MEAN_EXPRS}, {sql.CALENDAR_EXPRS}
FROM (SELECT region_code, forecast_date + to_hours(hour) AS ts FROM hours)
"""
