"""Jobs that train, evaluate and apply the random forest consumption model. Each job trains its own model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, hour
from pyspark.sql.streaming import StreamingQuery

from gridflow.model import forecast, metrics, training, validation
from gridflow.model.forest import ConsumptionModel, ForestSettings, fit_forest
from gridflow.model.preparation import prepare
from gridflow.model.store import ModelStore
from gridflow.operators.features import to_numeric_table
from gridflow.operators.medians import compute_column_medians
from gridflow.operators.rollups import row_count
from gridflow.operators.sampling import TEST
from gridflow.plans import sql_parts as sql
from gridflow.schema import FEATURES, FORECAST_TIME_FEATURES, LABEL
from gridflow.sources.tables import (
    HISTORY_YEARS,
    load_feed,
    load_history,
    load_listed_times,
    load_forecast_requests,
    load_history_by_year,
)
from gridflow.streaming import live, scoring
from gridflow.streaming.monitor import RunningResult
from gridflow.streaming.replay import replay_table
from gridflow.streaming.runner import AppendOnlyTable
from gridflow.workspace import new_output_path, store


def _save_and_reload(
    spark: SparkSession, model: ConsumptionModel, output_dir: str
) -> ConsumptionModel:
    model_store = ModelStore(spark, f"{output_dir}/model")
    return model_store.load(model_store.save(model))


def _score_history(
    spark: SparkSession, data_dir: str, keep: Sequence[Column] = ()
) -> DataFrame:
    prepared = prepare(load_history(spark, data_dir), keep)
    return training.fit_on_training_split(prepared).predict(prepared.rows)


def train_and_evaluate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the model on historical data, save it, and return error metrics for the train and test splits."""
    model = training.train_and_evaluate(load_history(spark, data_dir))
    ModelStore(spark, output or new_output_path(spark, "model")).save(model)
    return training.evaluation_table(spark, model)


def train_without_listed_times(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the model with the listed timestamps held out, and return each split's size and error metrics."""
    model_store = ModelStore(spark, output or new_output_path(spark, "model"))
    return training.train_on_holdout(
        load_history(spark, data_dir), model_store, load_listed_times(spark, data_dir)
    )


def run_forecast_pipeline(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    region_code: int = forecast.DEFAULT_REGION,
    day: date = forecast.DEFAULT_DAY,
) -> DataFrame:
    """Train and evaluate the model, then forecast one region and day before and after saving and reloading it."""
    model = training.train_and_evaluate(load_history(spark, data_dir))
    model_store = ModelStore(spark, output or new_output_path(spark, "model"))
    return training.forecast_before_and_after_saving(
        spark, model, model_store, region_code, day
    )


def forecast_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast total consumption for each requested region and day with the saved model, and write the results."""
    output = output or new_output_path(spark, "forecasts")
    model = _save_and_reload(
        spark, training.train(load_history(spark, data_dir)), output
    )
    requests_df = forecast.requested_days(load_forecast_requests(spark, data_dir))
    return store(forecast.daily_forecast(model, requests_df), f"{output}/forecasts")


def forecast_hourly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly consumption for each requested region and day."""
    requests_df = forecast.requested_days(load_forecast_requests(spark, data_dir))
    return forecast.hourly_forecast(
        training.train(load_history(spark, data_dir)), requests_df
    )


def predict_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's prediction for every row in the train and test splits."""
    return _score_history(spark, data_dir).select(
        "split", "ts", "region_code", LABEL, "prediction"
    )


def verify_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the model over an older one, reload it, and count rows where in-memory and reloaded predictions differ."""
    history_df = load_history(spark, data_dir)
    output = output or new_output_path(spark, "check")
    prepared = prepare(history_df)
    previous_model = training.fit_on_training_split(
        prepared, ForestSettings(n_trees=1, max_depth=1)
    )
    ModelStore(spark, f"{output}/model").save(previous_model)
    model = training.fit_on_training_split(prepared)
    return training.compare_with_saved(
        history_df, model, _save_and_reload(spark, model, output)
    )


def compute_prediction_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted consumption in 20 bands per split to show where the model over- or underpredicts."""
    return metrics.actual_vs_predicted(_score_history(spark, data_dir))


def compute_errors_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test error metrics by region and hour of day. Rows with a null region are grouped separately."""
    predictions_df = _score_history(
        spark, data_dir, keep=[col("region_code").alias("own_region")]
    )
    return (
        predictions_df.filter(col("split") == TEST)
        .groupBy(col("own_region").alias("region_code"), hour("ts").alias("hour"))
        .agg(row_count(), *metrics.means(), *metrics.errors())
    )


def rank_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance to show how much the model relies on measures unavailable at forecast time."""
    return training.train(load_history(spark, data_dir)).importances(spark)


def evaluate_calendar_only_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a model trained only on region and calendar features, the inputs available at forecast time."""
    prepared = prepare(load_history(spark, data_dir), features=FORECAST_TIME_FEATURES)
    model = training.fit_and_evaluate(prepared, ForestSettings(region_as_category=True))
    return training.evaluation_table(spark, model).select(
        "split", "n_rows", "baseline_mae", "mae", "mse"
    )


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest, evaluating each year with a model trained on the preceding years."""
    return validation.backtest(load_history_by_year(spark, data_dir))


def tune_max_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the maximum tree depth using leave-one-year-out cross-validation."""
    return validation.tune_depth(load_history_by_year(spark, data_dir))


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train models with and without the latest year, and promote the one that performs better on the feed."""
    model_store = ModelStore(spark, output or new_output_path(spark, "models"))
    model_store.save(
        fit_forest(prepare(load_history(spark, data_dir, HISTORY_YEARS[:-1])))
    )
    return validation.promote_if_better(
        model_store,
        fit_forest(prepare(load_history(spark, data_dir))),
        load_feed(spark, data_dir),
    )


def streamed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a feature table, imputing nulls with the saved historical medians."""
    output_dir = new_output_path(spark, "features")
    medians_df = store(
        compute_column_medians(
            to_numeric_table(load_history(spark, data_dir)), FEATURES
        ),
        f"{output_dir}/medians",
    )
    medians = dict(medians_df.select("column_name", "median").collect())
    sink = AppendOnlyTable(spark, output_dir)
    feed_df = load_feed(spark, data_dir).select(*scoring.SCORING_INPUT_COLUMNS)
    replay_table(
        feed_df,
        lambda stream_df: sink.start(scoring.build_features(stream_df, medians)),
    )
    return sink.read()


STREAMED_FEATURES_SQL = f"""
WITH {sql.NUMERIC_HISTORY_CTE}, {sql.FEED_CTE}, arrived AS (SELECT row_id, ts, {sql.NUMERIC_EXPRS} FROM feed)
SELECT row_id, ts, {sql.impute_medians_sql(FEATURES)}, {sql.format_each(FEATURES, "(arrived.{} IS NULL)::INT", " + ")} AS n_missing
FROM arrived
"""


def score_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the streamed feed with the saved model, returning each reading's predicted consumption and residual."""
    output_dir = new_output_path(spark, "scores")
    model = _save_and_reload(
        spark, training.train(load_history(spark, data_dir)), output_dir
    )
    sink = AppendOnlyTable(spark, output_dir)
    feed_df = load_feed(spark, data_dir).select(*scoring.SCORING_INPUT_COLUMNS)
    replay_table(
        feed_df, lambda stream_df: sink.start(scoring.score_readings(stream_df, model))
    )
    return sink.read()


def track_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each requested forecast with actual consumption from the feed, publishing after every micro-batch."""
    output_dir = new_output_path(spark, "tracked")
    forecasts_df = forecast_requests(spark, data_dir, output_dir)
    sink = RunningResult(spark, output_dir)

    def start_query(stream_df: DataFrame) -> StreamingQuery:
        actuals_df = live.aggregate_daily_actuals(stream_df, forecasts_df)
        return sink.start(
            actuals_df,
            lambda snapshot_df: live.join_actuals_to_forecasts(
                snapshot_df, forecasts_df
            ),
        )

    replay_table(
        load_feed(spark, data_dir), start_query, ["region_code", "reading_date", LABEL]
    )
    return sink.read()
