"""The training job: fit a forest on historical readings, evaluate and save it, and produce a forecast."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    explode,
    format_string,
    lit,
    sequence,
    struct,
)

from gridflow.model.deep_forest import DeepForest, DeepSettings, fit_deep_forest
from gridflow.model.forecast import REQUEST_SCHEMA, daily_forecast
from gridflow.model.forest import (
    ConsumptionModel,
    Forecaster,
    ForestSettings,
    fit_forest,
)
from gridflow.model.metrics import regression_metrics
from gridflow.model.preparation import N_SCORINGS, Holdout, PreparedHistory, prepare
from gridflow.model.store import ModelStore
from gridflow.operators.features import to_numeric_table
from gridflow.operators.rollups import row_count
from gridflow.operators.sampling import (
    DEFAULT_SAMPLE_SIZE,
    TEST,
    TRAIN,
    holdout_split_label,
)
from gridflow.schema import LABEL
from gridflow.workspace import create_local_dataframe

_EVALUATION_SCHEMA = (
    "split string, n_rows bigint, min_actual double, max_actual double, baseline_mae double, mae double, mse double, "
    "r2 double"
)


def fit_on_training_split(
    history: PreparedHistory, settings: ForestSettings = ForestSettings()
) -> ConsumptionModel:
    return fit_forest(history, f"split = '{TRAIN}'", settings)


def train(
    readings: DataFrame, settings: ForestSettings = ForestSettings()
) -> ConsumptionModel:
    """Prepare the readings and fit a forest on the training split."""
    return fit_on_training_split(prepare(readings), settings)


def evaluate_splits(model: Forecaster, history: PreparedHistory) -> DataFrame:
    """Compute regression metrics for each split, weighting rows by `n_scorings` if present."""
    scored_df = model.predict(history.rows)
    if N_SCORINGS in scored_df.columns:
        scored_df = scored_df.withColumn(
            "_scoring", explode(sequence(lit(1), N_SCORINGS))
        )
    return regression_metrics(scored_df, baseline=model.mean_label)


def fit_and_evaluate(
    history: PreparedHistory, settings: ForestSettings = ForestSettings()
) -> ConsumptionModel:
    """Fit on the training split and record the metrics for both splits in the model."""
    model = fit_on_training_split(history, settings)
    return replace(
        model,
        evaluation={
            row["split"]: row.asDict()
            for row in evaluate_splits(model, history).collect()
        },
    )


def fit_deep_on_training_split(
    history: PreparedHistory, folder: str, settings: DeepSettings = DeepSettings()
) -> DeepForest:
    return fit_deep_forest(history, folder, f"split = '{TRAIN}'", settings)


def compare_bounded_and_deep_forests(
    history: PreparedHistory, bounded: ConsumptionModel, deep: DeepForest
) -> DataFrame:
    """Report the depth, node count and per-split metrics of both forests."""

    def build_report(
        forest_type: str, model: Forecaster, max_depth: int, n_nodes: int
    ) -> DataFrame:
        metadata_exprs = [
            f"'{forest_type}' AS forest",
            f"{max_depth} AS max_depth",
            f"{n_nodes}L AS n_nodes",
        ]
        return evaluate_splits(model, history).selectExpr(
            *metadata_exprs, "split", "n_rows", "mae", "mse", "r2"
        )

    bounded_size = (
        max(tree.depth for tree in bounded.forest.trees),
        bounded.forest.totalNumNodes,
    )
    return build_report("bounded", bounded, *bounded_size).union(
        build_report("deep", deep, *deep.size().first())
    )


def train_and_evaluate(
    readings: DataFrame,
    settings: ForestSettings = ForestSettings(),
    held_out: Holdout = None,
) -> ConsumptionModel:
    """Like `train`, but accepts any holdout and records the metrics for both splits in the model."""
    return fit_and_evaluate(prepare(readings, held_out=held_out), settings)


def train_on_holdout(
    readings: DataFrame,
    model_store: ModelStore,
    held_out: DataFrame | int = DEFAULT_SAMPLE_SIZE,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and save a model, and return the size and metrics of each split.

    `held_out` is either a DataFrame of timestamps to hold out or the number of rows to sample them from.
    """
    history = prepare(readings, held_out=held_out)
    model = fit_and_evaluate(history, settings)
    model_store.save(model)
    weight = col(N_SCORINGS)
    split_stats_df = history.rows.groupBy("split").agg(
        count_distinct(struct("ts")).alias("n_times"),
        row_count(),
        F.sum(weight).alias("n_scored"),
        (F.sum(weight * col(LABEL)) / F.sum(weight)).alias("mean_actual"),
    )
    metrics_df = evaluation_table(readings.sparkSession, model).select(
        "split", "baseline_mae", "mae", "mse", "r2"
    )
    return split_stats_df.join(metrics_df, "split")


def evaluation_table(spark: SparkSession, model: ConsumptionModel) -> DataFrame:
    """Return the metrics recorded in a model, one row per split."""
    return create_local_dataframe(
        spark,
        [tuple(metrics.values()) for metrics in model.evaluation.values()],
        _EVALUATION_SCHEMA,
    )


def forecast_before_and_after_saving(
    spark: SparkSession,
    model: ConsumptionModel,
    model_store: ModelStore,
    region_code: int,
    day: date,
) -> DataFrame:
    """Forecast one day with an evaluated model, then save and reload the model and repeat the forecast."""
    request_df = create_local_dataframe(spark, [(region_code, day)], REQUEST_SCHEMA)

    def summarize_forecast(stage: str, stage_model: ConsumptionModel) -> DataFrame:
        test_metrics = stage_model.evaluation.get(TEST, {})
        return daily_forecast(stage_model, request_df).select(
            lit(stage).alias("stage"),
            *request_df.columns,
            lit(stage_model.n_train).cast("bigint").alias("n_train"),
            lit(test_metrics.get("n_rows", 0)).cast("bigint").alias("n_test"),
            "n_hours",
            lit(test_metrics.get("mae")).cast("double").alias("test_mae"),
            "total_prediction",
            format_string("%.2f", "total_prediction").alias("total_text"),
        )

    return summarize_forecast("trained", model).union(
        summarize_forecast("reloaded", model_store.load(model_store.save(model)))
    )


def compare_with_saved(
    readings: DataFrame, model: ConsumptionModel, loaded_model: ConsumptionModel
) -> DataFrame:
    """Compare the predictions of a model and its reloaded copy per split. Each imputes with its own medians."""
    scored_df = loaded_model.predict(
        model.predict(
            to_numeric_table(readings, keep=[holdout_split_label()]), "trained"
        ),
        "loaded",
    )
    trained_prediction = col("trained")
    return scored_df.groupBy("split").agg(
        row_count(),
        lit(loaded_model.forest.getNumTrees).alias("n_trees"),
        lit(loaded_model.forest.numFeatures).alias("n_features"),
        count_if(
            F.abs(trained_prediction - col("loaded")) > 1e-9 * F.abs(trained_prediction)
        ).alias("n_different"),
        avg(trained_prediction).alias("mean_trained"),
        avg("loaded").alias("mean_loaded"),
    )
