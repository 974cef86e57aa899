"""Out-of-sample evaluation of random forest models on later years, held-out years and the live feed."""

from collections.abc import Mapping, Sequence
from functools import reduce
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, struct

from gridflow.model.forest import (
    ConsumptionModel,
    ForestSettings,
    fit_forest,
    fit_forests,
)
from gridflow.model.metrics import absolute_error
from gridflow.model.preparation import prepare
from gridflow.model.store import ModelStore
from gridflow.operators.features import (
    union_readings,
    union_years,
    filter_measured_readings,
    to_numeric_table,
    with_calendar,
)
from gridflow.operators.rollups import row_count
from gridflow.schema import LABEL
from gridflow.workspace import create_local_dataframe


def backtest(
    dfs_by_year: Mapping[int, DataFrame], settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Compute forecast error per year and region, training on all earlier years and forecasting without measurements."""

    def evaluate_year(test_year: int) -> DataFrame:
        train_df = union_readings(
            [df for year, df in dfs_by_year.items() if year < test_year]
        )
        model = fit_forest(prepare(train_df, skip_empty=True), settings=settings)
        forecasts_df = model.forecast(
            with_calendar(filter_measured_readings(dfs_by_year[test_year]))
        )
        return forecasts_df.groupBy(
            lit(test_year).alias("test_year"), "region_code"
        ).agg(
            row_count(),
            avg(LABEL).alias("mean_actual"),
            absolute_error(model.mean_label).alias("baseline_mae"),
            avg("prediction").alias("mean_forecast"),
            absolute_error().alias("forecast_mae"),
        )

    return reduce(DataFrame.union, map(evaluate_year, sorted(dfs_by_year)[1:]))


def _score_models(
    models: Mapping[int, ConsumptionModel], df: DataFrame
) -> dict[int, tuple]:
    """Return (row count, baseline MAE, MAE) per model in one pass. The baseline predicts the mean training label."""
    metric_exprs = []
    for model_id, model in models.items():
        df = model.predict(df, f"prediction_{model_id}")
        metric_exprs.append(
            struct(
                row_count(),
                absolute_error(model.mean_label),
                absolute_error(f"prediction_{model_id}"),
            )
        )
    return dict(zip(models, map(tuple, df.agg(*metric_exprs).first())))


def tune_depth(
    dfs_by_year: Mapping[int, DataFrame],
    depths: Sequence[int] = (4, 8),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Select the depth with the lowest mean MAE by leave-one-year-out cross-validation. Ties go to the smaller depth."""
    history = prepare(union_years(dfs_by_year), keep=["source_year"])
    fold_metrics = {}
    for year in dfs_by_year:
        models = fit_forests(history, depths, f"source_year != {year}", settings)
        for depth, score in _score_models(
            models, history.rows.filter(col("source_year") == year)
        ).items():
            fold_metrics[depth, year] = (models[depth].n_train, *score)

    mean_mae = {
        depth: fmean(
            mae
            for year in dfs_by_year
            if (mae := fold_metrics[depth, year][-1]) is not None
        )
        for depth in depths
    }
    best_depth = min(depths, key=lambda depth: (mean_mae[depth], depth))
    return create_local_dataframe(
        history.rows.sparkSession,
        [
            (depth, year, *metrics, mean_mae[depth], depth == best_depth)
            for (depth, year), metrics in fold_metrics.items()
        ],
        "max_depth int, held_out_year int, n_train bigint, n_test bigint, baseline_mae double, mae double, "
        "mean_mae double, chosen boolean",
    )


def promote_if_better(
    model_store: ModelStore, challenger: ConsumptionModel, feed_df: DataFrame
) -> DataFrame:
    """Save the challenger model and promote it if its MAE on the feed is lower than the current model's."""
    champion_version = model_store.current_version()
    models_by_version = {champion_version: model_store.load()}
    challenger_version = model_store.save(challenger, make_current=False)
    models_by_version[challenger_version] = challenger

    labeled_df = to_numeric_table(feed_df.filter(col(LABEL).isNotNull()))
    scores = _score_models(models_by_version, labeled_df)
    (n_scored, _, champion_mae), (_, _, challenger_mae) = (
        scores[champion_version],
        scores[challenger_version],
    )
    if n_scored and challenger_mae < champion_mae:
        model_store.promote(challenger_version)
    current_version = model_store.current_version()
    return create_local_dataframe(
        feed_df.sparkSession,
        [
            (version, model.n_train, *scores[version], version == current_version)
            for version, model in models_by_version.items()
        ],
        "version int, n_train bigint, n_scored bigint, baseline_mae double, mae double, is_current boolean",
    )
