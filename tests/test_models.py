"""Tests for metrics on known values and for small random forests trained on edge-case data."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import coalesce, col, desc, isnan, lit, when

from gridflow.model import training, validation
from gridflow.model.forest import ForestSettings, fit_forest
from gridflow.model.preparation import PreparedHistory, prepare
from gridflow.model.store import ModelStore
from gridflow.operators.features import to_numeric_table
from gridflow.schema import FEATURES, FORECAST_TIME_FEATURES, LABEL, MEASURES
from gridflow.sources.tables import (
    load_feed,
    load_history,
    load_listed_times,
    load_history_by_year,
)
from gridflow.streaming.replay import replay_table
from gridflow.streaming.runner import AppendOnlyTable
from gridflow.streaming.scoring import score_readings
from gridflow.workspace import create_local_dataframe, session_settings
from tests.comparing import assert_same_rows, to_sorted_rows

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=5, max_depth=4)


def make_predictions_df(spark, **splits):
    rows = [
        (split, float(actual), float(predicted))
        for split, pairs in splits.items()
        for actual, predicted in pairs
    ]
    return create_local_dataframe(
        spark, rows, f"split string, {LABEL} double, prediction double"
    )


@pytest.fixture(scope="module")
def history(spark, awkward_dir):
    return prepare(load_history(spark, awkward_dir))


@pytest.fixture(scope="module")
def model(history):
    return training.fit_on_training_split(history, SMALL_FOREST_SETTINGS)


def collect_predictions(model, df):
    return to_sorted_rows(model.predict(df).select("prediction"))


def test_holdout_rows_do_not_leak_into_training(history, model):
    corrupted_df = history.rows.withColumn(
        LABEL, when(col("split") == "test", -1e9).otherwise(col(LABEL))
    )
    refitted_model = training.fit_on_training_split(
        replace(history, rows=corrupted_df), SMALL_FOREST_SETTINGS
    )
    assert collect_predictions(refitted_model, history.rows) == collect_predictions(
        model, history.rows
    )


def test_predict_needs_no_label_and_imputes_saved_medians(
    spark, awkward_dir, history, model
):
    unimputed_df = to_numeric_table(load_history(spark, awkward_dir)).drop(LABEL)
    assert collect_predictions(model, unimputed_df) == collect_predictions(
        model, history.rows
    )


def test_training_and_scoring_handle_infinite_values(history):
    extreme_values = (
        when(col("hour") < 8, float("-inf"))
        .when(col("hour") > 16, float("inf"))
        .otherwise(1.0)
    )
    df = history.rows.withColumn("tco_wind_pct", extreme_values)
    fitted_model = fit_forest(replace(history, rows=df), settings=SMALL_FOREST_SETTINGS)
    for predictions_df in (fitted_model.predict(df), fitted_model.forecast(df)):
        assert predictions_df.filter(
            col("prediction").isNull() | isnan("prediction")
        ).isEmpty()


def test_forest_is_independent_of_partitioning_and_parallelism(spark):
    df = spark.range(9000).selectExpr(
        "double(id % 24) AS hour", f"double(pmod(hash(id), 999)) AS {LABEL}"
    )
    results = []
    for partitioned_df, parallelism in (
        (df.coalesce(1), 2),
        (df.orderBy(desc(LABEL)).repartition(7), 13),
    ):
        settings = {
            "spark.sql.shuffle.partitions": parallelism,
            "spark.sql.leafNodeDefaultParallelism": parallelism,
        }
        with session_settings(spark, settings):
            fitted_model = fit_forest(
                PreparedHistory(partitioned_df, {LABEL: 0.0, "hour": 0.0}, ("hour",)),
                settings=SMALL_FOREST_SETTINGS,
            )
        results.append(
            (fitted_model.n_partitions, collect_predictions(fitted_model, df.limit(24)))
        )
    assert results[0] == results[1] and results[0][0] == 3


def test_high_cardinality_region_categories_work_before_and_after_saving(
    spark, tmp_path
):
    df = spark.range(22_000).selectExpr(
        "double(id % 1100 * 7) AS region_code",
        f"double(pmod(hash(id % 1100), 10000)) AS {LABEL}",
        "if(id < 16500, 'train', 'test') AS split",
    )
    history = PreparedHistory(df, {LABEL: 0.0, "region_code": 0.0}, ("region_code",))
    fitted_model = training.fit_and_evaluate(
        history, replace(SMALL_FOREST_SETTINGS, region_as_category=True)
    )
    assert all(
        metrics["mae"] < metrics["baseline_mae"] / 5
        for metrics in fitted_model.evaluation.values()
    )

    model_store = ModelStore(spark, str(tmp_path))
    loaded_model = model_store.load(model_store.save(fitted_model))
    assert collect_predictions(loaded_model, df) == collect_predictions(
        fitted_model, df
    )
    unseen_df = create_local_dataframe(
        spark, [(5.0,), (None,), (fitted_model.regions[0],)], "region_code double"
    )
    assert len(set(collect_predictions(loaded_model, unseen_df))) == 1


def test_listed_timestamps_are_excluded_from_training(spark, awkward_dir, tmp_path):
    readings_df = load_history(spark, awkward_dir)
    listed_df = load_listed_times(spark, awkward_dir)
    history = prepare(readings_df, held_out=listed_df)
    listed_counts = Counter(row.ts for row in listed_df.collect())
    rows = history.rows.select("ts", LABEL).collect()
    test_rows = [row for row in rows if row.ts in listed_counts]
    corrupted_df = history.rows.withColumn(
        LABEL, when(col("split") == "test", -1e9).otherwise(col(LABEL))
    )
    model_store = ModelStore(spark, str(tmp_path))
    report = {
        row.split: row
        for row in training.train_on_holdout(
            readings_df, model_store, listed_df, SMALL_FOREST_SETTINGS
        ).collect()
    }

    model = model_store.load()
    scored_labels = [
        row[LABEL] for row in test_rows for _ in range(listed_counts[row.ts])
    ]
    assert (
        model.n_train
        == report["train"].n_rows
        == report["train"].n_scored
        == len(rows) - len(test_rows)
    )
    assert report["test"][1:4] == (
        len({row.ts for row in test_rows}),
        len(test_rows),
        len(scored_labels),
    )
    assert report["test"][4:6] == pytest.approx(
        (fmean(scored_labels), fmean(abs(y - model.mean_label) for y in scored_labels))
    )
    refitted_model = training.fit_on_training_split(
        replace(history, rows=corrupted_df), SMALL_FOREST_SETTINGS
    )
    assert collect_predictions(refitted_model, history.rows) == collect_predictions(
        model, history.rows
    )


def test_sampled_holdout_includes_all_rows_of_sampled_timestamps(spark, awkward_dir):
    df = prepare(load_history(spark, awkward_dir), held_out=9).rows
    timestamp_splits = df.select("ts", "split", "n_scorings").distinct().collect()
    assert len(timestamp_splits) == len({row.ts for row in timestamp_splits})
    assert sum(row.n_scorings for row in timestamp_splits if row.split == "test") == 9


def test_sampled_holdout_is_independent_of_partitioning(spark, awkward_dir):
    readings_df = load_history(spark, awkward_dir)
    first, second = (
        to_sorted_rows(
            prepare(partitioned_df, held_out=40)
            .rows.filter("split = 'test'")
            .select("ts", "n_scorings")
        )
        for partitioned_df in (
            readings_df.repartition(4),
            readings_df.orderBy(desc(LABEL)).repartition(8),
        )
    )
    assert first and first == second


def test_save_replaces_current_model_and_keeps_older_versions_loadable(
    spark, history, model, tmp_path
):
    model_store = ModelStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        model_store.load()
    calendar_model = fit_forest(
        replace(history, features=FORECAST_TIME_FEATURES),
        settings=SMALL_FOREST_SETTINGS,
    )
    assert [model_store.save(calendar_model), model_store.save(model)] == [1, 2]

    loaded_model = ModelStore(spark, str(tmp_path)).load()
    assert replace(loaded_model, pipeline=None) == replace(model, pipeline=None)
    assert collect_predictions(loaded_model, history.rows) == collect_predictions(
        model, history.rows
    )
    model_store.promote(1)
    assert model_store.load().features == FORECAST_TIME_FEATURES
    with pytest.raises(FileNotFoundError):
        model_store.promote(3)


def test_saved_model_loads_in_plain_spark_and_scores_missing_values(
    spark, awkward_dir, history, model, tmp_path
):
    model_store = ModelStore(spark, str(tmp_path))
    model_store.save(model)
    classes = {
        json.loads(part_file.read_text())["class"]
        for part_file in tmp_path.glob("versions/1/**/metadata/part-*")
    }
    assert len(classes) == 4 and all(
        name.startswith("org.apache.spark.ml.") for name in classes
    )

    column_overrides = {
        "wind_mw": coalesce("wind_mw", lit(float("nan"))),
        "hour": col("hour").cast("int"),
    }
    df = (
        to_numeric_table(load_history(spark, awkward_dir))
        .select(*reversed(FEATURES))
        .withColumns(column_overrides)
    )
    scored_df = PipelineModel.load(model_store.pipeline_path()).transform(df)
    assert scored_df.columns == [*df.columns, "prediction"]
    assert_same_rows(scored_df.drop("prediction"), df)
    assert to_sorted_rows(scored_df.select("prediction")) == collect_predictions(
        model, history.rows
    )


def test_partial_save_is_ignored_and_can_be_retried(spark, model, tmp_path):
    (tmp_path / "versions/1/stages").mkdir(parents=True)
    model_store = ModelStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        model_store.pipeline_path(1)
    assert (
        model_store.load(model_store.save(model)).forest.getNumTrees
        == SMALL_FOREST_SETTINGS.n_trees
    )


def test_exceeding_max_categories_raises_before_fitting(history):
    with pytest.raises(ValueError, match="max_categories"):
        fit_forest(
            history,
            settings=replace(
                SMALL_FOREST_SETTINGS, region_as_category=True, max_categories=3
            ),
        )


def test_challenger_is_not_promoted_without_improvement(
    spark, awkward_dir, model, tmp_path
):
    model_store = ModelStore(spark, str(tmp_path))
    model_store.save(model)
    result_df = validation.promote_if_better(
        model_store, model, load_feed(spark, awkward_dir).coalesce(1)
    )
    assert to_sorted_rows(result_df.select("version", "is_current")) == [
        (1, True),
        (2, False),
    ]
    assert model_store.current_version() == 1


def test_streaming_scoring_matches_batch_scoring(spark, awkward_dir, model, tmp_path):
    feed_df = load_feed(spark, awkward_dir)
    table = AppendOnlyTable(spark, str(tmp_path))
    replay_table(
        feed_df, lambda stream_df: table.start(score_readings(stream_df, model))
    )
    assert_same_rows(table.read(), score_readings(feed_df, model))


def test_backtest_does_not_leak_measures_from_test_year(spark, awkward_dir):
    history_by_year = {
        year: df
        for year, df in load_history_by_year(spark, awkward_dir).items()
        if year < 2022
    }
    modified_by_year = {
        **history_by_year,
        2021: history_by_year[2021].withColumns(
            {name: lit(5) for name in MEASURES[1:]}
        ),
    }
    assert_same_rows(
        validation.backtest(modified_by_year, SMALL_FOREST_SETTINGS),
        validation.backtest(history_by_year, SMALL_FOREST_SETTINGS),
    )
