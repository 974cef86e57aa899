"""Test the random forest jobs with full-size models. With no SQL equivalent, they must beat a mean baseline on held-out rows."""

import statistics
from collections import defaultdict

import pytest

from gridflow.model.store import ModelStore
from gridflow.plans import forests
from gridflow.plans import sql_parts as sql
from gridflow.schema import FEATURES, FORECAST_TIME_FEATURES
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def prepared(tiny_dir):
    return run_sql(
        tiny_dir,
        f"WITH {sql.PREPARED_CTE} SELECT split, ts, region_code, consumption_mw FROM prepared",
    )


@pytest.fixture(scope="module")
def labels(prepared):
    labels_by_split = defaultdict(list)
    for row in prepared.to_pylist():
        labels_by_split[row["split"]].append(row["consumption_mw"])
    return labels_by_split


@pytest.fixture(scope="module")
def baseline_mae(labels):
    train_mean = statistics.fmean(labels["train"])
    return {
        split: statistics.fmean(abs(label - train_mean) for label in values)
        for split, values in labels.items()
    }


@pytest.fixture(scope="module")
def requested(tiny_dir):
    rows = run_sql(
        tiny_dir,
        "SELECT *, count(*) FROM forecast_requests WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL",
    )
    return {
        (region, day): count
        for region, day, count in zip(*(column.to_pylist() for column in rows.columns))
    }


def is_in_label_range(value, labels):
    return min(labels["train"]) <= value <= max(labels["train"])


def assert_beats_mean_baseline(metrics, labels, baseline_mae):
    assert {row["split"]: row["n_rows"] for row in metrics} == {
        split: len(values) for split, values in labels.items()
    }
    for row in metrics:
        assert row["baseline_mae"] == pytest.approx(baseline_mae[row["split"]])
        assert row["mae"] < row["baseline_mae"]
        assert row["mae"] ** 2 <= row["mse"]


def test_train_and_evaluate(spark, tiny_dir, labels, baseline_mae, tmp_path):
    metrics = forests.train_and_evaluate(spark, tiny_dir, str(tmp_path)).collect()
    assert_beats_mean_baseline(metrics, labels, baseline_mae)
    for row in metrics:
        values = labels[row["split"]]
        assert (row["min_actual"], row["max_actual"]) == (min(values), max(values))
        assert row["r2"] == pytest.approx(1 - row["mse"] / statistics.pvariance(values))
    saved_model = ModelStore(spark, str(tmp_path)).load()
    assert (saved_model.features, saved_model.forest.getNumTrees) == (FEATURES, 100)


def test_calendar_only_model_beats_baseline(spark, tiny_dir, labels, baseline_mae):
    assert_beats_mean_baseline(
        forests.evaluate_calendar_only_model(spark, tiny_dir).collect(),
        labels,
        baseline_mae,
    )


def test_listed_times_are_held_out(spark, sample_dir):
    rows = forests.train_without_listed_times(spark, sample_dir).collect()
    assert {row["split"] for row in rows} == {"train", "test"}
    assert all(
        row["mae"] < row["baseline_mae"] and row["mae"] ** 2 <= row["mse"]
        for row in rows
    )
    assert all(row["n_times"] <= row["n_rows"] <= row["n_scored"] for row in rows)


def test_predict_history(spark, tiny_dir, prepared, labels, baseline_mae):
    predictions = forests.predict_history(spark, tiny_dir).toArrow()
    assert_same_rows(predictions.drop_columns("prediction"), prepared)
    rows = predictions.to_pylist()
    assert all(is_in_label_range(row["prediction"], labels) for row in rows)
    for split, baseline in baseline_mae.items():
        errors = [
            abs(row["prediction"] - row["consumption_mw"])
            for row in rows
            if row["split"] == split
        ]
        assert statistics.fmean(errors) < baseline


def test_run_forecast_pipeline(spark, tiny_dir, labels):
    stages = {
        row["stage"]: row
        for row in forests.run_forecast_pipeline(spark, tiny_dir).collect()
    }
    trained = stages["trained"]
    assert trained[1:] == stages["reloaded"][1:]
    assert (trained["n_train"], trained["n_test"]) == (
        len(labels["train"]),
        len(labels["test"]),
    )
    assert trained["n_hours"] == 24
    assert is_in_label_range(trained["total_prediction"] / 24, labels)
    assert trained["total_text"] == f"{trained['total_prediction']:.2f}"


def test_daily_and_hourly_forecasts_agree(spark, tiny_dir, labels, requested):
    daily_forecasts = {
        row[:2]: row for row in forests.forecast_requests(spark, tiny_dir).collect()
    }
    assert {key: row["n_requests"] for key, row in daily_forecasts.items()} == requested
    hourly_forecasts = forests.forecast_hourly_consumption(spark, tiny_dir).collect()
    assert sorted(row[:3] for row in hourly_forecasts) == sorted(
        (*key, hour) for key in requested for hour in range(24)
    )
    for row in hourly_forecasts:
        assert is_in_label_range(row["prediction"], labels)
        assert row["day_of_week"] == row["forecast_date"].weekday()
        assert row["daily_total"] == pytest.approx(
            daily_forecasts[row[:2]]["total_prediction"]
        )


def test_verify_saved_model(spark, tiny_dir, labels):
    for row in forests.verify_saved_model(spark, tiny_dir).collect():
        assert row[1:5] == (len(labels[row["split"]]), 100, 28, 0)
        assert row["mean_loaded"] == pytest.approx(row["mean_trained"])


def test_prediction_bands(spark, tiny_dir, labels):
    bands = forests.compute_prediction_bands(spark, tiny_dir).collect()
    for split, values in labels.items():
        weighted_bands = [
            row for row in bands if row["split"] == split for _ in range(row["n_rows"])
        ]
        assert len(weighted_bands) == len(values)
        actual, predicted = (
            [row[name] for row in weighted_bands]
            for name in ("mean_actual", "mean_predicted")
        )
        assert statistics.correlation(actual, predicted) > 0


def test_errors_by_region(spark, tiny_dir, baseline_mae):
    errors = forests.compute_errors_by_region(spark, tiny_dir).toArrow()
    expected_sql = f"WITH {sql.HISTORY_CTE} SELECT region_code, hour, count(*) FROM history WHERE split = 'test' GROUP BY ALL"
    assert_same_rows(
        errors.select(["region_code", "hour", "n_rows"]),
        run_sql(tiny_dir, expected_sql),
    )
    assert (
        statistics.fmean(errors["mae"].to_pylist(), errors["n_rows"].to_pylist())
        < baseline_mae["test"]
    )


def test_feature_importances(spark, tiny_dir):
    ranked = (
        forests.rank_feature_importances(spark, tiny_dir)
        .orderBy("importance_rank")
        .collect()
    )
    assert sorted(row["feature"] for row in ranked) == sorted(FEATURES)
    assert {row["feature"] for row in ranked if row["known_ahead"]} == set(
        FORECAST_TIME_FEATURES
    )
    assert ranked == sorted(
        ranked, key=lambda row: (-row["importance"], row["feature"])
    )
    assert sum(row["importance"] for row in ranked) == pytest.approx(1)


def test_backtest(spark, tiny_dir):
    result = forests.backtest(spark, tiny_dir).toArrow()
    expected_sql = f"""WITH {sql.HISTORY_CTE}
        SELECT source_year, region_code, count(*), avg(consumption_mw) FROM history
        WHERE {sql.IS_MEASURED} AND source_year > 2020 GROUP BY ALL"""
    assert_same_rows(
        result.select(["test_year", "region_code", "n_rows", "mean_actual"]),
        run_sql(tiny_dir, expected_sql),
    )
    for row in result.to_pylist():
        assert (
            row["forecast_mae"] >= abs(row["mean_actual"] - row["mean_forecast"]) - 1e-9
        )


def test_tune_max_depth(spark, tiny_dir, prepared):
    folds = forests.tune_max_depth(spark, tiny_dir).collect()
    assert sorted(row[:2] for row in folds) == [
        (depth, year) for depth in (4, 8) for year in (2020, 2021, 2022)
    ]
    mae_by_depth = {
        depth: statistics.fmean(
            row["mae"] for row in folds if row["max_depth"] == depth
        )
        for depth in (4, 8)
    }
    for row in folds:
        assert row["n_train"] + row["n_test"] == prepared.num_rows
        assert row["mae"] < row["baseline_mae"]
        assert row["mean_mae"] == pytest.approx(mae_by_depth[row["max_depth"]])
        assert row["chosen"] == (
            row["max_depth"] == min(mae_by_depth, key=mae_by_depth.get)
        )


def test_retrain_and_promote(spark, tiny_dir, prepared, tmp_path):
    old, new = (
        forests.retrain_and_promote(spark, tiny_dir, str(tmp_path))
        .orderBy("version")
        .collect()
    )
    assert old["n_train"] < new["n_train"] == prepared.num_rows
    assert old["mae"] < old["baseline_mae"] and new["mae"] < new["baseline_mae"]
    assert (old["is_current"], new["is_current"]) == (
        new["mae"] >= old["mae"],
        new["mae"] < old["mae"],
    )
    assert ModelStore(spark, str(tmp_path)).current_version() == (
        2 if new["is_current"] else 1
    )


def test_score_feed_stream(spark, tiny_dir, labels):
    scores = forests.score_feed_stream(spark, tiny_dir).toArrow()
    feed = run_sql(tiny_dir, "SELECT row_id, consumption_mw FROM feed_readings")
    assert_same_rows(scores.select(feed.column_names), feed)
    assert all(
        is_in_label_range(value, labels) for value in scores["prediction"].to_pylist()
    )
    labeled_rows = scores.drop_null().to_pylist()
    train_mean = statistics.fmean(labels["train"])
    assert sum(abs(row["residual"]) for row in labeled_rows) < sum(
        abs(row["consumption_mw"] - train_mean) for row in labeled_rows
    )


def test_track_forecast_accuracy(spark, tiny_dir, labels):
    accuracy = forests.track_forecast_accuracy(spark, tiny_dir).toArrow()
    expected_sql = f"""WITH {sql.REQUESTED_CTE}
        SELECT requested.*, count(consumption_mw), avg(consumption_mw) FROM requested LEFT JOIN feed_readings AS feed
            ON feed.region_code = requested.region_code AND reading_date = forecast_date::TEXT
        GROUP BY ALL"""
    assert_same_rows(accuracy.select(range(4)), run_sql(tiny_dir, expected_sql))
    for row in accuracy.to_pylist():
        assert is_in_label_range(row["forecast_avg_mw"], labels)
        expected_error = (
            pytest.approx(row["forecast_avg_mw"] - row["actual_avg_mw"])
            if row["n_readings"]
            else None
        )
        assert row["error_mw"] == expected_error
