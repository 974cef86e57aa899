"""Tests for the binned forest used on large tables: training against brute force, predictions against MLlib."""

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, monotonically_increasing_id

from gridflow.model import binned_forest, validation
from gridflow.model.forest import ForestSettings, fit_forest, fit_forests
from gridflow.model.preparation import PreparedHistory
from gridflow.model.store import ModelStore
from gridflow.schema import LABEL
from gridflow.sources.tables import load_history_by_year
from gridflow.streaming.replay import replay_table
from gridflow.streaming.runner import AppendOnlyTable
from gridflow.workspace import create_local_dataframe, session_settings
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.faults import fail_first_task_attempts

BINNED_SETTINGS = ForestSettings(n_trees=3, max_depth=4, max_regressor_rows=0)
FEATURES = ("hour", "wind_mw", "year")
MEDIANS = {"hour": 12.0, "wind_mw": 50.0, "year": 2020.0}
SCHEMA = ", ".join(f"{name} double" for name in (LABEL, *FEATURES))


def make_synthetic_history(spark, n_rows):
    """Build training data with a constant year and constant night-time consumption, so some branches stop early."""
    features_df = spark.range(n_rows).selectExpr(
        "id", "double(id % 24) AS hour", "pmod(hash(id), 1000) / 10 AS wind_mw"
    )
    label_expr = f"if(hour < 6, 0, 500 + round(9 * hour + wind_mw) + id % 7) AS {LABEL}"
    return PreparedHistory(
        features_df.selectExpr(label_expr, "hour", "wind_mw", "2020D AS year"),
        MEDIANS,
        FEATURES,
    )


@pytest.fixture(scope="module")
def history(spark):
    return make_synthetic_history(spark, 21_000)


@pytest.fixture(scope="module")
def model(history):
    return fit_forest(history, settings=BINNED_SETTINGS)


def test_splits_and_leaf_statistics_match_brute_force(spark, history):
    bin_edges = binned_forest._compute_bin_edges(history.rows, 21_000, 32, 7)
    assert [len(edges) for edges in bin_edges] == [23, 31, 0]
    blocks_df = binned_forest._pack_binned_blocks(history.rows, 3, bin_edges, np.uint8)
    splits, leaf_stats = binned_forest._grow(
        blocks_df, 3, RandomForestRegressor(numTrees=2, maxDepth=3, seed=7)
    )
    blocks = [
        binned_forest._BinnedBlock(
            partition_id,
            block_index,
            np.frombuffer(bins, np.uint8).reshape(-1, 3),
            np.frombuffer(labels),
        )
        for partition_id, block_index, bins, labels in blocks_df.collect()
    ]
    assert sum(len(block.labels) for block in blocks) == 21_000
    for tree in range(2):
        bootstrap_samples = [
            (block, *block.drawn(7, splits, tree, 0)) for block in blocks
        ]
        sample_arrays = [
            (block.bins[rows], block.labels[rows], counts.astype(float))
            for block, rows, counts, _ in bootstrap_samples
        ]
        bins, labels, weights = map(np.concatenate, zip(*sample_arrays))
        assert (weights.sum(), len(weights)) == pytest.approx(
            (21_000, 21_000 * (1 - 1 / np.e)), rel=0.03
        )

        def split_squared_error(rows, feature, threshold_bin):
            sides = [
                rows[(bins[rows, feature] > threshold_bin) == side]
                for side in (False, True)
            ]
            means = [
                (side, np.average(labels[side], weights=weights[side]))
                for side in sides
                if len(side)
            ]
            return sum(
                weights[side] @ (labels[side] - mean) ** 2 for side, mean in means
            )

        rows_by_node = {1: np.arange(len(labels))}
        for node in range(1, 8):
            rows, split = rows_by_node[node], (
                splits.feature[tree, node],
                splits.last_left[tree, node],
            )
            min_error = min(
                split_squared_error(rows, feature, threshold_bin)
                for feature in range(3)
                for threshold_bin in range(32)
            )
            assert split_squared_error(rows, *split) == pytest.approx(min_error)
            rows_by_node |= {
                2 * node + side: rows[(bins[rows, split[0]] > split[1]) == side]
                for side in (0, 1)
            }
        for leaf_index, rows in enumerate(rows_by_node[node] for node in range(8, 16)):
            sums = [weights[rows] @ labels[rows] ** power for power in range(3)]
            assert leaf_stats[tree, :, leaf_index] == pytest.approx([*sums, len(rows)])


def test_mae_and_feature_importances_are_close_to_mllib(history, model):
    mllib_model = fit_forest(
        history, settings=replace(BINNED_SETTINGS, max_regressor_rows=21_000)
    )
    mae_expr = avg(F.abs(col(LABEL) - col("prediction")))
    binned_mae, mllib_mae = (
        forest.predict(history.rows).agg(mae_expr).first()[0]
        for forest in (model, mllib_model)
    )
    assert binned_mae == pytest.approx(mllib_mae, rel=0.1)
    importances = [
        forest.forest.featureImportances.toArray() for forest in (model, mllib_model)
    ]
    assert (
        importances[0] == pytest.approx(importances[1], abs=0.002)
        and importances[0][2] == 0
    )


def test_fit_is_deterministic_across_partitioning_and_task_retries(
    spark, history, model
):
    spark_conf = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 777,
    }
    with session_settings(spark, spark_conf):
        shuffled_history = replace(
            history,
            rows=fail_first_task_attempts(history.rows.repartition(2, "wind_mw")),
        )
        refitted_model = fit_forest(shuffled_history, settings=BINNED_SETTINGS)
    trees = [
        re.split("\n", fitted.forest.toDebugString, maxsplit=1)[1]
        for fitted in (model, refitted_model)
    ]
    assert trees[0] == trees[1]


def test_multi_depth_fit_matches_single_depth_fit(spark, history, model):
    models_by_depth = fit_forests(history, [6, 4], settings=BINNED_SETTINGS)
    assert [fitted.forest.getMaxDepth() for fitted in models_by_depth.values()] == [
        6,
        4,
    ]
    assert max(tree.depth for tree in models_by_depth[6].forest.trees) == 6
    trees = [
        re.split("\n", fitted.forest.toDebugString, maxsplit=1)[1]
        for fitted in (model, models_by_depth[4])
    ]
    assert trees[0] == trees[1]
    assert (
        models_by_depth[4].importances(spark).collect()
        == model.importances(spark).collect()
    )


def test_depth_tuning_trains_once_per_fold(spark, tiny_dir, monkeypatch):
    trained_depths = []
    original_grow = binned_forest._grow

    def spy_grow(blocks, n_features, settings):
        trained_depths.append(settings.getMaxDepth())
        return original_grow(blocks, n_features, settings)

    monkeypatch.setattr(binned_forest, "_grow", spy_grow)
    folds = validation.tune_depth(
        load_history_by_year(spark, tiny_dir), (1, 2), BINNED_SETTINGS
    ).collect()
    assert trained_depths == [2, 2, 2]
    assert (
        sorted((fold["max_depth"], fold["chosen"]) for fold in folds)
        == [(1, False)] * 3 + [(2, True)] * 3
    )


def test_batch_and_streaming_predictions_match_mllib_after_reload(
    spark, history, model, tmp_path
):
    edge_case_rows = [
        (1.0, None, None, None),
        (None, 99.0, np.nan, np.inf),
        (2.0, 5.5, -np.inf, -0.0),
    ]
    input_df = create_local_dataframe(
        spark, [*map(tuple, history.rows.head(300)), *edge_case_rows], SCHEMA
    )
    store = ModelStore(spark, f"{tmp_path}/model")
    loaded_model = store.load(store.save(model))
    expected_df = PipelineModel.load(store.pipeline_path()).transform(input_df)
    assert (
        loaded_model.scores_in_batches
        and loaded_model.predict(input_df).columns == expected_df.columns
    )
    for predictor in (model, loaded_model):
        assert to_sorted_rows(
            predictor.predict(input_df).select("prediction")
        ) == to_sorted_rows(expected_df.select("prediction"))
    table = AppendOnlyTable(spark, f"{tmp_path}/scores")
    indexed_df = input_df.withColumn("row_id", monotonically_increasing_id())
    replay_table(
        indexed_df,
        lambda stream: table.start(loaded_model.predict(stream).select("prediction")),
    )
    assert_same_rows(table.read(), expected_df.select("prediction"))


def test_large_table_is_fitted_on_all_rows_without_mllib_regressor(spark, monkeypatch):
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    fitted = fit_forest(
        make_synthetic_history(spark, 900_000),
        settings=ForestSettings(n_trees=2, max_depth=1),
    )
    assert (fitted.n_train, fitted.n_partitions, fitted.forest.totalNumNodes) == (
        900_000,
        12,
        6,
    )
    night_df = create_local_dataframe(spark, [(0.0, 5.0, 1.0, 2020.0)], SCHEMA)
    assert fitted.predict(night_df).first()["prediction"] == 0


def test_blocks_contain_each_row_once_across_arrow_batches(spark):
    df = spark.range(140_000).selectExpr("double(id) AS label", "double(id % 3) AS x")
    blocks = binned_forest._pack_binned_blocks(
        df, 1, [np.array([0.5, 1.5])], np.uint8
    ).collect()
    assert [(block["number"], len(block["bins"])) for block in blocks] == [
        (0, 65_536),
        (1, 65_536),
        (2, 8928),
    ]
    labels = np.frombuffer(b"".join(block["labels"] for block in blocks))
    assert sorted(labels) == list(range(140_000))
    assert list(b"".join(block["bins"] for block in blocks)) == list(labels % 3)


def test_training_partition_count_grows_at_most_linearly_with_rows():
    partition_counts = [
        binned_forest.num_training_partitions(n_rows)
        for n_rows in (500_000, 5_000_000, 30_000_000)
    ]
    assert partition_counts == [12, 12, 58]
