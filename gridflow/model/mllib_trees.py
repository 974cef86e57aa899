"""Convert between NumPy tree arrays and standard MLlib forest models, using MLlib's model persistence format."""

import json
import time
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from gridflow.shipping import ship_package
from gridflow.sources import files
from gridflow.workspace import create_local_dataframe, scratch_folder

_NODES_SCHEMA = (
    "treeID int, id int, prediction double, impurity double, weight double, total double, squares double, "
    "rawCount long, gain double, leftChild int, rightChild int, featureIndex int, threshold double"
)
_NODE_DATA_SQL = """struct(
    id, prediction, impurity, array(weight, total, squares) AS impurityStats, rawCount, gain, leftChild, rightChild,
    struct(
        featureIndex, if(leftChild < 0, array(), array(threshold)) AS leftCategoriesOrThreshold, -1 AS numCategories
    ) AS split
) AS nodeData"""
_TREE_PARAMS = ("featuresCol", "labelCol", "impurity", "maxBins", "maxDepth", "seed")


def _build_node_table(
    tree_id: int, feature: np.ndarray, threshold: np.ndarray, totals: np.ndarray
) -> pa.Table:
    """Build the node table for one tree, with node IDs assigned in breadth-first order from 0."""
    levels = [totals]
    while levels[0].shape[1] > 1:
        levels.insert(0, levels[0][:, ::2] + levels[0][:, 1::2])
    weight, label_sum, sum_squares, n_rows = np.hstack([np.zeros((4, 1)), *levels])
    mean = label_sum / np.maximum(weight, 1)
    internal = np.flatnonzero(~np.isnan(threshold))
    left = 2 * internal
    right = 2 * internal + 1
    gain = np.full(len(weight), -1.0)
    gain[internal] = (
        weight[left]
        * weight[right]
        * ((mean[left] - mean[right]) / weight[internal]) ** 2
    )
    nodes = np.sort(np.concatenate([[1], left, right]))
    is_internal = np.isin(nodes, internal)
    left_child_ids = np.searchsorted(nodes, 2 * nodes)
    impurity = np.maximum(sum_squares / np.maximum(weight, 1) - mean**2, 0)
    columns = [
        np.full(len(nodes), tree_id),
        np.arange(len(nodes)),
        *(
            values[nodes]
            for values in (
                mean,
                impurity,
                weight,
                label_sum,
                sum_squares,
                n_rows.astype(np.int64),
                gain,
            )
        ),
        *(
            np.where(is_internal, values, -1)
            for values in (left_child_ids, left_child_ids + 1, feature[nodes])
        ),
        threshold[nodes],
    ]
    return pa.table(
        columns, names=[column.split()[0] for column in _NODES_SCHEMA.split(",")]
    )


def to_mllib_forest(
    spark: SparkSession,
    regressor: RandomForestRegressor,
    n_features: int,
    features: np.ndarray,
    thresholds: np.ndarray,
    totals: np.ndarray,
) -> RandomForestRegressionModel:
    """Build an MLlib model from heap-indexed trees, where the root is node 1 and node n has children 2n and 2n + 1.

    A node without a split has a NaN threshold. `totals` holds the weights, label sums, squared label sums and sampled
    row counts for each tree's last level. A leaf above that level stores its totals in its leftmost descendant.
    """

    def build_metadata(
        model_type: str, uid: str, param_names: tuple[str, ...], **extra: int
    ) -> str:
        header = {
            "timestamp": time.time_ns() // 10**6,
            "sparkVersion": spark.version,
            "uid": uid,
        }
        param_maps = {
            "paramMap": {name: regressor.getOrDefault(name) for name in param_names},
            "defaultParamMap": {},
        }
        class_name = f"org.apache.spark.ml.regression.{model_type}RegressionModel"
        return json.dumps({"class": class_name, **header, **param_maps, **extra})

    trees = [
        (i, build_metadata("DecisionTree", f"{regressor.uid}_{i}", _TREE_PARAMS), 1.0)
        for i in range(len(totals))
    ]
    nodes = pa.concat_tables(
        _build_node_table(i, *arrays)
        for i, arrays in enumerate(zip(features, thresholds, totals))
    )
    param_names = (*_TREE_PARAMS, "numTrees", "featureSubsetStrategy")
    forest_metadata = build_metadata(
        "RandomForest",
        regressor.uid,
        param_names,
        numFeatures=n_features,
        numTrees=len(trees),
    )
    with scratch_folder(spark, "trees") as folder:
        files.write_bytes(
            spark, f"{folder}/metadata/part-00000", forest_metadata.encode()
        )
        tree_metadata_df = create_local_dataframe(
            spark, trees, "treeID int, metadata string, weights double"
        )
        tree_metadata_df.coalesce(1).write.parquet(f"{folder}/treesMetadata")
        spark.createDataFrame(nodes, _NODES_SCHEMA).selectExpr(
            "treeID", _NODE_DATA_SQL
        ).write.parquet(f"{folder}/data")
        return RandomForestRegressionModel.load(folder)


@dataclass(frozen=True)
class TreeArrays:
    """A forest without categorical splits, flattened for vectorized scoring. Predictions match MLlib's exactly.

    MLlib traverses all trees for one row at a time, causing frequent CPU cache misses. This class scores a whole batch
    one tree at a time. Nodes are indexed consecutively across all trees, node n has its `children` at 2n and 2n + 1,
    and a leaf is its own child.
    """

    roots: np.ndarray
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    @classmethod
    def of(
        cls, spark: SparkSession, forest: RandomForestRegressionModel
    ) -> "TreeArrays":
        fields = "id", "leftChild", "rightChild", "split.featureIndex", "prediction"
        select_exprs = (
            *(f"nodeData.{name}" for name in fields),
            "get(nodeData.split.leftCategoriesOrThreshold, 0)",
        )
        with scratch_folder(spark, "trees") as folder:
            forest.save(f"{folder}/forest")
            nodes = (
                spark.read.parquet(f"{folder}/forest/data")
                .selectExpr("treeID", *select_exprs)
                .toArrow()
            )
        nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        _, node_ids, left, right, feature, value, threshold = (
            column.to_numpy() for column in nodes.columns
        )
        indices = np.arange(len(node_ids))
        children = np.column_stack(
            [
                np.where(child < 0, indices, indices - node_ids + child)
                for child in (left, right)
            ]
        )
        roots = np.flatnonzero(node_ids == 0)
        feature = np.maximum(feature, 0).astype(np.intp)
        return cls(
            roots, forest.getMaxDepth(), feature, threshold, children.ravel(), value
        )

    def predict(self, feature_matrix: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(len(feature_matrix)) * feature_matrix.shape[1]
        total = np.zeros(len(feature_matrix))
        for root in self.roots:
            nodes = np.full(len(feature_matrix), root)
            for _ in range(self.depth):
                flat_indices = self.feature.take(nodes)
                flat_indices += row_offsets
                goes_right = feature_matrix.take(flat_indices) > self.threshold.take(
                    nodes
                )
                nodes += nodes
                nodes += goes_right
                nodes = self.children.take(nodes)
            total += self.value.take(nodes)
        return total / len(self.roots)

    def prediction(self, spark: SparkSession, feature_cols: Sequence[Column]) -> Column:
        """Return the prediction column. `feature_cols` must be doubles in training order, with no missing values."""
        ship_package(spark)

        def predict(*columns: pa.Array) -> pa.Array:
            return pa.array(
                self.predict(np.column_stack([column.to_numpy() for column in columns]))
            )

        return arrow_udf(predict, "double")(*feature_cols)
