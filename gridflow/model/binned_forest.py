"""Histogram-based training of a depth-limited random forest on a large table, with one Spark job per tree level.

The rows are repartitioned once and cached with each feature value replaced by its one-byte bin index. At each level,
every partition aggregates bootstrap weights and labels by tree, node, feature and bin, and a shuffle by tree merges
these histograms and selects the splits. Only the smaller child of a node is aggregated: its sibling is derived by
histogram subtraction. The driver collects only the splits, the leaf totals and a fixed-size sample for the bin edges.

Nodes use binary heap indexing: the root is 1, and the children of node n are 2n and 2n + 1.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64

from gridflow.model.mllib_trees import to_mllib_forest
from gridflow.shipping import ship_package
from gridflow.workspace import scratch_folder, session_settings, store

# A tree's histograms double in size with every level, reaching 15 MB at the twelfth.
MAX_DEPTH = 12

_BIN_EDGE_SAMPLE_ROWS = 10_000
_BLOCK_ROWS = 1 << 16
_ROWS_PER_PARTITION = 1 << 19
_BASE_PARTITIONS = 12
_PARENTS_PART = -1
_SUMS_SCHEMA = "tree int, part int, sums binary"
# Imputing and hashing many columns in one generated method makes it too large for the JVM to compile.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": 8000}

# Inverse CDF lookup table for Poisson(1) at 65,536 evenly spaced quantiles.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


def num_training_partitions(n_rows: int) -> int:
    """Return the partition count. Each shuffles fixed-size histograms, so beyond the first few they must be large."""
    return max(
        min(math.ceil(n_rows / 10_000), _BASE_PARTITIONS),
        math.ceil(n_rows / _ROWS_PER_PARTITION),
    )


@dataclass(frozen=True)
class _Splits:
    """Splits indexed by tree and node. Rows whose `feature` bin exceeds `last_left` go right; leaves route all left.

    `is_summed` marks the nodes that are aggregated directly: the root and the smaller child (by weight) of every split.
    """

    feature: np.ndarray
    last_left: np.ndarray
    is_summed: np.ndarray


@dataclass(frozen=True)
class _BinnedBlock:
    part: int
    number: int
    bins: np.ndarray
    labels: np.ndarray

    def drawn(
        self, seed: int, splits: _Splits, tree: int, level: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a tree's bootstrap sample: the row indices, their weights, and each row's node at this level."""
        rng = np.random.default_rng([seed % 2**64, tree, self.part, self.number])
        weights = _POISSON_TABLE.take(
            rng.integers(1 << 16, size=len(self.labels), dtype=np.uint16)
        )
        rows = np.flatnonzero(weights > 0)
        row_offsets = rows * self.bins.shape[1]
        nodes = np.ones(len(rows), np.intp)
        for _ in range(level):
            flat_indices = splits.feature[tree].take(nodes, mode="wrap")
            flat_indices += row_offsets
            goes_right = self.bins.take(flat_indices, mode="wrap") > splits.last_left[
                tree
            ].take(nodes, mode="wrap")
            nodes += nodes
            nodes += goes_right
        return rows, weights.take(rows), nodes


def _to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in table.columns]
    )


def _compute_bin_edges(
    rows: DataFrame, n_rows: int, n_bins: int, seed: int
) -> list[np.ndarray]:
    """Compute each feature's bin edges as sample quantiles, like MLlib, using a hash-based sample of distinct rows."""
    sample_size = max(_BIN_EDGE_SAMPLE_ROWS, n_bins**2)
    row_hash = xxhash64(lit(seed), *rows.columns)
    fraction = 1.25 * sample_size / n_rows
    while True:
        candidates_df = rows.filter(
            pmod(row_hash, 1 << 48) < fraction * (1 << 48)
        ).distinct()
        sample = (
            candidates_df.orderBy(row_hash, *rows.columns).limit(sample_size).toArrow()
        )
        if sample.num_rows == sample_size or fraction >= 1:
            break
        fraction *= 16
    bin_edges = []
    for column in _to_matrix(sample).T[1:]:
        values, counts = np.unique(column, return_counts=True)
        edge_indices = np.arange(len(values) - 1)
        if len(values) > n_bins:
            # Snap quantiles to the nearest value boundary, so a value spanning several bins has an edge on each side.
            quantile_ranks = np.arange(1, n_bins) * len(column) / n_bins
            midranks = counts.cumsum() - counts / 2
            edge_indices = np.unique(
                np.clip(
                    np.searchsorted(midranks, quantile_ranks) - 1, 0, len(values) - 2
                )
            )
        low = values[edge_indices]
        high = values[edge_indices + 1]
        bin_edges.append(np.clip(low / 2 + high / 2, low, np.nextafter(high, -np.inf)))
    return bin_edges


def _pack_binned_blocks(
    rows: DataFrame, n_partitions: int, bin_edges: Sequence[np.ndarray], kind: np.dtype
) -> DataFrame:
    """Pack rows into blocks of bins and labels. Row positions, and so bootstrap weights, depend only on the values."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id, buffer = 0, None
        for batch in batches:
            batch_table = pa.Table.from_batches([batch])
            buffer = (
                batch_table
                if buffer is None
                else pa.concat_tables([buffer, batch_table])
            )
            while buffer.num_rows >= _BLOCK_ROWS:
                yield encode_block(buffer[:_BLOCK_ROWS], block_id)
                block_id = block_id + 1
                buffer = buffer[_BLOCK_ROWS:]
        if buffer:
            yield encode_block(buffer, block_id)

    def encode_block(table: pa.Table, block_id: int) -> pa.RecordBatch:
        partition_ids, labels, *features = (
            column.to_numpy() for column in table.columns
        )
        if not np.isfinite(labels).all():
            raise ValueError("Labels must not be null, NaN or infinite")
        bins = np.column_stack(
            [np.searchsorted(*pair).astype(kind) for pair in zip(bin_edges, features)]
        )
        data = {
            "part": partition_ids[:1],
            "number": [block_id],
            "bins": [bins.tobytes()],
            "labels": [labels.tobytes()],
        }
        return pa.record_batch(data)

    columns = rows.columns
    sorted_df = rows.repartition(n_partitions, *columns).sortWithinPartitions(
        xxhash64(*columns), *columns
    )
    with_partition_id_df = sorted_df.select(spark_partition_id(), "*")
    return with_partition_id_df.mapInArrow(
        pack_partition, "part int, number long, bins binary, labels binary"
    )


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch[i : i + 1].to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )


def _compute_histograms(
    blocks: Sequence[_BinnedBlock],
    seed: int,
    splits: _Splits,
    tree: int,
    level: int,
    n_bins: int,
) -> np.ndarray:
    """Compute smaller-child histograms by feature, parent and bin. The real part is weight, the imaginary label sum."""
    n_parents = max(1 << level >> 1, 1)
    histograms = np.zeros((blocks[0].bins.shape[1], n_parents * n_bins), complex)
    for block in blocks:
        rows, weights, nodes = block.drawn(seed, splits, tree, level)
        selected = np.flatnonzero(splits.is_summed[tree].take(nodes))
        rows = rows.take(selected)
        parent_offsets = (nodes.take(selected) >> 1 & n_parents - 1) * n_bins
        terms = weights.take(selected) * (1 + 1j * block.labels.take(rows))
        for histogram, bins in zip(histograms, block.bins.take(rows, axis=0).T):
            np.add.at(histogram, parent_offsets + bins, terms)
    return histograms


def _compute_leaf_totals(
    blocks: Sequence[_BinnedBlock], seed: int, splits: _Splits, tree: int, level: int
) -> np.ndarray:
    """Compute the weight, label sum, squared label sum and sampled row count of each node on the last level."""
    totals = np.zeros((4, 1 << level))
    for block in blocks:
        rows, weights, nodes = block.drawn(seed, splits, tree, level)
        labels, leaf_ids = block.labels.take(rows), nodes - (1 << level)
        totals += [
            np.bincount(leaf_ids, terms, 1 << level)
            for terms in (weights, weights * labels, weights * labels**2, None)
        ]
    return totals


def _find_best_splits(histograms: np.ndarray) -> np.ndarray:
    """Find the split that reduces each node's squared error most.

    Returns the feature, the last left bin and the smaller side (0 for left, 1 for right, -1 if no split has any gain).
    """
    left = histograms.cumsum(axis=2)
    right = left[:, :, -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left.real
            * right.real
            * (left.imag / left.real - right.imag / right.real) ** 2
        )
    gains = (
        np.where((left.real > 0) & (right.real > 0), gains, 0)
        .transpose(1, 0, 2)
        .reshape(left.shape[1], -1)
    )
    feature, last_left = np.divmod(gains.argmax(axis=1), left.shape[2])
    best_index = feature, np.arange(len(gains)), last_left
    smaller_side = np.where(
        gains.max(axis=1) > 0, right.real[best_index] < left.real[best_index], -1
    )
    return np.stack([feature, last_left, smaller_side])


@dataclass(frozen=True)
class _LevelAggregator:
    """The map and reduce sides of one level's shuffle. Both run on executors, with a copy of the splits so far."""

    splits: _Splits
    level: int
    depth: int
    n_features: int
    n_bins: int
    seed: int

    def sum_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bin_dtype = np.min_scalar_type(self.n_bins - 1)
        blocks = []
        for row in _iter_records(batches):
            bins = np.frombuffer(row["bins"], bin_dtype).reshape(-1, self.n_features)
            blocks.append(
                _BinnedBlock(
                    row["part"], row["number"], bins, np.frombuffer(row["labels"])
                )
            )
        for tree in range(len(self.splits.feature) if blocks else 0):
            args = blocks, self.seed, self.splits, tree, self.level
            sums = (
                _compute_histograms(*args, self.n_bins)
                if self.level < self.depth
                else _compute_leaf_totals(*args)
            )
            keys = {
                "tree": pa.array([tree], pa.int32()),
                "part": pa.array([blocks[0].part], pa.int32()),
            }
            yield pa.record_batch({**keys, "sums": [sums.tobytes()]})

    def decide(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each tree's `outcome` (best splits or leaf totals) and the histograms needed by the next level."""
        for tree, rows in groupby(_iter_records(batches), lambda row: row["tree"]):
            parents = (
                np.frombuffer(next(rows)["sums"], complex)
                if 0 < self.level < self.depth
                else None
            )
            outcome = sum(np.frombuffer(row["sums"]) for row in rows)
            histogram_bytes = b""
            if self.level < self.depth:
                histograms = self._of_all_nodes(tree, outcome.view(complex), parents)
                outcome = _find_best_splits(histograms).astype(float)
                histogram_bytes = (
                    histograms.tobytes() if self.level + 1 < self.depth else b""
                )
            data = {
                "tree": pa.array([tree], pa.int32()),
                "sums": [histogram_bytes],
                "outcome": [outcome.tobytes()],
            }
            yield pa.record_batch(data)

    def _of_all_nodes(
        self, tree: int, smaller_hist: np.ndarray, parents: np.ndarray | None
    ) -> np.ndarray:
        smaller_hist = smaller_hist.reshape(self.n_features, -1, self.n_bins)
        if parents is None:
            return smaller_hist
        is_summed = self.splits.is_summed[
            tree, 1 << self.level : 2 << self.level
        ].reshape(-1, 2, 1)
        larger_hist = parents.reshape(smaller_hist.shape) - smaller_hist
        children = (
            is_summed * smaller_hist[:, :, None]
            + is_summed[:, ::-1] * larger_hist[:, :, None]
        )
        return children.reshape(self.n_features, -1, self.n_bins)


def _grow(
    blocks: DataFrame, n_features: int, settings: RandomForestRegressor
) -> tuple[_Splits, np.ndarray]:
    """Grow all trees level by level and return their splits and last-level totals."""
    spark = blocks.sparkSession
    depth = settings.getMaxDepth()
    n_bins = settings.getMaxBins()
    shape = settings.getNumTrees(), 2 << depth
    last_bin = np.full(shape, n_bins - 1, np.min_scalar_type(n_bins - 1))
    splits = _Splits(np.zeros(shape, np.intp), last_bin, np.zeros(shape, bool))
    splits.is_summed[:, 1] = True
    parents_df, n_tasks = None, min(spark.sparkContext.defaultParallelism, shape[0])
    with scratch_folder(spark, "histograms") as scratch_dir:
        for level in range(depth + 1):
            aggregator = _LevelAggregator(
                splits, level, depth, n_features, n_bins, settings.getSeed()
            )
            sums_df = blocks.mapInArrow(aggregator.sum_partition, _SUMS_SCHEMA)
            if 0 < level < depth:
                sums_df = sums_df.union(
                    parents_df.select("tree", lit(_PARENTS_PART), "sums")
                )
            # Sum in partition order so that floating-point results are identical on every cluster.
            by_tree_df = sums_df.repartition(n_tasks, "tree").sortWithinPartitions(
                "tree", "part"
            )
            reduced_df = by_tree_df.mapInArrow(
                aggregator.decide, "tree int, sums binary, outcome binary"
            )
            parents_df = store(reduced_df, f"{scratch_dir}/{level}")
            outcomes = np.stack(
                [
                    np.frombuffer(row[1])
                    for row in sorted(parents_df.select("tree", "outcome").collect())
                ]
            )
            if level < depth:
                feature, last_left, smaller_side = (
                    outcomes.reshape(shape[0], 3, -1).astype(np.intp).transpose(1, 0, 2)
                )
                nodes = np.arange(1 << level, 2 << level)
                splits.feature[:, nodes] = feature
                splits.last_left[:, nodes] = np.where(
                    smaller_side < 0, n_bins - 1, last_left
                )
                splits.is_summed[:, 2 * nodes], splits.is_summed[:, 2 * nodes + 1] = (
                    smaller_side == 0,
                    smaller_side == 1,
                )
    return splits, outcomes.reshape(shape[0], 4, -1)


def fit(
    rows: DataFrame,
    n_rows: int,
    n_partitions: int,
    settings: RandomForestRegressor,
    depths: Sequence[int],
) -> dict[int, RandomForestRegressionModel]:
    """Fit one MLlib forest model per depth, using the tree count, bin count and seed from `settings`.

    `rows` must hold the label followed by the features, as finite doubles. Each tree uses a Poisson bootstrap sample,
    and every node may split on any feature. The result is deterministic for the same rows and `n_partitions`.
    Sampling and splits do not depend on the maximum depth, so the levels shared between forests are grown only once.
    """
    spark = rows.sparkSession
    n_bins = settings.getMaxBins()
    ship_package(spark)
    with session_settings(spark, _CODEGEN_SETTINGS):
        bin_edges = _compute_bin_edges(rows, n_rows, n_bins, settings.getSeed())
        bin_dtype = np.min_scalar_type(n_bins - 1)
        blocks = _pack_binned_blocks(rows, n_partitions, bin_edges, bin_dtype).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            splits, totals = _grow(
                blocks, len(bin_edges), settings.copy().setMaxDepth(max(depths))
            )
        finally:
            blocks.unpersist()
    # A leaf's last left bin has no upper edge, so its threshold is NaN.
    padded_edges = np.array(
        [
            np.pad(edges, (0, n_bins - len(edges)), constant_values=np.nan)
            for edges in bin_edges
        ]
    )
    thresholds = padded_edges[splits.feature, splits.last_left]

    def build_forest(depth: int) -> RandomForestRegressionModel:
        pruned_thresholds = np.pad(
            thresholds[:, : 1 << depth],
            ((0, 0), (0, 1 << depth)),
            constant_values=np.nan,
        )
        leaf_totals = totals.reshape(len(totals), 4, 1 << depth, -1).sum(axis=3)
        return to_mllib_forest(
            spark,
            settings.copy().setMaxDepth(depth),
            len(bin_edges),
            splits.feature,
            pruned_thresholds,
            leaf_totals,
        )

    return {depth: build_forest(depth) for depth in depths}
