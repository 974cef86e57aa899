"""Tests for cover trees and near-duplicate vector clustering against brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gridflow.llm import cover_tree, jobs, vector_dedup
from gridflow.llm.cover_tree import (
    CoverTree,
    build_tree_layout,
    find_similar_node_pairs,
    cosine_to_distance,
)
from gridflow.llm.steps import steps
from gridflow.llm.vector_dedup import (
    find_candidate_cell_pairs,
    find_similar_vector_clusters,
)
from tests.comparing import assert_matches_sql

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(seed: int, n: int, dim: int) -> np.ndarray:
    """Generate vectors of varying norm: a third in one dense cluster, the rest in loose clusters or as outliers."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(12, dim))
    cluster_ids = rng.integers(0, 12, n)
    noise = rng.choice([0.05, 0.3, 9.0], (n, 1))
    cluster_ids[::3], noise[::3] = 0, 0.001
    return (centroids[cluster_ids] + noise * rng.normal(size=(n, dim))) * rng.uniform(
        0.1, 50, (n, 1)
    )


def reference_cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    )


def build_cover_tree(
    vectors: np.ndarray, threshold: float, leaf_rows: int = 4
) -> CoverTree:
    order, levels = build_tree_layout(vectors, cosine_to_distance(threshold), leaf_rows)
    assert sorted(order) == list(range(len(vectors)))
    return CoverTree(vectors[order], levels)


def find_similar_pairs(
    left_tree: CoverTree, right_tree: CoverTree, threshold: float
) -> list[tuple[int, int]]:
    return sorted(
        (a, b)
        for left, right in find_similar_node_pairs(left_tree, right_tree, threshold)
        for row_ranges in zip(
            map(range, left.starts, left.stops), map(range, right.starts, right.stops)
        )
        for a, b in product(*row_ranges)
        if left_tree is not right_tree or a <= b
    )


def test_levels_satisfy_nesting_covering_and_separation_invariants(monkeypatch):
    monkeypatch.setattr(cover_tree, "TILE", 50)
    tree = build_cover_tree(generate_clustered_vectors(1, 600, 3), 0.875, leaf_rows=1)
    for depth in range(1, 7):
        parent_level = tree.level(depth - 1)
        level = tree.level(depth)
        radius = 2 / 2**depth
        assert (
            set(parent_level.starts) <= set(level.starts)
            and level.radii.max() <= radius + 1e-4
        )
        parents = np.searchsorted(parent_level.starts, level.starts, "right")
        distances = np.linalg.norm(
            tree.points[level.starts, None] - tree.points[level.starts], axis=2
        )
        assert distances[np.triu(parents[:, None] == parents, 1)].min() > radius - 1e-4
    assert len(tree.level(0).starts) == 1 and len(tree.level(99).starts) == 600


@pytest.mark.parametrize("width", [1, 2, 5, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.3, 0.9, 0.9999999])
def test_traversal_yields_each_similar_pair_exactly_once(monkeypatch, width, threshold):
    monkeypatch.setattr(cover_tree, "TILE", 37)
    left_tree = build_cover_tree(generate_clustered_vectors(1, 260, width), threshold)
    right_tree = build_cover_tree(generate_clustered_vectors(2, 150, width), threshold)
    for other_tree, filter_pairs in ((right_tree, np.asarray), (left_tree, np.triu)):
        expected = np.argwhere(
            filter_pairs(
                reference_cosine_similarities(left_tree.vectors, other_tree.vectors)
                >= threshold
            )
        )
        assert find_similar_pairs(left_tree, other_tree, threshold) == list(
            map(tuple, expected.tolist())
        )


def test_bounds_prune_most_comparisons_on_clustered_vectors(monkeypatch):
    comparison_counts = []
    original_may_touch = cover_tree._may_touch

    def spy_may_touch(left, right, max_distance):
        comparison_counts.append(len(left.numbers) * len(right.numbers))
        return original_may_touch(left, right, max_distance)

    monkeypatch.setattr(cover_tree, "_may_touch", spy_may_touch)
    rng = np.random.default_rng(0)
    tree = build_cover_tree(
        np.repeat(rng.normal(size=(40, 64)), 250, axis=0)
        + rng.normal(0, 0.05, (10_000, 64)),
        0.9,
    )
    assert (
        sum(len(left.numbers) for left, _ in find_similar_node_pairs(tree, tree, 0.9))
        == 40
    )
    assert sum(comparison_counts) < 10_000


def reference_duplicate_clusters(rows: list[tuple], threshold: float) -> Counter:
    dim = max(len(vector or []) for _, vector in rows)
    valid_mask = [
        bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)
        for _, v in rows
    ]
    matrix = np.array(
        [
            [*v, *[0.0] * (dim - len(v))] if is_valid else [1.0] * dim
            for (_, v), is_valid in zip(rows, valid_mask)
        ]
    )
    adjacency = (
        (reference_cosine_similarities(matrix, matrix) >= threshold)
        & np.outer(valid_mask, valid_mask)
        & ~np.eye(len(rows), dtype=bool)
    )
    labels = np.array([math.inf if key is None else key for key, _ in rows])
    while not np.array_equal(
        next_labels := np.minimum(
            labels, np.where(adjacency, labels, math.inf).min(axis=1)
        ),
        labels,
    ):
        labels = next_labels
    components = [None if label == math.inf else int(label) for label in labels]
    return Counter(
        (key, int(degree), component, key == component)
        for (key, _), degree, component in zip(rows, adjacency.sum(axis=1), components)
    )


def classes(spark, rows: list[tuple], threshold: float = 0.9, **options) -> Counter:
    embeddings_df = spark.createDataFrame(rows, EMBEDDING_SCHEMA).withColumns(
        dict.fromkeys(["kept", "digest", "key"], lit(1))
    )
    return Counter(
        map(
            tuple,
            find_similar_vector_clusters(embeddings_df, threshold, **options).collect(),
        )
    )


@pytest.mark.parametrize(
    ("width", "threshold", "cell_rows"), [(3, 0.99, 14), (24, 0.9, None)]
)
def test_clusters_match_brute_force(spark, monkeypatch, width, threshold, cell_rows):
    monkeypatch.setattr(vector_dedup, "FAN_OUT", 5)
    rows = list(enumerate(generate_clustered_vectors(3, 450, width).tolist(), -20))
    rows += [(key, rows[1][1]) for key in range(1000, 1250)]
    rows += [
        rows[2],
        (rows[4][0], rows[5][1]),
        (None, rows[7][1]),
        (None, None),
        (2000, [1.0]),
        (2001, [2.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * width,
        [-0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows += list(enumerate(invalid_vectors * 2, 3000))
    assert classes(
        spark, rows, threshold, cell_rows=cell_rows, leaf_rows=3
    ) == reference_duplicate_clusters(rows, threshold)


def test_cosine_threshold_is_inclusive_and_scale_invariant(spark):
    rows = [
        (1, [3.0, 1.0, 0.0]),
        (2, [3 * 2.0**900, 0.0, 2.0**900]),
        (3, [3 * 2.0**-900, -(2.0**-900), 0.0]),
    ]
    rows += [(4, [-3.0, 1.0, 0.0]), (5, [-3.0, 0.0, 1.000000001])]
    expected = [
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
        (4, 0, 4, True),
        (5, 0, 5, True),
    ]
    assert sorted(classes(spark, rows)) == expected


@pytest.mark.parametrize("rows", [[], [(7, None)]])
def test_input_without_valid_vectors_produces_no_edges(spark, rows):
    assert sorted(classes(spark, rows)) == [(key, 0, key, True) for key, _ in rows]


def test_candidate_pairs_include_only_cells_within_max_distance(spark):
    cells = [
        (cell, [math.cos(cell / 20), math.sin(cell / 20)], 0.01) for cell in range(100)
    ]
    cells_df = spark.createDataFrame(
        cells, "cell long, centre array<double>, radius double"
    )
    with steps(spark, "test") as materialize:
        pairs = sorted(
            map(
                tuple,
                find_candidate_cell_pairs(cells_df, 100, 0.1, materialize).collect(),
            )
        )
    assert pairs == [(a, b) for a in range(100) for b in range(a, min(a + 3, 100))]


def test_embedding_classes_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.embedding_classes(spark, sample_dir),
        sample_dir,
        jobs.EMBEDDING_CLASSES_SQL,
    )
