"""Near-duplicate clustering of embeddings at an exact cosine threshold, using dual-tree traversal of cover trees.

Exact duplicates are merged, then the distinct vectors are sorted for locality and partitioned into cells of bounded
size. One cover tree is built per cell. Spark traverses the levels above the cells with joins, pruning pairs of
bounding balls that are too far apart, and each remaining cell pair is traversed within a task. Tasks return link
counts and a spanning forest instead of pairs, so output grows only linearly with a dense cluster's size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    lit,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from gridflow.llm.batches import lengths_to_offsets, to_padded_matrix
from gridflow.llm.components import find_component_roots, union_pairs
from gridflow.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    build_tree_layout,
    find_similar_node_pairs,
    cosine_to_distance,
    normalize_vectors,
)
from gridflow.llm.steps import Materializer, steps
from gridflow.operators.ranking import Ranking
from gridflow.shipping import ship_package
from gridflow.workspace import materialize

FAN_OUT = 16
_CELL_COMPONENTS = 1 << 21
_NUM_HYPERPLANES = 32


def _vector_digest(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if it has no valid direction and so cannot match anything."""
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    hashes = struct(*(xxhash64(lit(seed), vector) for seed in (1, 2)))
    return when(is_valid, hashes).cast("struct<high: long, low: long>")


def _hyperplane_signatures(vectors: pa.Array) -> pa.Array:
    """Compute each vector's random-hyperplane LSH signature. Sorting by it tends to group similar vectors."""
    matrix = to_padded_matrix(vectors)
    hyperplanes = np.random.default_rng(0).normal(
        size=(matrix.shape[1], _NUM_HYPERPLANES)
    )
    return pa.array(
        np.packbits(normalize_vectors(matrix) @ hyperplanes > 0, axis=1)
        .view(">u4")
        .ravel()
        .astype(np.int64)
    )


def _build_cover_trees(
    distinct: DataFrame, max_distance: float, cell_rows: int, leaf_rows: int
) -> DataFrame:
    """Build one cover tree per cell, giving each vector its `cell`, tree `level` and depth-first `node` number.

    The first row of each cell also holds the `centre` and `radius` of the cell's bounding ball.
    """
    numbered_df = Ranking(distinct, ["sides", "digest"]).numbered("node")
    cells_df = numbered_df.drop("sides").withColumn(
        "cell", expr(f"node div {cell_rows}")
    )

    def build_cell_tree(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("node")
        vectors = to_padded_matrix(cell["vector"])
        order, levels = build_tree_layout(vectors, max_distance, leaf_rows)
        points = normalize_vectors(vectors)
        null_padding = [None] * (len(order) - 1)
        tree_columns = {
            "level": levels,
            "centre": pa.array([points[0], *null_padding], pa.list_(pa.float64())),
            "radius": pa.array(
                [np.linalg.norm(points - points[0], axis=1).max(), *null_padding],
                pa.float64(),
            ),
        }
        return pa.table(
            {
                name: cell[name] if name == "node" else cell[name].take(order)
                for name in column_names
            }
            | tree_columns
        )

    column_names = cells_df.columns
    schema = (
        f"{cells_df.schema.toDDL()}, level tinyint, centre array<double>, radius double"
    )
    return cells_df.groupBy("cell").applyInArrow(build_cell_tree, schema)


def _euclidean_distance(first: Column | str, second: Column | str) -> Column:
    squared_diffs = zip_with(
        first, second, lambda x, y: (coalesce(x, lit(0.0)) - coalesce(y, lit(0.0))) ** 2
    )
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def find_candidate_cell_pairs(
    balls_df: DataFrame, n_cells: int, max_distance: float, keep: Materializer
) -> DataFrame:
    """Return the cell pairs `a` <= `b` whose bounding balls are within `max_distance` of each other.

    `cell` must be numbered from 0. Each group of FAN_OUT consecutive cells shares a parent ball centred on its first
    cell. Only the children of candidate parent pairs are compared.
    """
    children_df = balls_df.withColumn("parent", expr(f"cell div {FAN_OUT}"))
    if n_cells > FAN_OUT:
        with_parent_centre_df = children_df.withColumn(
            "hub", F.first("centre").over(Window.partitionBy("parent").orderBy("cell"))
        )
        radius = F.max(_euclidean_distance("hub", "centre") + col("radius"))
        parents_df = (
            with_parent_centre_df.groupBy("parent")
            .agg(F.first("hub"), radius)
            .toDF("cell", "centre", "radius")
        )
        pairs_df = find_candidate_cell_pairs(
            keep(parents_df), math.ceil(n_cells / FAN_OUT), max_distance, keep
        )
    else:
        pairs_df = balls_df.sparkSession.range(1, numPartitions=1).selectExpr(
            "id AS a", "id AS b"
        )
    for side in ("a", "b"):
        ball = struct("cell", "centre", "radius").alias(f"ball_{side}")
        pairs_df = pairs_df.join(
            children_df.select(col("parent").alias(side), ball), side
        )
    min_distance = (
        _euclidean_distance("ball_a.centre", "ball_b.centre")
        - col("ball_a.radius")
        - col("ball_b.radius")
    )
    candidates_df = pairs_df.filter(
        (col("ball_a.cell") <= col("ball_b.cell"))
        & (min_distance <= max_distance + DISTANCE_TOLERANCE)
    )
    return keep(candidates_df.selectExpr("ball_a.cell AS a", "ball_b.cell AS b"))


def _link_cells(rows: pa.Table, threshold: float) -> pa.Table:
    """Match two cells, or one cell with itself, and return each matched vector's local link count and `root`."""
    rows = rows.sort_by("node")
    vectors = to_padded_matrix(rows["vector"])
    cells, levels, nodes = (rows[name].to_numpy() for name in ("cell", "level", "node"))
    split_index = int(np.searchsorted(cells, cells[-1]))
    right_tree = CoverTree(vectors[split_index:], levels[split_index:])
    left_tree = (
        CoverTree(vectors[:split_index], levels[:split_index])
        if split_index
        else right_tree
    )

    # Both are difference arrays, so updating a tree node of any size only touches the two ends of its range.
    link_counts, union_with_prev = np.zeros((2, len(nodes) + 1), np.int64)
    cumulative_copies = lengths_to_offsets(rows["copies"].to_numpy())
    roots = np.arange(len(nodes))
    for left, right in find_similar_node_pairs(left_tree, right_tree, threshold):
        spans = (left.starts, left.stops), (
            right.starts + split_index,
            right.stops + split_index,
        )
        left_size, right_size = (
            cumulative_copies[stops] - cumulative_copies[starts]
            for starts, stops in spans
        )
        for (starts, stops), new_links in zip(
            spans, (right_size, left_size * (spans[0][0] != spans[1][0]))
        ):
            np.add.at(
                link_counts, np.append(starts, stops), np.append(new_links, -new_links)
            )
            np.add.at(
                union_with_prev,
                np.append(starts + 1, stops),
                np.repeat([1, -1], len(starts)),
            )
        union_pairs(roots, spans[0][0], spans[1][0])
    union_indices = np.flatnonzero(np.cumsum(union_with_prev))
    union_pairs(roots, union_indices, union_indices - 1)
    link_counts = np.cumsum(link_counts)
    linked = np.flatnonzero(link_counts)
    return pa.table(
        {
            "node": nodes[linked],
            "reached": link_counts[linked],
            "root": nodes[roots[linked]],
        }
    )


def _cluster_vectors(
    distinct: DataFrame,
    threshold: float,
    cell_rows: int | None,
    leaf_rows: int,
    keep: Materializer,
) -> DataFrame:
    """Return the `digest`, `n_links` and `component_id` of every distinct vector."""
    n_vectors, max_dim = distinct.agg(count("*"), F.max(size("vector"))).first()
    if cell_rows is None:
        # Fewer cells mean less replication in the shuffle, but there should be at least one cell pair per core.
        min_cells = math.ceil(
            math.sqrt(2 * distinct.sparkSession.sparkContext.defaultParallelism)
        )
        cell_rows = max(
            1, min(_CELL_COMPONENTS // (max_dim or 1), math.ceil(n_vectors / min_cells))
        )
    trees_df = keep(
        _build_cover_trees(
            distinct, cosine_to_distance(threshold), cell_rows, leaf_rows
        )
    )
    balls_df = trees_df.filter("level = 0").select("cell", "centre", "radius")
    pairs_df = find_candidate_cell_pairs(
        balls_df, math.ceil(n_vectors / cell_rows), cosine_to_distance(threshold), keep
    )

    def link_cell_pair(rows: pa.Table) -> pa.Table:
        return _link_cells(rows, threshold)

    pair_cells_df = pairs_df.withColumn(
        "cell", explode(array_distinct(array("a", "b")))
    )
    grouped_by_pair = (
        trees_df.select("cell", "node", "level", "copies", "vector")
        .join(pair_cells_df, "cell")
        .groupBy("a", "b")
    )
    links_df = keep(
        grouped_by_pair.applyInArrow(
            link_cell_pair, "node long, reached long, root long"
        )
    )
    # Subtract 1 because every vector matches itself.
    link_counts_df = links_df.groupBy("node").agg(
        (F.sum("reached") - 1).alias("n_links")
    )
    roots_df = find_component_roots(links_df.selectExpr("node AS a", "root AS b"), keep)
    nodes_df = (
        trees_df.select("node", "digest", "least_key")
        .join(link_counts_df, "node")
        .join(roots_df, "node", "left")
    )
    nodes_df = keep(nodes_df.withColumn("root", coalesce("root", "node")))
    component_ids_df = keep(
        nodes_df.groupBy("root").agg(F.min("least_key").alias("component_id"))
    )
    return nodes_df.join(component_ids_df, "root").select(
        "digest", "n_links", "component_id"
    )


def find_similar_vector_clusters(
    df: DataFrame,
    threshold: float = 0.9,
    cell_rows: int | None = None,
    leaf_rows: int = 32,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster rows into connected components, linking those whose cosine similarity is at least `threshold`.

    Returns each row's key, `n_links` (the number of other rows linked to it), `component_id` (the minimum key in its
    component) and `kept` (whether the row has that key). The result is exact; `cell_rows` and `leaf_rows` only limit
    the work per task.

    Vectors that are null, empty or zero, or that contain a null or non-finite element, have no links. Shorter vectors
    are zero-padded. Exact duplicates are detected by a 128-bit digest and link to each other. Duplicate rows are
    preserved and counted, and `component_id` is null only if all keys in the component are null. Other columns are
    ignored, and an empty input gives an empty result.
    """
    if (
        not -1 <= threshold <= 1
        or leaf_rows < 1
        or (cell_rows is not None and cell_rows < 1)
    ):
        raise ValueError(
            "The threshold is a cosine, and cells and leaves hold at least one row"
        )
    ship_package(df.sparkSession)
    hashed_df = df.select(
        col(key).alias("key"),
        col(vector).alias("vector"),
        _vector_digest(col(vector)).alias("digest"),
    )
    deduplicated_df = (
        hashed_df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.first("vector").alias("vector"),
            count("*").alias("copies"),
            F.min("key").alias("least_key"),
        )
    )
    with steps(df.sparkSession, "vector-links") as materialize_step:
        distinct_df = materialize_step(
            deduplicated_df.withColumn(
                "sides", arrow_udf(_hyperplane_signatures, "long")("vector")
            )
        )
        clusters_df = materialize(
            _cluster_vectors(
                distinct_df, threshold, cell_rows, leaf_rows, materialize_step
            ),
            "vector-classes",
        )
    component_id = coalesce("component_id", "key")
    return hashed_df.join(clusters_df, "digest", "left").select(
        col("key").alias(key),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("key").eqNullSafe(component_id).alias("kept"),
    )
