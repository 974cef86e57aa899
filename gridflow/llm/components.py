"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from gridflow.llm.steps import Materializer


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, in a union-find forest where every item points directly to its root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _large_star(edges_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbour_df = materialize(
        edges_df.groupBy(col("node").alias("root")).agg(F.min("root").alias("least"))
    )
    return edges_df.join(min_neighbour_df, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbour_df = materialize(
        edges_df.groupBy("node").agg(F.min("root").alias("least"))
    )
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges_df.join(min_neighbour_df, "node")
        .select(child.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.select(
        stack(lit(2), "node", lit(1), "root", lit(0)).alias("end", "is_child")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("degree"), F.max("is_child").alias("is_child")
    )
    return degrees_df.filter("is_child = 1 AND degree > 1").count() == 0


def find_component_roots(pairs_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Given edges (`a`, `b`), return each non-root `node` with its `root`, the minimum node in its component.

    Takes O(log^2 n) iterations in the worst case. Neighbourhoods are aggregated, never collected, so a high-degree
    node cannot exhaust a task's memory.
    """
    oriented_df = pairs_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges_df = materialize(oriented_df.filter("node > root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(
            _small_star(_large_star(edges_df, materialize), materialize)
        )
    return edges_df
