"""Cover trees over unit vectors (Beygelzimer, Kakade and Langford, ICML 2006), with dual-tree traversal.

Vectors are L2-normalized, so a cosine similarity of at least t equals a distance of at most sqrt(2 - 2t). Each level
covers the points with balls of half the previous level's radius, and a centre remains a centre at all deeper levels.
With the points in depth-first order, the level at which each becomes a centre therefore encodes the whole tree: a node
spans from its centre to the next centre at its level. Storing the tree takes just one small extra column.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from gridflow.llm.batches import positions_within_groups

TILE = 1024
# Distances derived from float64 inner products are accurate to about 1e-7, so bounds must hold with this safety margin.
DISTANCE_TOLERANCE = 1e-5
_LEVELS_BELOW_LINK_RADIUS = 5


def cosine_to_distance(threshold: float) -> float:
    """Return the Euclidean distance between unit vectors whose cosine similarity is `threshold`."""
    return math.sqrt(2 - 2 * threshold)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is lossless and prevents overflow or underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _tile_slices(n: int) -> list[slice]:
    return [slice(first, first + TILE) for first in range(0, n, TILE)]


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to an earlier centre within `radius`, or make it a new centre if there is none."""
    min_cosine, assignments, centres = (
        1 - radius**2 / 2,
        np.arange(len(points)),
        np.empty(0, np.intp),
    )
    for tile in _tile_slices(len(points)):
        rows = assignments[tile].copy()
        for centre_batch in (centres[chunk] for chunk in _tile_slices(len(centres))):
            cosines = points[rows] @ points[centre_batch].T
            covered = cosines.max(axis=1) >= min_cosine
            assignments[rows[covered]], rows = (
                centre_batch[cosines[covered].argmax(axis=1)],
                rows[~covered],
            )
        in_radius = np.triu(points[rows] @ points[rows].T >= min_cosine, 1)
        uncovered = np.ones(len(rows), bool)
        for row in np.flatnonzero(in_radius.any(axis=1)).tolist():
            if uncovered[row]:
                assignments[rows[in_radius[row] & uncovered]] = rows[row]
                uncovered &= ~in_radius[row]
        centres = np.append(centres, rows[uncovered])
    return assignments


def build_tree_layout(
    vectors: np.ndarray, reach: float, leaf_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the depth-first order of the vectors in a cover tree, and each vector's level in that order.

    Radii are the link radius `reach` times powers of two. A node is split directly into single points if it has at
    most `leaf_rows` points or its radius is much smaller than `reach`.
    """
    points = normalize_vectors(vectors).astype(np.float32)
    n = len(vectors)
    scale = max(reach, 0.05)
    link_level = math.ceil(math.log2(2 / scale))
    max_level = link_level + _LEVELS_BELOW_LINK_RADIUS
    order = np.arange(n)
    levels = np.full(n, max_level, np.int8)
    levels[0] = 0
    for level in range(1, max_level):
        starts = np.flatnonzero(levels < level)
        sizes = np.diff(starts, append=n)
        is_centre = np.repeat(sizes <= leaf_rows, sizes)
        for start, size in zip(
            starts[sizes > leaf_rows].tolist(), sizes[sizes > leaf_rows].tolist()
        ):
            node = slice(start, start + size)
            assignments = _assign_centres(
                points[order[node]], scale * 2.0 ** (link_level - level)
            )
            by_centre = np.argsort(assignments, kind="stable")
            order[node], is_centre[node] = (
                order[node][by_centre],
                assignments[by_centre] == by_centre,
            )
        levels[is_centre & (levels > level)] = level
    return order, levels


@dataclass(frozen=True)
class TreeLevel:
    """One tree level. Node `i` holds the points `starts[i]:stops[i]`, all within `radii[i]` of its first point."""

    starts: np.ndarray
    stops: np.ndarray
    radii: np.ndarray


class CoverTree:
    """A cover tree over vectors in the order and levels from `build_tree_layout`. Radii are computed from the data."""

    def __init__(self, vectors: np.ndarray, levels: np.ndarray):
        self.vectors = _rescale_vectors(vectors)
        self.points = normalize_vectors(vectors)
        self.rough_points = self.points.astype(np.float32)
        self._levels = [
            self._measure(np.flatnonzero(levels <= level))
            for level in range(int(levels.max()) + 1)
        ]

    def _measure(self, starts: np.ndarray) -> TreeLevel:
        sizes = np.diff(starts, append=len(self.points))
        diffs = self.points - self.points[np.repeat(starts, sizes)]
        return TreeLevel(
            starts,
            starts + sizes,
            np.sqrt(np.maximum.reduceat(np.einsum("ij,ij->i", diffs, diffs), starts)),
        )

    def level(self, depth: int) -> TreeLevel:
        """Return the nodes at `depth`, clamped to the last level, where every node is a single point."""
        return self._levels[min(depth, len(self._levels) - 1)]

    def children(self, depth: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of `nodes`, and the index in `nodes` of each child's parent.

        Single points sort first, so most tiles of pairs resolve immediately instead of being expanded because of a few
        large balls.
        """
        parent_level = self.level(depth)
        child_level = self.level(depth + 1)
        first_children = np.searchsorted(child_level.starts, parent_level.starts[nodes])
        counts = (
            np.searchsorted(child_level.starts, parent_level.stops[nodes])
            - first_children
        )
        children = np.repeat(first_children, counts) + positions_within_groups(counts)
        order = np.argsort(child_level.radii[children] > 0, kind="stable")
        return children[order], np.repeat(np.arange(len(nodes)), counts)[order]


@dataclass(frozen=True)
class Nodes:
    """A subset of the nodes at one tree level. `parents` holds each parent's index among the expanded nodes."""

    tree: CoverTree
    depth: int
    numbers: np.ndarray
    parents: np.ndarray

    def __getitem__(self, index) -> "Nodes":
        return Nodes(self.tree, self.depth, self.numbers[index], self.parents[index])

    @property
    def starts(self) -> np.ndarray:
        return self.tree.level(self.depth).starts[self.numbers]

    @property
    def stops(self) -> np.ndarray:
        return self.tree.level(self.depth).stops[self.numbers]

    @property
    def radii(self) -> np.ndarray:
        return self.tree.level(self.depth).radii[self.numbers]

    def opened(self) -> list["Nodes"]:
        """Expand the nodes and return their children, split into tiles."""
        children = Nodes(
            self.tree, self.depth + 1, *self.tree.children(self.depth, self.numbers)
        )
        return [children[tile] for tile in _tile_slices(len(children.numbers))]


def _may_touch(left: Nodes, right: Nodes, reach: float) -> np.ndarray:
    """Return a mask of the pairs of balls that may be within `reach`, using one float32 matrix multiplication.

    Let r and s be the radii plus half of `reach`. Then |a - b| <= r + s is equivalent to
    a.b + rs + (r^2 - 1)/2 + (s^2 - 1)/2 >= 0.
    """
    r, s = ((nodes.radii + reach / 2).astype(np.float32) for nodes in (left, right))
    first = np.column_stack(
        [left.tree.rough_points[left.starts], r, (r * r - 1) / 2, np.ones_like(r)]
    )
    second = np.column_stack(
        [right.tree.rough_points[right.starts], s, np.ones_like(s), (s * s - 1) / 2]
    )
    tolerance = 16 * (first.shape[1] + 4) * float(np.finfo(np.float32).eps)
    return first @ second.T >= -tolerance


def _paired_cosines(left: Nodes, right: Nodes) -> np.ndarray:
    """Compute the cosine similarity of each pair of single points, with rounding that is independent of tiling."""
    first = left.tree.vectors[left.starts]
    second = right.tree.vectors[right.starts]
    return (first * second).sum(axis=1) / np.sqrt(
        (first * first).sum(axis=1) * (second * second).sum(axis=1)
    )


def _select_paired_nodes(
    left: Nodes, right: Nodes, pairs: np.ndarray
) -> tuple[Nodes, Nodes, np.ndarray]:
    rows = pairs.any(axis=1)
    columns = pairs[rows].any(axis=0)
    return left[rows], right[columns], pairs[rows][:, columns]


def _traverse_node_pairs(
    left: Nodes, right: Nodes, parent_pairs: np.ndarray, threshold: float
) -> Iterator[tuple[Nodes, Nodes]]:
    """Recursively yield the matching node pairs of a tile, considering only those allowed by the `parent_pairs` mask."""
    reach = cosine_to_distance(threshold)
    is_self_join = left.tree is right.tree
    if is_self_join and left.numbers.min() > right.numbers.max():
        return
    left, right, pairs = _select_paired_nodes(
        left, right, _may_touch(left, right, reach)
    )
    pairs &= parent_pairs[left.parents][:, right.parents]
    if is_self_join:
        pairs &= left.numbers[:, None] <= right.numbers
    if not pairs.any():
        return

    cosines = left.tree.points[left.starts] @ right.tree.points[right.starts].T
    distances = np.sqrt(np.maximum(2 - 2 * cosines, 0))
    matched = pairs & (
        distances + left.radii[:, None] + right.radii < reach - DISTANCE_TOLERANCE
    )
    is_point_pair = (left.stops - left.starts == 1)[:, None] & (
        right.stops - right.starts == 1
    )
    rows, columns = np.nonzero(
        pairs & is_point_pair & ~matched & (distances <= reach + DISTANCE_TOLERANCE)
    )
    for chunk in _tile_slices(len(rows)):
        matched[rows[chunk], columns[chunk]] = (
            _paired_cosines(left[rows[chunk]], right[columns[chunk]]) >= threshold
        )
    rows, columns = np.nonzero(matched)
    if len(rows):
        yield left[rows], right[columns]

    left, right, pairs = _select_paired_nodes(
        left, right, pairs & ~matched & ~is_point_pair
    )
    right_tiles = right.opened()
    for left_tile in left.opened():
        is_candidate = pairs[np.unique(left_tile.parents)].any(axis=0)
        for right_tile in right_tiles:
            if len(
                (candidates := right_tile[is_candidate[right_tile.parents]]).numbers
            ):
                yield from _traverse_node_pairs(left_tile, candidates, pairs, threshold)


def find_similar_node_pairs(
    first: CoverTree, second: CoverTree, threshold: float
) -> Iterator[tuple[Nodes, Nodes]]:
    """Yield node pairs that cover exactly the point pairs with a cosine similarity of at least `threshold`, once each.

    Both trees are traversed together. Pairs of balls that are too far apart are pruned, and pairs whose points all
    match are yielded without being expanded. In a self-join (both trees are the same object), each pair appears in
    one order only, and every point belongs to one node that is paired with itself.
    """
    root = np.zeros(1, np.intp)
    return _traverse_node_pairs(
        Nodes(first, 0, root, root),
        Nodes(second, 0, root, root),
        np.ones((1, 1), bool),
        threshold,
    )
