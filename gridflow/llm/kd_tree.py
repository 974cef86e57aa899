"""A KD-tree for exact maximum inner product search within one shard of integer-valued vectors."""

from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

import numpy as np

from gridflow.llm.best_lists import NO_SCORE, TopKLists

# Scores that overflow a long are clamped to plus or minus this value.
OVERFLOW_SCORE = np.iinfo(np.int64).max

_to_python_ints = np.frompyfunc(int, 1, 1)


@dataclass(slots=True)
class Node:
    """Rows `start:stop` of the tree and their minimum bounding box. `corners` is the upper corner, then the lower."""

    start: int
    stop: int
    corners: np.ndarray
    least_id: int
    children: tuple["Node", ...] = ()


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products, falling back to Python ints for pairs that may exceed float64's exact range of 2^53."""
    products = queries @ vectors.T
    if np.abs(queries).sum(axis=1).max() * np.abs(vectors).max() < 2.0**53:
        return products.astype(np.int64)
    may_be_inexact = np.abs(queries) @ np.abs(vectors).T >= 2.0**53
    products = np.where(may_be_inexact, 0, products).astype(np.int64)
    for row in np.flatnonzero(may_be_inexact.any(axis=1)):
        exact = _to_python_ints(vectors[may_be_inexact[row]]) @ _to_python_ints(
            queries[row]
        )
        products[row, may_be_inexact[row]] = np.clip(
            exact, -OVERFLOW_SCORE, OVERFLOW_SCORE
        )
    return products


class KDTree:
    """Recursively splits vectors at the median of their widest dimension until each leaf has at most `leaf_rows` rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int):
        self._ids = ids.copy()
        self._vectors = vectors.copy()
        self._root = self._build(0, len(ids), leaf_rows)

    def _build(self, start: int, stop: int, leaf_rows: int) -> Node:
        ids = self._ids[start:stop]
        vectors = self._vectors[start:stop]
        upper = vectors.max(axis=0)
        lower = vectors.min(axis=0)
        node = Node(start, stop, np.concatenate([upper, lower]), int(ids.min()))
        if stop - start > leaf_rows:
            order = np.lexsort((ids, vectors[:, (upper - lower).argmax()]))
            ids[:], vectors[:] = ids[order], vectors[order]
            middle = (start + stop) // 2
            node.children = self._build(start, middle, leaf_rows), self._build(
                middle, stop, leaf_rows
            )
        return node

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, top_k: TopKLists
    ) -> None:
        """Update each query's list in `top_k` with this tree's rows, excluding rows with the query's own id.

        All queries share one best-first traversal. A node is expanded only for queries whose kth score it could still
        beat, so results from previously searched trees help prune this one.
        """
        n_dims = self._vectors.shape[1]
        queries = np.pad(
            queries[:, :n_dims], [(0, 0), (0, max(n_dims - queries.shape[1], 0))]
        )
        signed_parts = np.concatenate(
            [np.maximum(queries, 0), np.minimum(queries, 0)], axis=1
        )
        max_abs_scores = np.abs(queries) @ np.abs(self._root.corners).reshape(
            2, -1
        ).max(axis=0)
        tolerance = np.where(max_abs_scores < 2.0**53, 0, max_abs_scores * 1e-9)

        tiebreaker = count()
        heap = [
            (
                0.0,
                next(tiebreaker),
                self._root,
                np.arange(len(queries)),
                np.full(len(queries), np.inf),
            )
        ]
        while heap:
            _, _, node, active, bounds = heappop(heap)
            kth_scores = top_k.scores[active, -1]
            may_win_tie = (bounds == kth_scores) & (
                node.least_id <= top_k.ids[active, -1]
            )
            active = active[
                (bounds > kth_scores) | may_win_tie | (kth_scores == NO_SCORE)
            ]
            if not len(active):
                continue
            for child in node.children:
                bounds = signed_parts[active] @ child.corners + tolerance[active]
                heappush(
                    heap, (-bounds.mean(), next(tiebreaker), child, active, bounds)
                )
            if not node.children:
                leaf_ids = self._ids[node.start : node.stop]
                scores = _inner_products(
                    queries[active], self._vectors[node.start : node.stop]
                )
                top_k.offer(
                    active,
                    leaf_ids,
                    np.where(query_ids[active, None] != leaf_ids, scores, NO_SCORE),
                )
