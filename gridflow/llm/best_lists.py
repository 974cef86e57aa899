"""Each query's k best hits, inside a task and across tasks. The highest score comes first, ties to the smaller id."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number

NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max

_MERGE_TASKS_PER_QUERY = 64


class TopKLists:
    """Row `q` of `ids` and `scores` is the sorted list of query `q`. Unused places hold NO_ID and NO_SCORE."""

    def __init__(self, n_queries: int, k: int):
        self.ids = np.full((n_queries, k), NO_ID)
        self.scores = np.full((n_queries, k), NO_SCORE)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge a tile in which `scores[i, j]` is that of `ids[j]` for `queries[i]`, or NO_SCORE for no hit.

        The tile is cut below its kth score and never inside a tie, so the order of its columns decides nothing.
        """
        k = self.ids.shape[1]
        reaching = scores >= np.maximum(self.scores[queries, -1:], NO_SCORE + 1)
        if np.count_nonzero(reaching) > k * len(queries):
            reaching &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
        rows, columns = np.nonzero(reaching)
        touched = np.unique(queries[rows])
        owners = np.concatenate([np.repeat(touched, k), queries[rows]])
        all_ids = np.append(self.ids[touched], ids[columns])
        all_scores = np.append(self.scores[touched], scores[rows, columns])
        order = np.lexsort((all_ids, ~all_scores, owners))
        best = order[np.searchsorted(owners[order], touched)[:, None] + np.arange(k)]
        self.ids[touched], self.scores[touched] = all_ids[best], all_scores[best]

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The query, id and score of every used place."""
        used = self.scores != NO_SCORE
        return np.nonzero(used)[0], self.ids[used], self.scores[used]


def top_k_per_query(hits: DataFrame, query: str, found: str, k: int) -> DataFrame:
    """`query`, `rank` from 1, `found` and `score` of each query's `k` best hits.

    A query has hits from every task. They are merged in two steps, so that no task meets all of them.
    """

    def ranked(rows: DataFrame, *group: Column | str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*group).orderBy(desc("score"), found)
        )
        return rows.select(query, rank.alias("rank"), found, "score").filter(
            col("rank") <= k
        )

    return ranked(
        ranked(hits, query, pmod(F.hash(found), lit(_MERGE_TASKS_PER_QUERY))), query
    )
