"""Exact top-k inner product search with one KD-tree per shard, reusing each query's kth score across shards."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    forall,
    format_string,
    raise_error,
    transform,
    when,
)

from gridflow.llm.batches import to_padded_matrix
from gridflow.llm.best_lists import TopKLists, top_k_per_query
from gridflow.llm.kd_tree import OVERFLOW_SCORE, KDTree
from gridflow.shipping import ship_package

SHARDS_PER_TASK = 8


def quantize(
    df: DataFrame, scale: int = 1024, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return `id` and `vector`, with each component x mapped to floor(scale * x) as a double to avoid overflow.

    Drops rows with a null key, a null vector, or a null or non-finite component. Extra columns are
    ignored.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double")).otherwise(
            scaled
        )

    valid_df = df.filter(
        col(key).isNotNull()
        & forall(vector, lambda component: F.abs(component) < math.inf)
    )
    return valid_df.select(
        col(key).cast("long").alias("id"),
        transform(vector, quantize_component).alias("vector"),
    )


def _iter_vector_chunks(
    table: pa.Table, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the IDs and the vector matrix for each chunk of `chunk_size` rows."""
    for start in range(0, table.num_rows, chunk_size):
        chunk = table.slice(start, chunk_size)
        yield chunk["id"].to_numpy(), to_padded_matrix(chunk["vector"])


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for up to `k` highest inner products per query.

    Both inputs must be in the format returned by `quantize`. The vectors are shuffled once, with a few shards per
    task, and each tree is built once. Queries are then streamed through the trees in blocks, and each query's kth
    score is carried over to the next tree as a pruning bound.

    Ties are broken by the smaller ID, and a query never matches its own ID. Vectors with duplicate IDs are separate
    candidates. Identical queries are deduplicated, and different queries with the same ID share one result list.
    Shorter vectors are zero-padded. Vectors of any magnitude are supported; the job fails only if a score in the
    result overflows a long. If either input is empty, the result is empty.
    """
    ship_package(vectors.sparkSession)
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))
    n_tasks = max(
        math.ceil(n_shards / SHARDS_PER_TASK),
        min(n_shards, vectors.sparkSession.sparkContext.defaultParallelism),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector_buffer, trees = [], None
        for batch in batches:
            table = pa.table(batch)
            n_vectors = batch["is_query"].false_count
            if trees is None:
                vector_buffer.append(table.slice(0, n_vectors))
                if n_vectors == table.num_rows:
                    continue
                trees = [
                    KDTree(*shard, leaf_rows)
                    for shard in _iter_vector_chunks(
                        pa.concat_tables(vector_buffer), shard_rows
                    )
                ]
                vector_buffer.clear()
            for query_ids, block in _iter_vector_chunks(
                table.slice(n_vectors), block_rows
            ):
                top_k = TopKLists(len(block), k)
                for tree in trees:
                    tree.search(block, query_ids, top_k)
                query_indices, vec_ids, scores = top_k.hits()
                yield pa.record_batch(
                    {
                        "query_id": query_ids[query_indices],
                        "vec_id": vec_ids,
                        "score": scores,
                    }
                )

    sharded_vectors = vectors.selectExpr(
        "id",
        "vector",
        "false AS is_query",
        f"pmod(hash(id, vector), {n_tasks}) AS task",
    )
    replicated_queries = (
        queries.select("id", "vector")
        .distinct()
        .selectExpr("*", "true", f"explode(sequence(0, {n_tasks - 1}))")
    )
    partitioned = (
        sharded_vectors.union(replicated_queries)
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions("is_query")
    )
    hits = partitioned.mapInArrow(
        search_partition, "query_id long, vec_id long, score long"
    )
    top_hits = top_k_per_query(hits, "query_id", "vec_id", k)
    overflow_error = raise_error(
        format_string(
            "The score of %d for %d does not fit a long", "vec_id", "query_id"
        )
    )
    return top_hits.withColumn(
        "score",
        when(F.abs("score") < OVERFLOW_SCORE, col("score")).otherwise(overflow_error),
    )
