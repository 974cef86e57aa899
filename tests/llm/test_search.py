"""Tests for top-k vector search against a brute-force reference."""

import math
import random

import duckdb
import pytest
from pyspark.sql.functions import col, lit

from gridflow.llm import jobs
from gridflow.llm.search import quantize, top_k_search
from gridflow.llm.tables import load_embeddings
from tests.comparing import assert_same_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def reference_search(rows, every: int, k: int) -> list[tuple]:
    valid_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hits = []
    for query_id, query in sorted(row for row in valid_rows if row[0] % every == 0):
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return hits


def search(spark, rows, every: int, k: int, **options) -> list[tuple]:
    vectors = quantize(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA).withColumn("vector", lit("clash"))
    )
    return sorted(
        map(
            tuple,
            top_k_search(
                vectors, vectors.filter(col("id") % every == 0), k, **options
            ).collect(),
        )
    )


@pytest.mark.parametrize(("width", "spread"), [(2, 0.004), (16, 1.0), (3, 1e6)])
def test_results_match_brute_force_across_shards_and_blocks(spark, width, spread):
    rng = random.Random(width)
    rows = [
        (vec_id, [rng.uniform(-spread, spread) for _ in range(width)])
        for vec_id in range(-100, 500)
    ]
    rows += [(vec_id, rows[0][1]) for vec_id in range(500, 800)]
    rows += [
        (900, None),
        (910, [None] * width),
        (920, [math.nan] * width),
        (930, [math.inf] * width),
        (None, [spread]),
    ]
    rows += [(940, []), (950, [spread]), (960, [0.0] * width), rows[1]]
    assert search(
        spark, rows, 10, 7, shard_rows=70, block_rows=40, leaf_rows=8
    ) == reference_search(rows, 10, 7)


def test_handles_fewer_than_k_candidates_and_large_values_without_overflow(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-1.0]),
        (2, [0.5, 1e30]),
        (100, [3e6, 0.0]),
    ]
    unit_score = 1024 * 1024
    large_score = 3_000_000 * 1024 * 1024
    assert search(spark, rows, 100, 10, shard_rows=1) == [
        *[(0, 1, 100, large_score), (0, 2, 2, unit_score // 2), (0, 3, 1, -unit_score)],
        *[
            (100, 1, 0, large_score),
            (100, 2, 0, large_score),
            (100, 3, 2, large_score // 2),
            (100, 4, 1, -large_score),
        ],
    ]


def test_long_overflow_raises_only_for_scores_in_top_k(spark):
    rows = [(0, [1.0]), (1, [0.5]), (2, [-1e30])]
    assert search(spark, rows, 100, 1) == [(0, 1, 1, 1024 * 512)]
    with pytest.raises(Exception, match="score of 2 for 0 does not fit"):
        search(spark, rows, 100, 2)


def test_plan_scans_vectors_in_one_pass_without_joins(spark):
    vectors = quantize(
        spark.createDataFrame(
            [(vec_id, [1.0]) for vec_id in range(40)], EMBEDDING_SCHEMA
        )
    )
    plan = (
        top_k_search(vectors, vectors, shard_rows=2, block_rows=2)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("MapInArrow") == 1 and "Join" not in plan and "Cartesian" not in plan
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_empty_queries_or_candidates_return_no_rows(spark, rows):
    assert search(spark, rows, 100, 10) == []


def test_job_matches_brute_force_on_sample_table(spark, tiny_dir):
    rows = load_embeddings(spark, tiny_dir).select("vec_id", "embedding").collect()
    assert sorted(
        map(tuple, jobs.nearest_vectors(spark, tiny_dir).collect())
    ) == reference_search(rows, 100, 10)


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM read_parquet('{sample_dir}/embeddings.parquet')"
        )
        expected = connection.sql(jobs.NEAREST_VECTORS_SQL).to_arrow_table()
    assert_same_rows(jobs.nearest_vectors(spark, sample_dir), expected)
