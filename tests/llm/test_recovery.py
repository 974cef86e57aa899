"""Fault-tolerance tests: task retries do not change results, and checkpoints are not stored on executor-local disk."""

import pytest

from gridflow.llm import jobs
from gridflow.llm.lexical import bm25_search
from gridflow.llm.packing import pack_documents
from gridflow.llm.passages import cut_repeated_passages
from gridflow.llm.prefix_trie import build_prefix_trie
from gridflow.llm.simhash import drop_near_duplicates
from gridflow.llm.steps import steps
from gridflow.llm.vector_dedup import find_similar_vector_clusters
from gridflow.workspace import get_checkpoint_folder
from tests.faults import fail_first_task_attempts
from tests.llm.samples import make_documents_df, generate_text, vocabulary


def pack(docs):
    return pack_documents(
        docs,
        vocabulary(jobs.PACKING_TOKENIZER),
        jobs.EOS_TOKEN_ID,
        capacity=256,
        docs_per_shard=20,
    )


def search(docs):
    return bm25_search(docs, docs.filter("doc_id < 5"), query_key="doc_id")


def link_vectors(docs):
    return find_similar_vector_clusters(
        docs.selectExpr(
            "doc_id AS vec_id", "array(sin(doc_id), cos(doc_id)) AS embedding"
        )
    )


def build_trie(docs):
    turns = docs.selectExpr(
        "doc_id % 20 AS conv_id",
        "doc_id AS turn",
        "'user' AS role",
        "left(text, 1) AS text",
    )
    return build_prefix_trie(turns).nodes


@pytest.mark.parametrize(
    "operator",
    [
        drop_near_duplicates,
        cut_repeated_passages,
        pack,
        search,
        link_vectors,
        build_trie,
    ],
)
def test_task_retries_do_not_change_results(spark, operator):
    docs = make_documents_df(
        spark,
        [
            generate_text(doc_id % 40, 100) + generate_text(doc_id % 5, 100)
            for doc_id in range(60)
        ],
    )
    assert sorted(
        operator(fail_first_task_attempts(docs.repartition(3))).collect()
    ) == sorted(operator(docs).collect())


def test_steps_are_written_to_shared_checkpoint_folder(spark):
    with steps(spark, "test") as checkpoint:
        files = checkpoint(spark.range(5)).inputFiles()
    assert files and all(
        get_checkpoint_folder(spark).removeprefix("file:") in path for path in files
    )
