"""Tests for BM25 search against a brute-force Python reference. All texts are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gridflow.llm import jobs, lexical
from gridflow.llm.batches import Texts
from gridflow.llm.best_lists import NO_SCORE, TopKLists
from gridflow.llm.lexical import IntegerBM25, bm25_search
from gridflow.llm.term_tiles import (
    MAX_IMPACT,
    TILE_TERMS,
    Postings,
    exact_inner_products,
    split_terms,
)
from tests.comparing import assert_matches_sql
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_sample_texts,
    generate_text,
)

QUERY_SCHEMA = "item_id string, text string"


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_bm25_search(docs, queries, k: int, k1: int = 12, b: int = 25) -> Counter:
    doc_term_counts = [
        (doc_id, counts)
        for doc_id, text in docs
        if (counts := Counter(reference_tokenize(text)))
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms = defaultdict(Counter)
    hits = Counter()
    for query_id, text in set(queries):
        query_terms[query_id].update(reference_tokenize(text))

    def score(terms: Counter, counts: Counter) -> int:
        length_norm = 100 - b + b * counts.total() * n_docs // n_terms
        total = 0
        for term in terms.keys() & counts.keys():
            idf = math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            total += (
                terms[term]
                * idf
                * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            )
        return total

    for query_id, terms in query_terms.items():
        ranked = sorted(
            (-score(terms, counts), doc_id)
            for doc_id, counts in doc_term_counts
            if doc_id is not None
        )
        hits.update(
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
            if neg_score
        )
    return hits


def search(spark, docs, queries, k: int, **options) -> Counter:
    conflicting_columns = dict.fromkeys(
        ["score", "rank", "id", "length", "terms"], lit("clash")
    )
    dfs = (
        spark.createDataFrame(*args).withColumns(conflicting_columns)
        for args in ((docs, DOCUMENT_SCHEMA), (queries, QUERY_SCHEMA))
    )
    return Counter(map(tuple, bm25_search(*dfs, k, **options).collect()))


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("aZ9 _\0@[`{\x7fÉ漢", max_size=8), max_size=5))
def test_split_terms_matches_regex_and_respects_text_boundaries(texts):
    terms, lengths = split_terms(Texts.of(pa.array(texts, pa.string())))
    assert terms.to_pylist() == [
        term for text in texts for term in reference_tokenize(text)
    ]
    assert lengths.tolist() == [len(reference_tokenize(text)) for text in texts]


def test_inner_products_are_exact_beyond_double_precision():
    rng = np.random.default_rng(0)
    n_terms = 2 * TILE_TERMS + 5
    weights = rng.integers(0, 2**30, (3, n_terms)) * (rng.random((3, n_terms)) < 0.9)
    weights[0], impacts = 2**22 - 1, rng.integers(
        MAX_IMPACT - 9, MAX_IMPACT + 1, (4, n_terms)
    )
    postings = (
        Postings(len(matrix), *np.nonzero(matrix), matrix[matrix > 0]).by_term()
        for matrix in (weights, impacts)
    )
    expected = weights.astype(object) @ impacts.astype(object).T
    assert (
        expected.max() > 2**60
        and exact_inner_products(*postings).tolist() == expected.tolist()
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.permutations(range(12)),
    st.lists(st.sampled_from([NO_SCORE, -1, 5, 6]), min_size=12, max_size=12),
)
def test_top_k_breaks_ties_by_smaller_id_across_tiles(ids, scores):
    top_k = TopKLists(1, 3)
    for tile in (slice(0, 2), slice(2, 9), slice(9, 12)):
        top_k.offer(np.array([0]), np.array(ids[tile]), np.array([scores[tile]]))
    expected = sorted(
        (-score, doc_id) for doc_id, score in zip(ids, scores) if score != NO_SCORE
    )[:3]
    assert top_k.hits()[1].tolist() == [doc_id for _, doc_id in expected]


@pytest.mark.parametrize(
    ("k1", "b", "options"),
    [(12, 25, {}), (20, 100, {"block_bytes": 4000, "tile": (3, 7)})],
    ids=["whole", "in pieces"],
)
def test_results_match_brute_force(spark, k1, b, options):
    texts = [
        *make_sample_texts(),
        *(generate_text(seed, seed % 40) for seed in range(200)),
        *["an ber CI"] * 110,
    ]
    doc_ids = list(range(-5, len(texts) - 5))
    random.Random(0).shuffle(doc_ids)
    docs = [
        *zip(doc_ids, texts),
        (None, "rare an an"),
        (900, "rare"),
        (900, "rare"),
        (900, "rare too"),
    ]
    queries = [
        *(
            (str(n), text)
            for n, text in enumerate(
                [*EDGE_CASE_TEXTS, *(generate_text(seed, 9) for seed in range(20))]
            )
        )
    ]
    queries += [
        ("tied", "ci BER an an"),
        ("tied", "ci BER an an"),
        (None, "rare"),
        (None, "too"),
        ("no", "unheard"),
    ]
    queries += [("long", "rare " * 3000 + generate_text(99, 3000))]
    hits = search(spark, docs, queries, 5, bm25=IntegerBM25(k1, b), **options)
    assert hits == reference_bm25_search(docs, queries, 5, k1, b) and len(hits) > 100


@pytest.mark.parametrize(
    ("docs", "queries"),
    [
        ([], [("q", "a")]),
        ([(1, "a")], []),
        ([(1, None), (2, "?!")], [("q", "a"), ("r", None)]),
    ],
)
def test_empty_documents_or_queries_return_no_rows(spark, docs, queries):
    assert not search(spark, docs, queries, 20)


def test_term_in_every_document_has_zero_idf(spark):
    docs = [
        (doc_id, "everywhere" if doc_id else "everywhere once") for doc_id in range(600)
    ]
    hits = search(spark, docs, [("q", "everywhere"), ("r", "once everywhere")], 20)
    assert [hit[:3] for hit in hits] == [("r", 1, 0)]


def test_rejects_query_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lexical, "MAX_QUERY_BYTES", 100)
    with pytest.raises(ValueError, match="at most 100"):
        search(spark, [(1, "a")], [("q", "a " * 60)], 20)


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.best_documents(spark, sample_dir), sample_dir, jobs.BEST_DOCUMENTS_SQL
    )
