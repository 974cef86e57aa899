"""Ranked lexical search: integer BM25, computed as products of dense tiles of query weights and document impacts.

Queries are processed in blocks of bounded size. The first pass over the texts materializes each document's length
and its frequencies for the block's terms, from which Spark aggregates the corpus statistics. The second pass reads
only those frequencies, multiplies tile by tile and keeps the top-k hits per query. Neither texts nor postings are
shuffled, so a term that appears in every document costs no more than a rare one.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, octet_length
from pyspark.sql.types import DataType, StructType

from gridflow.llm.batches import Texts, to_utf8_bytes, flatten_list_array, make_text_udf
from gridflow.llm.best_lists import NO_SCORE, TopKLists, top_k_per_query
from gridflow.llm.steps import Materializer, steps
from gridflow.llm.term_tiles import (
    MAX_IMPACT,
    Postings,
    exact_inner_products,
    split_terms,
)
from gridflow.operators.ranking import add_cumulative_offsets
from gridflow.workspace import materialize

MAX_QUERY_BYTES = 32 << 20


@dataclass(frozen=True)
class IntegerBM25:
    """BM25 with k1 in tenths and b in percent, rounded down to integers so that scores and ties are exact."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 cannot be negative, and b is from 0 to 100 percent")

    def term_weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return inverse document frequencies, scaled by 1,000."""
        return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )

    def impacts(
        self, term_freqs: Postings, doc_lengths: list[int], n_docs: int, n_terms: int
    ) -> Postings:
        """Return saturated term frequencies, scaled by 1,000,000, for documents of the given lengths."""
        b = self.b_percent
        # Use Python integers, since document length times document count may overflow int64.
        norms = np.array(
            [100 - b + b * length * n_docs // n_terms for length in doc_lengths],
            np.int64,
        )
        denominators = (
            1000 * term_freqs.values + self.k1_tenths * norms[term_freqs.rows]
        )
        return replace(
            term_freqs, values=1_000_000_000 * term_freqs.values // denominators
        )


def _iter_query_blocks(
    queries: DataFrame, block_bytes: int, keep: Materializer
) -> Iterator[pa.Table]:
    """Yield the `id` and `text` of all queries, in Arrow tables that exceed `block_bytes` by less than one query."""
    distinct_queries = keep(queries.distinct())
    row_bytes = (
        octet_length("text")
        + coalesce(octet_length(col("id").cast("string")), lit(0))
        + 16
    )
    sizes = distinct_queries.groupBy(col("id").alias("sized")).agg(
        F.sum(row_bytes).alias("size")
    )
    total_bytes, max_bytes = sizes.agg(F.sum("size"), F.max("size")).fillna(0).first()
    if max_bytes > MAX_QUERY_BYTES:
        raise ValueError(
            f"A query has {max_bytes} bytes; at most {MAX_QUERY_BYTES} are allowed"
        )
    if total_bytes <= block_bytes:
        yield distinct_queries.toArrow()
        return
    offsets = add_cumulative_offsets(keep(sizes), ["sized"], "size", "before")
    block_ids = offsets.selectExpr("sized", f"before div {block_bytes} AS n")
    assigned_df = keep(
        distinct_queries.join(block_ids, col("id").eqNullSafe(col("sized"))).orderBy(
            "n"
        )
    )
    for block_id in range(-(-total_bytes // block_bytes)):
        if (
            block := assigned_df.filter(col("n") == block_id)
            .select("id", "text")
            .toArrow()
        ).num_rows:
            yield block


def _count_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return `doc_id`, `length`, and the in-vocabulary `terms` and their `counts` for each document with any term."""
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch(texts: Texts) -> list:
        terms, lengths = split_terms(texts)
        postings = Postings.count(
            terms, np.repeat(np.arange(len(texts)), lengths), len(texts), vocab_bc.value
        )
        offsets = postings.offsets().astype(np.int32)
        return [
            lengths,
            *(
                pa.ListArray.from_arrays(offsets, x.astype(np.int32))
                for x in (postings.terms, postings.values)
            ),
        ]

    counts_col = make_text_udf(
        docs.sparkSession,
        count_batch,
        "length long, terms array<int>, counts array<int>",
    )("text")
    return (
        docs.select("doc_id", counts_col.alias("counted"))
        .select("doc_id", "counted.*")
        .filter("length > 0")
    )


def _search_block(
    docs: DataFrame,
    block: pa.Table,
    id_type: DataType,
    k: int,
    bm25: IntegerBM25,
    tile: tuple[int, int],
    keep: Materializer,
) -> DataFrame:
    """Return each partition's top `k` hits for every query in the block."""
    encoded_ids = block["id"].combine_chunks().dictionary_encode(null_encoding="encode")
    terms, lengths = split_terms(Texts.of(block["text"].combine_chunks()))
    vocabulary = terms.unique()
    query_postings = Postings.count(
        terms,
        np.repeat(encoded_ids.indices.to_numpy(), lengths),
        len(encoded_ids.dictionary),
        vocabulary,
    )

    term_counts_df = keep(_count_terms(docs, vocabulary))
    n_docs, n_terms = term_counts_df.agg(count("*"), F.sum("length")).first()
    doc_freqs = (
        term_counts_df.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    term_weights = np.zeros(len(vocabulary), np.int64)
    term_weights[doc_freqs["term"].to_numpy()] = bm25.term_weights(
        doc_freqs["count"].to_numpy(), n_docs
    )
    weights = replace(
        query_postings,
        values=query_postings.values * term_weights[query_postings.terms],
    )
    if np.bincount(weights.rows, weights.values).max(initial=0) * MAX_IMPACT >= 2.0**63:
        raise OverflowError(
            "A query has so many terms that its scores may not fit 64 bits"
        )
    tile_queries, tile_docs = tile
    queries_bc = docs.sparkSession.sparkContext.broadcast(
        (encoded_ids.dictionary, list(weights.row_tiles(tile_queries)))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, query_tiles = queries_bc.value
        top_k = TopKLists(len(query_ids), k)
        for doc_tile in (
            batch.slice(start, tile_docs)
            for batch in batches
            for start in range(0, len(batch), tile_docs)
        ):
            (term_ids, offsets), (counts, _) = flatten_list_array(
                doc_tile["terms"]
            ), flatten_list_array(doc_tile["counts"])
            rows = np.repeat(np.arange(len(doc_tile)), np.diff(offsets))
            doc_postings = Postings(
                len(doc_tile), rows, term_ids.astype(np.int64), counts.astype(np.int64)
            )
            impacts = bm25.impacts(
                doc_postings, doc_tile["length"].to_pylist(), n_docs, n_terms
            ).by_term()
            for query_indices, query_weights in query_tiles:
                scores = exact_inner_products(query_weights, impacts)
                top_k.offer(
                    query_indices,
                    doc_tile["doc_id"].to_numpy(),
                    np.where(scores > 0, scores, NO_SCORE),
                )
        query_indices, doc_ids, scores = top_k.hits()
        yield pa.record_batch(
            {
                "query_id": query_ids.take(query_indices),
                "doc_id": doc_ids,
                "score": scores,
            }
        )

    schema = (
        StructType().add("query_id", id_type).add("doc_id", "long").add("score", "long")
    )
    return term_counts_df.filter("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(
        search_partition, schema
    )


def bm25_search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    bm25: IntegerBM25 = IntegerBM25(),
    block_bytes: int = 4 << 20,
    tile: tuple[int, int] = (64, 512),
    key: str = "doc_id",
    text: str = "text",
    query_key: str = "item_id",
    query_text: str = "text",
) -> DataFrame:
    """Return `query_id`, `rank`, `doc_id` and `score` for each query's top `k` documents with a positive score.

    Terms are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. A term repeated in
    a query counts once per occurrence. Ties are broken by the smaller integer key. `block_bytes` limits the size of
    each broadcast, and `tile` the number of queries and documents per matrix product; neither affects the result.

    Null and empty texts have no terms and do not count as documents. Long texts are not truncated; a query larger
    than 32 MB is rejected. Rows with duplicate keys are separate documents, and a row with a null key contributes to
    the corpus statistics but is never returned. Duplicate queries are deduplicated, and different texts with the same
    query key (including null) form one query. If either input is empty, so is the result. Extra columns are ignored.
    """
    if min(k, block_bytes, *tile) < 1:
        raise ValueError("k, block_bytes and the sides of a tile must be positive")
    spark, results = docs.sparkSession, []
    docs_df = docs.select(
        col(key).cast("long").alias("doc_id"), col(text).alias("text")
    )
    queries_df = queries.select(
        col(query_key).alias("id"), to_utf8_bytes(query_text).alias("text")
    )
    with steps(spark, "queries") as persist_queries:
        for block in _iter_query_blocks(queries_df, block_bytes, persist_queries):
            with steps(spark, "term-counts") as persist_counts:
                hits = _search_block(
                    docs_df,
                    block,
                    queries_df.schema["id"].dataType,
                    k,
                    bm25,
                    tile,
                    persist_counts,
                )
                results.append(
                    materialize(
                        top_k_per_query(hits, "query_id", "doc_id", k),
                        "ranked-documents",
                    )
                )
    return reduce(DataFrame.union, results)
