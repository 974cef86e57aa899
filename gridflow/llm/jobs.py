"""Jobs that run each operator on its full input table with production settings. Each takes (spark, data_dir)."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    when,
)

from gridflow.llm.byte_pairs import encode_texts
from gridflow.llm.html_text import extract_main_text
from gridflow.llm.labels import is_held_out
from gridflow.llm.lexical import bm25_search
from gridflow.llm.packing import pack_documents
from gridflow.llm.passages import covered_bytes, cut_repeated_passages
from gridflow.llm.quality import fit_quality, score_quality
from gridflow.llm.search import quantize, top_k_search
from gridflow.llm.simhash import find_near_duplicate_clusters
from gridflow.llm.tables import (
    load_benchmark,
    load_documents,
    load_embeddings,
    load_labels,
    load_pages,
)
from gridflow.llm.token_counts import count_tokens
from gridflow.llm.toxicity import fit_toxicity, score_toxicity
from gridflow.llm.vector_dedup import find_similar_vector_clusters
from gridflow.llm.workers import vocabulary_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 1024
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
MIN_PASSAGE_WORDS = 51


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 1,024-token context window."""
    counts_df = count_tokens(
        load_documents(spark, data_dir), vocabulary_path(COUNTING_TOKENIZER)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def _to_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, and flag whether it was held out from training."""
    docs_df = load_documents(spark, data_dir)
    return _to_predictions(
        score_toxicity(docs_df, fit_toxicity(docs_df, load_labels(spark, data_dir))),
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, and flag whether it was held out from training."""
    docs_df = load_documents(spark, data_dir)
    return _to_predictions(
        score_quality(docs_df, fit_quality(docs_df, load_labels(spark, data_dir))),
        QUALITY_THRESHOLD,
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by inner product for each embedding whose id is divisible by 100."""
    vectors_df = quantize(load_embeddings(spark, data_dir))
    return top_k_search(vectors_df, vectors_df.filter(col("id") % 100 == 0))


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT queries.vec_id AS query_id, others.vec_id, list_dot_product(queries.vector, others.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 100 = 0) AS queries
    JOIN vectors AS others ON queries.vec_id != others.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum doc_id in its transitive near-duplicate cluster."""
    clusters_df = find_near_duplicate_clusters(load_documents(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated passages of at least 400 bytes, and hash the remaining text.

    A passage of more than 50 words can be shorter than 400 bytes. `n_repeated_word_bytes` counts the bytes in
    duplicated passages of more than 50 words, and `has_repeat` flags documents with a passage of either kind.
    """
    options = {
        "keep_first": False,
        "whole_characters": False,
        "min_words": MIN_PASSAGE_WORDS,
        "cut_words": False,
    }
    deduped_df = cut_repeated_passages(load_documents(spark, data_dir), **options)
    return deduped_df.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        covered_bytes("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        covered_bytes("word_repeats").alias("n_repeated_word_bytes"),
        (size("removed") + size("word_repeats") > 0).alias("has_repeat"),
    )


def without_later_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of over 50 words or at least 400 bytes, keeping the first copy and listing removed spans."""
    deduped_df = cut_repeated_passages(
        load_documents(spark, data_dir), min_words=MIN_PASSAGE_WORDS
    )
    text = when(col("text").isNotNull(), col("kept").cast("string"))
    return deduped_df.select(
        "doc_id",
        text.alias("text"),
        covered_bytes("removed").alias("n_removed"),
        "removed",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and its length in code points."""
    pages_df = extract_main_text(load_pages(spark, data_dir))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and their decoded bytes."""
    encoded_df = encode_texts(
        load_documents(spark, data_dir),
        vocabulary_path(ENCODING_RANKS),
        decode_again=True,
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, and return each chunk's position and a checksum of its token ids."""
    chunks_df = pack_documents(
        load_documents(spark, data_dir),
        vocabulary_path(PACKING_TOKENIZER),
        EOS_TOKEN_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item, as candidates for test set contamination."""
    results_df = bm25_search(
        load_documents(spark, data_dir), load_benchmark(spark, data_dir)
    )
    return results_df.withColumnRenamed("query_id", "item_id")


_TERM_SQL = rf"""unnest(regexp_extract_all(
    translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
)) AS term"""
BEST_DOCUMENTS_SQL = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERM_SQL} FROM documents) GROUP BY ALL
), lengths AS (
    SELECT doc_id, sum(tf) AS n FROM counts GROUP BY ALL
), norms AS (
    SELECT doc_id, 75 + 25 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts GROUP BY term
), scored AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERM_SQL} FROM (SELECT DISTINCT item_id, text FROM benchmark))
    JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 20
"""


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count (cosine >= 0.9) and the minimum vec_id in its connected component."""
    return find_similar_vector_clusters(load_embeddings(spark, data_dir))


EMBEDDING_CLASSES_SQL = """
WITH RECURSIVE vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT own.vec_id, other.vec_id AS neighbour FROM vectors AS own JOIN vectors AS other
        ON own.vec_id != other.vec_id AND list_cosine_similarity(own.vector, other.vector) >= 0.9
), reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION SELECT reachable.vec_id, neighbour FROM reachable JOIN links ON reached = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reachable GROUP BY vec_id
"""
