"""Tests for token counting, encoding and sequence packing against the reference tokenizer libraries."""

import base64
import hashlib
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from gridflow.llm import jobs
from gridflow.llm.batches import Texts
from gridflow.llm.byte_pairs import BacktrackingCodec, decode_ids, encode_texts
from gridflow.llm.packing import (
    SumOfSquaresPacker,
    WordCachingTokenizer,
    pack_documents,
)
from gridflow.llm.tables import load_documents
from gridflow.llm.token_counts import BPETokenCounter, count_tokens
from gridflow.llm.words import SPLIT_PATTERN, WordCache
from gridflow.llm.workers import BATCH_BYTES_CONF
from gridflow.workspace import session_settings
from tests.llm.samples import (
    collect_column,
    make_documents_df,
    make_sample_texts,
    generate_text,
    vocabulary,
)

COUNTING, RANKS, PACKING = map(
    vocabulary, (jobs.COUNTING_TOKENIZER, jobs.ENCODING_RANKS, jobs.PACKING_TOKENIZER)
)
FRAGMENTS = [
    *"aeth sS'.,\n\t1é漢\u00a0\u0301",
    "'ll",
    "  ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def libraries():
    """Map each vocabulary path to a function that encodes text to token IDs with its reference library."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(RANKS).read_bytes().splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    counting_tokenizer = Tokenizer.from_file(COUNTING)
    packing_tokenizer = Tokenizer.from_file(PACKING)
    return {
        COUNTING: lambda text: counting_tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids,
        RANKS: lambda text: encoding.encode_ordinary(text or ""),
        PACKING: lambda text: packing_tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids,
    }


@pytest.fixture(scope="module")
def own():
    tokenizer_classes = {
        COUNTING: BPETokenCounter,
        RANKS: BacktrackingCodec,
        PACKING: WordCachingTokenizer,
    }
    return {
        path: tokenizer_cls(Path(path).read_bytes())
        for path, tokenizer_cls in tokenizer_classes.items()
    }


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_tokenizers_match_reference_on_random_fragments(libraries, own, texts):
    batch = Texts.of(pa.array(texts))
    assert own[COUNTING].count(batch).tolist() == [
        len(libraries[COUNTING](text)) for text in texts
    ]
    for path in (RANKS, PACKING):
        ids, offsets = own[path].encode(batch)
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
            map(libraries[path], texts)
        )


def test_word_cache_returns_correct_values_when_full(monkeypatch):
    monkeypatch.setattr(WordCache, "MAX_WORDS", 4)
    cache = WordCache(lambda words: map(len, words))
    for words in (
        [b"a", b"bb"],
        [b"ccc", b"a", b"", b"d" * 99],
        [b"ee", b"f", b"g", b"h", b"bb"],
        [b"a", b"ee"],
    ):
        assert cache.values(words) == list(map(len, words))


def test_token_counts_match_reference(spark, libraries):
    texts = make_sample_texts()
    counts_df = count_tokens(
        make_documents_df(spark, texts).withColumn("n_tokens", lit("clash")), COUNTING
    )
    rows = counts_df.orderBy("doc_id").select("n_bytes", "n_tokens").collect()
    assert rows == [
        (len((text or "").encode()), len(libraries[COUNTING](text))) for text in texts
    ]
    assert sorted(counts_df.columns) == ["doc_id", "n_bytes", "n_tokens", "text"]


def test_token_counter_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BPETokenCounter(Path(PACKING).read_bytes())


def test_encoding_matches_reference_and_round_trips(spark, libraries):
    texts = make_sample_texts()
    encoded_df = encode_texts(
        make_documents_df(spark, texts).withColumn("ids", lit(0)), RANKS
    )
    rows = decode_ids(encoded_df, RANKS).orderBy("doc_id").collect()
    assert [row.ids for row in rows] == list(map(libraries[RANKS], texts))
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]


def test_unknown_ids_decode_to_replacement_character(spark, libraries):
    rows = [(0, None), (1, [*libraries[RANKS]("ok"), None, -1, 10**6])]
    ids_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    assert collect_column(decode_ids(ids_df, RANKS), "decoded") == [
        b"",
        "ok\ufffd\ufffd\ufffd".encode(),
    ]


def test_packer_placement_minimizes_sum_of_squares():
    rng, capacity = random.Random(3), 20
    packer = SumOfSquaresPacker(capacity)
    fill_levels = {}

    def sum_of_squares(fills):
        return sum(
            n * n for fill, n in Counter(fills.values()).items() if fill < capacity
        )

    for _ in range(400):
        length = rng.randint(1, capacity)
        candidate_bins = [
            bin_id for bin_id, fill in fill_levels.items() if fill + length <= capacity
        ]
        min_cost = min(
            sum_of_squares(fill_levels | {bin_id: fill_levels.get(bin_id, 0) + length})
            for bin_id in [*candidate_bins, -1]
        )
        bin_id, offset = packer.place(length)
        assert offset == fill_levels.get(bin_id, 0)
        fill_levels[bin_id] = offset + length
        assert sum_of_squares(fill_levels) == min_cost


def assert_contiguous_packing(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sum(sequence_lengths.values()) / (len(sequence_lengths) * capacity)


def test_each_token_is_packed_once_regardless_of_partitioning(spark, libraries):
    texts = [
        *make_sample_texts(),
        *(generate_text(seed, seed % 70) for seed in range(900)),
    ]
    docs_df = make_documents_df(spark, texts).withColumn("start", lit("clash"))
    pieces = sorted(
        pack_documents(docs_df, PACKING, 2, capacity=128, docs_per_shard=310).collect()
    )
    assert assert_contiguous_packing(pieces, 128) > 0.95
    ids_by_doc = defaultdict(list)
    for piece in pieces:
        assert (
            piece.start == len(ids_by_doc[piece.doc_id])
            and len(piece.ids) == 4 * piece.length
        )
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert list(ids_by_doc.values()) == [
        [*libraries[PACKING](text), 2] for text in texts
    ]
    assert all(piece.doc_tokens == len(ids_by_doc[piece.doc_id]) for piece in pieces)
    assert (
        sorted(
            pack_documents(
                docs_df.repartition(7), PACKING, 2, capacity=128, docs_per_shard=310
            ).collect()
        )
        == pieces
    )


def test_packing_keeps_null_and_duplicate_keys(spark):
    pieces = pack_documents(
        make_documents_df(spark, ["a", "a", "b", None], [1, 1, None, None]), PACKING, 2
    ).collect()
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == {
        (1, 2): 2,
        (None, 2): 1,
        (None, 1): 1,
    }
    assert_contiguous_packing(pieces, 4096)


def test_sharding_by_bytes_is_independent_of_partition_count(spark):
    texts = [generate_text(seed, 20 + seed % 50) for seed in range(300)]
    results = []
    for n_partitions in (1, 3):
        with session_settings(
            spark,
            {"spark.sql.shuffle.partitions": n_partitions, BATCH_BYTES_CONF: 7000},
        ):
            pieces_df = pack_documents(
                make_documents_df(spark, texts),
                PACKING,
                2,
                capacity=1 << 16,
                shard_bytes=10_000,
            )
            assert pieces_df.rdd.getNumPartitions() == n_partitions
            results.append(sorted(pieces_df.collect()))
    assert results[0] == results[1] and [piece.doc_id for piece in results[0]] == list(
        range(300)
    )
    assert_contiguous_packing(results[0], 1 << 16)
    # At this capacity a whole shard fits in one sequence, so the sequence count equals the shard count.
    assert len({piece.sequence_id for piece in results[0]}) == -(
        -len("".join(texts).encode()) // 10_000
    )


def test_duplicate_rows_are_distributed_evenly_across_shards(spark):
    docs_df = make_documents_df(
        spark,
        [*["again"] * 503, *(generate_text(key, 5) for key in range(97))],
        [*[None] * 503, *range(97)],
    )
    pieces = pack_documents(
        docs_df, PACKING, 2, capacity=1 << 16, docs_per_shard=60
    ).collect()
    assert Counter(piece.doc_id for piece in pieces) == {
        None: 503,
        **dict.fromkeys(range(97), 1),
    }
    assert_contiguous_packing(pieces, 1 << 16)
    duplicates_per_sequence = Counter(
        piece.sequence_id for piece in pieces if piece.doc_id is None
    )
    assert sorted(duplicates_per_sequence.values()) == [50] * 7 + [51] * 3


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    for result_df in (
        count_tokens(empty_df, COUNTING),
        encode_texts(empty_df, RANKS),
        pack_documents(empty_df, PACKING, 2),
    ):
        assert result_df.collect() == []


def test_jobs_match_reference_on_sample_tables(spark, tiny_dir, libraries):
    texts = dict(load_documents(spark, tiny_dir).select("doc_id", "text").collect())
    for row in jobs.token_counts(spark, tiny_dir).collect():
        assert (row.n_tokens, row.over_limit) == (
            n := len(libraries[COUNTING](texts[row.doc_id])),
            n > 1024,
        )
    for row in jobs.encoding_round_trip(spark, tiny_dir).collect():
        ids = ",".join(map(str, libraries[RANKS](texts[row.doc_id])))
        assert row.ids_sha256 == hashlib.sha256(ids.encode()).hexdigest()
        assert (
            row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        )
    pieces = jobs.packed_pieces(spark, tiny_dir).collect()
    assert assert_contiguous_packing(pieces, 4096) > 0.9
    for piece in pieces:
        ids = [*libraries[PACKING](texts[piece.doc_id]), 2][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
