"""Pack tokenized documents into training sequences using the sum-of-squares algorithm for online bin packing."""

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from tokenizers import Tokenizer

from gridflow.llm.batches import (
    Texts,
    to_utf8_bytes,
    lengths_to_offsets,
    positions_within_groups,
)
from gridflow.llm.words import WordCache, cut_words, pack_ids
from gridflow.llm.workers import BroadcastTokenizer
from gridflow.shipping import ship_package

PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_TASK_BYTES = 1 << 30


class SumOfSquaresPacker:
    """Online bin packer that minimizes the sum, over all fill levels, of the squared number of open bins at that level.

    Full bins are closed and excluded from the sum. Ties are broken in favor of the highest fill level.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._open_at: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin, and return the bin ID and the piece's offset within it."""
        level = self._best_level(length)
        if level:
            bin_id = self._open_at[level].pop()
            self._counts[level] -= 1
        else:
            bin_id = self._opened
            self._opened += 1
        if level + length < self._capacity:
            self._open_at[level + length].append(bin_id)
            self._counts[level + length] += 1
        return bin_id, level

    def _best_level(self, length: int) -> int:
        counts = self._counts
        max_level = self._capacity - length
        levels = np.flatnonzero(counts[: max_level + 1])[::-1]
        if not len(levels):
            return 0
        # Adding a bin to a level with n bins changes the sum of squares by 2n + 1; removing one changes it by 1 - 2n.
        deltas = (
            (2 * counts[levels + length] + 1) * (levels < max_level)
            + 1
            - 2 * counts[levels]
        )
        best_idx = deltas.argmin()
        return (
            int(levels[best_idx]) if deltas[best_idx] <= 2 * counts[length] + 1 else 0
        )


class WordCachingTokenizer:
    """Wraps a tokenizer in the `tokenizers` JSON format and caches the token IDs of each distinct word."""

    def __init__(self, tokenizer_json: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache(self._encode_words)

    def encode(
        self, texts: Texts, memo_words: int = WordCache.MAX_WORDS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts, and each text's offset into them."""
        words = cut_words(texts)
        return words.gather_ids(self._memo.values(words.distinct, memo_words))

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        # Encoding objects are large, so use small batches that fit in the CPU cache.
        for start in range(0, len(words), 256):
            strings = [
                word.decode(errors="replace") for word in words[start : start + 256]
            ]
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            ):
                yield pack_ids(encoding.ids)


def _assign_shards(
    df: DataFrame, docs_per_shard: int, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Return every row's `shard`, `key` and `text`, with each shard in a single partition, and the shard count."""
    spark = df.sparkSession
    row_hash = xxhash64("key", "text")
    hash_stats = df.groupBy(row_hash).agg(
        count("*").alias("n_rows"), F.sum(F.length("text")).alias("n_bytes")
    )
    is_oversized = expr(
        f"n_rows > {docs_per_shard} OR n_rows > 1 AND n_bytes > {shard_bytes}"
    )
    n_rows, n_bytes, n_oversized = (
        hash_stats.agg(F.sum("n_rows"), F.sum("n_bytes"), count_if(is_oversized))
        .fillna(0)
        .first()
    )
    n_shards = max(
        1, math.ceil(n_rows / docs_per_shard), math.ceil(n_bytes / shard_bytes)
    )
    n_tasks = min(
        n_shards,
        max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            math.ceil(n_bytes / _TASK_BYTES),
        ),
    )
    base_shard = pmod(row_hash, lit(n_shards))
    partition_id = (col("shard") % n_tasks).cast("int")
    if not n_oversized:
        return (
            df.select(base_shard.alias("shard"), "*").repartitionById(
                n_tasks, partition_id
            ),
            n_shards,
        )

    # Hashing cannot separate duplicate rows. Shuffle them as counts, salted to spread round-robin from their base shard.
    counts_df = df.groupBy("key", "text").count()
    salted_df = counts_df.withColumn(
        "turn", explode(sequence(lit(0), least("count", lit(n_shards)) - 1))
    )
    copies = expr(f"int((count - turn + {n_shards - 1}) div {n_shards})").alias(
        "copies"
    )
    shard_counts_df = salted_df.select(
        ((base_shard + col("turn")) % n_shards).alias("shard"), "key", "text", copies
    )
    exploded_df = shard_counts_df.repartitionById(n_tasks, partition_id).withColumn(
        "copies", explode(sequence(lit(1), "copies"))
    )
    return exploded_df.drop("copies"), n_shards


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = np.flatnonzero(
            np.diff(batch["shard"].to_numpy(), prepend=-1, append=-1)
        )
        yield from (batch[start:stop] for start, stop in pairwise(boundaries.tolist()))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = 4096,
    docs_per_shard: int = 8192,
    key: str = "doc_id",
    text: str = "text",
    memo_words: int = WordCache.MAX_WORDS,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize documents, append `eos_token_id` to each, and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece: the key, `start` within the document, `length`, `doc_tokens`, `sequence_id`, `offset`
    within the sequence, and `ids` as little-endian 32-bit integers. Only documents longer than `capacity` are split,
    into full sequences plus a remainder. The tokenizer must not merge tokens across words, which holds for those that
    split on whitespace and punctuation.

    Documents are hash-partitioned into shards of about `docs_per_shard` rows or `shard_bytes`, whichever is smaller.
    Each shard is packed longest first, so that short documents fill the remaining gaps, and a task packs its shards
    sequentially. The result does not depend on input partitioning, task count or task retries. A null or empty text
    produces only `eos_token_id`. Rows with null or duplicate keys are packed normally, extra columns are ignored, and
    empty input gives empty output. Each worker caches the token IDs of `memo_words` words, at about 150 bytes each;
    a smaller cache is slower but gives the same result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer = BroadcastTokenizer(spark, tokenizer_path, WordCachingTokenizer)
    input_df = docs.select(col(key).alias("key"), to_utf8_bytes(text).alias("text"))
    sharded_df, n_shards = _assign_shards(input_df, docs_per_shard, shard_bytes)

    def pack_shard(
        shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity)
        for batch in batches:
            for row_slice, texts in Texts.of(batch["text"]).slices():
                token_ids, offsets = tokenizer.load().encode(texts, memo_words)
                doc_tokens = np.diff(offsets) + 1
                n_pieces = -(-doc_tokens // capacity)
                doc_indices = np.repeat(np.arange(len(texts)), n_pieces)
                starts = positions_within_groups(n_pieces) * capacity
                lengths = np.minimum(capacity, doc_tokens[doc_indices] - starts)
                bin_ids, bin_offsets = np.array(
                    [packer.place(length) for length in lengths.tolist()]
                ).T
                pieces = Texts(
                    np.insert(token_ids, offsets[1:], eos_token_id).view(np.uint8),
                    4 * lengths_to_offsets(lengths),
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"][row_slice].take(doc_indices),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_tokens[doc_indices],
                        "sequence_id": bin_ids * n_shards + shard,
                        "offset": bin_offsets.copy(),
                        "ids": pieces.to_arrow().cast(pa.binary()),
                    }
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in groupby(
            _split_batches_by_shard(batches), lambda batch: batch["shard"][0].as_py()
        ):
            yield from pack_shard(shard, shard_batches)

    schema = f"key {input_df.schema['key'].dataType.simpleString()}, {PIECE_SCHEMA}"
    sorted_df = sharded_df.sortWithinPartitions(
        "shard", F.length("text").desc(), "key", "text"
    )
    return sorted_df.mapInArrow(pack_partition, schema).withColumnRenamed("key", key)
