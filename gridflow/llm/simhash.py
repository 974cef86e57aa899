"""Near-duplicate clustering with 64-bit SimHash fingerprints and pigeonring filtering (Qin and Xiao, VLDB 2019).

For a maximum Hamming distance t, the bits are split into a ring of t + 1 segments. Any two fingerprints within that
distance have a starting segment from which every chain of l consecutive segments differs in at most l * t / (t + 1)
bits. The first segment therefore matches exactly, and the second differs in at most one bit, so one of its halves
matches. These matching bits form the bucket key. Within a bucket, longer chains prune candidate pairs before the full
Hamming distance check.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from gridflow.llm.batches import (
    Texts,
    flatten_list_array,
    lengths_to_offsets,
    temp_column_name,
    positions_within_groups,
    iter_bounded_slices,
    make_text_udf,
)
from gridflow.llm.components import find_component_roots, union_pairs
from gridflow.llm.steps import Materializer, row_sort_key, steps
from gridflow.workspace import create_local_dataframe, lookup_table, materialize

SEED = 42
ALL_BITS = 2**64 - 1
BUCKET_KEY = ["segment", "mask", "bits"]
_CHUNK_SIZE = 1 << 16
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _hash_shingles(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle and the shingle count of each text."""
    data = np.insert(_LOWERCASE_TABLE[texts.data], texts.offsets[1:], ord(" "))
    is_space = (data == ord(" ")) | ((data >= 0x09) & (data <= 0x0D))
    after_word = np.concatenate([[False], ~is_space[:-1]])
    data[is_space] = ord(" ")
    n_words = np.diff(
        np.searchsorted(
            np.flatnonzero(is_space & after_word), lengths_to_offsets(texts.lengths + 1)
        )
    )
    normalized = data[~is_space | after_word]
    word_starts = np.concatenate([[0], np.flatnonzero(normalized == ord(" ")) + 1])

    widths = np.minimum(n_words, shingle_words)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    first_words = np.repeat(
        lengths_to_offsets(n_words)[:-1], counts
    ) + positions_within_groups(counts)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(widths, counts)] - 1
    content = normalized.tobytes()
    hashes = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), _CHUNK_SIZE):
        chunk = slice(chunk_start, chunk_start + _CHUNK_SIZE)
        spans = zip(starts[chunk].tolist(), ends[chunk].tolist())
        hashes[chunk] = [
            xxh64_intdigest(content[start:end], SEED) for start, end in spans
        ]
    return hashes, counts


def _compute_simhashes(texts: Texts, shingle_words: int) -> list[np.ndarray]:
    hashes, counts = _hash_shingles(texts, shingle_words)
    bit_counts = np.zeros((len(texts), 8, 8), np.int64)
    # Count eight bit positions per addition, one per byte lane. Blocks of up to 255 hashes cannot overflow a lane.
    n_blocks = -(-counts // 255)
    block_starts = np.repeat(
        lengths_to_offsets(counts)[:-1], n_blocks
    ) + 255 * positions_within_groups(n_blocks)
    for bit in range(8 if len(hashes) else 0):
        lane_sums = np.add.reduceat(
            (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), block_starts
        )
        np.add.at(
            bit_counts[:, :, bit],
            np.repeat(np.arange(len(texts)), n_blocks),
            lane_sums.view(np.uint8).reshape(-1, 8),
        )
    majority = 2 * bit_counts.reshape(-1, 64) > counts[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]


def _split_mask(mask: int, n_parts: int) -> list[int]:
    """Split the set bits of `mask`, in order, into `n_parts` submasks of nearly equal size."""
    bits = [1 << bit for bit in range(64) if mask >> bit & 1]
    return [
        sum(bits[len(bits) * part // n_parts : len(bits) * (part + 1) // n_parts])
        for part in range(n_parts)
    ]


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> 63 << 64)


def _find_bucket_roots(
    members: np.ndarray,
    bucket_sizes: np.ndarray,
    chain_masks: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return each member's union-find root in its bucket. `chain_masks[l - 1]` holds each member's l-segment mask."""
    roots = np.arange(len(members))
    n_following = (
        np.repeat(bucket_sizes, bucket_sizes)
        - positions_within_groups(bucket_sizes)
        - 1
    )
    active = np.flatnonzero(n_following)
    for offset in range(1, int(bucket_sizes.max())):
        active = active[n_following[active] >= offset]
        candidates = active[roots[active] != roots[active + offset]]
        diff_bits = members[candidates] ^ members[candidates + offset]
        for length in range(2, len(chain_masks)):
            viable = np.bitwise_count(
                diff_bits & chain_masks[length - 1, candidates]
            ) <= length * max_distance // len(chain_masks)
            candidates = candidates[viable]
            diff_bits = diff_bits[viable]
        candidates = candidates[np.bitwise_count(diff_bits) <= max_distance]
        union_pairs(roots, candidates, candidates + offset)
    return roots


def _link_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each bucket's near-duplicate graph, so there are never more edges than members."""
    segment_masks = _split_mask(ALL_BITS, max_distance + 1)
    chain_masks = np.array(
        [
            list(accumulate(segment_masks[start:] + segment_masks[:start]))
            for start in range(len(segment_masks))
        ],
        np.uint64,
    ).T
    for batch in batches:
        values, offsets = flatten_list_array(batch["members"])
        for buckets in iter_bounded_slices(offsets, _CHUNK_SIZE):
            members = values[offsets[buckets.start] : offsets[buckets.stop]]
            bucket_sizes = np.diff(offsets)[buckets]
            segments = np.repeat(batch["segment"].to_numpy()[buckets], bucket_sizes)
            roots = members[
                _find_bucket_roots(
                    members.view(np.uint64),
                    bucket_sizes,
                    chain_masks[:, segments],
                    max_distance,
                )
            ]
            yield pa.record_batch(
                {"a": members[members != roots], "b": roots[members != roots]}
            )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket: int,
    materialize_step: Materializer,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the near-duplicate graph of distinct fingerprints.

    A bucket with more than `max_bucket` members is split rather than truncated: its unmasked bits are divided into
    t + 1 parts, and every pair within distance t matches on at least one of them. A bucket with f unmasked bits has at
    most 2^f members, so splitting terminates.
    """
    segment_masks = _split_mask(ALL_BITS, max_distance + 1)
    masks = {
        (segment, segment_mask | half_mask)
        for segment, segment_mask in enumerate(segment_masks)
        for half_mask in _split_mask(
            segment_masks[(segment + 1) % len(segment_masks)], 2
        )
    }
    mask_structs = [
        struct(
            lit(segment).alias("segment"),
            lit(_to_signed_int64(mask)).cast("long").alias("mask"),
        )
        for segment, mask in masks
    ]
    members = fingerprints.select("fingerprint", inline(array(*mask_structs)))
    edges = []
    while True:
        keyed = members.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        bucket_sizes = materialize_step(
            keyed.groupBy(BUCKET_KEY).count().filter("count > 1")
        )
        small_buckets, oversized_buckets = bucket_sizes.filter(
            col("count") <= max_bucket
        ), bucket_sizes.filter(col("count") > max_bucket)
        buckets = (
            keyed.join(small_buckets, BUCKET_KEY, "semi")
            .groupBy(BUCKET_KEY)
            .agg(collect_list("fingerprint").alias("members"))
        )
        edges.append(
            buckets.mapInArrow(
                partial(_link_buckets, max_distance=max_distance), "a long, b long"
            )
        )
        # Safe to collect: the number of masks is bounded by the distance, not by the data size.
        refined_masks = [
            (mask, _to_signed_int64(mask & ALL_BITS | submask))
            for (mask,) in oversized_buckets.select("mask").distinct().collect()
            for submask in _split_mask(~mask & ALL_BITS, max_distance + 1)
        ]
        if not refined_masks:
            return reduce(DataFrame.unionByName, edges)
        mask_lookup = broadcast(
            create_local_dataframe(
                members.sparkSession, refined_masks, "mask long, finer long"
            )
        )
        rebucketed = keyed.join(oversized_buckets, BUCKET_KEY, "semi").join(
            mask_lookup, "mask"
        )
        members = materialize_step(
            rebucketed.select(
                "fingerprint", "segment", col("finer").alias("mask")
            ).distinct()
        )


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    max_bucket: int,
    key: str,
    text: str,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and `fingerprint`, and a mapping from fingerprint to the `first` row of its cluster."""
    if (
        shingle_words < 1
        or not 0 <= max_distance < 16
        or max_bucket < 2 ** (max_distance + 1)
    ):
        raise ValueError(
            "Shingles need a word, the distance is 0 to 15, and a bucket holds 2^(distance + 1) or more"
        )
    spark = docs.sparkSession
    simhash_udf = make_text_udf(
        spark,
        partial(_compute_simhashes, shingle_words=shingle_words),
        "fingerprint long",
    )
    columns = (
        col(key).alias("key"),
        row_sort_key(key, text).alias("row"),
        simhash_udf(text)["fingerprint"],
    )
    doc_fingerprints = materialize(
        docs.select(*columns).toDF("key", "row", "fingerprint"), "simhashes"
    )
    with steps(spark, "simhash-links") as materialize_step:
        distinct_fingerprints = materialize_step(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min(struct("row", "key")).alias("first")
            )
        )
        roots = find_component_roots(
            link_fingerprints(
                distinct_fingerprints, max_distance, max_bucket, materialize_step
            ),
            materialize_step,
        )
        components = distinct_fingerprints.join(
            roots, col("fingerprint") == col("node"), "left"
        )
        components = materialize_step(
            components.select(
                "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
            )
        )
        representatives = materialize_step(
            components.groupBy("root").agg(F.min("first").alias("first"))
        )
        return doc_fingerprints, materialize(
            components.drop("first").join(representatives, "root").drop("root"),
            "simhash-classes",
        )


def find_near_duplicate_clusters(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 4096,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer key, its `fingerprint` as a long, and `component_id`, the smallest key in its cluster.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text shorter than a shingle forms a single shingle.
    Null, empty and whitespace-only texts have fingerprint 0 and are clustered like any other text. A bit that is set in
    exactly half of the hashes resolves to 0. Fingerprints are deduplicated before comparison. Duplicate rows are
    preserved, a null key is never the ID of a cluster that has a non-null key, and extra columns are ignored. Long
    texts are not truncated, and empty input returns no rows. `max_bucket` only limits the work per task.
    """
    doc_fingerprints, clusters = _cluster_documents(
        docs, shingle_words, max_distance, max_bucket, key, text
    )
    columns = (
        col("key").alias(key),
        "fingerprint",
        col("first.key").alias("component_id"),
    )
    return doc_fingerprints.join(clusters, "fingerprint").select(*columns)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 4096,
    key: str = "doc_id",
    text: str = "text",
    max_broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Keep the row with the smallest key in each cluster from `find_near_duplicate_clusters`, with all its columns.

    Ties on the key are broken by a hash of the text; if the text also matches, an arbitrary row is kept. If the list
    of rows to drop fits in `max_broadcast_bytes` (under 100 bytes per row), it is broadcast to filter the scan, and
    only exact duplicates are shuffled. A larger list falls back to a shuffle join with the same result.
    """
    doc_fingerprints, clusters = _cluster_documents(
        docs, shingle_words, max_distance, max_bucket, key, text
    )
    row_id_col = temp_column_name()
    is_representative = col("row") == col("first.row")
    row_counts = (
        doc_fingerprints.join(clusters, "fingerprint")
        .groupBy(col("row").alias(row_id_col), is_representative.alias("stays"))
        .count()
    )
    duplicates = materialize(
        row_counts.filter("count > 1 OR NOT stays"), "near-duplicates"
    )
    docs_with_id = docs.withColumn(row_id_col, row_sort_key(key, text))
    deduplicated = docs_with_id.join(
        lookup_table(duplicates.select(row_id_col), max_broadcast_bytes),
        row_id_col,
        "anti",
    )
    exact_duplicate_ids = duplicates.filter("stays").select(row_id_col)
    if not exact_duplicate_ids.isEmpty():
        representatives = docs_with_id.join(
            lookup_table(exact_duplicate_ids, max_broadcast_bytes), row_id_col, "semi"
        ).dropDuplicates([row_id_col])
        deduplicated = deduplicated.union(representatives)
    return deduplicated.drop(row_id_col)
