"""Exact substring deduplication of a corpus, using suffix arrays and longest previous factors.

A single suffix array over the corpus would require shuffling one row per byte. Instead, suffixes are bucketed by an
anchor within their first `min_bytes` bytes, so any two that share that prefix land in the same bucket. Only keys are
shuffled at first; text is then fetched, once per distinct segment, for buckets that may contain duplicates. Each
bucket gets its own suffix array. Oversized buckets are repartitioned by a longer anchor, up to the full window.
Word-level deduplication runs the same search over a fixed-width encoding of each word.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from gridflow.llm.anchors import SEGMENTS_SCHEMA, split_into_segments
from gridflow.llm.batches import (
    Texts,
    to_utf8_bytes,
    lengths_to_offsets,
    temp_column_name,
    positions_within_groups,
    iter_bounded_slices,
    make_text_udf,
    with_derived_columns,
)
from gridflow.llm.steps import Materializer, row_sort_key, steps
from gridflow.llm.suffix_arrays import longest_previous_factors, build_suffix_array
from gridflow.llm.word_codes import CODE_BYTES, word_codes, find_word_spans
from gridflow.workspace import materialize

_SORT_CHUNK_SIZE = 1 << 16
_RANGES_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

# Encodes texts into the byte strings to search. It is called inside the UDFs that need those strings, because a
# separate UDF would double the number of Python workers per executor.
TextEncoder = Callable[[Texts], Texts]


def _identity_encoder(texts: Texts) -> Texts:
    return texts


def _encode_and_segment(
    texts: Texts, coding: TextEncoder, window: int, anchor: int
) -> list[pa.Array]:
    return split_into_segments(coding(texts), window=window, anchor=anchor)


def _find_repeated_windows(
    segments: Texts, bucket_ids: np.ndarray, min_bytes: int, keep_first: bool
) -> np.ndarray:
    """Return stacked segment indices, starts and ends for runs of windows that are duplicated within their bucket."""
    window_counts = segments.lengths - min_bytes + 1
    window_starts = np.repeat(
        segments.offsets[:-1], window_counts
    ) + positions_within_groups(window_counts)
    positions, lcp = build_suffix_array(
        segments.data, np.repeat(bucket_ids, window_counts), min_bytes, window_starts
    )
    factors = longest_previous_factors(positions, lcp, min_bytes)
    if not keep_first:
        factors = np.maximum(
            factors, longest_previous_factors(-positions, lcp, min_bytes)
        )
    is_duplicate = np.zeros(len(segments.data) + 1, bool)
    is_duplicate[positions[factors >= min_bytes]] = True
    continues_run = is_duplicate & np.roll(is_duplicate, 1)
    continues_run[segments.offsets] = False
    run_starts = np.flatnonzero(is_duplicate & ~continues_run)
    run_ends = np.flatnonzero(is_duplicate & ~np.roll(continues_run, -1))
    segment_ids = np.searchsorted(segments.offsets, run_starts, "right") - 1
    return np.stack(
        [
            segment_ids,
            run_starts - segments.offsets[segment_ids],
            run_ends - segments.offsets[segment_ids] + min_bytes,
        ]
    )


def _search_buckets(
    batches: Iterator[pa.RecordBatch], min_bytes: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges to remove. Each input row holds one bucket's segments in corpus order."""
    for batch in batches:
        members = batch["members"].flatten()
        sizes = batch["members"].value_lengths().to_numpy()
        contents = members.field("content")
        offsets = lengths_to_offsets(sizes)
        for bucket_slice in iter_bounded_slices(
            Texts.of(contents).offsets[offsets], _SORT_CHUNK_SIZE
        ):
            chunk = members[offsets[bucket_slice.start] : offsets[bucket_slice.stop]]
            bucket_ids = np.repeat(
                np.arange(len(sizes[bucket_slice])), sizes[bucket_slice]
            )
            segment_ids, starts, ends = _find_repeated_windows(
                Texts.of(chunk.field("content")), bucket_ids, min_bytes, keep_first
            )
            bases = chunk.field("base").to_numpy()[segment_ids]
            yield pa.record_batch(
                {
                    "row": chunk.field("row").take(segment_ids),
                    "start": bases + starts,
                    "end": bases + ends,
                }
            )


def _extract_ranges(
    contents: pa.Array, ranges: pa.Array, coding: TextEncoder
) -> pa.Array:
    counts = ranges.value_lengths().to_numpy()
    substrings = [pa.array([], pa.binary())]
    for row_slice, chunk in Texts.of(contents).slices():
        texts, flat_ranges = coding(chunk), ranges[row_slice].flatten()
        starts = (
            np.repeat(texts.offsets[:-1], counts[row_slice])
            + flat_ranges.field("start").to_numpy()
        )
        spans = zip(starts.tolist(), flat_ranges.field("length").to_pylist())
        substrings.append(
            pa.array(
                [texts.data[start : start + size].tobytes() for start, size in spans],
                pa.binary(),
            )
        )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts).astype(np.int32), pa.concat_arrays(substrings)
    )


def _fetch_segment_bytes(
    texts: DataFrame,
    distinct_segments: DataFrame,
    coding: TextEncoder,
    persist: Materializer,
) -> DataFrame:
    """Return the bytes of each distinct segment, read from its first occurrence, and the `size` of its bucket.

    Buckets with only one distinct segment are skipped. All windows of a segment contain the same anchor occurrence,
    each at a different offset, so no two of them can be equal.
    """
    candidates_df = distinct_segments.join(
        persist(
            distinct_segments.groupBy("key")
            .agg(count("*").alias("size"))
            .filter("size > 1")
        ),
        "key",
    )
    requests_col = collect_list(
        struct("key", "size", "first.start", "first.length")
    ).alias("wanted")
    requests_df = candidates_df.groupBy("first.row", "first.base").agg(requests_col)
    matched_df = texts.join(requests_df, ["row", "base"]).dropDuplicates(
        ["row", "base"]
    )

    def extract_segments(contents: pa.Array, ranges: pa.Array) -> pa.Array:
        return _extract_ranges(contents, ranges, coding)

    segment_bytes = arrow_udf(extract_segments, "array<binary>").asNondeterministic()(
        "content", "wanted"
    )
    segments_df = matched_df.select(
        "row", "base", "wanted", segment_bytes.alias("content")
    )
    segments_df = segments_df.select(
        "row", "base", inline(arrays_zip("wanted", "content"))
    )
    base = col("base") + col("wanted.start")
    return segments_df.select(
        "row", base.alias("base"), "content", "wanted.key", "wanted.size"
    )


def _find_duplicate_byte_ranges(
    texts: DataFrame,
    min_bytes: int,
    keep_first: bool,
    max_bucket: int,
    persist: Materializer,
    coding: TextEncoder = _identity_encoder,
) -> DataFrame:
    """Return possibly overlapping byte ranges (`row`, `start`, `end`) to remove, given `row`, `base` and `content`."""
    first_anchor = max(min(min_bytes, 16), min_bytes // 4)
    anchors = sorted(
        {
            first_anchor,
            min_bytes + 1 - math.isqrt(min_bytes + 1 - first_anchor),
            min_bytes,
        }
    )
    search_fn = partial(_search_buckets, min_bytes=min_bytes, keep_first=keep_first)
    location = struct("row", "base", "start", "length")
    range_dfs = []
    for anchor in anchors:
        segment_fn = partial(
            _encode_and_segment, coding=coding, window=min_bytes, anchor=anchor
        )
        segment_udf = make_text_udf(texts.sparkSession, segment_fn, SEGMENTS_SCHEMA)
        segments = texts.select(
            "row", "base", segment_udf("content")["segments"].alias("segments")
        )
        segments = persist(segments.select("row", "base", inline("segments")))
        duplicate_keys = persist(
            segments.groupBy("key").count().filter("count > 1").select("key")
        )
        candidates_df = persist(segments.join(duplicate_keys, "key", "semi"))
        distinct_segments = persist(
            candidates_df.groupBy("key", "digest").agg(
                F.min(location).alias("first"), count("*").alias("copies")
            )
        )

        # Only the first occurrence of a segment goes into the suffix array, since the others are exact duplicates.
        duplicates_df = candidates_df.join(
            distinct_segments.filter("copies > 1"), ["key", "digest"]
        )
        duplicates_df = (
            duplicates_df.filter(location != col("first"))
            if keep_first
            else duplicates_df
        )
        start = col("base") + col("start")
        range_dfs.append(
            duplicates_df.select(
                "row", start.alias("start"), (start + col("length")).alias("end")
            )
        )

        fetched_df = persist(
            _fetch_segment_bytes(texts, distinct_segments, coding, persist)
        )
        is_oversized = (col("size") > max_bucket) & lit(anchor < min_bytes)
        members = sort_array(collect_list(struct("row", "base", "content"))).alias(
            "members"
        )
        buckets = (
            fetched_df.filter(~is_oversized)
            .groupBy("key")
            .agg(members)
            .select("members")
        )
        range_dfs.append(buckets.mapInArrow(search_fn, range_dfs[0].schema))
        texts = fetched_df.filter(is_oversized).select("row", "base", "content")
        coding = _identity_encoder
        if texts.isEmpty():
            break
    return reduce(DataFrame.unionByName, range_dfs)


def _find_duplicate_word_ranges(
    texts: DataFrame,
    min_words: int,
    keep_first: bool,
    max_bucket: int,
    persist: Materializer,
) -> DataFrame:
    """Like `_find_duplicate_byte_ranges`, but for runs of `min_words` words, with `start` and `end` as word offsets."""
    ranges_df = _find_duplicate_byte_ranges(
        texts, min_words * CODE_BYTES, keep_first, max_bucket, persist, word_codes
    )
    # A match can extend into adjacent word codes by chance, so trim it to whole codes.
    start = expr(f"(start + {CODE_BYTES - 1}) div {CODE_BYTES}")
    end = expr(f"`end` div {CODE_BYTES}")
    return ranges_df.select("row", start.alias("start"), end.alias("end")).filter(
        col("start") < col("end")
    )


def _to_byte_ranges(
    contents: pa.Array, ranges: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte starts, byte ends and `in_words` flags of all ranges, sorted by text and then by start."""
    flat_ranges = ranges.flatten()
    starts, ends = (
        flat_ranges.field(name).to_numpy().copy() for name in ("start", "end")
    )
    row_indices = np.repeat(
        np.arange(len(ranges)), ranges.value_lengths().fill_null(0).to_numpy()
    )
    is_word_range = flat_ranges.field("in_words").to_numpy(zero_copy_only=False)
    word_range_indices = np.flatnonzero(is_word_range)
    unique_rows, inverse = np.unique(
        row_indices[word_range_indices], return_inverse=True
    )
    for row_slice, texts in Texts.of(contents.take(unique_rows)).slices():
        lo, hi = np.searchsorted(inverse, [row_slice.start, row_slice.stop])
        selected = word_range_indices[lo:hi]
        bases = texts.offsets[inverse[lo:hi] - row_slice.start]
        word_starts, word_ends = find_word_spans(texts)
        word_offsets = np.searchsorted(word_starts, bases)
        starts[selected] = word_starts[word_offsets + starts[selected]] - bases
        ends[selected] = word_ends[word_offsets + ends[selected] - 1] - bases
    order = np.lexsort([starts, row_indices])
    return starts[order], ends[order], is_word_range[order]


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges. The input must be sorted by start."""
    merged = []
    for start, end in ranges:
        if merged and start <= merged[-1][1]:
            start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end))
    return merged


def _remove_ranges(
    contents: pa.Array, ranges: pa.Array, whole_characters: bool, cut_words: bool
) -> pa.Array:
    """For each text, return the merged ranges removed, the remaining bytes, and the merged ranges of duplicate words."""
    byte_ranges = _to_byte_ranges(contents, ranges)
    offsets = lengths_to_offsets(
        ranges.value_lengths().fill_null(0).to_numpy()
    ).tolist()
    removed_ranges = []
    kept_bytes = []
    word_ranges = []
    for content, lo, hi in zip(contents, offsets, offsets[1:]):
        content, row_ranges = content.as_py(), list(
            zip(*(values[lo:hi].tolist() for values in byte_ranges))
        )
        merged = _merge_ranges(
            (start, end)
            for start, end, in_words in row_ranges
            if cut_words or not in_words
        )
        boundaries = [
            0,
            *(boundary for span in merged for boundary in span),
            len(content),
        ]
        kept_parts = [
            content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        if whole_characters and merged:
            kept_parts = [part.decode(errors="ignore").encode() for part in kept_parts]
        removed_ranges.append(merged)
        kept_bytes.append(b"".join(kept_parts))
        word_ranges.append(
            _merge_ranges(
                (start, end) for start, end, in_words in row_ranges if in_words
            )
        )
    columns = [
        pa.array(removed_ranges, _RANGES_TYPE),
        pa.array(kept_bytes, pa.binary()),
        pa.array(word_ranges, _RANGES_TYPE),
    ]
    return pa.StructArray.from_arrays(columns, ["removed", "kept", "word_repeats"])


def covered_bytes(ranges_col: str) -> Column:
    """Sum the lengths in an array column of non-overlapping ranges."""
    return aggregate(
        ranges_col,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def cut_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    whole_characters: bool = True,
    max_bucket: int = 1024,
    key: str = "doc_id",
    text: str = "text",
    min_words: int | None = None,
    cut_words: bool = True,
) -> DataFrame:
    """Add `removed`, the maximal duplicate byte ranges of each text, and `kept`, the remaining UTF-8 bytes.

    A byte is a duplicate if it lies in a substring of `min_bytes` bytes that also starts earlier, ordering by integer
    key (nulls last) and then by position. If `keep_first` is false, later occurrences count too, so every copy is
    removed. Matches may overlap and may occur within one text, but never span two. If `whole_characters` is true,
    partial characters left at range boundaries are dropped from `kept`, so it is valid UTF-8.

    If `min_words` is set, runs of that many words are deduplicated the same way, regardless of byte length. Words are
    split on any run of whitespace and compared by 64-bit hash. If `cut_words` is false, word-level matches do not
    cause removal and are only reported, as byte ranges in an additional `word_repeats` column.

    Null texts are treated as empty, texts too short to match are unchanged, and long texts are not truncated. All
    rows are preserved, and empty input gives empty output. Rows with the same key and text get the same result: with
    `keep_first` they count as one occurrence, and otherwise as duplicates of each other. Existing columns with the
    output names are overwritten. `max_bucket` only limits the work per task. Segments with the same anchor and
    128-bit digest are assumed to be equal.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be positive")
    row_key = row_sort_key(key, text)
    row_key_col = temp_column_name()
    ranges_col = temp_column_name()
    texts = docs.select(
        row_key.alias("row"),
        lit(0).cast("long").alias("base"),
        to_utf8_bytes(text).alias("content"),
    )
    with steps(docs.sparkSession, "passages") as persist:
        ranges_df = _find_duplicate_byte_ranges(
            texts, min_bytes, keep_first, max_bucket, persist
        ).withColumn("in_words", lit(False))
        if min_words:
            word_ranges_df = _find_duplicate_word_ranges(
                texts, min_words, keep_first, max_bucket, persist
            )
            ranges_df = ranges_df.unionByName(
                word_ranges_df.withColumn("in_words", lit(True))
            )
        ranges_agg = collect_list(struct("start", "end", "in_words")).alias(ranges_col)
        ranges_by_row = materialize(
            ranges_df.distinct().groupBy(col("row").alias(row_key_col)).agg(ranges_agg),
            "repeated-ranges",
        )

    def remove_duplicates(contents: pa.Array, ranges: pa.Array) -> pa.Array:
        return _remove_ranges(contents, ranges, whole_characters, cut_words)

    ranges_type = "array<struct<start: long, end: long>>"
    dedup_udf = arrow_udf(
        remove_duplicates,
        f"removed {ranges_type}, kept binary, word_repeats {ranges_type}",
    ).asNondeterministic()
    output_cols = (
        ["removed", "kept"] if cut_words else ["removed", "kept", "word_repeats"]
    )
    joined_df = docs.withColumn(row_key_col, row_key).join(
        ranges_by_row, row_key_col, "left"
    )
    dedup_result = dedup_udf(to_utf8_bytes(text), ranges_col)
    return with_derived_columns(
        joined_df,
        dedup_result,
        lambda result: {name: result[name] for name in output_cols},
    ).drop(row_key_col, ranges_col)
