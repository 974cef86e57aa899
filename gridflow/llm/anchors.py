"""Split texts into segments so that identical byte windows, wherever they occur, fall in segments with the same key.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash. Adjacent windows usually share
an anchor, and form a segment keyed by that hash.
"""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from gridflow.llm.batches import Texts

SEGMENTS_SCHEMA = (
    "segments array<struct<key: long, digest: binary, start: long, length: int>>"
)
_BLOCK_BYTES = 1 << 17
_POSITION_MASK = np.uint64(2**32 - 1)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values *= _ODD_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the substring of `length` bytes at every position, in O(log length) passes."""
    covered = 8 if length >= 8 else 1
    hashes = np.ndarray(
        len(data) - covered + 1, f"<u{covered}", np.ascontiguousarray(data), strides=1
    )
    hashes = _mix_hashes(hashes.astype(np.uint64))
    while covered < length:
        step = min(covered, length - covered)
        hashes = _mix_hashes(hashes[:-step] * _ODD_MULTIPLIER + hashes[step:])
        covered += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _segment_block(
    texts: Texts, block_start: int, window: int, anchor: int
) -> np.ndarray:
    """Segment the windows that start in one block. Return four rows: text index, key, start and end."""
    hashes = _substring_hashes(
        texts.data[block_start : block_start + _BLOCK_BYTES + window - 1], anchor
    )
    minimizers = _sliding_minimum(
        hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
        window - anchor + 1,
    )
    boundaries = (
        np.concatenate([texts.offsets, texts.offsets - window + 1]) - block_start
    )
    splits = np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
    splits[boundaries[(boundaries > 0) & (boundaries < len(minimizers))]] = True
    splits = np.flatnonzero(splits)
    keys = hashes[minimizers[splits[:-1]] & _POSITION_MASK].view(np.int64)
    text_indices = (
        np.searchsorted(texts.offsets, block_start + splits[:-1], "right") - 1
    )
    starts, ends = (
        block_start + positions - texts.offsets[text_indices]
        for positions in (splits[:-1], splits[1:] + window - 1)
    )
    runs = np.stack([text_indices, keys, starts, ends])[
        :, ends <= texts.lengths[text_indices]
    ]
    if not runs.size:
        return runs

    # Periodic text produces consecutive runs with the same anchor. Merge them, up to about one window in length,
    # but keep the first run separate so that the key still occurs twice.
    text_indices, keys, starts, ends = runs
    is_repeat = np.concatenate(
        [[False], (text_indices[1:] == text_indices[:-1]) & (keys[1:] == keys[:-1])]
    )
    group_starts = np.flatnonzero(
        ~(
            is_repeat
            & np.roll(is_repeat, 1)
            & (starts // window == np.roll(starts, 1) // window)
        )
    )
    return np.stack(
        [
            text_indices[group_starts],
            keys[group_starts],
            starts[group_starts],
            np.maximum.reduceat(ends, group_starts),
        ]
    )


def split_into_segments(texts: Texts, window: int, anchor: int) -> list[pa.Array]:
    """Split each text into segments (key, content digest, start, length) that cover each window exactly once."""
    block_starts = range(0, len(texts.data) - window + 1, _BLOCK_BYTES)
    blocks = [
        np.empty((4, 0), np.int64),
        *(
            _segment_block(texts, block_start, window, anchor)
            for block_start in block_starts
        ),
    ]
    text_indices, keys, starts, ends = np.concatenate(blocks, axis=1)
    content = texts.data.tobytes()
    text_offsets = texts.offsets[text_indices]
    spans = zip((text_offsets + starts).tolist(), (text_offsets + ends).tolist())
    digests = pa.array(
        [xxh3_128_digest(content[start:end]) for start, end in spans], pa.binary()
    )
    columns = [keys, digests, starts, (ends - starts).astype(np.int32)]
    segments = pa.StructArray.from_arrays(columns, ["key", "digest", "start", "length"])
    return [
        pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(np.int32),
            segments,
        )
    ]
