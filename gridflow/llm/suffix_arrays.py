"""Suffix arrays and longest-previous-factor arrays for the bounded text chunks processed by a single task."""

import math

import numpy as np

_MAX_COMPARE_BYTES = 12 << 20


def _stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of non-negative keys, along with the sorted keys."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    # Packing the index into the low bits and sorting directly is several times faster than argsort.
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed & (1 << index_bits) - 1, packed >> index_bits


def _fixed_width_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding-window view with one fixed-width `dtype` element starting at each byte offset."""
    return np.ndarray(len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=1)


def build_suffix_array(
    data: np.ndarray, groups: np.ndarray, depth: int, starts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted by group and first `depth` bytes, and each suffix's LCP with its predecessor.

    Only the suffixes at `starts` are sorted (all by default), and `groups` holds a group ID for each of them. Suffixes
    that tie on their leading bytes are re-sorted on as many additional bytes per pass as `_MAX_COMPARE_BYTES` allows.
    Each LCP (longest common prefix) is the longest tested length that matched: exactly `depth` if the suffixes share
    that many bytes, otherwise a lower bound. The order is only meaningful for suffixes with at least `depth` bytes
    left in their group.
    """
    starts = np.arange(len(data)) if starts is None else starts
    padded = np.concatenate([data, np.zeros(depth + 4, np.uint8)])
    prefix_len = min(4, depth)
    prefixes = _fixed_width_view(padded, ">u4")[starts] >> 8 * (4 - prefix_len)
    permutation, keys = _stable_sort(groups.astype(np.int64) << 32 | prefixes)
    suffix_array = starts[permutation]
    active = np.arange(len(starts))
    lcp = np.zeros(len(starts), np.int32)
    adjacent_equal = keys[1:] == keys[:-1]
    while True:
        tied_with_previous = np.concatenate([[False], adjacent_equal])
        lcp[active[tied_with_previous]] = prefix_len
        unresolved = tied_with_previous | np.append(adjacent_equal, False)
        active = active[unresolved]
        tie_group_ids = np.cumsum(~tied_with_previous[unresolved])
        if prefix_len == depth or not len(active):
            return suffix_array, lcp
        step = min(depth - prefix_len, max(8, _MAX_COMPARE_BYTES // len(active)))
        suffixes = suffix_array[active]
        # Each sort key is the tie group ID, overwriting the last four compared bytes, followed by the next bytes.
        keys = _fixed_width_view(padded, f"V{4 + step}")[suffixes + prefix_len - 4]
        np.ndarray(len(keys), ">u4", keys, strides=keys.strides)[:] = tie_group_ids
        # The tie groups are already in order, which the stable sort takes advantage of.
        permutation = np.argsort(keys, kind="stable")
        suffix_array[active], key_words = suffixes[permutation], keys.take(
            permutation
        ).view(f"u{math.gcd(4 + step, 8)}")
        key_words = key_words.reshape(len(active), -1)
        adjacent_equal = (key_words[1:] == key_words[:-1]).all(axis=1)
        prefix_len = prefix_len + step


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with the previous smaller position by pointer jumping, or 0 if below `min_length`."""
    candidates = np.arange(len(positions)) - 1
    match_lengths = np.where(lcp >= min_length, lcp, 0)
    active = np.flatnonzero(match_lengths)
    while len(active := active[positions[candidates[active]] > positions[active]]):
        skipped = candidates[active]
        match_lengths[active], candidates[active] = (
            np.minimum(match_lengths[active], match_lengths[skipped]),
            candidates[skipped],
        )
        active = active[match_lengths[active] > 0]
    return match_lengths


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return, in suffix order, each suffix's longest match at an earlier position, or 0 if below `min_length`.

    The longest match is with either the previous or the next smaller position in suffix order. Pass negated positions
    to get the longest match with a later suffix instead.
    """
    previous_lcp = _lcp_with_previous_smaller(positions, lcp, min_length)
    next_lcp = _lcp_with_previous_smaller(
        positions[::-1], np.concatenate([[0], lcp[:0:-1]]), min_length
    )
    return np.maximum(previous_lcp, next_lcp[::-1])
