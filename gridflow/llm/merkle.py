"""Document fingerprints as Merkle trees with four levels: root, sections, paragraphs and sentences.

Equal root hashes mean equal texts. When roots differ, edits are located by traversing only the subtrees whose
digests differ. Every byte, including separators, belongs to exactly one leaf, so leaf lengths give the edit offsets.

A fingerprint consists of the root hash (32 hex digits), a colon, and the serialized tree. Each node is serialized as
12 hex digits of its digest followed by its length in hex. A section is followed by `=` and its paragraphs, and a
paragraph by `-` and its sentences. Sections are separated by `|`, paragraphs by `;` and sentences by `,`.
"""

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    arrow_udf,
    conv,
    lit,
    regexp_extract_all,
    substr,
    substring_index,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from gridflow.llm.batches import Texts, make_text_udf
from gridflow.shipping import ship_package

NODE_HASH_DIGITS = 12
# (sibling separator, separator between a node and its children) for sections, paragraphs and sentences.
LEVEL_SEPARATORS = (("|", "="), (";", "-"), (",", "-"))
EDIT_FIELDS = ("start", "end", "other_start", "other_end")
# Content-defined chunking: a section ends at a blank line, or after roughly one in this many paragraphs, selected by
# digest. Inserting a paragraph therefore leaves the other sections unchanged.
PARAGRAPHS_PER_SECTION = 8


def _find_leaf_boundaries(texts: Texts) -> np.ndarray:
    """Return leaf offsets, splitting after newline runs, after a space following `.`, `!` or `?`, and between texts."""
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    is_newline = data == ord("\n")
    is_boundary[1:-1] = is_newline[:-1] & ~is_newline[1:]
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    is_terminator[texts.offsets[1:][texts.lengths > 0] - 1] = False
    is_boundary[2:] |= is_terminator[:-1] & (data[1:] == ord(" "))
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _build_parent_node(
    children: list[tuple[bytes, int, str]], level: int
) -> tuple[bytes, int, str]:
    """Combine child nodes into the digest, length and serialized form of a section (level 0) or paragraph (level 1)."""
    digests, lengths, serialized = zip(*children)
    digest = xxh3_128_digest(b"".join(digests), 2 - level)
    length = sum(lengths)
    subtree = LEVEL_SEPARATORS[level][1] + LEVEL_SEPARATORS[level + 1][0].join(
        serialized
    )
    return digest, length, f"{digest.hex()[:NODE_HASH_DIGITS]}{length:x}{subtree}"


def _build_fingerprint(leaves: list[bytes]) -> str:
    sections, paragraphs, sentences = [], [], []
    for leaf_number, leaf in enumerate(leaves, 1):
        digest, is_last = xxh3_128_digest(leaf), leaf_number == len(leaves)
        sentences.append(
            (digest, len(leaf), f"{digest.hex()[:NODE_HASH_DIGITS]}{len(leaf):x}")
        )
        if is_last or leaf[-1] == ord("\n"):
            paragraphs.append(_build_parent_node(sentences, 1))
            sentences = []
            if (
                is_last
                or leaf.endswith(b"\n\n")
                or paragraphs[-1][0][0] % PARAGRAPHS_PER_SECTION == 0
            ):
                sections.append(_build_parent_node(paragraphs, 0))
                paragraphs = []
    root_digest = xxh3_128_digest(b"".join(digest for digest, _, _ in sections), 3)
    return f"{root_digest.hex()}:{LEVEL_SEPARATORS[0][0].join(serialized for _, _, serialized in sections)}"


def _compute_fingerprints(texts: Texts) -> list[list[str]]:
    boundaries = _find_leaf_boundaries(texts)
    leaves = Texts(texts.data, boundaries).to_arrow().to_pylist()
    leaf_offsets = np.searchsorted(boundaries, texts.offsets).tolist()
    return [
        [
            _build_fingerprint(leaves[start:stop])
            for start, stop in zip(leaf_offsets, leaf_offsets[1:])
        ]
    ]


def fingerprint(spark: SparkSession, text: Column | str) -> Column:
    """Compute the fingerprint of the full text. Null is treated as an empty text, giving a root with no leaves."""
    return make_text_udf(spark, _compute_fingerprints, "fingerprint string")(text)[
        "fingerprint"
    ]


def with_fingerprints(docs: DataFrame, **texts: str) -> DataFrame:
    """Add fingerprint columns in one pass without a shuffle. Each keyword maps an output column to a text column.

    By default, `fingerprint` is computed from `text`. Long texts are not truncated. All rows are preserved, including
    duplicates, and empty input gives empty output. Existing columns with the same names are overwritten.
    """
    texts = texts or {"fingerprint": "text"}
    return docs.withColumns(
        {name: fingerprint(docs.sparkSession, text) for name, text in texts.items()}
    )


def root(fingerprint: Column) -> Column:
    """Extract the root hash, which two fingerprints share only if their texts are equal."""
    return substring_index(fingerprint, ":", 1)


def likeness(first: Column, second: Column) -> Column:
    """Return the Dice similarity (0 to 1) of two fingerprints' distinct leaves, weighted by byte length.

    Equal roots give 1, even for two empty texts. A null fingerprint gives null.
    """

    def extract_leaves(fingerprint: Column) -> Column:
        return regexp_extract_all(fingerprint, lit("[-,]([0-9a-f]++)"), 1)

    def sum_lengths(leaves: Column) -> Column:
        def add_length(acc: Column, leaf: Column) -> Column:
            return acc + conv(substr(leaf, lit(NODE_HASH_DIGITS + 1)), 16, 10).cast(
                "long"
            )

        return aggregate(leaves, lit(0).cast("long"), add_length)

    shared_bytes = sum_lengths(
        array_intersect(extract_leaves(first), extract_leaves(second))
    )
    total_bytes = sum_lengths(array_distinct(extract_leaves(first))) + sum_lengths(
        array_distinct(extract_leaves(second))
    )
    return when(root(first) == root(second), 1.0).otherwise(
        try_divide(2 * shared_bytes, total_bytes)
    )


class Node(NamedTuple):
    """A Merkle tree node. `name` holds the serialized digest and length, and `below` the lazily parsed children."""

    name: str
    below: str

    @property
    def length(self) -> int:
        return int(self.name[NODE_HASH_DIGITS:], 16)


def _children(parents: list[Node], level: int) -> list[Node]:
    sibling_sep, child_sep = LEVEL_SEPARATORS[level]
    parts = (
        serialized.partition(child_sep)
        for parent in parents
        for serialized in parent.below.split(sibling_sep)
        if serialized
    )
    return [Node(name, subtree) for name, _, subtree in parts]


def _match_common_nodes(left: list[Node], right: list[Node]) -> list[tuple[int, int]]:
    """Return the index pairs of a common subsequence of two node lists.

    After matching the common prefix and suffix, the nth occurrence of each remaining node is paired with its nth
    occurrence on the other side. Patience sorting then finds the longest increasing subsequence of those pairs.
    """
    prefix_len, suffix_len, min_len = 0, 0, min(len(left), len(right))
    while prefix_len < min_len and left[prefix_len].name == right[prefix_len].name:
        prefix_len += 1
    while (
        prefix_len + suffix_len < min_len
        and left[-1 - suffix_len].name == right[-1 - suffix_len].name
    ):
        suffix_len += 1
    right_indices = defaultdict(deque)
    for right_idx in range(prefix_len, len(right) - suffix_len):
        right_indices[right[right_idx].name].append(right_idx)
    pile_tops, chains = [], [None]
    for left_idx in range(prefix_len, len(left) - suffix_len):
        if candidates := right_indices.get(left[left_idx].name):
            pile = bisect_left(pile_tops, right_idx := candidates.popleft())
            pile_tops[pile : pile + 1], chains[pile + 1 : pile + 2] = [right_idx], [
                ((left_idx, right_idx), chains[pile])
            ]
    middle_pairs, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        middle_pairs.append(pair)
    suffix_pairs = [
        (len(left) - offset, len(right) - offset) for offset in range(suffix_len, 0, -1)
    ]
    return [
        *zip(range(prefix_len), range(prefix_len)),
        *reversed(middle_pairs),
        *suffix_pairs,
    ]


def _diff_nodes(
    left: list[Node], right: list[Node], start: int, right_start: int, level: int
) -> Iterator[tuple[int, ...]]:
    """Yield the edits between the children of two runs of differing nodes that start at the given byte offsets."""
    left, right = _children(left, level), _children(right, level)
    left_offsets = list(accumulate((node.length for node in left), initial=start))
    right_offsets = list(
        accumulate((node.length for node in right), initial=right_start)
    )
    left_idx = right_idx = 0
    for left_stop, right_stop in [
        *_match_common_nodes(left, right),
        (len(left), len(right)),
    ]:
        left_gap = left[left_idx:left_stop]
        right_gap = right[right_idx:right_stop]
        if left_gap and right_gap and level + 1 < len(LEVEL_SEPARATORS):
            yield from _diff_nodes(
                left_gap,
                right_gap,
                left_offsets[left_idx],
                right_offsets[right_idx],
                level + 1,
            )
        elif left_gap or right_gap:
            yield left_offsets[left_idx], left_offsets[left_stop], right_offsets[
                right_idx
            ], right_offsets[right_stop]
        left_idx = left_stop + 1
        right_idx = right_stop + 1


def diff_fingerprints(
    fingerprint: str | None, other: str | None
) -> list[tuple[int, ...]]:
    left, right = (
        Node(*(serialized or "").partition(":")[::2])
        for serialized in (fingerprint, other)
    )
    return (
        [] if left.name == right.name else list(_diff_nodes([left], [right], 0, 0, 0))
    )


def locate_edits(df: DataFrame, fingerprint: str, other: str) -> DataFrame:
    """Add or overwrite `edits`, the ordered byte ranges where two texts differ, using only their fingerprints.

    Replacing each `start` to `end` range of the first text with `other_start` to `other_end` of the other text
    reproduces the other text. An insertion has an empty first range, and a move is a deletion plus an insertion.
    Ranges cover whole sentences. Only subtrees with differing digests are parsed, regardless of text length.

    A null fingerprint is treated as an empty text. All rows are preserved, and empty input gives empty output.
    """
    ship_package(df.sparkSession)
    edits_type = pa.list_(pa.struct([(name, pa.int64()) for name in EDIT_FIELDS]))

    def diff_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [
                diff_fingerprints(first.as_py(), second.as_py())
                for first, second in zip(left, right)
            ],
            edits_type,
        )

    return df.withColumn(
        "edits", arrow_udf(diff_batch, from_arrow_type(edits_type))(fingerprint, other)
    )
