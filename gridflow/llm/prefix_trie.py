"""Prefix trie of conversations, used to find shared prefixes that a trainer or a cache only needs to compute once.

Turns are hashed at scan time, so no text is shuffled. After the turns are ordered, each prefix gets a 128-bit digest
and is prefiltered with a count-min sketch. An estimated count of one guarantees that no other conversation has the
prefix. Such a tail of the trie is a linear chain, so each of its nodes can be derived from a single row. Only
potentially shared prefixes are shuffled again and grouped exactly. Subtree totals are aggregated over members rather
than level by level, so the number of passes does not depend on the depth.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    when,
    xxhash64,
)

from gridflow.llm.batches import to_utf8_bytes
from gridflow.llm.count_min import MAX_BYTES, CountMinSketch
from gridflow.llm.sequences import RANGE_COLUMN, with_group_positions
from gridflow.llm.steps import Materializer, steps
from gridflow.workspace import checkpoint, materialize

NODE_KEY = ["conv_id", "depth"]
_DIGEST_FIELDS = ("high", "low")
_COUNT_COLUMNS = [
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_bytes",
    "n_ends",
    "first_end",
]
_DIGESTS_PER_BATCH = 10_000


def _compute_turn_digests(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Return one digest row per turn, plus a root row per conversation that sorts before its turns."""
    role = to_utf8_bytes("role")
    text = to_utf8_bytes("text")
    digest_cols = (
        xxhash64(lit(field), role, text).alias(field) for field in _DIGEST_FIELDS
    )
    n_bytes = octet_length(text).alias("n_bytes")
    digests = turns.select(
        "conv_id", lit(True).alias("is_turn"), "turn", *digest_cols, n_bytes
    )
    roots = conv_ids.distinct().withColumns({"is_turn": lit(False), "n_bytes": lit(0)})
    # The order of duplicate rows is irrelevant. The ID only lets a large run of them be split across ranges.
    return digests.unionByName(roots, allowMissingColumns=True).withColumn(
        "copy", monotonically_increasing_id()
    )


def _prefixes(digests: DataFrame, materialize_step: Materializer) -> DataFrame:
    """Return `prefix` and `parent` digests, `n_bytes`, `bytes_before` and `is_last` per conversation and `depth`.

    A prefix digest is the XOR of its turn digests, each hashed with its depth. This lets a very long conversation be
    aggregated per range, with each range then combined with the totals of the preceding ranges.
    """
    numbered, range_window = with_group_positions(
        digests, "conv_id", ["is_turn", "turn", *_DIGEST_FIELDS, "copy"]
    )
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    aggs = {**dict.fromkeys(_DIGEST_FIELDS, bit_xor), "n_bytes": F.sum}
    depth_hashed = numbered.withColumns(
        {field: xxhash64(field, "place") for field in _DIGEST_FIELDS}
    )
    cumulative = depth_hashed.withColumns(
        {f"own_{name}": agg(name).over(running_window) for name, agg in aggs.items()}
    )
    cumulative = materialize_step(cumulative.drop("is_turn", "turn", "copy"))

    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy(RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_totals = (
        cumulative.filter("is_cut")
        .groupBy("conv_id", RANGE_COLUMN)
        .agg(*(agg(name).alias(name) for name, agg in aggs.items()))
    )
    carry_cols = (
        agg(name).over(preceding_window).alias(f"carried_{name}")
        for name, agg in aggs.items()
    )
    joined = cumulative.join(
        broadcast(
            checkpoint(range_totals.select("conv_id", RANGE_COLUMN, *carry_cols))
        ),
        ["conv_id", RANGE_COLUMN],
        "left",
    )
    prefix = {
        field: expr(f"own_{field} ^ coalesce(carried_{field}, 0)")
        for field in _DIGEST_FIELDS
    }
    return joined.select(
        "conv_id",
        col("place").alias("depth"),
        struct(*(prefix[field].alias(field) for field in _DIGEST_FIELDS)).alias(
            "prefix"
        ),
        struct(
            *(
                prefix[field].bitwiseXOR(col(field)).alias(field)
                for field in _DIGEST_FIELDS
            )
        ).alias("parent"),
        "n_bytes",
        expr("own_n_bytes + coalesce(carried_n_bytes, 0) - n_bytes AS bytes_before"),
        "is_last",
    )


def _classify_prefixes(prefixes: DataFrame, sketch_bytes: int) -> DataFrame:
    """Add `kind`: 'head' for the first provably unique prefix, 'tail' for its descendants, otherwise 'shared'."""
    sketch = CountMinSketch(prefixes, "prefix", sketch_bytes)
    probed = prefixes.withColumns(
        {"own": sketch.may_repeat("prefix"), "above": sketch.may_repeat("parent")}
    )
    kind = (
        when((col("depth") > 0) & ~col("above"), "tail")
        .when(col("own"), "shared")
        .otherwise("head")
    )
    return probed.select(*prefixes.columns, kind.alias("kind"))


def _build_singleton_nodes(prefixes: DataFrame) -> DataFrame:
    """Build the nodes for prefixes that have exactly one member."""
    n_ends = col("is_last").cast("long")
    counts = [
        lit(1),
        1 - n_ends,
        lit(1),
        lit(0),
        n_ends,
        when(col("is_last"), col("conv_id")),
    ]
    return prefixes.select(
        *NODE_KEY,
        "parent",
        *(
            value.cast("long").alias(name)
            for name, value in zip(_COUNT_COLUMNS, counts)
        ),
    )


def _build_shared_nodes(
    groups: DataFrame,
    members: DataFrame,
    heads: DataFrame,
    materialize_step: Materializer,
) -> DataFrame:
    """Add the child count, leaf count and saved bytes to each group of identical prefixes.

    A member saves the bytes of every turn where it is not the node's smallest member; these are always its earliest
    turns. Each member counts as one leaf, unless it ends at a node that has children or a smaller member.
    """
    reuses_prefix = col("member") != col("conv_id")
    is_absorbed = col("is_last") & (reuses_prefix | (col("n_ends") < col("n_convs")))
    reused_bytes = F.sum(when(reuses_prefix, col("n_bytes")).otherwise(0)).alias(
        "reused"
    )
    member_totals = materialize_step(
        members.groupBy("member").agg(
            reused_bytes, count_if(is_absorbed).alias("absorbed")
        )
    )
    subtree_totals = (
        members.join(member_totals, "member")
        .groupBy("prefix")
        .agg(
            F.sum(when(reuses_prefix, col("reused")).otherwise(0)).alias("reused"),
            F.sum("absorbed").alias("absorbed"),
        )
    )
    child_counts = (
        groups.select("parent")
        .union(heads.select("parent"))
        .groupBy(col("parent").alias("prefix"))
        .count()
    )
    counts = {
        "n_children": coalesce("count", lit(0)),
        "n_leaves": col("n_convs") - col("absorbed"),
        "saved_bytes": col("reused") - (col("n_convs") - 1) * col("bytes_before"),
    }
    joined = groups.join(subtree_totals, "prefix").join(child_counts, "prefix", "left")
    return joined.withColumns(counts).select(*NODE_KEY, "parent", *_COUNT_COLUMNS)


def _hash_node_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the SHA-256 of each node's members. Rows must be sorted by node and member; a node may span batches."""

    def iter_member_chunks() -> Iterator[tuple[tuple[int, int], str]]:
        for batch in batches:
            nodes = np.column_stack([batch[name].to_numpy() for name in NODE_KEY])
            starts = np.flatnonzero(
                np.append(True, (nodes[1:] != nodes[:-1]).any(axis=1))[: len(nodes)]
            )
            offsets = np.append(starts, len(nodes)).astype(np.int32)
            joined_ids = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["member"].cast(pa.string())),
                ",",
            )
            yield from zip(map(tuple, nodes[starts].tolist()), joined_ids.to_pylist())

    def iter_digests() -> Iterator[tuple[int, int, str]]:
        for node, chunks in groupby(iter_member_chunks(), itemgetter(0)):
            digest = hashlib.sha256()
            for index, (_, chunk) in enumerate(chunks):
                digest.update(f"{',' if index else ''}{chunk}".encode())
            yield *node, digest.hexdigest()

    digests = iter_digests()
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(dict(zip([*NODE_KEY, "ends_sha256"], zip(*rows))))


@dataclass(frozen=True)
class PrefixTrie:
    """A trie in which each node is a distinct prefix of turns and its members are the conversations with that prefix.

    `nodes` is keyed by `conv_id` (the smallest member) and `depth`; a node's text is the first `depth` turns of that
    conversation. Each node has `parent_conv_id` (null for the root), `n_convs`, `n_children`, and the subtree totals
    `n_leaves` and `saved_bytes` (the bytes of text saved by processing each node only once). `n_ends` is the number of
    members that end at the node, and `first_end` is the smallest of them. Multiple members that end at the same node
    are duplicate conversations, and `copies` has one row for each such `member`.
    """

    nodes: DataFrame
    copies: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, the hash of the sorted, comma-joined keys of members ending there.

        SHA-256 does not support partial aggregation, so each node's duplicates are streamed through a single task.
        """
        sorted_duplicates = self.copies.repartition(*NODE_KEY).sortWithinPartitions(
            *NODE_KEY, "member"
        )
        multi_end_digests = sorted_duplicates.mapInArrow(
            _hash_node_members, "conv_id long, depth long, ends_sha256 string"
        )
        single_end_digest = sha2(
            coalesce(col("first_end").cast("string"), lit("")), 256
        )
        other_nodes = self.nodes.filter("n_ends <= 1").withColumn(
            "ends_sha256", single_end_digest
        )
        return other_nodes.unionByName(
            self.nodes.filter("n_ends > 1").join(multi_end_digests, NODE_KEY)
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    sketch_bytes: int = MAX_BYTES,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> PrefixTrie:
    """Build the trie of the conversations in `turns`, plus any empty conversations listed in `conversations`.

    Two turns are equal if their role and full text match, regardless of length; null is treated as empty. Turns are
    ordered by `turn`, nulls first. Tied rows count as separate turns and are ordered by digest, so the result does not
    depend on row order or partitioning. Rows with a null key are dropped, and extra columns are ignored. With no
    conversations, the trie has no nodes, not even a root. `sketch_bytes` limits the broadcast size and does not affect
    the result.
    """
    conv_id = col(key).cast("long").alias("conv_id")
    valid_turns = (
        turns.select(conv_id, turn, role, text)
        .toDF("conv_id", "turn", "role", "text")
        .filter("conv_id IS NOT NULL")
    )
    conv_ids = valid_turns.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select(conv_id).dropna())

    with steps(turns.sparkSession, "prefix-trie") as materialize_step:
        prefixes = materialize(
            _classify_prefixes(
                _prefixes(
                    materialize_step(_compute_turn_digests(valid_turns, conv_ids)),
                    materialize_step,
                ),
                sketch_bytes,
            ),
            "prefixes",
        )
        shared, heads, tails = (
            prefixes.filter(col("kind") == kind) for kind in ("shared", "head", "tail")
        )
        groups = shared.groupBy("prefix", "parent", "depth", "bytes_before").agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            count_if("is_last").alias("n_ends"),
            F.min(when(col("is_last"), col("conv_id"))).alias("first_end"),
        )
        groups = materialize_step(groups)
        members = shared.select(
            col("conv_id").alias("member"), "prefix", "n_bytes", "is_last"
        )
        members = materialize_step(
            members.join(
                groups.select("prefix", *NODE_KEY, "n_convs", "n_ends"), "prefix"
            )
        )
        duplicates = materialize(
            members.filter("is_last AND n_ends > 1").select(*NODE_KEY, "member"),
            "equal-conversations",
        )

        parents = groups.select(
            col("prefix").alias("parent"), col("conv_id").alias("parent_conv_id")
        )
        upper_nodes = _build_shared_nodes(
            groups, members, heads, materialize_step
        ).union(_build_singleton_nodes(heads))
        upper_nodes = materialize(
            upper_nodes.join(parents, "parent", "left"), "upper-nodes"
        )

    # An ungrouped parent has a single member, so its conv_id is the same as its child's.
    nodes = upper_nodes.unionByName(
        _build_singleton_nodes(tails), allowMissingColumns=True
    )
    parent_conv_id = when(
        col("depth") > 0, coalesce("parent_conv_id", "conv_id")
    ).alias("parent_conv_id")
    return PrefixTrie(
        nodes.select(*NODE_KEY, parent_conv_id, *_COUNT_COLUMNS), duplicates
    )
