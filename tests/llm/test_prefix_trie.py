"""Tests for the prefix trie against a tuple-based Python reference. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from gridflow.llm.count_min import CountMinSketch
from gridflow.llm.prefix_trie import build_prefix_trie
from gridflow.llm.sequences import RANGE_COLUMN, with_group_positions
from gridflow.workspace import session_settings
from tests.llm.samples import generate_text

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    nodes = []
    for prefix, conv_ids in sorted(
        ids_by_prefix.items(), key=lambda node: -len(node[0])
    ):
        node_saved_bytes = (
            (len(conv_ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        )
        child_stats = children[prefix]
        n_leaves = sum(n for n, _ in child_stats) or 1
        saved_bytes = node_saved_bytes + sum(n for _, n in child_stats)
        terminal_ids = [
            conv_id
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        ]
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        digest = hashlib.sha256(",".join(map(str, terminal_ids)).encode()).hexdigest()
        stats = (
            len(conv_ids),
            len(child_stats),
            n_leaves,
            saved_bytes,
            len(terminal_ids),
            min(terminal_ids, default=None),
        )
        nodes.append((conv_ids[0], len(prefix), parent_id, *stats, digest))
        children[prefix[:-1]].append((n_leaves, saved_bytes))
    return sorted(nodes)


def make_turns_df(spark, conversations: dict[int, list[tuple]]):
    rows = [
        (conv_id, 3 * n or None, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    conflicting_columns = dict.fromkeys(
        ["depth", "prefix", "high", "place"], lit("clash")
    )
    return spark.createDataFrame(
        [*rows, (None, 0, "user", "stray")], TURN_SCHEMA
    ).withColumns(conflicting_columns)


def collect_nodes(trie) -> list[tuple]:
    return sorted(map(tuple, trie.with_end_digests().collect()))


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple]]:
    """Return conversations with high fan-out near the root; a third are identical, and two are long enough to be split."""
    rng = random.Random(1)
    turns = [
        ("user", "héllo"),
        ("bot", "héllo"),
        ("use", "rhéllo"),
        (None, "x"),
        ("", "x"),
        ("u", None),
        ("u", ""),
    ]
    turns_by_id = {
        conv_id: rng.choices(turns, k=rng.randrange(7)) for conv_id in range(-50, 350)
    }
    turns_by_id |= {conv_id: turns[:3] for conv_id in range(900, 1100)}
    long_conv = [turns[0]] * 500 + rng.choices(turns, k=300)
    huge_turn = ("user", generate_text(1, 4000) * 90)
    return turns_by_id | {
        500: long_conv,
        501: [*long_conv[:700], huge_turn, *long_conv[:90]],
        502: [huge_turn],
        503: [huge_turn, huge_turn],
    }


@pytest.mark.parametrize(
    "sketch_bytes", [1 << 20, 800], ids=["roomy sketch", "crowded sketch"]
)
def test_nodes_match_reference_trie(spark, conversations, sketch_bytes):
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in [*conversations, None]], "conv_id long"
    )
    trie = build_prefix_trie(
        make_turns_df(spark, conversations), conv_ids_df, sketch_bytes
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        assert collect_nodes(trie) == reference_trie(conversations)
    assert {row.member for row in trie.copies.filter("depth = 3").collect()} >= set(
        range(900, 1100)
    )


def test_tied_and_duplicate_turns_are_kept_in_deterministic_order(spark):
    tied_turns = [
        (0, "user", "a"),
        (0, "user", "b"),
        (0, "user", "b"),
        (0, "user", "c"),
    ]
    rows = [(1, *turn) for turn in tied_turns] + [
        (2, *turn) for turn in reversed(tied_turns)
    ]
    nodes = (
        build_prefix_trie(spark.createDataFrame(rows, TURN_SCHEMA))
        .nodes.orderBy("depth")
        .collect()
    )
    assert [(node.conv_id, node.n_convs) for node in nodes] == [(1, 2)] * 5 and nodes[
        0
    ].saved_bytes == 4


@pytest.mark.parametrize(
    "few", [{}, {4: [("user", "a"), ("bot", "b")]}], ids=["none", "one"]
)
def test_empty_input_has_no_root_and_single_conversation_forms_one_path(spark, few):
    assert collect_nodes(
        build_prefix_trie(make_turns_df(spark, few))
    ) == reference_trie(few)


def test_count_min_sketch_has_no_false_negatives_and_few_false_positives(spark):
    values_df = (
        spark.range(30_000)
        .selectExpr("if(id < 10000, 0, if(id < 12000, id % 1000, id)) AS value")
        .repartition(5)
    )
    digests_df = values_df.withColumn(
        "digest", expr("struct(xxhash64(1, value), xxhash64(2, value))")
    )
    for max_bytes, max_false_positives in ((1 << 20, 180), (100, 18_000)):
        sketch = CountMinSketch(digests_df, "digest", max_bytes)
        candidates_df = digests_df.filter(sketch.may_repeat("digest"))
        true_positives, false_positives = candidates_df.agg(
            count_if(col("value") < 1000), count_if(col("value") >= 1000)
        ).first()
        assert (
            true_positives == 12_000
            and false_positives <= max_false_positives
            and 3 * sketch.width <= 8 * max_bytes
        )


def test_group_positions_split_skewed_key_into_small_ranges(spark):
    skewed_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS owner", "id"
    )
    numbered_df, _ = with_group_positions(skewed_df, "owner", ["id"])
    groups = defaultdict(list)
    for row in numbered_df.orderBy("id").collect():
        groups[row.owner].append((row.place, row.is_last))
    assert all(
        positions == [(n, n == len(positions) - 1) for n in range(len(positions))]
        for positions in groups.values()
    )
    assert (
        numbered_df.groupBy("owner", RANGE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 900
    )
