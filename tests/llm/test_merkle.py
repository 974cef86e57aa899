"""Tests for Merkle fingerprints: equality, similarity and locating edits."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from xxhash import xxh3_128_digest

from gridflow.llm import merkle
from gridflow.llm.batches import Texts
from gridflow.llm.merkle import (
    diff_fingerprints,
    likeness,
    locate_edits,
    root,
    with_fingerprints,
)
from tests.llm.samples import (
    collect_column,
    make_documents_df,
    make_sample_texts,
    generate_text,
)


def compare_text_pairs(spark, pairs):
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "doc_id long, a string, b string"
    )
    edits_df = locate_edits(
        with_fingerprints(pairs_df, first="a", second="b"), "first", "second"
    )
    return (
        edits_df.withColumn("likeness", likeness(col("first"), col("second")))
        .orderBy("doc_id")
        .collect()
    )


def test_root_hashes_match_iff_texts_match_regardless_of_partitioning(spark):
    texts = [
        *make_sample_texts(),
        "a.",
        " b",
        "a\n",
        "\nb",
        "a\nb",
        "b\na",
        "a\n\nb",
        "a. b",
        "a.",
        "b",
    ]
    docs = make_documents_df(spark, texts).withColumn("fingerprint", lit(0))
    fingerprints_df = with_fingerprints(docs.coalesce(1))
    roots = collect_column(
        fingerprints_df.withColumn("root", root(col("fingerprint"))), "root"
    )
    texts = [text or "" for text in texts]
    assert [roots.index(root_hash) for root_hash in roots] == [
        texts.index(text) for text in texts
    ]
    assert collect_column(
        with_fingerprints(docs.repartition(9)), "fingerprint"
    ) == collect_column(fingerprints_df, "fingerprint")


def test_similarity_is_fraction_of_bytes_in_shared_sentences(spark):
    pairs = [
        ("One. Two. Six. ", "One. Ten. Six. "),
        ("a\nb\n", "b\na\n"),
        ("abc", "xyz"),
        ("", None),
        ("", "a"),
    ]
    assert [row.likeness for row in compare_text_pairs(spark, pairs)] == pytest.approx(
        [2 / 3, 1, 0, 1, 0]
    )


def test_locate_edits_returns_changed_byte_ranges(spark):
    prefix = generate_text(1, 3000) + "\n"
    suffix = generate_text(2, 3000)
    added = "Kept. A nëw sentence. Kept too.\n"
    start = len(prefix.encode())
    edited_pair = (prefix + added + suffix, prefix + "Kept. Kept too.\n" + suffix)
    pairs = [edited_pair, (prefix, prefix), ("a. b", None), ("", "a")]
    edits = [list(map(tuple, row.edits)) for row in compare_text_pairs(spark, pairs)]
    assert edits == [
        [(start + 6, start + 23, start + 6, start + 6)],
        [],
        [(0, 4, 0, 0)],
        [(0, 0, 0, 1)],
    ]


def compute_fingerprints(*texts: str) -> list[str]:
    return merkle._compute_fingerprints(Texts.of(pa.array(texts)))[0]


def reference_fingerprint(text: str) -> str:
    """Build the serialized Merkle tree top-down by splitting the text with regular expressions."""

    def make_node(
        content: bytes, digest: bytes, serialized_children: str = ""
    ) -> tuple[bytes, bytes, str]:
        return (
            content,
            digest,
            f"{digest[:6].hex()}{len(content):x}{serialized_children}",
        )

    def make_parent(
        children: list[tuple], seed: int, prefix: str, separator: str
    ) -> tuple[bytes, bytes, str]:
        content, digests = (
            b"".join(child[field] for child in children) for field in (0, 1)
        )
        return make_node(
            content,
            xxh3_128_digest(digests, seed),
            prefix + separator.join(child[2] for child in children),
        )

    sections = [[]]
    for line in filter(None, re.findall(rb"[^\n]*\n*", text.encode())):
        sentences = filter(None, re.split(rb"(?<=[.!?] )", line))
        sections[-1].append(
            make_parent(
                [
                    make_node(sentence, xxh3_128_digest(sentence))
                    for sentence in sentences
                ],
                1,
                "-",
                ",",
            )
        )
        if line.endswith(b"\n\n") or sections[-1][-1][1][0] % 8 == 0:
            sections.append([])
    _, digest, serialized = make_parent(
        [make_parent(section, 2, "=", ";") for section in sections if section],
        3,
        ":",
        "|",
    )
    return digest.hex() + serialized[serialized.index(":") :]


TEXT_STRATEGY = st.lists(
    st.sampled_from(["a. ", "é! ", "b", "c? ", "\n", "\n\n", "d.\n"]), max_size=14
).map("".join)


@settings(max_examples=500, deadline=None, database=None)
@given(TEXT_STRATEGY, TEXT_STRATEGY)
def test_fingerprints_match_reference_and_diff_reconstructs_target(
    source_text, target_text
):
    fingerprints = compute_fingerprints(source_text, target_text)
    assert fingerprints == [
        reference_fingerprint(source_text),
        reference_fingerprint(target_text),
    ]
    patched = source_text.encode()
    target = target_text.encode()
    for start, end, target_start, target_end in reversed(
        diff_fingerprints(*fingerprints)
    ):
        patched = patched[:start] + target[target_start:target_end] + patched[end:]
    assert patched == target


def test_swapped_paragraphs_are_reported_as_edits():
    edits = diff_fingerprints(
        *compute_fingerprints("Top.\nOne.\nOther.\nEnd.", "Top.\nOther.\nOne.\nEnd.")
    )
    assert edits == [(5, 10, 5, 5), (17, 17, 12, 17)]


def test_diff_of_long_text_expands_only_changed_subtrees(monkeypatch):
    prefix = generate_text(1, 200_000) + "\n"
    suffix = generate_text(2, 200_000)
    fingerprints = compute_fingerprints(
        f"{prefix}Old.\n{suffix}", f"{prefix}New!\n{suffix}"
    )
    expanded_nodes = []
    original_children = merkle._children

    def children_spy(parents, level):
        expanded_nodes.extend(parents)
        return original_children(parents, level)

    monkeypatch.setattr(merkle, "_children", children_spy)
    start = len(prefix.encode())
    assert (
        diff_fingerprints(*fingerprints) == [(start, start + 5) * 2]
        and len(expanded_nodes) <= 7
    )


def test_empty_input_returns_no_rows(spark):
    assert compare_text_pairs(spark, []) == []
