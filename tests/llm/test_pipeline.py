"""Tests for the pipeline on a synthetic corpus with injected defects, and for each stage on edge-case rows."""

import string
from pathlib import Path

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from gridflow.llm.tables import load_documents
from gridflow.workspace import materialize, get_checkpoint_folder
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_text

PASSAGE = generate_text(9000, 120)
# "blorp" is a synthetic insult, and the all-caps texts are deliberately low quality.
TEXTS = [
    *(generate_text(doc_id, 60 + doc_id) for doc_id in range(120)),
    *(f"{generate_text(doc_id, 70)} blorp" for doc_id in range(120, 160)),
    *(generate_text(doc_id, 70).upper() for doc_id in range(160, 200)),
    generate_text(5, 65),
    generate_text(119, 179).replace(" ", "  ", 1),
    f"{generate_text(202, 200)}<{PASSAGE}>",
    f"{generate_text(203, 200)}[{PASSAGE}]",
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    metadata_columns = {
        "lang": lit("xx"),
        "source": lit("test"),
        "n_chars": length("text").cast("long"),
    }
    make_documents_df(spark, TEXTS).withColumns(metadata_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id < 160), int(120 <= doc_id < 160)) for doc_id in range(200)
    ]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_injected_defects(spark, corpus_dir):
    docs, expected = load_documents(spark, corpus_dir), dict(enumerate(TEXTS))
    schema = docs.dtypes
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(120, 160), range(160, 200), [200, 201], []]
    ):
        docs = materialize(stage(spark, docs, corpus_dir), name)
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        if name == "repeated_passages":
            expected[203] = f"{generate_text(203, 200)}[]"
        assert docs.dtypes == schema
        rows = sorted(docs.select("doc_id", "text", "n_chars").collect())
        assert rows == [(doc_id, text, len(text)) for doc_id, text in expected.items()]
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert not list(
        Path(get_checkpoint_folder(spark).removeprefix("file:")).glob(
            "gridflow/stages-*"
        )
    )
    assert sorted(packed_df.collect()) == sorted(
        corpus_pipeline.pack(spark, docs, corpus_dir).collect()
    )
    assert {row.doc_id for row in packed_df.collect()} == set(expected)


def test_removes_duplicate_51_word_passage_regardless_of_byte_length(spark, corpus_dir):
    words = generate_text(9001, 51).strip()
    letters = " ".join(string.ascii_letters[:51])
    fifty_words = generate_text(9002, 50).strip()
    long_words = generate_text(9003, 120).replace(" ", "_")
    assert len(letters) < len(fifty_words.encode()) < 390 and len(words.encode()) < 390
    passages = [words, letters, fifty_words, long_words]
    originals = [f"A{n} {passage} B{n}" for n, passage in enumerate(passages)]
    duplicates = [f"{n}C {passage} {n}D" for n, passage in enumerate(passages)]
    docs = make_documents_df(spark, originals + duplicates).withColumn(
        "n_chars", length("text").cast("long")
    )
    rows = sorted(corpus_pipeline.cut_repeats(spark, docs, corpus_dir).collect())
    expected = [*originals, "0C  0D", "1C  1D", duplicates[2], "3C3D"]
    assert rows == [(doc_id, text, len(text)) for doc_id, text in enumerate(expected)]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, name, stage
):
    texts = [
        *EDGE_CASE_TEXTS,
        TEXTS[0],
        TEXTS[0],
        TEXTS[1],
        generate_text(9004, 400_000),
    ]
    conflicting_columns = {
        column: lit("mine")
        for column in ("score", "kept", "removed", "row", "fingerprint", "a.b")
    }
    docs = make_documents_df(
        spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, 60]
    )
    docs = docs.withColumns(
        {
            "lang": lit(None).cast("string"),
            "n_chars": lit(None).cast("long"),
            **conflicting_columns,
        }
    )
    result = stage(spark, docs, corpus_dir)
    rows = result.collect()
    assert {50, None} <= {row.doc_id for row in rows}
    if name != "packing":
        assert result.dtypes == docs.dtypes
        assert all(
            row[column] == "mine" for row in rows for column in conflicting_columns
        )
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []
