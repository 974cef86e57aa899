"""Turn raw documents into packed training sequences: filter, deduplicate, tokenize and pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Results are written as
Parquet to shared storage, so losing an executor recomputes at most part of one stage. The classifiers are trained on
the labelled documents in `sf_dir`, so upstream filtering does not affect them.

Every stage processes very long texts without truncation and returns an empty table for empty input. All but the last
pass extra columns through unchanged, regardless of their names.

The stages share executors and Python workers, which retain the memory they have allocated, so every stage sets a small
Arrow batch size. The setting stays on the session because a stage's result is evaluated lazily, after it returns.
Similarly, the driver releases the quality sample's memory, which it needs for the many tasks of the later stages.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from gridflow.llm.batches import temp_column_name
from gridflow.llm.jobs import (
    EOS_TOKEN_ID,
    QUALITY_THRESHOLD,
    PACKING_TOKENIZER,
    MIN_PASSAGE_WORDS,
    TOXICITY_THRESHOLD,
)
from gridflow.llm.packing import pack_documents
from gridflow.llm.passages import cut_repeated_passages
from gridflow.llm.quality import fit_quality, score_quality
from gridflow.llm.simhash import drop_near_duplicates
from gridflow.llm.tables import load_documents, load_labels
from gridflow.llm.toxicity import fit_toxicity, score_toxicity
from gridflow.llm.workers import (
    set_default_arrow_batch_size,
    release_memory,
    vocabulary_path,
)
from gridflow.workspace import materialize, scratch_folder, store

# Executor heaps peak by the last stage, which leaves less memory for the tokenizer's word cache.
WORD_CACHE_SIZE = 300_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows with a toxicity score below 0.5, with all columns unchanged.

    Null, empty and very long texts are scored normally. Duplicate rows are either all kept or all dropped.
    """
    set_default_arrow_batch_size(spark)
    model = fit_toxicity(load_documents(spark, sf_dir), load_labels(spark, sf_dir))
    score_col = temp_column_name()
    return (
        score_toxicity(docs, model, score_col)
        .filter(col(score_col) < TOXICITY_THRESHOLD)
        .drop(score_col)
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows with a quality score of at least 0.3, with all columns unchanged.

    Null, empty and very long texts are scored normally. Duplicate rows are either all kept or all dropped.
    """
    set_default_arrow_batch_size(spark)
    model = fit_quality(load_documents(spark, sf_dir), load_labels(spark, sf_dir))
    score_col = temp_column_name()
    release_memory()
    return (
        score_quality(docs, model, score_col)
        .filter(col(score_col) >= QUALITY_THRESHOLD)
        .drop(score_col)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the row with the lowest doc_id in each cluster of near-duplicates, with all its columns.

    Null and blank texts form one cluster, very long texts are compared in full, and duplicate rows collapse to one.
    """
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen passages of over 50 words, or at least 400 bytes, keeping every row.

    Null texts stay null, and repeats within a single very long text are also removed. Duplicate rows count as one
    occurrence and get the same result.
    """
    set_default_arrow_batch_size(spark)
    columns = {name: col(f"`{name.replace('`', '``')}`") for name in docs.columns}
    original_row_col = temp_column_name()
    input_df = docs.select(
        "doc_id", "text", struct(*columns.values()).alias(original_row_col)
    )
    deduplicated_df = cut_repeated_passages(input_df, min_words=MIN_PASSAGE_WORDS)
    text = when(col("text").isNotNull(), col("kept").cast("string"))
    n_chars = when(size("removed") > 0, length(text)).otherwise(
        col(original_row_col)["n_chars"]
    )
    overrides = {"text": text, "n_chars": n_chars}
    return deduplicated_df.select(
        *(
            overrides.get(name, col(original_row_col)[name]).alias(name)
            for name in columns
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows and return their chunks, with token ids, packed into sequences of 4,096 tokens.

    A null or empty text yields only the EOS token, and a very long one spans several sequences. Duplicate rows are
    packed separately, and extra columns are ignored.
    """
    set_default_arrow_batch_size(spark)
    return pack_documents(
        docs,
        vocabulary_path(PACKING_TOKENIZER),
        EOS_TOKEN_ID,
        memo_words=WORD_CACHE_SIZE,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks. Intermediate outputs are deleted."""
    docs = load_documents(spark, sf_dir)
    *intermediate_stages, (last_name, last_stage) = STAGES
    with scratch_folder(spark, "stages") as scratch_dir:
        for name, stage in intermediate_stages:
            docs = store(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
