"""Holdout splitting and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

MAX_SAMPLE_ROWS = 1_000_000


def is_held_out(key_col: str = "doc_id", n_folds: int = 5) -> Column:
    """Return whether a key is in the holdout fold, which is excluded from training. Null keys return false."""
    return coalesce(
        crc32(col(key_col).cast("string").cast("binary")) % n_folds == 0, lit(False)
    )


def sample_training_docs(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    max_rows: int,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `key`, `text` and `label` (0 or 1) for the documents of the first `max_rows` labelled keys in hash order.

    Held-out keys, null keys and null labels are excluded. A key with multiple labels gets 1 if any label is nonzero.
    Documents are deduplicated by key, keeping the lexicographically smallest text.
    """
    if not 0 < max_rows <= MAX_SAMPLE_ROWS:
        raise ValueError(f"A sample has from 1 to {MAX_SAMPLE_ROWS} rows")
    eligible_df = labels_df.filter(
        col(key_col).isNotNull() & col(label_col).isNotNull() & ~is_held_out(key_col)
    )
    key_labels_df = eligible_df.groupBy(col(key_col).alias("key")).agg(
        F.max((col(label_col) != 0).cast("int")).alias("label")
    )
    sample_df = broadcast(key_labels_df.orderBy(xxhash64("key"), "key").limit(max_rows))
    joined_df = docs_df.select(
        col(key_col).alias("key"), coalesce(text_col, lit("")).alias("text")
    ).join(sample_df, "key")
    return joined_df.groupBy("key", "label").agg(F.min("text").alias("text"))
