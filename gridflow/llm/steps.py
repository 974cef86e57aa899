"""Helpers for multi-pass operators: materializing intermediate results and identifying rows across passes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from gridflow.llm.batches import to_utf8_bytes
from gridflow.workspace import scratch_folder, session_settings, store

Materializer = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    # Optimize skewed joins even if doing so adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each step's output is in shared storage, so its shuffle files can be deleted as soon as the write completes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def steps(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to shared storage and reads it back, valid within the `with` block.

    This truncates lineage in a way that tolerates executor loss. It is also used to materialize an aggregate before
    joining it back to its source rows, because Spark only optimizes a skewed join if both sides are freshly shuffled.
    """
    step_ids = count()
    with scratch_folder(spark, purpose) as folder, session_settings(
        spark, _STEP_SETTINGS
    ):
        yield lambda df: store(df, f"{folder}/{next(step_ids)}")


def row_sort_key(key: str, text: str) -> Column:
    """Return a sort key that orders rows by integer key, nulls last, and breaks ties by a hash of the text."""
    numeric_key = coalesce(col(key).cast("long"), lit(2**63 - 1))
    # Match the type of a materialized sort key. Otherwise a join would add an implicit cast and reshuffle the rows.
    return struct(numeric_key, xxhash64(to_utf8_bytes(text))).cast(
        "struct<number: long, tag: long>"
    )
