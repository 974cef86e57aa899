"""Tests for the size of Arrow batches sent to Python workers."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf

from gridflow.llm.workers import (
    BATCH_BYTES,
    BATCH_BYTES_CONF,
    set_default_arrow_batch_size,
)


def test_batch_size_is_limited_without_splitting_oversized_text(spark):
    session = spark.newSession()
    set_default_arrow_batch_size(session)

    def compute_lengths_and_offsets(texts: pa.Array) -> pa.Array:
        lengths = pc.binary_length(texts).cast(pa.int64())
        offsets = pc.subtract(pc.cumulative_sum(lengths), lengths)
        return pa.StructArray.from_arrays([lengths, offsets], ["own", "before"])

    texts_df = session.range(0, 100, 1, 1).selectExpr(
        f"repeat('a', if(id = 99, {2 * BATCH_BYTES}, 100000)) AS text"
    )
    sizes = [
        row[0]
        for row in texts_df.select(
            arrow_udf(compute_lengths_and_offsets, "own long, before long")("text")
        ).collect()
    ]
    assert [size.own for size in sizes] == [100_000] * 99 + [2 * BATCH_BYTES]
    assert BATCH_BYTES / 2 < max(size.before for size in sizes) <= BATCH_BYTES


def test_configured_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "32m")
    set_default_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONF) == "32m"
