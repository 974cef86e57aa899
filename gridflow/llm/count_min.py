"""A count-min sketch (Cormode and Muthukrishnan, 2005) for identifying digests that are guaranteed to be unique.

The sketch never underestimates, so an estimate of one guarantees uniqueness. Since that is the only supported query,
counters saturate at two and the final sketch stores a single bit per counter.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from gridflow.llm.batches import flatten_list_array
from gridflow.shipping import ship_package

SKETCH_DEPTH = 3
MAX_BYTES = 48 << 20

# Four counters per digest in each row give a false positive rate of about 1%.
_COUNTERS_PER_DIGEST = 4
_STRIPES_PER_ROW = 64


def _counter_indices(digests: pa.StructArray, width: int) -> np.ndarray:
    """Return each digest's flat counter index for every row of the sketch. `width` must be a power of two."""
    high, low = (field.fill_null(0).to_numpy() for field in digests.flatten())
    return np.stack(
        [
            row * width + ((high + row * low) & (width - 1))
            for row in range(SKETCH_DEPTH)
        ]
    )


class CountMinSketch:
    """A count-min sketch over a column of digests, each a struct of two uniformly distributed longs.

    Counter increments are shuffled by stripe (a contiguous range of counters) and summed one batch at a time. Only
    the final bitmap, at most `max_bytes`, is collected and broadcast. An undersized sketch produces more false
    positives, but never reports a duplicate as unique.
    """

    def __init__(self, df: DataFrame, digest_col: str, max_bytes: int = MAX_BYTES):
        ship_package(df.sparkSession)
        target_width = 2 ** math.ceil(
            math.log2(max(_COUNTERS_PER_DIGEST * df.count(), 8))
        )
        self.width = width = min(
            target_width, 2 ** int(math.log2(max(8 * max_bytes // SKETCH_DEPTH, 8)))
        )
        stripe_size = max(width // _STRIPES_PER_ROW, 8)

        def emit_increments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                indices, counts = np.unique(
                    _counter_indices(batch[0], width), return_counts=True
                )
                indices = np.repeat(indices, np.minimum(counts, 2))
                stripes, starts = np.unique(indices // stripe_size, return_index=True)
                offsets = np.append(starts, len(indices)).astype(np.int32)
                increments = pa.ListArray.from_arrays(
                    offsets, (indices % stripe_size).astype(np.int32)
                )
                yield pa.record_batch({"stripe": stripes, "raised": increments})

        def aggregate_stripe(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(stripe_size, np.int64)
            for batch in batches:
                np.add.at(counts, flatten_list_array(batch["raised"])[0], 1)
            yield pa.record_batch(
                {
                    "stripe": [key[0].as_py()],
                    "bits": [np.packbits(counts > 1).tobytes()],
                }
            )

        increments_df = df.select(digest_col).mapInArrow(
            emit_increments, "stripe long, raised array<int>"
        )
        bitmap = np.zeros(
            (SKETCH_DEPTH * width // stripe_size, stripe_size // 8), np.uint8
        )
        for stripe, bits in (
            increments_df.groupBy("stripe")
            .applyInArrow(aggregate_stripe, "stripe long, bits binary")
            .collect()
        ):
            bitmap[stripe] = np.frombuffer(bits, np.uint8)
        self._above_one = df.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def may_repeat(self, digest_col: Column | str) -> Column:
        """Return whether a digest's estimated count exceeds one. False guarantees that it occurred at most once."""
        bitmap, width = self._above_one, self.width

        def probe(digests: pa.Array) -> pa.Array:
            indices = _counter_indices(digests, width)
            return pa.array(
                (bitmap.value[indices >> 3] & (0x80 >> (indices & 7))).all(axis=0)
            )

        return arrow_udf(probe, "boolean")(digest_col)
