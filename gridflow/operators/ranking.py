"""Global row ranking without a single-partition sort.

Rows are range-partitioned on the sort key using sampled pivots. The pivots are literals in the query plan, so range
assignment is deterministic across passes and task retries. Sampling only affects range balance, never the results.
"""

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from gridflow.functions.evaluation import evaluate_once

KEY_RANGE_COL = "_key_range"

_SORT_KEY_COL = "_key"
# At most 2^16 ranges of 16 sampled keys each, so the sample never exceeds about a million keys.
_MAX_DEPTH = 16
_SAMPLES_PER_RANGE = 16
_RANGES_PER_TASK = 8
_MIN_RANGE_ROWS = 64
_TARGET_RANGE_ROWS = 500_000
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def nulls_last(column_name: str) -> tuple[Column, Column]:
    """Return sort expressions that order a column with nulls last."""
    return col(column_name).isNull(), col(column_name)


class KeyRanges:
    """Range partitioner that splits an ascending sort key into contiguous ranges with roughly equal row counts."""

    def __init__(self, rows: DataFrame, order_by: Sequence[Column | str]):
        self.parts = [col(part) if isinstance(part, str) else part for part in order_by]
        self._key = struct(
            *(part.alias(f"part{index}") for index, part in enumerate(self.parts))
        )
        self._key_type = rows.select(self._key).schema[0].dataType
        self._pivots = self._sample_pivots(rows)

    def __len__(self) -> int:
        return len(self._pivots) + 1

    def _sample_pivots(self, rows: DataFrame) -> list[str]:
        n_rows = rows.count()
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        target_ranges = min(
            max(n_partitions * _RANGES_PER_TASK, n_rows // _TARGET_RANGE_ROWS),
            n_rows // _MIN_RANGE_ROWS,
        )
        if target_ranges < 2:
            return []
        n_ranges = 2 ** min(math.ceil(math.log2(target_ranges)), _MAX_DEPTH)
        sample_df = rows.sample(
            min(1.0, n_ranges * _SAMPLES_PER_RANGE / n_rows), seed=0
        )
        keys = col("keys")

        def get_pivot(index: Column) -> Column:
            return to_json(
                keys[(index.cast("bigint") * size(keys) / n_ranges).cast("int")],
                LOSSLESS_JSON_OPTIONS,
            )

        pivots = when(
            size(keys) > 0, transform(sequence(lit(1), lit(n_ranges - 1)), get_pivot)
        )
        return (
            sample_df.agg(sort_array(collect_list(self._key)).alias("keys"))
            .select(pivots)
            .first()[0]
            or []
        )

    def _literal(self, json_keys: Sequence[str]) -> Column:
        return from_json(
            lit(f"[{','.join(json_keys)}]"),
            ArrayType(self._key_type),
            LOSSLESS_JSON_OPTIONS,
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add `KEY_RANGE_COL` using a binary search over the pivots, unrolled into one projection per level."""
        rows = rows.withColumns({_SORT_KEY_COL: self._key, KEY_RANGE_COL: lit(0)})
        node_index = col(KEY_RANGE_COL)
        stride = len(self) // 2
        while stride:
            pivots = self._literal(self._pivots[stride - 1 :: 2 * stride])
            rows = rows.withColumn(
                KEY_RANGE_COL,
                node_index * 2
                + when(col(_SORT_KEY_COL) >= pivots[node_index], 1).otherwise(0),
            )
            stride //= 2
        return rows.drop(_SORT_KEY_COL).withColumn(
            KEY_RANGE_COL, evaluate_once(node_index)
        )

    def within(self, first_range: int, last_range: int) -> Column:
        """Return a predicate matching rows in ranges `first_range` to `last_range`, inclusive."""
        condition = lit(True)
        if first_range > 0:
            condition &= self._at_least(self._pivots[first_range - 1])
        if last_range < len(self._pivots):
            pivot = self._pivots[last_range]
            condition &= self.at_most(pivot) & (self._key != self._literal([pivot])[0])
        return condition

    def key_text(self) -> Column:
        """Serialize each row's sort key to the JSON format that `at_most` expects."""
        return to_json(self._key, LOSSLESS_JSON_OPTIONS)

    # Both bounds add a redundant predicate on the leading key column, which Parquet can push down to skip row groups.
    def at_most(self, json_key: str) -> Column:
        bound = self._literal([json_key])[0]
        leading_column = self.parts[0]
        return (leading_column.isNull() | (leading_column <= bound["part0"])) & (
            self._key <= bound
        )

    def _at_least(self, json_key: str) -> Column:
        bound = self._literal([json_key])[0]
        leading_column = self.parts[0]
        return (bound["part0"].isNull() | (leading_column >= bound["part0"])) & (
            self._key >= bound
        )


class Ranking:
    """Exact global ordering of a DataFrame by a unique sort key.

    Construction reads only the key columns and stores one count per range. The input is re-evaluated on each use,
    so it must be deterministic.
    """

    def __init__(self, rows: DataFrame, order_by: Sequence[Column | str]):
        self._rows = rows
        self._ranges = KeyRanges(rows, order_by)
        range_sizes = dict(
            self._ranges.assign(rows).groupBy(KEY_RANGE_COL).count().collect()
        )
        self._starts = list(
            accumulate(
                (range_sizes.get(index, 0) for index in range(len(self._ranges))),
                initial=0,
            )
        )
        self.n_rows = self._starts[-1]

    def numbered(
        self, output_column: str, start: int = 0, stop: int | None = None
    ) -> DataFrame:
        """Return the rows at positions [`start`, `stop`), with their zero-based position in `output_column`.

        Only the ranges that contain those positions are shuffled.
        """
        stop = self.n_rows if stop is None else min(stop, self.n_rows)
        if start >= stop:
            return self._rows.limit(0).withColumn(output_column, lit(0).cast("bigint"))
        range_filter = self._ranges.within(
            bisect_right(self._starts, start) - 1, bisect_left(self._starts, stop) - 1
        )
        range_offsets = from_json(lit(json.dumps(self._starts)), "array<bigint>")
        local_row_number = row_number().over(
            Window.partitionBy(KEY_RANGE_COL).orderBy(*self._ranges.parts)
        )
        return (
            self._ranges.assign(self._rows.filter(range_filter))
            .withColumn(
                output_column, range_offsets[col(KEY_RANGE_COL)] + local_row_number - 1
            )
            .drop(KEY_RANGE_COL)
            .filter(col(output_column).between(start, stop - 1))
        )

    def among_first(self, n: int) -> Column:
        """Return a predicate matching the first `n` rows. Finding the cutoff key only sorts a single range."""
        if n <= 0 or n >= self.n_rows:
            return lit(n > 0)
        cutoff_key = (
            self.numbered("_position", n - 1, n)
            .select(self._ranges.key_text())
            .collect()[0][0]
        )
        return self._ranges.at_most(cutoff_key)


def add_cumulative_offsets(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    size_column: str,
    output_column: str,
) -> DataFrame:
    """Add the exclusive prefix sum of `size_column`, ordered by a unique key. Scans the input several times."""
    ranges = KeyRanges(rows, order_by)
    ranged_df = ranges.assign(rows)
    range_totals = (
        dict(ranged_df.groupBy(KEY_RANGE_COL).sum(size_column).collect())
        if len(ranges) > 1
        else {}
    )
    range_offsets = list(
        accumulate(
            (range_totals.get(index, 0) for index in range(len(ranges))), initial=0
        )
    )
    local_offset = F.sum(size_column).over(
        Window.partitionBy(KEY_RANGE_COL).orderBy(*ranges.parts)
    ) - col(size_column)
    base_offset = from_json(lit(json.dumps(range_offsets)), "array<bigint>")[
        col(KEY_RANGE_COL)
    ]
    return ranged_df.withColumn(output_column, base_offset + local_offset).drop(
        KEY_RANGE_COL
    )


def filter_first_n_rows(
    rows: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows by a unique sort key, or all rows if there are fewer.

    Implemented as a filter, because `orderBy().limit(n)` would send `n` rows from every partition to a single task.
    """
    return rows.filter(Ranking(rows, order_by).among_first(n))
