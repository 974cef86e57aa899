"""Row numbering within ordered groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lead, lit, row_number

from gridflow.operators.ranking import KEY_RANGE_COL, KeyRanges
from gridflow.workspace import checkpoint

RANGE_COLUMN = KEY_RANGE_COL


def with_group_positions(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    tiebreakers: Sequence[str] = (),
) -> tuple[DataFrame, WindowSpec]:
    """Add `place` (the zero-based position in the group) and `is_last`. Also return the window per group and range.

    The input is range-partitioned evenly by `group_col` and `order_by`, with the range ID in `RANGE_COLUMN`. `is_cut`
    flags the rows of groups that span multiple ranges. Each range contains at most two such groups, so their per-range
    aggregates are small enough to broadcast. `tiebreakers` order otherwise equal rows but do not affect the range
    boundaries. Scans the input multiple times.
    """
    ranged = KeyRanges(df, [group_col, *order_by]).assign(df)
    range_counts = ranged.groupBy(group_col, RANGE_COLUMN).count()
    group_window = Window.partitionBy(group_col).orderBy(RANGE_COLUMN)
    rows_before = F.sum("count").over(group_window) - col("count")
    has_next_range = lead("count").over(group_window).isNotNull()
    range_offsets = range_counts.select(
        group_col,
        RANGE_COLUMN,
        rows_before.alias("_before"),
        has_next_range.alias("_continues"),
    )
    joined = ranged.join(
        broadcast(checkpoint(range_offsets.filter("_before > 0 OR _continues"))),
        [group_col, RANGE_COLUMN],
        "left",
    )

    range_window = Window.partitionBy(group_col, RANGE_COLUMN).orderBy(
        *order_by, *tiebreakers
    )
    position_cols = {
        "place": coalesce("_before", lit(0)) + row_number().over(range_window) - 1,
        "is_last": lead(RANGE_COLUMN).over(range_window).isNull()
        & ~coalesce("_continues", lit(False)),
        "is_cut": col("_before").isNotNull(),
    }
    return joined.withColumns(position_cols).drop("_before", "_continues"), range_window
