"""Exact multi-column medians and median imputation.

Rows are first aggregated to one count per distinct value, which parallelizes across values regardless of group
size. Spark's built-in `median` would hold all of a group's distinct values in a single task's memory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from gridflow.functions.numbers import double_literal
from gridflow.operators.columns import POSITION_COLUMN, cells, attach_column_names
from gridflow.operators.features import count_nulls
from gridflow.operators.ranking import KEY_RANGE_COL, KeyRanges
from gridflow.workspace import (
    checkpoint,
    lookup_table,
    new_output_path,
    scratch_folder,
    store,
)

MAX_SORTED_VALUES = 2_000_000


def value_counts(
    values_df: DataFrame, keys: Sequence[str], path: str | None = None
) -> DataFrame:
    """Count occurrences (`n`) of each non-null `value` per group, materializing the result at `path` or a new location."""
    counts_df = (
        values_df.filter(col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(count("*").alias("n"))
    )
    return store(
        counts_df, path or new_output_path(values_df.sparkSession, "value-counts")
    )


def _flag_median_rows(
    counts_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add each group's `n_values`, and an `is_middle` flag for the one or two rows that hold its middle values."""
    window = Window.partitionBy(*keys).orderBy(order_by)
    cumulative_count = F.sum("n").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_count = F.sum("n").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_middle = (2 * cumulative_count >= total_count) & (
        2 * (cumulative_count - col("n")) <= total_count
    )
    return counts_df.withColumns({"n_values": total_count, "is_middle": is_middle})


def _collapse_non_median_ranges(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse each value range that cannot contain a median into one row with the same total count."""
    ranged_df = (
        KeyRanges(counts_df, [*keys, "value"])
        .assign(counts_df)
        .withColumn("_part", struct(*keys, KEY_RANGE_COL))
    )
    range_counts_df = ranged_df.groupBy(*keys, KEY_RANGE_COL).agg(
        F.min("value").alias("value"), F.sum("n").alias("n")
    )
    range_counts_df = checkpoint(
        _flag_median_rows(range_counts_df, keys, KEY_RANGE_COL)
    )
    median_ranges_df = lookup_table(
        range_counts_df.filter("is_middle").select(
            struct(*keys, KEY_RANGE_COL).alias("_part")
        )
    )
    candidates_df = ranged_df.join(median_ranges_df, "_part", "left_semi")
    return candidates_df.select(counts_df.columns).union(
        range_counts_df.filter(~col("is_middle")).select(counts_df.columns)
    )


def compute_medians_from_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Compute `n_values` and `median` per group from `value_counts` output, averaging the middle pair for even counts.

    Each group's distinct values are sorted in a single task. If any group has more than `max_sorted_values`, the
    ranges that cannot contain a median are collapsed first.
    """
    if (
        counts_df.count() > max_sorted_values
        and not counts_df.groupBy(*keys)
        .count()
        .filter(col("count") > max_sorted_values)
        .isEmpty()
    ):
        counts_df = _collapse_non_median_ranges(counts_df, keys)
    median_rows_df = _flag_median_rows(counts_df, keys, "value").filter("is_middle")
    return median_rows_df.groupBy(*keys).agg(
        F.max("n_values").alias("n_values"),
        (F.min("value") / 2 + F.max("value") / 2).alias("median"),
    )


def compute_column_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_name`, `n_values` and `median` for each column. The median is null if the column has no values."""
    medians_df = compute_medians_from_counts(
        value_counts(cells(df, columns), [POSITION_COLUMN]), [POSITION_COLUMN]
    )
    return attach_column_names(medians_df, columns).fillna(0, "n_values")


def collect_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Collect the medians into a dict keyed by column name, as expected by `fill_nulls`."""
    with scratch_folder(df.sparkSession, "value-counts") as scratch_path:
        counts_df = value_counts(cells(df, columns), [POSITION_COLUMN], scratch_path)
        medians = {
            columns[row[POSITION_COLUMN]]: row["median"]
            for row in compute_medians_from_counts(
                counts_df, [POSITION_COLUMN]
            ).collect()
        }
    return {name: medians.get(name) for name in columns}


def impute_group_medians(
    df: DataFrame, columns: Sequence[str], group_key: str
) -> DataFrame:
    """Impute nulls with each column's median per `group_key`, and count each row's imputed values in `n_filled`.

    Rows with a null key, or whose group has no values, fall back to the column's global median.
    """
    with scratch_folder(df.sparkSession, "value-counts") as scratch_path:
        counts_df = value_counts(
            cells(df.filter(col(group_key).isNotNull()), columns, keep=[group_key]),
            [group_key, POSITION_COLUMN],
            scratch_path,
        )
        pivot_exprs = (
            expr(f"max(median) FILTER (WHERE {POSITION_COLUMN} = {i}) AS _{name}")
            for i, name in enumerate(columns)
        )
        group_medians_df = lookup_table(
            compute_medians_from_counts(counts_df, [group_key, POSITION_COLUMN])
            .groupBy(group_key)
            .agg(*pivot_exprs)
        )

    imputed_columns = {
        name: expr(f"coalesce({name}, _{name}, {double_literal(global_median)})")
        for name, global_median in collect_medians(df, columns).items()
        if global_median is not None
    }
    return (
        df.join(group_medians_df, group_key, "left")
        .withColumn("n_filled", count_nulls(list(imputed_columns)))
        .withColumns(imputed_columns)
        .select(*df.columns, "n_filled")
    )
