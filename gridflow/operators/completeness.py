"""Null counts and completeness checks, including whether imputation can fill every missing value."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    expr,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from gridflow.operators.columns import POSITION_COLUMN, cells, attach_column_names
from gridflow.operators.observed import ObservedCounts
from gridflow.operators.rollups import row_count, sum_aggs


class IncompleteTableError(ValueError):
    """Raised when a table has missing values in required columns."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"Values are missing in: {', '.join(columns)}")
        self.columns = list(columns)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls in a single pass, returning `column_name`, `n_null` and the total `n_rows` for each column."""
    non_null_counts = expr(
        "map(" + ", ".join(f"'{name}', count(`{name}`)" for name in columns) + ")"
    )
    return (
        df.agg(row_count(), non_null_counts.alias("present"))
        .select("n_rows", explode("present").alias("column_name", "n_values"))
        .select(
            "column_name", (col("n_rows") - col("n_values")).alias("n_null"), "n_rows"
        )
    )


def observe_nulls(df: DataFrame, columns: Sequence[str]) -> ObservedCounts:
    """Attach per-column null counts as observed metrics, so a write computes them without an extra pass."""
    return ObservedCounts(
        df, **{name: expr(f"count(*) - count(`{name}`)") for name in columns}
    )


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count of each column that contains nulls."""
    return null_counts(df, columns).filter(col("n_null") > 0).drop("n_rows")


def null_total(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with `n_rows` and the total null count across the given columns."""
    return null_counts(df, columns).agg(
        F.max("n_rows").alias("n_rows"), F.sum("n_null").alias("n_null")
    )


def require_no_nulls(null_counts_by_column: Mapping[str, int]) -> None:
    """Raise `IncompleteTableError` listing any columns with a positive null count."""
    incomplete_columns = [
        name for name, count in null_counts_by_column.items() if count
    ]
    if incomplete_columns:
        raise IncompleteTableError(incomplete_columns)


def require_complete(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise `IncompleteTableError` listing any of the given columns that contain nulls."""
    require_no_nulls(dict(null_profile(df, columns).collect()))


def require_fillable(medians: Mapping[str, float | None]) -> None:
    """Raise `IncompleteTableError` listing any columns that have no median and so cannot be imputed."""
    empty_columns = [name for name, median in medians.items() if median is None]
    if empty_columns:
        raise IncompleteTableError(empty_columns)


def check_completeness(
    dfs_by_scope: Mapping[str, DataFrame],
    columns: Sequence[str],
    combined_scope: str = "all",
) -> DataFrame:
    """Check whether median imputation would fill every null in each DataFrame and in their union.

    Imputation only fails for all-null columns, so counts are enough and no median is computed.
    """
    counts_df = reduce(
        DataFrame.unionByName,
        (
            null_counts(df, columns).withColumn("scope", lit(scope))
            for scope, df in dfs_by_scope.items()
        ),
    )
    n_unfillable = when(col("n_null") == col("n_rows"), col("n_null")).otherwise(0)
    return (
        counts_df.withColumn("scope", explode(array("scope", lit(combined_scope))))
        .groupBy("scope", "column_name")
        .agg(*sum_aggs(["n_rows", "n_null"]))
        .withColumn("n_unfillable", n_unfillable)
        .groupBy("scope")
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.sum("n_null").alias("n_missing_before"),
            F.sum("n_unfillable").alias("n_missing_after"),
        )
        .withColumn("passed", col("n_missing_after") == 0)
    )


def measure_drift(
    history_df: DataFrame, feed_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare each numeric column's mean and null rate. `shift` is the change in mean, in historical standard deviations."""

    def summarize(df: DataFrame, prefix: str) -> DataFrame:
        return (
            cells(df, columns)
            .groupBy(POSITION_COLUMN)
            .agg(
                avg("value").alias(f"{prefix}_mean"),
                stddev_pop("value").alias(f"{prefix}_stddev"),
                (count_if(col("value").isNull()) / F.count("*")).alias(
                    f"{prefix}_missing_share"
                ),
            )
        )

    stats_df = summarize(history_df, "history").join(
        summarize(feed_df, "feed").drop("feed_stddev"), POSITION_COLUMN, "full"
    )
    mean_shift = try_divide(
        col("feed_mean") - col("history_mean"), col("history_stddev")
    )
    return attach_column_names(stats_df, columns).withColumn("shift", mean_shift)
