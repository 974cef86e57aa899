"""Aggregate consumption and generation. All four rollups accept batch or streaming DataFrames.

Grouping keys are compared as exact strings, and null keys form their own group. Counts include rows with null
consumption, while sums and means ignore nulls. Sums add raw MW samples, so they do not represent energy.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    least,
    lit,
    sequence,
    when,
)

from gridflow.schema import LABEL, SUM_COLUMNS

TOTAL_COLUMNS = tuple(f"total_{name}" for name in SUM_COLUMNS)
ROLLUP_INPUT_COLUMNS = ("reading_date", "region", *SUM_COLUMNS)

_CUMULATIVE_COLUMNS = ("n_rows", *TOTAL_COLUMNS)


def totals() -> list[Column]:
    """Return sum aggregates for consumption and the seven generation mix columns."""
    return [
        expr(f"sum({name}) AS {total}")
        for name, total in zip(SUM_COLUMNS, TOTAL_COLUMNS)
    ]


def sum_aggs(columns: Sequence[str]) -> list[Column]:
    """Return sum aggregates that preserve the input column names, for merging partial aggregates."""
    return [expr(f"sum({name}) AS {name}") for name in columns]


def row_count(name: str = "n_rows") -> Column:
    return expr(f"count(*) AS {name}")


def mean_consumption() -> Column:
    return avg(LABEL).alias("avg_consumption_mw")


def daily_consumption(readings: DataFrame) -> DataFrame:
    return readings.groupBy("reading_date").agg(mean_consumption(), row_count())


def daily_region_mix(readings: DataFrame) -> DataFrame:
    consumption, *mix = totals()
    return readings.groupBy("reading_date", "region").agg(
        row_count(), consumption, mean_consumption(), *mix
    )


def region_mix(readings: DataFrame) -> DataFrame:
    return readings.groupBy("region").agg(*totals())


def grand_totals(readings: DataFrame) -> DataFrame:
    return readings.agg(*totals())


ROLLUPS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "day": daily_consumption,
    "day_region": daily_region_mix,
    "region": region_mix,
    "total": grand_totals,
}


def union_rollups(rollups: dict[str, DataFrame]) -> DataFrame:
    """Union the four rollups, labeling each in `grain` and filling missing columns with null."""
    labeled = (df.withColumn("grain", lit(grain)) for grain, df in rollups.items())
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled
    )
    return combined.select(
        "grain",
        "reading_date",
        "region",
        "n_rows",
        "avg_consumption_mw",
        *TOTAL_COLUMNS,
    )


def compute_partial_totals(readings: DataFrame) -> DataFrame:
    """Compute counts and sums per day and region, from which `stack_partials` derives all four rollups."""
    return readings.groupBy("reading_date", "region").agg(
        row_count(), count(LABEL).alias("n_values"), *totals()
    )


def stack_partials(partials: DataFrame) -> DataFrame:
    """Compute the `union_rollups` result for all four `ROLLUPS` in one aggregation, without rescanning the readings."""
    by_day = "grain IN ('day', 'day_region')"
    by_region = "grain IN ('region', 'day_region')"
    per_grain = (
        partials.withColumn("grain", explode(lit(list(ROLLUPS))))
        .withColumn("reading_date", expr(f"if({by_day}, reading_date, NULL)"))
        .withColumn("region", expr(f"if({by_region}, region, NULL)"))
    )
    # Emit the grand total row even when the input is empty.
    empty_total = partials.sparkSession.sql("SELECT 'total' AS grain")
    return (
        per_grain.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grain", "reading_date", "region")
        .agg(*sum_aggs(["n_rows", "n_values", *TOTAL_COLUMNS]))
        .selectExpr(
            "grain",
            "reading_date",
            "region",
            f"if({by_day}, n_rows, NULL) AS n_rows",
            f"if({by_day}, try_divide(total_consumption_mw, n_values), NULL) AS avg_consumption_mw",
            *(
                f"if(grain = 'day', NULL, {total}) AS {total}"
                for total in TOTAL_COLUMNS
            ),
        )
    )


def _add_running_totals(df: DataFrame, window: WindowSpec) -> DataFrame:
    return df.withColumns(
        {name: F.sum(name).over(window) for name in _CUMULATIVE_COLUMNS}
    )


def _forward_fill(
    df: DataFrame, position_column: str, window: WindowSpec, end: Column
) -> DataFrame:
    """Repeat each row for every position `_at` from its own up to, but excluding, the next row's position or `end`."""
    last_position = coalesce(lead(position_column).over(window), end) - 1
    return df.withColumn("_last", last_position).withColumn(
        "_at", explode(sequence(position_column, "_last"))
    )


def build_region_snapshots(
    chunked_readings: DataFrame, n_chunks: int, span: int = 4096
) -> DataFrame:
    """Return each region's running totals after every chunk, starting at the first chunk that contains the region.

    `chunked_readings` must have a `chunk_id` column. Each region gets one row per chunk, which is too many for a single
    task, so the window is partitioned into spans of `span` chunks, each seeded with the totals of the preceding spans.
    """
    chunk_totals = (
        chunked_readings.groupBy("region", "chunk_id")
        .agg(row_count(), *totals())
        .withColumns({"span": expr(f"chunk_id div {span}"), "n_new": col("n_rows")})
    )

    # Carry each region's running totals into the next span as an extra row at that span's first chunk.
    by_span = Window.partitionBy("region").orderBy("span")
    span_totals = _add_running_totals(
        chunk_totals.groupBy("region", "span").agg(*sum_aggs(_CUMULATIVE_COLUMNS)),
        by_span,
    )
    carryover = (
        _forward_fill(span_totals, "span", by_span, end=lit((n_chunks - 1) // span + 1))
        .withColumns(
            {
                "span": col("_at") + 1,
                "chunk_id": (col("_at") + 1) * span,
                "n_new": lit(0),
            }
        )
        .filter(col("chunk_id") < n_chunks)
    )
    increments = (
        chunk_totals.unionByName(carryover.select(chunk_totals.columns))
        .repartition("region", "span")
        .groupBy("region", "span", "chunk_id")
        .agg(*sum_aggs(["n_new", *_CUMULATIVE_COLUMNS]))
    )

    by_chunk = Window.partitionBy("region", "span").orderBy("chunk_id")
    span_end = least((col("span") + 1) * span, lit(n_chunks))
    return _forward_fill(
        _add_running_totals(increments, by_chunk), "chunk_id", by_chunk, span_end
    ).select(
        col("_at").alias("chunk_id"),
        "region",
        when(col("_at") == col("chunk_id"), col("n_new")).otherwise(0).alias("n_new"),
        *_CUMULATIVE_COLUMNS,
    )
