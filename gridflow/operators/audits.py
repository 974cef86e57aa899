"""Data quality checks for the feed: timestamps, outages, late arrivals and energy balance."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    element_at,
    get,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from gridflow.functions.timestamps import is_clock_time, minutes_between, parse_date
from gridflow.operators.features import filter_measured_readings, filter_valid_readings
from gridflow.operators.ranking import KEY_RANGE_COL, KeyRanges
from gridflow.operators.rollups import row_count
from gridflow.schema import LABEL, MIX_COLUMNS

STEP_MINUTES = 15


def audit_timestamps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and regions per table and `verdict`, which flags missing or invalid times and `date_time_raw` mismatches."""
    date = col("reading_date")
    time = col("reading_time")
    raw_timestamp = col("date_time_raw")
    verdict = (
        when(date.isNull() | time.isNull(), "missing")
        .when(parse_date(date).isNull(), "bad_date")
        .when(~is_clock_time(time), "bad_time")
        .when(raw_timestamp.isNull(), "raw_missing")
        .when(~raw_timestamp.startswith(concat(date, lit("T"), time)), "raw_differs")
        .otherwise("ok")
    )
    verdict_dfs = (
        df.select(
            lit(name).alias("source_table"), verdict.alias("verdict"), "region_code"
        )
        for name, df in tables.items()
    )
    return (
        reduce(DataFrame.union, verdict_dfs)
        .groupBy("source_table", "verdict")
        .agg(row_count(), count_distinct("region_code").alias("n_regions"))
    )


def find_outages(readings_df: DataFrame, step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Return the gaps longer than `step_minutes` between consecutive consumption readings of each region.

    Intraday gaps are computed from each day's distinct timestamps (at most 1,440), so the window that compares a
    day with the region's previous day only processes one row per day.
    """

    def is_gap(interval):
        return (
            minutes_between(interval["last_seen"], interval["next_seen"]) > step_minutes
        )

    def make_interval(last_seen, next_seen):
        return struct(last_seen.alias("last_seen"), next_seen.alias("next_seen"))

    timestamps = col("times")
    daily_df = (
        filter_measured_readings(readings_df)
        .groupBy("region_code", col("ts").cast("date").alias("day"))
        .agg(sort_array(collect_set("ts")).alias("times"))
        .select(
            "region_code",
            timestamps[0].alias("first"),
            element_at(timestamps, -1).alias("last"),
            F.filter(
                transform(
                    timestamps, lambda ts, i: make_interval(get(timestamps, i - 1), ts)
                ),
                is_gap,
            ).alias("gaps"),
        )
    )
    overnight_interval = make_interval(
        lag("last").over(Window.partitionBy("region_code").orderBy("first")),
        col("first"),
    )
    gap_minutes = minutes_between(col("last_seen"), col("next_seen"))
    return (
        daily_df.withColumn("overnight", overnight_interval)
        .select("region_code", inline(array_append("gaps", col("overnight"))))
        .filter(gap_minutes > step_minutes)
        .withColumn("n_missing", ceil(gap_minutes / step_minutes) - 1)
    )


def summarize_late_arrivals(readings_df: DataFrame) -> DataFrame:
    """Count out-of-order readings per region and summarize their delay in minutes.

    Rows are range-partitioned by arrival order, so no task sorts a whole region. Each range's running maximum is
    seeded with the latest timestamp from the region's preceding ranges.
    """
    ranged_df = KeyRanges(readings_df, ["row_id"]).assign(
        filter_valid_readings(readings_df).select("region_code", "row_id", "ts")
    )
    partition_keys = ["region_code", KEY_RANGE_COL]
    preceding_window = (
        Window.partitionBy("region_code")
        .orderBy(KEY_RANGE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        ranged_df.groupBy(*partition_keys)
        .agg(F.max("ts").alias("ts"))
        .select(
            *partition_keys,
            F.max("ts").over(preceding_window).alias("ts"),
            lit(None).cast("bigint").alias("row_id")
        )
    )
    # Seed rows have a null row_id, so they sort first in their partition and are excluded from the counts.
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("row_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    delays_df = (
        ranged_df.unionByName(seed_df)
        .withColumn("newest", F.max("ts").over(running_window))
        .filter(col("row_id").isNotNull())
        .withColumn("delay", minutes_between(col("ts"), col("newest")))
    )
    is_late = col("delay") > 0
    return delays_df.groupBy("region_code").agg(
        row_count(),
        count_if(is_late).alias("n_late"),
        count_if(col("ts").cast("date") < col("newest").cast("date")).alias(
            "n_past_day"
        ),
        F.max("delay").alias("max_delay_minutes"),
        avg(when(is_late, col("delay"))).alias("avg_delay_minutes"),
    )


def audit_energy_balance(readings_df: DataFrame) -> DataFrame:
    """Reconcile consumption with generation plus exchange per day and region, reporting the row with the largest gap.

    Only rows with non-null consumption and exchange are checked. Null energy sources are treated as zero.
    """
    total_output = sum(
        coalesce(col(name).cast("bigint"), lit(0)) for name in MIX_COLUMNS
    )
    gap = col("gap")
    max_gap_row = F.min(when(gap.isNotNull(), struct(-gap, "row_id")))
    return (
        readings_df.withColumn(
            "gap", F.abs(col(LABEL).cast("bigint") - col("exchange_mw") - total_output)
        )
        .groupBy("reading_date", "region_code")
        .agg(
            row_count(),
            count(gap).alias("n_checked"),
            F.max(gap).alias("max_gap_mw"),
            avg(gap).alias("avg_gap_mw"),
            max_gap_row["row_id"].alias("worst_row_id"),
        )
    )
