"""Consumption and generation profiles by region, month, day of week and time of day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide

from gridflow.operators.audits import STEP_MINUTES
from gridflow.operators.features import (
    filter_measured_readings,
    filter_valid_readings,
    with_calendar,
)
from gridflow.operators.medians import compute_medians_from_counts, value_counts
from gridflow.operators.repeats import current_rows
from gridflow.operators.rollups import mean_consumption, row_count, totals
from gridflow.schema import LABEL, SUM_COLUMNS

# Pumping (a load) and exchange (imports and exports) are excluded because they are not generation.
ENERGY_SOURCES = ("thermal", "nuclear", "wind", "solar", "hydro", "bioenergy")

_MONTH_KEY = ("region_code", "year", "month")


def compute_monthly_mix_shares(readings_df: DataFrame) -> DataFrame:
    """Compute each energy source's total and its share of generation per region and month."""
    source_totals = [F.sum(f"{name}_mw").alias(name) for name in ENERGY_SOURCES]
    monthly_df = (
        with_calendar(filter_valid_readings(readings_df))
        .groupBy(*_MONTH_KEY)
        .agg(*source_totals)
    )
    total_output = sum(coalesce(name, lit(0)) for name in ENERGY_SOURCES)
    return (
        monthly_df.withColumn("output", total_output)
        .unpivot([*_MONTH_KEY, "output"], list(ENERGY_SOURCES), "source", "total_mw")
        .select(
            *_MONTH_KEY,
            "source",
            "total_mw",
            try_divide("total_mw", "output").alias("share"),
        )
    )


def compute_year_over_year(readings_df: DataFrame) -> DataFrame:
    """Compare each region's mean monthly consumption with the same month exactly one year earlier."""
    previous_year_window = (
        Window.partitionBy("region_code", "month").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        with_calendar(filter_measured_readings(readings_df))
        .groupBy(*_MONTH_KEY)
        .agg(row_count(), mean_consumption())
        .withColumn(
            "previous_avg_mw", F.max("avg_consumption_mw").over(previous_year_window)
        )
        .withColumn("ratio", try_divide("avg_consumption_mw", "previous_avg_mw"))
    )


def compute_weekly_profile(readings_df: DataFrame) -> DataFrame:
    """Compute the count, mean, exact median, min and max of consumption per region, day of week and hour."""
    keys = ["region_code", "day_of_week", "hour"]
    counts_df = value_counts(
        with_calendar(filter_measured_readings(readings_df)).withColumnRenamed(
            LABEL, "value"
        ),
        keys,
    )
    summary_df = counts_df.groupBy(*keys).agg(
        (F.sum(col("n") * col("value").cast("double")) / F.sum("n")).alias("avg_mw"),
        F.min("value").alias("min_mw"),
        F.max("value").alias("max_mw"),
    )
    return summary_df.join(compute_medians_from_counts(counts_df, keys), keys).select(
        *keys,
        col("n_values").alias("n_rows"),
        "avg_mw",
        col("median").alias("median_mw"),
        "min_mw",
        "max_mw",
    )


def _get_latest_measured_readings(readings_df: DataFrame) -> DataFrame:
    """Deduplicate measured readings by region and timestamp, keeping the last to arrive."""
    keys = ["region_code", "ts"]
    return current_rows(
        filter_measured_readings(readings_df).select(*keys, "row_id", *SUM_COLUMNS),
        keys,
    )


def compute_daily_energy(
    readings_df: DataFrame, step_minutes: int = STEP_MINUTES
) -> DataFrame:
    """Compute daily energy (MWh) and peak load per region. Each distinct timestamp covers one step; gaps are not filled."""
    peak_row = F.min(struct(-col(LABEL).cast("bigint"), "ts"))
    return (
        _get_latest_measured_readings(readings_df)
        .groupBy("region_code", col("ts").cast("date").alias("reading_day"))
        .agg(
            row_count("n_slots"),
            (F.sum(LABEL) * (step_minutes / 60)).alias("consumption_mwh"),
            F.max(LABEL).alias("peak_mw"),
            peak_row["ts"].alias("peak_ts"),
        )
    )


def compute_total_load_curve(readings_df: DataFrame) -> DataFrame:
    """Sum consumption and generation across regions for each timestamp, counting each region once."""
    return (
        _get_latest_measured_readings(readings_df)
        .groupBy("ts")
        .agg(row_count("n_regions"), *totals())
    )
