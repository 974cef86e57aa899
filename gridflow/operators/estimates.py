"""Single-pass approximate aggregations using mergeable sketches, whose size does not grow with the group size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    year,
)

from gridflow.functions.timestamps import minutes_between
from gridflow.operators.columns import POSITION_COLUMN, cells, attach_column_names
from gridflow.operators.features import filter_valid_readings
from gridflow.operators.rollups import row_count
from gridflow.schema import LABEL

# The relative rank error of an approximate quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000
# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14


def approx_column_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = RANK_ACCURACY
) -> DataFrame:
    """Return `column_name`, the exact `n_values` and `approx_median` (always an input value) for each column."""
    medians_df = (
        cells(df, columns)
        .groupBy(POSITION_COLUMN)
        .agg(
            count("value").alias("n_values"),
            percentile_approx("value", 0.5, accuracy).alias("approx_median"),
        )
    )
    return attach_column_names(medians_df, columns).fillna(0, "n_values")


def approx_load_quantiles(
    readings_df: DataFrame,
    percentiles: Sequence[int] = (5, 50, 95, 99),
    accuracy: int = RANK_ACCURACY,
) -> DataFrame:
    """Estimate the given consumption percentiles for each region."""
    load_quantiles = percentile_approx(
        col(LABEL).cast("double"),
        [percentile / 100 for percentile in percentiles],
        accuracy,
    )
    return (
        readings_df.dropna(subset=["region_code", LABEL])
        .groupBy("region_code")
        .agg(
            row_count("n_values"),
            map_from_arrays(lit(list(percentiles)), load_quantiles).alias("loads"),
        )
        .select(
            "region_code", "n_values", explode("loads").alias("percentile", "load_mw")
        )
        .select("region_code", "percentile", "n_values", "load_mw")
    )


def approx_distinct_times(readings_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct timestamps per region and year. A null `year` marks the region's overall total."""
    epoch_minutes = minutes_between(lit("1970-01-01").cast("timestamp_ntz"), col("ts"))
    yearly_df = (
        filter_valid_readings(readings_df)
        .groupBy("region_code", year("ts").alias("year"))
        .agg(row_count(), hll_sketch_agg(epoch_minutes, SKETCH_BITS).alias("times"))
    )
    return (
        yearly_df.withColumn("year", explode(array("year", lit(None))))
        .groupBy("region_code", "year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("times")).alias("approx_times"),
        )
    )
