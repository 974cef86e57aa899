"""Resample downloads of the 15-minute feed to the 30-minute interval of the history tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    max_by,
    struct,
    substring,
    when,
)

from gridflow.operators.features import to_numeric_table
from gridflow.operators.rollups import row_count, sum_aggs
from gridflow.schema import MEASURES, READING_KEY


def resample_half_hourly(downloads: Sequence[DataFrame]) -> DataFrame:
    """Average every measure per region and half hour. `downloads` must be ordered oldest first.

    Rows are first deduplicated by region and time, keeping the last row of the latest download that contains the key,
    even if its measures are null. Averages ignore nulls and gaps are not filled. `n_readings` and `n_rows` count a
    half hour's rows after and before deduplication, respectively. Rows without a region or a valid timestamp are
    counted in one extra row with a null key.
    """
    has_valid_key = col("region_code").isNotNull() & col("ts").isNotNull()
    key_struct = when(has_valid_key, struct(*READING_KEY)).alias("slot")
    readings = reduce(
        DataFrame.union,
        (
            to_numeric_table(
                df, keep=[key_struct, lit(index).alias("download"), "row_id", "region"]
            )
            for index, df in enumerate(downloads)
        ),
    ).select("slot.*", "download", "row_id", "region", *MEASURES)
    latest = max_by(struct("region", *MEASURES), struct("download", "row_id")).alias(
        "last"
    )
    deduplicated = (
        readings.groupBy(*READING_KEY)
        .agg(row_count(), latest)
        .select(*READING_KEY, "n_rows", "last.*")
    )

    bucket_minute = when(substring("reading_time", 4, 2) < "30", "00").otherwise("30")
    bucketed = deduplicated.withColumn(
        "reading_time", concat(substring("reading_time", 1, 3), bucket_minute)
    )
    mean_aggs = (expr(f"avg({name}) AS {name}") for name in MEASURES)
    count_aggs = row_count("n_readings"), *sum_aggs(["n_rows"])
    return bucketed.groupBy(*READING_KEY).agg(
        F.max("region").alias("region"), *mean_aggs, *count_aggs
    )
