"""Baseline for the forest model: predict a region's mean consumption for each hour of the day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, hour, lit

from gridflow.model.forecast import HOURS_PER_DAY
from gridflow.schema import LABEL
from gridflow.workspace import checkpoint, lookup_table


class HourlyMeans:
    """Mean consumption per region and hour, fitted on measured readings, with the overall mean as a fallback."""

    def __init__(self, measured_df: DataFrame):
        by_region_hour = measured_df.groupBy("region_code", hour("ts").alias("hour"))
        totals_df = checkpoint(
            by_region_hour.agg(F.sum(LABEL).alias("total"), count("*").alias("n"))
        )
        self._means = totals_df.select(
            "region_code", "hour", (col("total") / col("n")).alias("mean")
        )
        self._overall = lit(totals_df.agg(F.sum("total") / F.sum("n")).first()[0]).cast(
            "double"
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column based on `region_code` and `ts`. It is null if the training data was empty."""
        joined_df = df.withColumn("hour", hour("ts")).join(
            lookup_table(self._means), ["region_code", "hour"], "left"
        )
        return joined_df.select(
            *df.columns, coalesce("mean", self._overall).alias("prediction")
        )

    def forecast_days(self, days_df: DataFrame) -> DataFrame:
        """Add the sum of each day's 24 hourly predictions and the number that fell back to the overall mean."""
        region_totals_df = self._means.groupBy("region_code").agg(
            F.sum("mean").alias("known"), count("*").alias("n_known")
        )
        n_fallback = (HOURS_PER_DAY - coalesce("n_known", lit(0))).cast("int")
        return days_df.join(region_totals_df, "region_code", "left").select(
            *days_df.columns,
            (coalesce("known", lit(0.0)) + n_fallback * self._overall).alias(
                "total_prediction"
            ),
            n_fallback.alias("n_fallback_hours"),
        )
