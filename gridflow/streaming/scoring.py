"""Apply medians and models fitted on historical data to streaming readings. Static DataFrames work too."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridflow.model.forest import ConsumptionModel
from gridflow.operators.features import count_nulls, fill_nulls, to_numeric_table
from gridflow.schema import FEATURES, LABEL, MEASURES, READING_KEY

SCORING_INPUT_COLUMNS = ("row_id", *READING_KEY, *MEASURES)


def build_features(
    readings: DataFrame, medians: Mapping[str, float | None]
) -> DataFrame:
    """Return each reading's features with nulls imputed from `medians`, and the original null count as `n_missing`."""
    features = to_numeric_table(readings, keep=["row_id", "ts"]).drop(LABEL)
    return fill_nulls(features.withColumn("n_missing", count_nulls(FEATURES)), medians)


def score_readings(readings: DataFrame, model: ConsumptionModel) -> DataFrame:
    """Return each reading's predicted consumption and its `residual` (reported minus predicted)."""
    scored = model.predict(
        to_numeric_table(readings, keep=["row_id", col(LABEL).alias("reported")])
    )
    residual = col("reported") - col("prediction")
    return scored.select(
        "row_id", col("reported").alias(LABEL), "prediction", residual.alias("residual")
    )
