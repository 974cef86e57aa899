"""Helpers for multi-column statistics: unpivot to long format, aggregate by column position, then attach the names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, posexplode

POSITION_COLUMN = "_position"


def cells(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per cell, with the `keep` columns, its index in `columns` (`POSITION_COLUMN`) and its `value`."""
    return df.select(*keep, posexplode(array(*columns)).alias(POSITION_COLUMN, "value"))


def attach_column_names(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace `POSITION_COLUMN` with `column_name`. A column without statistics gets a row of nulls."""
    names_df = stats_df.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(list(columns))).alias(POSITION_COLUMN, "column_name")
    )
    return names_df.join(stats_df, POSITION_COLUMN, "left").drop(POSITION_COLUMN)
