"""Finalization of daily totals, which limits a long-running monitor's state to a few days."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when
from pyspark.sql.streaming import StreamingQuery

from gridflow.operators.features import filter_valid_readings
from gridflow.operators.rollups import row_count, sum_aggs
from gridflow.schema import LABEL
from gridflow.sources.stored import RETAINED_VERSIONS, BatchTable
from gridflow.streaming.runner import start_foreach_batch
from gridflow.workspace import cached

_DAILY_KEY = ("region_code", "reading_day")
_SUM_COLUMNS = ("n_rows", "total_consumption_mw")


class DailyTotalsFinalizer:
    """Closes a day after a micro-batch contains a reading, from any region, at least `grace_days` past the day's end.

    Each day's final totals are written once to `closed`, and rows that arrive afterwards go to `late`. The latest
    version of `open` is the only aggregation state. A watermark is not used because it would drop the late rows.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = 1):
        self.open = BatchTable(spark, f"{folder}/open", RETAINED_VERSIONS)
        self.closed = BatchTable(spark, f"{folder}/closed")
        self.late = BatchTable(spark, f"{folder}/late")
        self._folder = folder
        self._grace_days = grace_days

    def watch(self, readings: DataFrame, **trigger) -> StreamingQuery:
        valid_df = filter_valid_readings(readings).withColumn(
            "reading_day", col("ts").cast("date")
        )
        return start_foreach_batch(
            valid_df, self._folder, self._advance, self.open, **trigger
        )

    def _is_closed(self, latest_day: date | None) -> Column:
        """Return whether `reading_day` is closed, given the latest day seen. The latest day itself is always open."""
        return (
            lit(False)
            if latest_day is None
            else datediff(lit(latest_day), "reading_day") > self._grace_days
        )

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_state = self.open.read() if batch_id > 0 else None
        is_late = self._is_closed(_get_latest_day(previous_state))
        daily_totals = _aggregate_daily_totals(batch_df.filter(~is_late))
        if previous_state is not None:
            daily_totals = (
                daily_totals.union(previous_state)
                .groupBy(*_DAILY_KEY)
                .agg(*sum_aggs(_SUM_COLUMNS))
            )
        with cached(daily_totals):
            should_close = self._is_closed(_get_latest_day(daily_totals))
            for table, df in (
                (self.late, batch_df.filter(is_late)),
                (self.closed, daily_totals.filter(should_close)),
            ):
                if table.last_version() < batch_id:
                    table.write(df, batch_id)
            self.open.write(daily_totals.filter(~should_close), batch_id)

    def summary(self) -> DataFrame:
        """Return totals per region and day, including late data, with separate on-time and late row counts."""
        version = self.open.last_version()
        closed_df, late_df = (
            table.read_all().filter(col("version") <= version)
            for table in (self.closed, self.late)
        )

        def add_status_flags(
            df: DataFrame, is_closed: bool, is_late: bool
        ) -> DataFrame:
            return df.select(
                *_DAILY_KEY,
                *_SUM_COLUMNS,
                lit(is_closed).alias("is_closed"),
                lit(is_late).alias("is_late"),
            )

        combined_df = (
            add_status_flags(self.open.read(version), is_closed=False, is_late=False)
            .union(add_status_flags(closed_df, is_closed=True, is_late=False))
            .union(
                add_status_flags(
                    _aggregate_daily_totals(late_df), is_closed=True, is_late=True
                )
            )
        )
        return combined_df.groupBy(*_DAILY_KEY, "is_closed").agg(
            *sum_aggs(_SUM_COLUMNS),
            F.sum(when(col("is_late"), 0).otherwise(col("n_rows"))).alias("n_on_time"),
            F.sum(when(col("is_late"), col("n_rows")).otherwise(0)).alias("n_late"),
        )


def _aggregate_daily_totals(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*_DAILY_KEY).agg(
        row_count(), F.sum(LABEL).alias("total_consumption_mw")
    )


def _get_latest_day(daily_totals: DataFrame | None) -> date | None:
    return (
        None
        if daily_totals is None
        else daily_totals.agg(F.max("reading_day")).first()[0]
    )
