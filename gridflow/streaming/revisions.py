"""Persisted aggregates that handle late, duplicate and corrected readings.

Each table commit is versioned by the ID of the batch that made it, so reprocessing a batch after a restart is
idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from gridflow.functions.timestamps import hour_start
from gridflow.operators.features import filter_valid_readings
from gridflow.operators.repeats import has_reading_key, latest_value_aggs, record_hash
from gridflow.operators.rollups import (
    TOTAL_COLUMNS,
    mean_consumption,
    row_count,
    sum_aggs,
    totals,
)
from gridflow.schema import LABEL, READING_KEY, SUM_COLUMNS
from gridflow.sources.current import DAILY_KEY, refresh_daily_aggregates
from gridflow.sources.stored import (
    RETAINED_VERSIONS,
    WRITE_VERSION_COL,
    BatchTable,
    KeyedTable,
)
from gridflow.streaming.runner import start_foreach_batch
from gridflow.workspace import cached


class HourlyConsumption:
    """Consumption per region and clock hour. A late row updates its hour, no matter how old that hour is."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/hours", ["region_code", "hour_start"], "hour_start"
        )
        self._folder = folder

    def watch(self, readings: DataFrame, **trigger) -> StreamingQuery:
        hourly_df = (
            filter_valid_readings(readings)
            .groupBy("region_code", hour_start(col("ts")).alias("hour_start"))
            .agg(
                row_count(),
                mean_consumption(),
                F.max(LABEL).alias("max_consumption_mw"),
            )
        )
        upsert = self.table.upsert
        return start_foreach_batch(
            hourly_df,
            self._folder,
            upsert,
            self.table,
            mode="update",
            large_state=True,
            **trigger,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(WRITE_VERSION_COL)


class DistinctTotals:
    """Totals per region over deduplicated records, no matter how far apart the duplicates arrive.

    A table stores the hash of every record seen, versioned by the ID of the batch it first appeared in. Duplicates
    within a batch are combined before the shuffle, so a heavily duplicated record does not cause skew.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = BatchTable(spark, f"{folder}/totals", RETAINED_VERSIONS)
        self._seen = KeyedTable(spark, f"{folder}/seen", ["digest"], "reading_date")
        self._folder = folder

    def watch(self, readings: DataFrame, **trigger) -> StreamingQuery:
        records = readings.select(
            record_hash().alias("digest"), "reading_date", "region", *SUM_COLUMNS
        )
        return start_foreach_batch(
            records, self._folder, self._add, self.table, **trigger
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._seen.last_version() < batch_id:
            with cached(batch_df.distinct()) as distinct_df:
                new_df = (
                    distinct_df.join(
                        self._seen.matching(distinct_df), "digest", "left_anti"
                    )
                    if batch_id
                    else distinct_df
                )
                self._seen.upsert(new_df, batch_id)
        totals_df = (
            self._seen.written_after(batch_id - 1)
            .groupBy("region")
            .agg(row_count("n_records"), *totals())
        )
        if batch_id > 0:
            totals_df = (
                totals_df.union(self.table.read())
                .groupBy("region")
                .agg(*sum_aggs(["n_records", *TOTAL_COLUMNS]))
            )
        self.table.write(totals_df, batch_id)


class CorrectedTotals:
    """Daily totals per region, using the row with the highest `row_id` per time slot regardless of arrival order.

    Applying a correction requires the value it replaces, so each slot's current value is stored too. A batch looks
    up and upserts only its own slots, and recomputes totals only for the affected days and regions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/days", DAILY_KEY, "reading_date")
        self._slots = KeyedTable(spark, f"{folder}/slots", READING_KEY, "reading_date")
        self._folder = folder

    def watch(self, readings: DataFrame, **trigger) -> StreamingQuery:
        updates_df = readings.filter(has_reading_key()).select(
            *READING_KEY, lit(1).cast("bigint").alias("n_rows"), "row_id", LABEL
        )
        return start_foreach_batch(
            updates_df, self._folder, self._merge, self.table, **trigger
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(WRITE_VERSION_COL)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._slots.last_version() < batch_id:
            combined_df = (
                batch_df.union(self._slots.matching(batch_df).drop(WRITE_VERSION_COL))
                if batch_id
                else batch_df
            )
            latest_aggs = [F.max("row_id").alias("row_id"), *latest_value_aggs([LABEL])]
            self._slots.upsert(
                combined_df.groupBy(*READING_KEY).agg(
                    *sum_aggs(["n_rows"]), *latest_aggs
                ),
                batch_id,
            )
        total = F.sum(LABEL).alias("total_consumption_mw")
        refresh_daily_aggregates(
            self.table,
            self._slots,
            *sum_aggs(["n_rows"]),
            row_count("n_slots"),
            total,
            mean_consumption(),
        )
