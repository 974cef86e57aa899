"""The current-state table of readings, maintained by upserting downloads, and its daily totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from gridflow.operators.repeats import current_rows, has_reading_key
from gridflow.operators.rollups import row_count, totals
from gridflow.schema import READING_KEY
from gridflow.sources.stored import WRITE_VERSION_COL, KeyedTable
from gridflow.workspace import cached, store

DAILY_KEY = ("reading_date", "region_code")


class CurrentReadings:
    """A table with one row per reading key. Each merged download creates a new table version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/readings", READING_KEY, "reading_date"
        )
        self._spark = spark
        self._without_slot = f"{folder}/without_slot"

    def merge(self, download_df: DataFrame) -> int:
        """Upsert the download's latest row for each reading key, including null values. Return the new version.

        Rows with an incomplete key are quarantined, and nothing is deleted. An interrupted merge is not visible to
        readers and can be safely retried.
        """
        version = self.table.last_version() + 1
        store(
            download_df.filter(~has_reading_key()),
            f"{self._without_slot}/version={version}",
        )
        valid_df = download_df.filter(has_reading_key())
        incoming_df = current_rows(valid_df).select(download_df.drop("row_id").columns)
        if version:
            incoming_df = _add_merge_action(incoming_df, self.table.matching(valid_df))
        else:
            incoming_df = incoming_df.withColumn("action", lit("inserted"))
        self.table.upsert(incoming_df, version)
        return version

    def read(self) -> DataFrame:
        """Return the current rows with the latest merge's `action`: 'inserted', 'updated', 'unchanged' or 'kept'."""
        action = when(
            col(WRITE_VERSION_COL) == self.table.last_version(), col("action")
        ).otherwise("kept")
        return self.table.read().withColumn("action", action).drop(WRITE_VERSION_COL)

    def set_aside(self) -> DataFrame:
        """Return the rows quarantined for a missing region, date or time, with the `version` of their merge."""
        return self._spark.read.parquet(self._without_slot).filter(
            col("version") <= self.table.last_version()
        )


def _add_merge_action(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add each incoming row's merge `action`. Both sides are unique on the reading key, so the join has no key skew."""
    values = struct(*incoming_df.drop(*READING_KEY).columns)
    old_values = col("old")
    action = (
        when(old_values.isNull(), "inserted")
        .when(old_values == values, "unchanged")
        .otherwise("updated")
    )
    joined_df = incoming_df.join(
        existing_df.select(*READING_KEY, values.alias("old")), list(READING_KEY), "left"
    )
    return joined_df.select(*incoming_df.columns, action.alias("action"))


def refresh_daily_aggregates(
    daily_table: KeyedTable, source_table: KeyedTable, *aggregates: Column
) -> None:
    """Refresh `daily_table` to the version of `source_table`, recomputing only the changed (date, region) groups."""
    daily_version = daily_table.last_version()
    source_version = source_table.last_version()
    if daily_version >= source_version:
        return
    if daily_version < 0:
        daily_table.upsert(
            source_table.read().groupBy(*DAILY_KEY).agg(*aggregates), source_version
        )
        return
    with cached(
        source_table.written_after(daily_version).select(*DAILY_KEY).distinct()
    ) as changed_keys:
        daily_table.upsert(
            source_table.matching(changed_keys, DAILY_KEY)
            .groupBy(*DAILY_KEY)
            .agg(*aggregates),
            source_version,
        )


class DailyTotals:
    """Totals per day and region over `CurrentReadings`, so duplicates count once and corrections replace old values."""

    def __init__(self, readings: CurrentReadings, folder: str):
        self._readings = readings.table
        self.table = KeyedTable(readings.table.spark, folder, DAILY_KEY, "reading_date")

    def catch_up(self) -> None:
        """Recompute the (date, region) groups affected by merges since the last call. Other totals are not rewritten."""
        refresh_daily_aggregates(
            self.table,
            self._readings,
            row_count("n_slots"),
            *totals(),
            F.max(WRITE_VERSION_COL).alias("merged_in"),
        )

    def read(self) -> DataFrame:
        """Return the stored totals, with `refreshed` flagging those affected by the latest download."""
        is_refreshed = col("merged_in") == self.table.last_version()
        return (
            self.table.read()
            .withColumn("refreshed", is_refreshed)
            .drop("merged_in", WRITE_VERSION_COL)
        )
