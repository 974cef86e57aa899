"""Streaming jobs that replay stored data to completion. The same queries are used on live input directories."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, substring_index

from gridflow.operators import rollups
from gridflow.plans import sql_parts as sql
from gridflow.plans.rollups import DAILY_REGION_MIX_COLUMNS
from gridflow.schema import FIELDS, LABEL, READING_KEY, SUM_COLUMNS
from gridflow.sources.archive import (
    RESTORED_READ_OPTIONS,
    make_file_name_resolver,
    make_archive_file_order,
    restore_files,
)
from gridflow.sources.arrivals import FilePolicy
from gridflow.sources.chunks import CHUNK_ROWS
from gridflow.sources.delimited import read_raw, stream_readings
from gridflow.sources.tables import load_feed, load_lines, load_refresh
from gridflow.streaming import live
from gridflow.streaming.closing import DailyTotalsFinalizer
from gridflow.streaming.delivery import export_and_reconcile, monitor_while_exporting
from gridflow.streaming.monitor import RollupMonitor, RunningResult, SeparateRollups
from gridflow.streaming.replay import replay_archive, replay_table, stream_parquet
from gridflow.streaming.revisions import (
    CorrectedTotals,
    DistinctTotals,
    HourlyConsumption,
)
from gridflow.streaming.runner import AppendOnlyTable
from gridflow.streaming.supervision import BatchLog, supervise_queries
from gridflow.workspace import batched_listing, new_output_path, scratch_folder


def _run_streaming_aggregate(
    feed_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
) -> DataFrame:
    sink = RunningResult(
        feed_df.sparkSession,
        new_output_path(feed_df.sparkSession, aggregate_fn.__name__),
    )
    replay_table(
        feed_df, lambda stream_df: sink.start(aggregate_fn(stream_df)), columns
    )
    return sink.read()


def running_daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean consumption and reading count per day as a streaming aggregation."""
    return _run_streaming_aggregate(
        load_feed(spark, data_dir), rollups.daily_consumption, ["reading_date", LABEL]
    )


def running_daily_region_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reading count, consumption and generation by source per day and region as a streaming aggregation."""
    return _run_streaming_aggregate(
        load_feed(spark, data_dir),
        rollups.daily_region_mix,
        rollups.ROLLUP_INPUT_COLUMNS,
    )


def running_region_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total consumption and generation by source per region as a streaming aggregation."""
    return _run_streaming_aggregate(
        load_feed(spark, data_dir), rollups.region_mix, ["region", *SUM_COLUMNS]
    )


def running_grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total consumption and generation by source as a single-row streaming aggregation."""
    return _run_streaming_aggregate(
        load_feed(spark, data_dir), rollups.grand_totals, SUM_COLUMNS
    )


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's latest measured reading by event time. A late-arriving row never replaces a newer one."""
    return _run_streaming_aggregate(
        load_feed(spark, data_dir),
        live.latest_readings,
        ["row_id", *READING_KEY, *SUM_COLUMNS],
    )


LATEST_READINGS_SQL = f"""
WITH {sql.FEED_CTE}
SELECT region_code, ts, row_id, {sql.format_each(SUM_COLUMNS)}, count(*) OVER (PARTITION BY region_code) AS n_rows
FROM feed WHERE {sql.IS_MEASURED}
QUALIFY row_number() OVER (PARTITION BY region_code ORDER BY ts DESC, row_id DESC) = 1
"""


def monitor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain all four rollups of the source files with a single streaming query."""
    monitor = RollupMonitor(spark, new_output_path(spark, "monitor"))
    replay_archive(load_lines(spark, data_dir), monitor.watch)
    return monitor.read()


def monitor_files_separately(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the four rollups of the source files with four concurrent streaming queries."""
    monitors = SeparateRollups(spark, new_output_path(spark, "monitors"))
    replay_archive(load_lines(spark, data_dir), monitors.watch)
    return monitors.read()


FILE_ROLLUPS_SQL = f"""
WITH {sql.TYPED_RECORDS_CTE}
SELECT 'day_region' AS grain, reading_date, region, count(*) AS n_rows, avg(consumption_mw) AS avg_consumption_mw,
    {sql.TOTAL_AGGS}
FROM typed GROUP BY ALL
UNION ALL BY NAME SELECT 'day' AS grain, reading_date, count(*) AS n_rows, avg(consumption_mw) AS avg_consumption_mw
FROM typed GROUP BY ALL
UNION ALL BY NAME SELECT 'region' AS grain, region, {sql.TOTAL_AGGS} FROM typed GROUP BY ALL
UNION ALL BY NAME SELECT 'total' AS grain, {sql.TOTAL_AGGS} FROM typed
"""


def supervised_rollups(
    spark: SparkSession, data_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Supervise the four rollup queries, and report each one's input rows and final state size from the batch log."""
    output_dir = new_output_path(spark, "supervised")
    monitors = SeparateRollups(spark, output_dir)
    batch_log = BatchLog(spark, f"{output_dir}/batches")
    with scratch_folder(spark, "restored") as temp_dir, batched_listing(spark):
        restore_files(load_lines(spark, data_dir), f"{temp_dir}/files")
        stream_df = stream_readings(
            spark,
            f"{temp_dir}/files",
            FilePolicy(files_per_batch=files_per_batch),
            **RESTORED_READ_OPTIONS,
        )
        supervise_queries(
            spark, lambda: monitors.watch(stream_df, availableNow=True), batch_log.add
        )
    batches_by_grain = batch_log.read().groupBy(
        substring_index("query", "/", -1).alias("grain")
    )
    return batches_by_grain.agg(
        *rollups.sum_aggs(["n_input_rows"]),
        max_by("n_state_rows", "batch_id").alias("n_keys"),
    )


SUPERVISED_ROLLUPS_SQL = f"""
WITH records AS (SELECT count(*) AS n FROM feed_lines WHERE {sql.IS_RECORD})
SELECT grain, (FROM records) AS n_input_rows, count(*) AS n_keys FROM ({FILE_ROLLUPS_SQL})
WHERE EXISTS (FROM feed_lines) GROUP BY grain
"""


def live_snapshots(
    spark: SparkSession, data_dir: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return every snapshot of the four rollups published during the export, with its version in `snapshot`."""
    monitor = RollupMonitor(spark, new_output_path(spark, "monitor"), kept=None)
    lines_df = load_lines(spark, data_dir)
    with scratch_folder(spark, "restored") as temp_dir:
        restore_files(lines_df, f"{temp_dir}/files")
        records_df = read_raw(spark, f"{temp_dir}/files", **RESTORED_READ_OPTIONS)
        file_order = make_archive_file_order(lines_df)
        monitor_while_exporting(
            records_df,
            f"{temp_dir}/chunks",
            monitor,
            chunk_rows=chunk_rows,
            file_order=file_order,
        )
    snapshots_df = monitor.snapshots.read_all().withColumnRenamed("version", "snapshot")
    return snapshots_df.select("snapshot", *monitor.read().columns)


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records from the source files into a typed table with exactly-once semantics."""
    sink = AppendOnlyTable(spark, new_output_path(spark, "typed-records"))
    lines_df = load_lines(spark, data_dir)
    resolve_file_names = make_file_name_resolver(lines_df)
    replay_archive(
        lines_df,
        lambda stream_df: sink.start(
            resolve_file_names(stream_df).select("file_name", *FIELDS)
        ),
    )
    return sink.read()


TYPED_RECORDS_SQL = f"WITH {sql.TYPED_RECORDS_CTE} SELECT * FROM typed"


def export_and_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed as chunks, stream them back, and reconcile each region with the source."""
    return export_and_reconcile(
        load_feed(spark, data_dir), new_output_path(spark, "delivery")
    )


RECONCILED_REGIONS_SQL = f"""
SELECT nullif(region, '') AS region, count(*) AS n_exported, count(*) AS n_streamed, {sql.TOTAL_AGGS}
FROM feed_readings GROUP BY 1
"""


def totals_across_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily region totals with a query that processes the feed, stops, and restarts after the refresh arrives."""
    sink = RunningResult(spark, new_output_path(spark, "restarted"))
    with scratch_folder(spark, "inbox") as input_dir:
        for name, source_df in (
            ("feed", load_feed(spark, data_dir)),
            ("refresh", load_refresh(spark, data_dir)),
        ):
            input_df = source_df.select(*rollups.ROLLUP_INPUT_COLUMNS)
            input_df.write.parquet(f"{input_dir}/{name}")
            totals_df = rollups.daily_region_mix(stream_parquet(input_df, input_dir))
            sink.start(totals_df, availableNow=True).awaitTermination()
    return sink.read()


TOTALS_OF_BOTH_DOWNLOADS_SQL = f"""
SELECT {DAILY_REGION_MIX_COLUMNS} FROM (FROM feed_readings UNION ALL BY NAME FROM feed_refresh) GROUP BY ALL
"""


def distinct_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute region totals from the streamed feed after removing duplicate records."""
    totals = DistinctTotals(spark, new_output_path(spark, "distinct-totals"))
    replay_table(load_feed(spark, data_dir), totals.watch, FIELDS)
    return totals.table.read()


DISTINCT_TOTALS_SQL = f"""
SELECT region, count(*) AS n_records, {sql.TOTAL_AGGS}
FROM (SELECT DISTINCT {sql.ALL_FIELDS} FROM feed_readings) GROUP BY ALL
"""


def corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily region totals from the latest value per reading key, so corrections are not double-counted."""
    totals = CorrectedTotals(spark, new_output_path(spark, "corrected-totals"))
    replay_table(
        load_feed(spark, data_dir), totals.watch, ["row_id", *READING_KEY, LABEL]
    )
    return totals.read()


CORRECTED_TOTALS_SQL = f"""
SELECT reading_date, region_code, count(*) AS n_rows, count(*) FILTER (is_current) AS n_slots,
    (sum(consumption_mw) FILTER (is_current))::BIGINT AS total_consumption_mw,
    avg(consumption_mw) FILTER (is_current) AS avg_consumption_mw
FROM (SELECT *, row_id = max(row_id) OVER (PARTITION BY {sql.READING_KEY_LIST}) AS is_current FROM feed_readings)
WHERE {sql.HAS_READING_KEY} GROUP BY ALL
"""


def hourly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of consumption per region and clock hour, updating it when late data arrives."""
    hourly_table = HourlyConsumption(spark, new_output_path(spark, "hourly"))
    replay_table(load_feed(spark, data_dir), hourly_table.watch, [*READING_KEY, LABEL])
    return hourly_table.read()


HOURLY_CONSUMPTION_SQL = f"""
WITH {sql.FEED_CTE}
SELECT region_code, date_trunc('hour', ts) AS hour_start, count(*) AS n_rows,
    avg(consumption_mw) AS avg_consumption_mw, max(consumption_mw) AS max_consumption_mw
FROM feed WHERE {sql.HAS_REGION_AND_TS} GROUP BY ALL
"""


def finalize_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each region's final daily totals once, after a one-day grace period, tracking late rows separately."""
    finalizer = DailyTotalsFinalizer(spark, new_output_path(spark, "daily-close"))
    replay_table(
        load_feed(spark, data_dir), finalizer.watch, ["row_id", *READING_KEY, LABEL]
    )
    return finalizer.summary()
