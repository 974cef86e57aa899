"""End-to-end pipelines that connect the file exporter to the streaming monitor."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from gridflow.operators.rollups import TOTAL_COLUMNS, row_count, sum_aggs, totals
from gridflow.sources.chunks import (
    CHUNK_ROWS,
    export_records_incrementally,
    export_unordered,
)
from gridflow.sources.delimited import ROUND_TRIP_READ_OPTIONS, stream_readings
from gridflow.sources.files import write_text_atomically, make_folder
from gridflow.streaming.monitor import RollupMonitor, RunningResult
from gridflow.workspace import batched_listing, store


class RowCountMismatchError(RuntimeError):
    """Raised when the streamed row count differs from the exported row count."""


def export_and_reconcile(
    readings: DataFrame, folder: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Export readings to a new `<folder>/chunks`, stream them back, and reconcile the row counts per region.

    Returns both counts with the streamed totals, and raises `RowCountMismatchError` if the counts differ. The files
    cannot distinguish an empty region name from null, so both are treated as null.
    """
    spark = readings.sparkSession
    chunks_dir = f"{folder}/chunks"
    export_unordered(readings, chunks_dir, chunk_rows)
    # Spark writes part files under a hidden folder and renames them when complete, so the stream sees no partial file.
    stream = stream_readings(spark, chunks_dir, **ROUND_TRIP_READ_OPTIONS)
    streaming_agg = stream.groupBy("region").agg(row_count("n_streamed"), *totals())
    monitor = RunningResult(spark, f"{folder}/monitor")
    with batched_listing(spark):
        monitor.start(streaming_agg, availableNow=True).awaitTermination()

    counts_df = readings.groupBy(nullif("region", lit("")).alias("region")).agg(
        row_count("n_exported")
    )
    streamed_df = (
        monitor.read()
        if monitor.snapshots.last_version() >= 0
        else spark.read.schema(streaming_agg.schema).parquet()
    )
    count_cols = ["n_exported", "n_streamed"]
    counts_df = (
        counts_df.unionByName(streamed_df, allowMissingColumns=True)
        .groupBy("region")
        .agg(*sum_aggs([*count_cols, *TOTAL_COLUMNS]))
    )
    reconciled_df = store(counts_df.fillna(0, count_cols), f"{folder}/reconciled")
    mismatch = reconciled_df.filter(col("n_exported") != col("n_streamed")).first()
    if mismatch:
        raise RowCountMismatchError(
            f"Region {mismatch['region']!r} had {mismatch['n_exported']} rows exported and "
            f"{mismatch['n_streamed']} streamed"
        )
    return reconciled_df


def monitor_while_exporting(
    records: DataFrame, folder: str, monitor: RollupMonitor, **export_options
) -> None:
    """Start the monitor on a new `folder`, export records from `read_raw` to it, and wait until all are processed.

    The exporter and monitor run concurrently without synchronization, so the number of snapshots varies between runs.
    """
    spark = records.sparkSession
    make_folder(spark, folder)
    with batched_listing(spark):
        query = monitor.watch(stream_readings(spark, folder, **ROUND_TRIP_READ_OPTIONS))
    try:
        if not export_records_incrementally(records, folder, **export_options):
            # Trigger a micro-batch with an empty file so that the grand total is still published.
            write_text_atomically(spark, folder, "empty", "")
        query.processAllAvailable()
    finally:
        query.stop()
