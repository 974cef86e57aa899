"""Helpers for starting streaming queries.

Each query is named after its folder and stores its offsets and state in `<folder>/checkpoint`, next to its output,
so restarting it on the same folder resumes where it stopped. `trigger` takes the keyword arguments of
`DataStreamWriter.trigger`; if none are given, batches run as files arrive.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridflow.sources.stored import VersionedTable
from gridflow.workspace import is_local, session_settings

_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MAX_SMALL_STATE_PARTITIONS = 64


def _get_state_store_conf(spark: SparkSession, large_state: bool) -> dict[str, object]:
    """Return the state store settings for a stateful query.

    State that grows with the readings is kept off-heap in RocksDB; totals per day or region stay in memory.
    Every state partition commits files in every batch, so partitions are capped for small state and in local mode.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_local(spark):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    if not large_state:
        num_partitions = min(num_partitions, _MAX_SMALL_STATE_PARTITIONS)
    return {
        "spark.sql.shuffle.partitions": num_partitions,
        **(_ROCKSDB_CONF if large_state else {}),
    }


def _start_query(
    writer: DataStreamWriter, folder: str, trigger: dict
) -> StreamingQuery:
    writer = writer.queryName(folder).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    commit_table: VersionedTable,
    mode: str = "append",
    large_state: bool = False,
    **trigger,
) -> StreamingQuery:
    """Start a query that calls `process_batch(batch_df, batch_id)` for each batch not already committed.

    As its last step, `process_batch` must commit to `commit_table` with the batch ID as the version.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > commit_table.last_version():
            process_batch(batch_df, batch_id)
        else:
            # The batch must still be evaluated to advance the query's state.
            batch_df.write.format("noop").mode("overwrite").save()

    spark = stream_df.sparkSession
    with session_settings(
        spark, {} if mode == "append" else _get_state_store_conf(spark, large_state)
    ):
        return _start_query(
            stream_df.writeStream.outputMode(mode).foreachBatch(process_if_uncommitted),
            folder,
            trigger,
        )


class AppendOnlyTable:
    """A Parquet sink that appends each row of a stream exactly once, even across restarts."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def start(self, rows: DataFrame, **trigger) -> StreamingQuery:
        return _start_query(
            rows.writeStream.format("parquet").option("path", f"{self._folder}/rows"),
            self._folder,
            trigger,
        )

    def read(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/rows")
