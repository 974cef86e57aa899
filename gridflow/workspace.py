"""Where jobs keep intermediate data: the shared folder that the cluster names in `spark.checkpoint.dir`.

Nothing here lives on an executor's own disk, so losing an executor never loses a result whose lineage was cut.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, to_json
from pyspark.sql.types import StructType

from gridflow.sources.files import TemporaryFolder
from gridflow.sources.outputs import OutputFolder

MAX_BROADCAST_BYTES = 64 << 20


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is set, fall back to a temporary one in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="gridflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for output that must outlive the job because the job's result DataFrame reads from it."""
    return f"{get_checkpoint_folder(spark)}/gridflow/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """Return a context manager for a temporary folder that is deleted on exit."""
    return TemporaryFolder(spark, f"{get_checkpoint_folder(spark)}/gridflow", prefix)


def store(table: DataFrame, folder: str) -> DataFrame:
    """Write a table as Parquet, overwriting any previous output, and return a DataFrame that reads it back."""
    with OutputFolder(table.sparkSession, folder, "part-").writing() as write_path:
        table.write.mode("append").parquet(write_path)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def overwrite_partitioned_table(
    table: DataFrame, folder: str, partition_col: str
) -> None:
    """Write a table as Parquet partitioned by `partition_col`, replacing all existing partitions."""
    with OutputFolder(
        table.sparkSession, folder, f"{partition_col}="
    ).writing() as write_path:
        table.write.mode("append").partitionBy(partition_col).parquet(write_path)


def materialize(table: DataFrame, prefix: str) -> DataFrame:
    """Materialize a table of any size as Parquet in the shared folder."""
    return store(table, new_output_path(table.sparkSession, prefix))


def checkpoint(table: DataFrame) -> DataFrame:
    """Checkpoint a summary table to the shared folder. Starts faster than `materialize`, but is slower to read."""
    get_checkpoint_folder(table.sparkSession)
    return table.checkpoint()


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a table for the duration of a `with` block. Lost partitions are recomputed from lineage."""
    # Without this setting, small shuffle partitions are not coalesced in the cached plan.
    with session_settings(
        table.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def lookup_table(table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Checkpoint the smaller side of a join, and broadcast it if its size as JSON is at most `max_bytes`.

    Larger tables use a sort-merge join, where adaptive query execution splits the other side's skewed partitions.
    """
    checkpointed_df = checkpoint(table)
    n_bytes = (
        checkpointed_df.agg(F.sum(octet_length(to_json(F.struct("*"))))).first()[0] or 0
    )
    return (
        broadcast(checkpointed_df)
        if n_bytes <= max_bytes
        else checkpointed_df.hint("merge")
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without Python workers."""
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[position] for row in rows]
        for position, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Apply SQL settings inside a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core inside a `with` block. Spark defaults to one task per folder."""
    num_cores = spark.sparkContext.defaultParallelism
    return session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores}
    )
