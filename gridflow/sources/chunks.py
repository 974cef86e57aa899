"""Export readings as delimited files partitioned into numbered chunks (`chunk_id=0`, `chunk_id=1`, ...).

In an ordered export, only the last chunk can be partial and no chunk is empty. The 30 source fields come first,
followed by `row_id` if present, so any export can be read with the plain 30-field schema.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from gridflow.operators.observed import ObservedCounts
from gridflow.operators.ranking import Ranking
from gridflow.operators.repeats import deduplicate_records
from gridflow.operators.rollups import row_count
from gridflow.schema import FIELDS, TABLE_TYPES
from gridflow.sources.delimited import (
    LINEAGE_COLUMNS,
    FileOrder,
    in_path_order,
    add_scan_row_numbers,
    read_delimited,
    stable_splits,
    write_delimited,
    overwrite_partitions,
)
from gridflow.sources.files import CommitLog, list_visible_names
from gridflow.workspace import checkpoint, scratch_folder, session_settings, store

CHUNK_ROWS = 50_000
RAW_EXPORT_TYPES = dict.fromkeys(FIELDS, "string")
FEED_EXPORT_TYPES = {**TABLE_TYPES, "row_id": "bigint"}

_ROW_NUMBER_COL = "_number"
_MIN_CHUNKS_PER_COMMIT = 200
_MAX_COMMITS = 16
# Chunks are already contiguous within each task, so skip the sort Spark would add before a partitioned write.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 64}


def count_chunks(n_rows: int, chunk_rows: int = CHUNK_ROWS) -> int:
    if chunk_rows < 1:
        raise ValueError("A chunk must hold at least one row")
    return -(-n_rows // chunk_rows)


def build_chunk_plan(rows: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Return a single-row summary of the export size: `n_rows`, `n_chunks` and `last_chunk_rows`."""
    return rows.agg(row_count()).withColumns(
        {
            "n_chunks": expr(f"(n_rows + {chunk_rows - 1}) div {chunk_rows}"),
            "last_chunk_rows": when(
                col("n_rows") > 0, (col("n_rows") - 1) % chunk_rows + 1
            ).otherwise(0),
        }
    )


def _add_chunk_position(numbered_df: DataFrame, chunk_rows: int) -> DataFrame:
    chunk_cols = {
        "chunk_id": expr(f"{_ROW_NUMBER_COL} div {chunk_rows}"),
        "position": (col(_ROW_NUMBER_COL) % chunk_rows).cast("int"),
    }
    return numbered_df.withColumns(chunk_cols).drop(_ROW_NUMBER_COL)


def assign_chunks(
    ranking: Ranking,
    chunk_rows: int = CHUNK_ROWS,
    first: int = 0,
    end: int | None = None,
) -> DataFrame:
    """Return the ranked rows in chunks [`first`, `end`), with their `chunk_id` and `position` within the chunk."""
    end = count_chunks(ranking.n_rows, chunk_rows) if end is None else end
    return _add_chunk_position(
        ranking.numbered(_ROW_NUMBER_COL, first * chunk_rows, end * chunk_rows),
        chunk_rows,
    )


def _select_export_columns(chunked: DataFrame) -> DataFrame:
    return chunked.select(
        *(name for name in FEED_EXPORT_TYPES if name in chunked.columns), "chunk_id"
    )


def _sort_for_export(chunked: DataFrame) -> DataFrame:
    return _select_export_columns(chunked.sortWithinPartitions("chunk_id", "position"))


def _write(chunked: DataFrame, folder: str) -> None:
    """Write the given chunks, leaving the other chunks in `folder` untouched."""
    overwrite_partitions(_sort_for_export(chunked), folder, "chunk_id")


def assign_chunks_within_partitions(
    readings: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add `chunk_id` by splitting each existing partition into chunks. IDs are not consecutive and imply no order."""
    partition_base = f"shiftleft(shiftright({_ROW_NUMBER_COL}, 33), 33)"
    row_offset = f"({_ROW_NUMBER_COL} % shiftleft(1L, 33))"
    numbered_df = readings.withColumn(_ROW_NUMBER_COL, monotonically_increasing_id())
    return numbered_df.withColumn(
        "chunk_id", expr(f"{partition_base} + {row_offset} div {chunk_rows}")
    ).drop(_ROW_NUMBER_COL)


def export_unordered(
    readings: DataFrame, folder: str, chunk_rows: int = CHUNK_ROWS
) -> None:
    """Overwrite the export in `folder` with chunks of at most `chunk_rows` rows, in one pass with no shuffle or sort."""
    with session_settings(readings.sparkSession, _UNSORTED_WRITE_CONF):
        write_delimited(
            _select_export_columns(
                assign_chunks_within_partitions(readings, chunk_rows)
            ),
            folder,
            "chunk_id",
        )


def export_table(
    readings: DataFrame,
    folder: str,
    order_by: Sequence[Column | str] = ("row_id",),
    chunk_rows: int = CHUNK_ROWS,
    distinct: bool = False,
) -> int:
    """Overwrite the export in `folder` with the readings sorted by the unique key `order_by`. Return the row count.

    With `distinct`, records are deduplicated and each keeps its first `row_id`.
    """
    if distinct:
        with scratch_folder(readings.sparkSession, "distinct") as staging_dir:
            return export_table(
                store(deduplicate_records(readings), staging_dir),
                folder,
                order_by,
                chunk_rows,
            )
    ranking = Ranking(readings, order_by)
    write_delimited(
        _sort_for_export(assign_chunks(ranking, chunk_rows)), folder, "chunk_id"
    )
    return ranking.n_rows


def export_records(
    records: DataFrame,
    folder: str,
    chunk_rows: int = CHUNK_ROWS,
    file_order: FileOrder = in_path_order,
    distinct: bool = False,
) -> None:
    """Overwrite the export in `folder` with records from `read_raw`, in file order.

    Records are not shuffled unless `distinct` is set, which keeps only the first occurrence of each.
    """
    with stable_splits(records.sparkSession):
        numbered_df = add_scan_row_numbers(records, _ROW_NUMBER_COL, file_order)
        if distinct:
            with scratch_folder(records.sparkSession, "distinct") as staging_dir:
                deduped_df = store(
                    deduplicate_records(
                        numbered_df.withColumnRenamed(_ROW_NUMBER_COL, "arrival"),
                        "arrival",
                    ),
                    staging_dir,
                )
                export_table(deduped_df, folder, ["arrival"], chunk_rows)
        else:
            write_delimited(
                _sort_for_export(_add_chunk_position(numbered_df, chunk_rows)),
                folder,
                "chunk_id",
            )


def _commit_batch_id(max_chunks: int) -> Column:
    """Map `chunk_id` to its commit batch. Batch sizes double (1, 2, 4, ...) and are capped at `max_chunks` chunks."""
    n_doubling_batches = max_chunks.bit_length()
    first_capped_chunk = 2**n_doubling_batches - 1
    capped_batch_id = (
        f"{n_doubling_batches} + (chunk_id - {first_capped_chunk}) div {max_chunks}"
    )
    return expr(
        f"if(chunk_id < {first_capped_chunk}, length(bin(chunk_id + 1)) - 1, {capped_batch_id})"
    )


def export_records_incrementally(
    records: DataFrame,
    folder: str,
    chunk_rows: int = CHUNK_ROWS,
    file_order: FileOrder = in_path_order,
    max_chunks_per_commit: int = 1024,
) -> int:
    """Export like `export_records`, but to a new folder that a stream may be reading. Return the number of chunks.

    Chunks are committed in order, one batch per Spark job. The first batch is a single chunk so that readers can
    start early, and the batch size then doubles up to `max_chunks_per_commit`. The numbered records are staged in
    one partition per batch, so each commit lists and reads only its own files, regardless of the number of batches.
    """
    spark = records.sparkSession
    if min(chunk_rows, max_chunks_per_commit) < 1:
        raise ValueError(
            "A chunk must hold at least one row, and a commit at least one chunk"
        )
    if any(list_visible_names(spark, folder)):
        raise FileExistsError(f"{folder} is not empty")
    with scratch_folder(spark, "numbered") as staging_dir:
        with stable_splits(spark), session_settings(spark, _UNSORTED_WRITE_CONF):
            chunked = _add_chunk_position(
                add_scan_row_numbers(records, _ROW_NUMBER_COL, file_order), chunk_rows
            ).drop(*LINEAGE_COLUMNS)
            batched_df = chunked.withColumn(
                "commit", _commit_batch_id(max_chunks_per_commit)
            )
            observed = ObservedCounts(
                batched_df,
                n_chunks=F.max("chunk_id") + 1,
                n_commits=F.max("commit") + 1,
            )
            observed.rows.write.mode("append").partitionBy("commit").parquet(
                staging_dir
            )
        counts = observed.values()
        for batch_id in range(counts["n_commits"]):
            _write(
                spark.read.schema(chunked.schema).parquet(
                    f"{staging_dir}/commit={batch_id}"
                ),
                folder,
            )
    return counts["n_chunks"]


def read_chunks(
    spark: SparkSession,
    folder: str,
    layout: Mapping[str, str] = FEED_EXPORT_TYPES,
    **options,
) -> DataFrame:
    """Read an export, including its `chunk_id` partition column."""
    df = read_delimited(spark, folder, layout, **options)
    # An empty export has no partition folders, so partition discovery does not add the column.
    chunk_id = col("chunk_id") if "chunk_id" in df.columns else lit(None)
    return df.withColumn("chunk_id", chunk_id.cast("bigint"))


def add_remaining_count(chunk_counts: DataFrame) -> DataFrame:
    """Add `n_remaining`, the number of rows in later chunks, to a DataFrame of `n_rows` per `chunk_id`.

    All chunks except the last are the same size, so no running sum is needed.
    """
    checkpointed_df = checkpoint(chunk_counts)
    total_rows, full_chunk_rows = checkpointed_df.agg(
        F.sum("n_rows"), F.max("n_rows")
    ).first()
    return checkpointed_df.withColumn(
        "n_remaining",
        (total_rows or 0) - col("chunk_id") * (full_chunk_rows or 0) - col("n_rows"),
    )


@dataclass(frozen=True)
class ResumableExport:
    """An export in `row_id` order that can be interrupted at any point and resumed.

    Chunks are written in order, many per Spark job, and the folder's commit log records a high-water mark after each
    job. Chunks past the mark are treated as incomplete regardless of their contents and are overwritten. Chunks before
    it are never reread or rewritten. The log also stores a digest of the `row_id` values to reject different input.
    """

    spark: SparkSession
    folder: str
    chunk_rows: int = CHUNK_ROWS

    def run(self, readings: DataFrame, until_chunk: int | None = None) -> int:
        """Write the missing chunks, stopping before `until_chunk` if given. Return the number of chunks written."""
        commit_log = CommitLog(self.spark, self.folder)
        if commit_log.last_number() < 0 and any(
            list_visible_names(self.spark, self.folder)
        ):
            raise FileExistsError(
                f"{self.folder} is not empty and has no record of an export's progress"
            )
        ranking = Ranking(readings, ["row_id"])
        digest = readings.agg(bit_xor(xxhash64("row_id"))).first()[0]
        plan = {
            "n_rows": ranking.n_rows,
            "row_id_digest": digest,
            "chunk_rows": self.chunk_rows,
        }
        progress = commit_log.latest() or {"plan": plan, "run": 0, "end": 0}
        if progress["plan"] != plan:
            raise ValueError(
                f"{self.folder} was started for {progress['plan']} and cannot continue with {plan}"
            )

        n_chunks = count_chunks(ranking.n_rows, self.chunk_rows)
        n_committed = progress["end"]
        run_number = progress["run"] + 1
        if n_committed == n_chunks and run_number > 1:
            return 0
        commit_log.add({"plan": plan, "run": run_number, "end": n_committed})
        target_end = n_chunks if until_chunk is None else min(until_chunk, n_chunks)
        chunks_per_commit = max(
            _MIN_CHUNKS_PER_COMMIT, count_chunks(n_chunks, _MAX_COMMITS)
        )
        for first in range(n_committed, target_end, chunks_per_commit):
            end = min(first + chunks_per_commit, target_end)
            _write(assign_chunks(ranking, self.chunk_rows, first, end), self.folder)
            commit_log.add({"plan": plan, "run": run_number, "end": end})
        return max(target_end - n_committed, 0)

    def finished_in_run(self) -> Column:
        """Return the 1-based number of the run that committed each `chunk_id`, or null if it is uncommitted."""
        commit_log = CommitLog(self.spark, self.folder)
        end_by_run = {
            entry["run"]: entry["end"]
            for entry in map(commit_log.read, commit_log.numbers())
        }
        return coalesce(
            *(when(col("chunk_id") < end, run) for run, end in end_by_run.items()),
            lit(None).cast("int"),
        )
