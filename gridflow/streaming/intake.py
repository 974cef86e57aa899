"""Streaming file ingestion: load each file in a watched folder exactly once, record its counts, then archive it."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, octet_length, substr, when
from pyspark.sql.streaming import StreamingQuery

from gridflow.operators.features import cast_field_types
from gridflow.operators.lines import parse_fields_by_position, is_record, record_lines
from gridflow.operators.rollups import row_count, sum_aggs, totals
from gridflow.schema import FIELDS
from gridflow.sources import files
from gridflow.sources.arrivals import FilePolicy
from gridflow.sources.delimited import (
    add_line_numbers,
    decode_file_path,
    read_lines,
    stable_splits,
)
from gridflow.sources.stored import BatchTable
from gridflow.streaming.runner import start_foreach_batch
from gridflow.workspace import batched_listing, create_local_dataframe, materialize

FILES_PER_BATCH = 10_000

_PARALLEL_MOVES = 16
_FILE_AUDIT_SCHEMA = (
    "file_name string, taken_in_run int, n_records bigint, total_consumption_mw bigint, n_archived bigint, "
    "archived_bytes bigint"
)


class DuplicateFileNameError(RuntimeError):
    """A new file reuses an ingested file's name. The file source tracks files by name, so it would never be read."""


class FileIntake:
    """Loads the delimited files in `input_folder`, regardless of age, into three tables under `folder`.

    Each batch writes its typed rows to `records`, then per-file counts to `files`, then a log entry to `batches`.
    Only then are its files moved, unchanged, to the same relative paths under `archive`. A run interrupted at any
    point is completed by the next one. Files must arrive atomically (e.g. by rename); zero-byte files are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        folder: str,
        archive: str | None = None,
        **read_options,
    ):
        self._spark = spark
        self._folder = folder
        self._read_options = read_options
        self._watched = files.qualify_path(spark, input_folder)
        self.archive = files.qualify_path(spark, archive or f"{folder}/archive")
        if any(
            f"{path}/".startswith(f"{self._watched}/")
            for path in (self.archive, files.qualify_path(spark, folder))
        ):
            raise ValueError(
                "The tables and the archive must lie outside the watched folder"
            )
        self._lines = BatchTable(spark, f"{folder}/records")
        self.files = BatchTable(spark, f"{folder}/files")
        self.batches = BatchTable(spark, f"{folder}/batches")

    def start(
        self, files_per_batch: int = FILES_PER_BATCH, **trigger
    ) -> StreamingQuery:
        """Start an ingestion run. Runs that ingest at least one file are numbered from 1."""
        policy, run_number = FilePolicy(files_per_batch=files_per_batch), 1
        if (last_batch_id := self.batches.last_version()) >= 0:
            run_number += self.batches.read().first()["run"]
            self._archive(last_batch_id)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._store(batch_df, batch_id, run_number)
            self._archive(batch_id)

        with batched_listing(self._spark):
            lines = read_lines(
                self._spark.readStream,
                self._watched,
                **self._read_options,
                **policy.options(),
            )
            return start_foreach_batch(
                lines, self._folder, process_batch, self.batches, **trigger
            )

    def run(self, files_per_batch: int = FILES_PER_BATCH) -> None:
        """Ingest all available files. Raise `DuplicateFileNameError` if one was skipped for reusing a name."""
        self.start(files_per_batch, availableNow=True).awaitTermination()
        if self.batches.last_version() >= 0:
            duplicate = (
                self.waiting()
                .join(self.files.read_all(), "file_name", "left_semi")
                .first()
            )
            if duplicate:
                raise DuplicateFileNameError(
                    f"{duplicate['file_name']} was taken in before; deliver it under a new name"
                )

    def waiting(self) -> DataFrame:
        """Return the `file_name` and `n_bytes` of each file currently in the watched folder, without opening any."""
        with batched_listing(self._spark):
            files_df = self._spark.read.load(
                self._watched, "binaryFile", recursiveFileLookup=True
            )
        file_name = self._relative(
            decode_file_path(col("_metadata.file_path")), self._watched
        )
        return files_df.select(
            file_name.alias("file_name"), col("length").alias("n_bytes")
        )

    def records(self) -> DataFrame:
        """Return the typed records of all committed batches, each with its `file_name` and `line_no`."""
        return (
            self._finished(self._lines)
            .filter("is_record")
            .select("file_name", "line_no", *FIELDS)
        )

    def account(self) -> DataFrame:
        """Return a per-file audit of the ingested totals and the count and byte size of the archived records."""
        empty_df = create_local_dataframe(self._spark, [], _FILE_AUDIT_SCHEMA)
        if self.batches.last_version() < 0:
            return empty_df
        with stable_splits(self._spark), batched_listing(self._spark):
            lines = self._numbered(
                read_lines(self._spark.read, self.archive, **self._read_options),
                self.archive,
            )
            size_aggs = row_count("n_archived"), F.sum(octet_length("line")).alias(
                "archived_bytes"
            )
            archive_stats = materialize(
                record_lines(lines).groupBy("file_name").agg(*size_aggs), "archived"
            )
        audit_df = self._finished(self.files).join(archive_stats, "file_name", "left")
        return audit_df.fillna(0, ["n_archived", "archived_bytes"]).select(
            empty_df.columns
        )

    def _finished(self, table: BatchTable) -> DataFrame:
        return table.read_all().filter(col("version") <= self.batches.last_version())

    def _relative(self, path: Column, folder: str) -> Column:
        return substr(path, lit(len(folder) + 2))

    def _numbered(self, lines: DataFrame, folder: str) -> DataFrame:
        return add_line_numbers(lines).withColumn(
            "file_name", self._relative(col("file_name"), folder)
        )

    def _store(self, lines: DataFrame, batch_id: int, run_number: int) -> None:
        if self._lines.last_version() < batch_id:
            # Keep the header as a row of null fields so that files with no records are still counted.
            filtered_df = self._numbered(lines, self._watched).filter(
                is_record() | (col("line_no") == 1)
            )
            flagged_df = filtered_df.withColumns(
                {"is_record": is_record(), "line": when(is_record(), col("line"))}
            )
            typed_df = cast_field_types(
                parse_fields_by_position(
                    flagged_df, keep=["file_name", "line_no", "is_record"]
                )
            )
            self._lines.write(typed_df, batch_id)
        if self.files.last_version() < batch_id:
            by_file = self._lines.read(batch_id).groupBy(
                "file_name", lit(run_number).alias("taken_in_run")
            )
            self.files.write(
                by_file.agg(count_if("is_record").alias("n_records"), *totals()),
                batch_id,
            )
        summary = self.files.read(batch_id).agg(
            row_count("n_files"), *sum_aggs(["n_records"])
        )
        self.batches.write(
            summary.fillna(0).withColumn("run", lit(run_number)), batch_id
        )

    def _archive(self, batch_id: int) -> None:
        """Move a batch's files (at most `files_per_batch`) to the archive, skipping any already archived."""

        def archive_file(name: str) -> None:
            source = f"{self._watched}/{name}"
            target = f"{self.archive}/{name}"
            if files.exists(self._spark, source) and not files.exists(
                self._spark, target
            ):
                files.make_folder(self._spark, target.rpartition("/")[0])
                files.move(self._spark, source, target)

        files.make_folder(self._spark, self.archive)
        file_names = [
            name for (name,) in self.files.read(batch_id).select("file_name").collect()
        ]
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(archive_file, file_names))
