"""Incremental ingestion of delivered files, with per-file record count reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lit,
    max_by,
    nullif,
    struct,
    when,
    xxhash64,
)

from gridflow.functions.timestamps import parse_timestamp
from gridflow.operators.lines import is_record, load_by_header
from gridflow.operators.rollups import TOTAL_COLUMNS, row_count, totals
from gridflow.schema import FIELDS, READING_KEY
from gridflow.sources.current import DAILY_KEY, refresh_daily_aggregates
from gridflow.sources.stored import WRITE_VERSION_COL, BatchTable, KeyedTable
from gridflow.workspace import lookup_table, scratch_folder, store

_LINEAGE_COLUMNS = ("file_name", "line_no")


def _content_checksum() -> Column:
    """Return a checksum aggregate of two sums of (line number, line) hashes, independent of row order."""
    hash_sums = (
        F.sum(xxhash64(lit(seed), "line_no", "line").cast("decimal(28)"))
        for seed in (1, 2)
    )
    return concat_ws(":", *hash_sums).alias("digest")


def _validate_by_header(lines: DataFrame) -> DataFrame:
    """Parse each record using its file's header. Invalid records get a rejection `reason` and keep their raw `line`."""
    has_invalid_time = parse_timestamp(
        col("reading_date"), col("reading_time")
    ).isNull()
    reason = when(col("region_code").isNull(), "no_region").when(
        has_invalid_time, "bad_time"
    )
    records = load_by_header(lines, keep=["line_no", "line"]).withColumn(
        "reason", reason
    )
    return records.withColumn("line", when(col("reason").isNotNull(), col("line")))


class FileIngest:
    """Ingests files into four tables under one folder.

    `files` lists the registered files, `rejected` holds invalid lines, `readings` holds the current readings, and
    `days` holds their daily aggregates.

    Each run registers its files first, then updates the other tables to that version. An interrupted run is therefore
    completed by the next one, and no file is ingested twice. Files must be complete when they are first seen.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.files = BatchTable(spark, f"{folder}/files")
        self.rejected = BatchTable(spark, f"{folder}/rejected")
        self.readings = KeyedTable(
            spark, f"{folder}/readings", READING_KEY, "reading_date"
        )
        self.days = KeyedTable(spark, f"{folder}/days", DAILY_KEY, "reading_date")

    def take_in(self, lines: DataFrame) -> None:
        """Complete any interrupted run, then ingest the files in `lines` that are not yet registered."""
        self._finish(lines)
        self._register(lines)
        self._finish(lines)

    def _register(self, lines: DataFrame) -> None:
        """Register new files and flag duplicates by checksum. The original is the first by version, then file name."""
        version = self.files.last_version() + 1
        if version:
            lines = lines.join(
                lookup_table(self.files.read_all().select("file_name")),
                "file_name",
                "left_anti",
            )
        with scratch_folder(lines.sparkSession, "new-files") as temp_dir:
            n_records = count_if(is_record()).alias("n_records")
            new_files = store(
                lines.groupBy("file_name").agg(_content_checksum(), n_records), temp_dir
            )
            if version and new_files.isEmpty():
                return
            checksums = new_files.select(
                "digest", lit(version).cast("bigint").alias("version"), "file_name"
            )
            checksums = (
                checksums.union(self.files.read_all().select(checksums.columns))
                if version
                else checksums
            )
            originals = checksums.groupBy("digest").agg(
                F.min(struct("version", "file_name"))["file_name"].alias("first")
            )
            flagged = new_files.join(originals, "digest").withColumn(
                "duplicate_of", nullif("first", "file_name")
            )
            self.files.write(flagged.drop("first"), version)

    def _finish(self, lines: DataFrame) -> None:
        version = self.files.last_version()
        if self.readings.last_version() < version:
            originals = self.files.read().filter(col("duplicate_of").isNull())
            pending_lines = lines.join(
                lookup_table(originals.select("file_name")), "file_name", "left_semi"
            )
            with scratch_folder(lines.sparkSession, "judged") as temp_dir:
                validated_df = store(_validate_by_header(pending_lines), temp_dir)
                if validated_df.count() != (
                    originals.agg(F.sum("n_records")).first()[0] or 0
                ):
                    raise ValueError(
                        f"The files of the unfinished run {version} have changed or are missing"
                    )
                self._load(validated_df, version)
        refresh_daily_aggregates(
            self.days, self.readings, row_count("n_slots"), *totals()
        )

    def _load(self, validated_df: DataFrame, version: int) -> None:
        if self.rejected.last_version() < version:
            self.rejected.write(
                validated_df.filter(col("reason").isNotNull()).select(
                    *_LINEAGE_COLUMNS, "reason", "line"
                ),
                version,
            )
        valid_df = validated_df.filter(col("reason").isNull()).select(
            *_LINEAGE_COLUMNS, *FIELDS
        )
        candidates = (
            valid_df.unionByName(
                self.readings.matching(valid_df).drop(WRITE_VERSION_COL)
            )
            if version
            else valid_df
        )
        latest_record = max_by(
            struct(*valid_df.drop(*READING_KEY).columns), struct(*_LINEAGE_COLUMNS)
        ).alias("last")
        self.readings.upsert(
            candidates.groupBy(*READING_KEY)
            .agg(latest_record)
            .select(*READING_KEY, "last.*"),
            version,
        )

    def account(self) -> DataFrame:
        """Return per-file counts of skipped, rejected, superseded and current records, with the current totals."""
        rejected_counts = (
            self.rejected.read_all().groupBy("file_name").agg(row_count("n_rejected"))
        )
        current_totals = (
            self.readings.read()
            .groupBy("file_name")
            .agg(row_count("n_current"), *totals())
        )
        file_stats = (
            self.files.read_all()
            .join(rejected_counts, "file_name", "left")
            .join(current_totals, "file_name", "left")
        )
        n_skipped = when(col("duplicate_of").isNotNull(), col("n_records")).otherwise(0)
        n_superseded = (
            col("n_records") - n_skipped - col("n_rejected") - col("n_current")
        )
        return file_stats.fillna(0, ["n_rejected", "n_current"]).select(
            "file_name",
            "duplicate_of",
            "n_records",
            n_skipped.alias("n_skipped"),
            "n_rejected",
            n_superseded.alias("n_superseded"),
            "n_current",
            *TOTAL_COLUMNS,
        )
