"""Versioned Parquet tables.

Each change is written to a new `version=N` folder and then committed to the table's log. Committed data is never
overwritten, and an interrupted write is retried by writing the same version again.
"""

from collections import deque
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, substring, when
from pyspark.sql.types import StructType

from gridflow.sources.files import CommitLog, CreatedPathTracker
from gridflow.workspace import batched_listing, overwrite_partitioned_table, store

RETAINED_VERSIONS = 100
WRITE_VERSION_COL = "written_in"

_MONTH_COL = "calendar_month"
_UNDATED_PARTITION = "other"


class VersionedTable:
    """A table of `version=N` data folders, with a commit log that records which versions are complete.

    If `kept_versions` is set, the writer deletes the data folders and log entries it created once the latest
    `kept_versions` versions no longer reference them. Readers must finish within that many commits. Files written by
    earlier runs are never deleted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, kept_versions: int | None = None
    ):
        if kept_versions is not None and kept_versions < 1:
            raise ValueError("At least the newest version must be kept")
        self.spark = spark
        self.folder = folder
        self._log = CommitLog(spark, folder)
        self._own = CreatedPathTracker(spark)
        self._needed: deque[set[str]] | None = (
            deque(maxlen=kept_versions) if kept_versions else None
        )

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if nothing has been committed."""
        return self._log.last_number()

    def _path(self, version: int) -> str:
        return f"{self.folder}/version={version}"

    def _entry(self, version: int | None = None) -> dict[str, Any]:
        entry = self._log.latest() if version is None else self._log.read(version)
        if not entry:
            raise FileNotFoundError(f"Nothing has been committed to {self.folder}")
        return entry

    def _begin(self, version: int) -> str:
        """Return the version's data path, tracking its paths for cleanup if retention is enabled."""
        if self._needed is not None:
            self._own.claim(self._path(version))
            self._own.claim(self._log.path(version))
        return self._path(version)

    def _commit(
        self, rows: DataFrame, version: int, data_versions: Iterable[int], **metadata
    ) -> None:
        self._log.add(
            {"version": version, "schema": rows.schema.jsonValue(), **metadata}, version
        )
        if self._needed is not None:
            self._needed.append(
                {self._log.path(version), *map(self._path, data_versions)}
            )
            self._own.keep_only(set().union(*self._needed))

    def _read(self, entry: dict[str, Any], *paths: str) -> DataFrame:
        with batched_listing(self.spark):
            return self.spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
                *paths
            )


class BatchTable(VersionedTable):
    """A table that stores one batch per version, either a full snapshot or an append-only increment."""

    def write(self, rows: DataFrame, version: int) -> None:
        store(rows, self._begin(version))
        self._commit(rows, version, [version])

    def read(self, version: int | None = None) -> DataFrame:
        """Read a single version, by default the latest."""
        entry = self._entry(version)
        return self._read(entry, self._path(entry["version"]))

    def read_all(self) -> DataFrame:
        """Read all retained versions, with a `version` column."""
        entry = self._entry()
        rows = self._read(entry, self.folder).filter(col("version") <= entry["version"])
        return rows.withColumn("version", col("version").cast("bigint"))


class KeyedTable(VersionedTable):
    """A merge-on-read Parquet table with one current row per key, partitioned by version and month.

    Upserts are appended as deltas, and reads return the latest row for each key. After `compact_after` delta versions,
    the next write compacts the table into a full snapshot, which later reads start from. The `written_in` column
    holds the version that wrote each row. Key columns must be non-null, and a key's date must never change.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        date_col: str,
        compact_after: int = 100,
        kept_versions: int | None = RETAINED_VERSIONS,
    ):
        super().__init__(spark, folder, kept_versions)
        self._key = list(key)
        self._dated_by = date_col
        self._compact_after = compact_after

    def _day(self, rows: DataFrame) -> Column:
        """Return the date column as a `yyyy-MM-dd` string, or null if it does not match that format."""
        date = col(self._dated_by)
        date_str = (
            date
            if dict(rows.dtypes)[self._dated_by] == "string"
            else date.cast("date").cast("string")
        )
        return when(date_str.rlike(r"\A\d{4}-(?:0[1-9]|1[0-2])-\d\d\z"), date_str)

    def _scan(self, entry: dict[str, Any]) -> DataFrame:
        """Read the committed rows from the last compaction onward, including the partition columns."""
        schema = (
            StructType.fromJson(entry["schema"])
            .add("version", "long")
            .add(_MONTH_COL, "string")
        )
        with batched_listing(self.spark):
            rows = self.spark.read.schema(schema).parquet(self.folder)
        return rows.filter(
            col("version").between(entry["compacted_in"], entry["version"])
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        rows = rows.drop("version", _MONTH_COL)
        values = struct(*rows.drop(*self._key).columns)
        latest_df = rows.groupBy(*self._key).agg(
            max_by(values, WRITE_VERSION_COL).alias("newest")
        )
        return latest_df.select(*self._key, "newest.*").select(rows.columns)

    def _current(
        self, entry: dict[str, Any], added: DataFrame | None = None
    ) -> DataFrame:
        """Merge the deltas into the compacted snapshot. Only the deltas are aggregated; the snapshot is anti-joined."""
        rows = self._scan(entry)
        is_compacted = col("version") == entry["compacted_in"]
        compacted, deltas = (
            rows.filter(cond).drop("version", _MONTH_COL)
            for cond in (is_compacted, ~is_compacted)
        )
        if added is not None:
            deltas = deltas.unionByName(added)
        elif entry["compacted_in"] == entry["version"]:
            return compacted
        return self._newest(deltas).unionByName(
            compacted.join(deltas.select(self._key), self._key, "left_anti")
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self._entry())

    def written_after(self, version: int) -> DataFrame:
        """Return the rows written after `version`. A key updated in several versions may appear more than once."""
        is_newer = (col("version") > version) & (col(WRITE_VERSION_COL) > version)
        return self._scan(self._entry()).filter(is_newer).drop("version", _MONTH_COL)

    def matching(self, rows: DataFrame, join_keys: Sequence[str] = ()) -> DataFrame:
        """Return the current rows that match `rows` on `join_keys`, a subset of the key that defaults to the full key.

        Only the month partitions present in `rows` are scanned.
        """
        join_keys = list(join_keys or self._key)
        days = {
            day
            for (day,) in rows.select(self._dated_by)
            .distinct()
            .select(self._day(rows))
            .distinct()
            .collect()
        }
        months = sorted({day[:7] if day else _UNDATED_PARTITION for day in days})
        existing_df = self._scan(self._entry()).filter(col(_MONTH_COL).isin(months))
        if None not in days and dict(rows.dtypes)[self._dated_by] == "string":
            existing_df = existing_df.filter(col(self._dated_by).isin(sorted(days)))
        return self._newest(
            existing_df.join(rows.select(join_keys), join_keys, "left_semi").select(
                existing_df.columns
            )
        )

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Insert `rows`, replacing existing rows with the same key. Keys must be unique within `rows`."""
        entry = self._log.latest()
        output_df = rows = rows.withColumn(
            WRITE_VERSION_COL, lit(version).cast("bigint")
        )
        compacted_in = entry["compacted_in"] if entry else version
        if version - compacted_in > self._compact_after:
            output_df = self._current(entry, added=rows)
            compacted_in = version
        month = coalesce(substring(self._day(rows), 1, 7), lit(_UNDATED_PARTITION))
        partitioned_df = output_df.withColumn(_MONTH_COL, month).hint(
            "rebalance", _MONTH_COL
        )
        overwrite_partitioned_table(
            partitioned_df.sortWithinPartitions(_MONTH_COL, self._dated_by),
            self._begin(version),
            _MONTH_COL,
        )
        self._commit(
            rows, version, range(compacted_in, version + 1), compacted_in=compacted_in
        )
