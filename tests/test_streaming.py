"""Tests for streaming restarts, late files and failures. Full replay results are checked against SQL elsewhere."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridflow.operators import rollups
from gridflow.plans import monitoring, sql_parts
from gridflow.sources import chunks
from gridflow.streaming import delivery, live
from gridflow.streaming.closing import DailyTotalsFinalizer
from gridflow.streaming.monitor import RollupMonitor, RunningResult
from gridflow.streaming.replay import stream_parquet
from gridflow.streaming.revisions import (
    CorrectedTotals,
    DistinctTotals,
    HourlyConsumption,
)
from gridflow.streaming.runner import AppendOnlyTable
from tests.awkward import to_arrow_table, to_dataframe, at
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
)

FIRST_BATCH = [
    at(10, "2023-01-04 10:00", 200),
    at(11, "2023-01-04 10:00", 200),
    at(12, "2023-01-04 10:15", 50, 24),
]
# A late row for an earlier day, a correction, a third duplicate, and an out-of-order correction that is already stale.
SECOND_BATCH = [
    at(20, "2022-12-31 23:45", 100),
    at(21, "2023-01-04 10:15", None, 24),
    at(22, "2023-01-04 10:00", 200),
    at(1, "2023-01-04 10:00", 999),
]


class StreamHarness:
    """Write input files to a source directory and run a streaming query to completion on each run."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.watched = base_dir / "watched"
        self.output = str(base_dir / "output")
        self.watched.mkdir()

    def stream(self):
        return stream_parquet(to_dataframe(self.spark, []), str(self.watched))

    def deliver(self, rows):
        pq.write_table(
            to_arrow_table(rows),
            self.watched / f"{len(list(self.watched.iterdir()))}.parquet",
        )

    def run(self, start_query, rows=None):
        if rows is not None:
            self.deliver(rows)
        start_query(self.stream(), availableNow=True).awaitTermination()

    def run_and_lose_the_commit(self, start_query, rows):
        """Simulate a crash after a micro-batch writes its output but before it commits to the checkpoint."""
        commits_dir = Path(self.output) / "checkpoint" / "commits"
        existing_commits = set(commits_dir.glob("*"))
        self.run(start_query, rows)
        for path in set(commits_dir.glob("*")) - existing_commits:
            path.unlink()


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def run_with_replayed_batch(harness, start_query):
    harness.run(start_query, FIRST_BATCH)
    harness.run_and_lose_the_commit(start_query, SECOND_BATCH)
    harness.run(start_query)


def test_rollups_survive_restarts_and_count_late_files_once(spark, feed):
    monitor = RollupMonitor(spark, feed.output)
    run_with_replayed_batch(feed, monitor.watch)
    feed.run(monitor.watch, FIRST_BATCH)
    for version, rows in enumerate(
        [
            FIRST_BATCH,
            FIRST_BATCH + SECOND_BATCH,
            FIRST_BATCH + SECOND_BATCH + FIRST_BATCH,
        ]
    ):
        df = to_dataframe(spark, rows)
        expected_df = rollups.union_rollups(
            {grain: rollup(df) for grain, rollup in rollups.ROLLUPS.items()}
        )
        assert_same_rows(monitor.snapshots.read(version), expected_df)
    assert monitor.snapshots.last_version() == 2


def test_deduplicates_across_restarts(spark, feed):
    totals = DistinctTotals(spark, feed.output)
    run_with_replayed_batch(feed, totals.watch)
    feed.run(totals.watch, SECOND_BATCH + FIRST_BATCH)
    actual_df = totals.table.read().select(
        "region", "n_records", "total_consumption_mw"
    )
    assert to_sorted_rows(actual_df) == [("Nord", 3, 1299), ("Île Basse", 2, 50)]


def test_corrections_apply_regardless_of_arrival_order(spark, feed):
    totals = CorrectedTotals(spark, feed.output)
    run_with_replayed_batch(feed, totals.watch)
    assert to_sorted_rows(totals.read()) == [
        ("2022-12-31", 11, 1, 1, 100, 100.0),
        ("2023-01-04", 11, 4, 1, 200, 200.0),
        ("2023-01-04", 24, 2, 1, None, None),
    ]


def test_late_correction_writes_only_affected_slot_and_total(spark, feed):
    totals = CorrectedTotals(spark, feed.output)
    timestamps = [
        f"2023-01-{day:02d} {hour:02d}:00" for day in range(1, 29) for hour in range(24)
    ]
    feed.run(totals.watch, [at(row_id, ts, 1) for row_id, ts in enumerate(timestamps)])
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in Path(feed.output).rglob("*.parquet")
    }
    feed.run(totals.watch, [at(9999, "2023-01-07 05:00", 100)])
    mtimes_after = {
        path: path.stat().st_mtime_ns for path in Path(feed.output).rglob("*.parquet")
    }
    assert mtimes_before.items() <= mtimes_after.items()
    assert [
        pq.read_metadata(path).num_rows
        for path in mtimes_after.keys() - mtimes_before.keys()
    ] == [1, 1]
    assert to_sorted_rows(totals.read().filter("total_consumption_mw != 24")) == [
        ("2023-01-07", 11, 25, 24, 123, 123 / 24)
    ]


def test_late_rows_update_only_their_hourly_window(spark, feed):
    hourly = HourlyConsumption(spark, feed.output)
    run_with_replayed_batch(feed, hourly.watch)
    feed.run(hourly.watch, [at(30, "2022-12-31 23:00", 300)])
    assert to_sorted_rows(
        hourly.table.written_after(1).select("max_consumption_mw")
    ) == [(300,)]
    actual_df = hourly.table.read().select(
        "region_code", col("hour_start").cast("string"), "n_rows", "max_consumption_mw"
    )
    assert to_sorted_rows(actual_df) == [
        (11, "2022-12-31 23:00:00", 2, 300),
        (11, "2023-01-04 10:00:00", 4, 999),
        (24, "2023-01-04 10:00:00", 2, 50),
    ]


def test_late_row_does_not_replace_latest_reading(spark, feed):
    aggregate = RunningResult(spark, feed.output)
    run_with_replayed_batch(
        feed,
        lambda stream_df, **trigger: aggregate.start(
            live.latest_readings(stream_df), **trigger
        ),
    )
    actual_df = aggregate.read().select(
        "region_code", "row_id", "consumption_mw", "n_rows"
    )
    assert to_sorted_rows(actual_df) == [(11, 22, 200, 5), (24, 12, 50, 1)]


def test_appended_rows_are_written_exactly_once(spark, feed):
    table = AppendOnlyTable(spark, feed.output)
    run_with_replayed_batch(feed, table.start)
    assert_same_rows(table.read(), to_arrow_table(FIRST_BATCH + SECOND_BATCH))


def test_day_is_finalized_once_and_late_rows_are_stored_separately(spark, feed):
    finalizer = DailyTotalsFinalizer(spark, feed.output)
    feed.run(
        finalizer.watch, [at(1, "2023-01-01 08:00", 10), at(2, "2023-01-02 23:59", 20)]
    )
    assert finalizer.closed.read_all().isEmpty()
    feed.run_and_lose_the_commit(
        finalizer.watch,
        [at(3, "2023-01-03 00:00", 30, 24), at(4, "2023-01-01 09:00", 1)],
    )
    feed.run(finalizer.watch)
    late_rows = [at(5, "2023-01-01 10:00", 100), at(6, "2023-01-01 10:00", None, 32)]
    feed.run(finalizer.watch, [*late_rows, at(7, "2023-01-02 00:00", 2)])

    jan_1, jan_2, jan_3 = (date(2023, 1, day) for day in (1, 2, 3))
    assert to_sorted_rows(finalizer.closed.read_all()) == [(11, jan_1, 2, 11, 1)]
    assert to_sorted_rows(finalizer.late.read_all().select("row_id")) == [(5,), (6,)]
    assert {row["reading_day"] for row in finalizer.open.read().collect()} == {
        jan_2,
        jan_3,
    }
    assert to_sorted_rows(finalizer.summary()) == [
        (11, jan_1, True, 3, 111, 2, 1),
        (11, jan_2, False, 2, 22, 2, 0),
        (24, jan_3, False, 1, 30, 1, 0),
        (32, jan_1, True, 1, None, 0, 1),
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_daily_totals_account_for_every_row(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    daily_totals = monitoring.finalize_daily_totals(spark, data_dir).collect()
    ordered_feed_sql = f"WITH {sql_parts.FEED_CTE} FROM feed WHERE {sql_parts.HAS_REGION_AND_TS} ORDER BY row_id"
    feed_rows = run_sql(data_dir, ordered_feed_sql).to_pylist()
    n_rows = Counter()
    consumption = Counter()
    max_late_rows = Counter()
    latest_day = date.min
    for row in feed_rows:
        key = row["region_code"], row["ts"].date()
        n_rows[key] += 1
        consumption[key] += row["consumption_mw"] or 0
        max_late_rows[key] += (latest_day - key[1]).days >= 2
        latest_day = max(latest_day, key[1])

    assert len(daily_totals) == len(n_rows)
    for day in daily_totals:
        key = day["region_code"], day["reading_day"]
        assert day["n_rows"] == day["n_on_time"] + day["n_late"] == n_rows[key]
        assert (day["total_consumption_mw"] or 0) == consumption[key]
        assert day["is_closed"] == ((latest_day - key[1]).days >= 2)
        assert day["n_late"] <= max_late_rows[key]


def test_snapshots_are_published_during_export_and_final_snapshot_covers_all_files(
    spark, awkward_dir, monkeypatch
):
    original_write = chunks._write
    published_counts = []

    def slow_write(*args, **kwargs):
        """Simulate a slow chunk write by letting the monitor catch up before each commit."""
        (query,) = spark.streams.active
        query.processAllAvailable()
        published_counts.append(
            sum(progress.numInputRows > 0 for progress in query.recentProgress)
        )
        original_write(*args, **kwargs)

    monkeypatch.setattr(chunks, "_write", slow_write)
    snapshots_df = monitoring.live_snapshots(spark, awkward_dir, chunk_rows=20)
    snapshot_totals = (
        snapshots_df.filter("grain = 'day'")
        .groupBy("snapshot")
        .agg(F.sum("n_rows"))
        .orderBy("snapshot")
        .collect()
    )
    row_counts = [count for _, count in snapshot_totals]
    assert (
        published_counts[-1] > 0
        and len(row_counts) >= len(published_counts) > 2
        and row_counts == sorted(set(row_counts))
    )
    final_snapshot_df = snapshots_df.filter(
        col("snapshot") == snapshot_totals[-1].snapshot
    ).drop("snapshot")
    assert_matches_sql(final_snapshot_df, awkward_dir, monitoring.FILE_ROLLUPS_SQL)


def test_empty_input_produces_one_snapshot(spark, empty_dir):
    assert to_sorted_rows(
        monitoring.live_snapshots(spark, empty_dir).select("snapshot", "grain")
    ) == [(0, "total")]


def test_reconciliation_fails_when_stream_is_missing_rows(spark, tmp_path, monkeypatch):
    original_export = delivery.export_unordered

    def lossy_export(df, *args, **kwargs):
        return original_export(df.filter("row_id != 12"), *args, **kwargs)

    monkeypatch.setattr(delivery, "export_unordered", lossy_export)
    with pytest.raises(delivery.RowCountMismatchError, match="Île Basse"):
        delivery.export_and_reconcile(to_dataframe(spark, FIRST_BATCH), str(tmp_path))
