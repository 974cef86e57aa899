import pytest

from gridflow.sources.current import CurrentReadings, DailyTotals
from gridflow.sources.files import CommitLog
from tests.awkward import to_dataframe, at
from tests.comparing import to_sorted_rows

STORED_ROWS = [
    at(1, "2023-01-05 10:00", 10),
    at(2, "2023-02-05 10:00", 20),
    at(3, "2023-02-05 10:15", 30),
    at(4, "2023-02-06 10:00", 40),
    at(5, "2023-02-05 10:00", 99, None),
]
DOWNLOADED_ROWS = [
    at(9, "2023-02-05 10:00", None),
    at(8, "2023-02-05 10:00", 21),
    at(1, "2023-02-05 10:15", 30),
    at(2, "2023-03-01 25:61", 50),
]
EXPECTED_MERGED_ROWS = [
    ("2023-01-05", "10:00", 10, "kept"),
    ("2023-02-05", "10:00", None, "updated"),
    ("2023-02-05", "10:15", 30, "unchanged"),
    ("2023-02-06", "10:00", 40, "kept"),
    ("2023-03-01", "25:61", 50, "inserted"),
]


@pytest.fixture
def readings(spark, tmp_path):
    current_readings = CurrentReadings(spark, str(tmp_path))
    current_readings.merge(to_dataframe(spark, STORED_ROWS))
    return current_readings


def content(readings):
    return to_sorted_rows(
        readings.read().select(
            "reading_date", "reading_time", "consumption_mw", "action"
        )
    )


def test_merge_writes_only_incoming_keys_and_quarantines_null_keys(spark, readings):
    readings.merge(to_dataframe(spark, DOWNLOADED_ROWS))
    assert content(readings) == EXPECTED_MERGED_ROWS
    assert spark.read.parquet(f"{readings.table.folder}/version=1").count() == 3
    assert to_sorted_rows(readings.set_aside().select("row_id")) == [(5,)]


def test_merge_failure_before_commit_leaves_table_unchanged_and_can_be_retried(
    spark, readings, monkeypatch
):
    rows_before = content(readings)
    original_add = CommitLog.add

    def fail_on_table_commit(log, entry, number=None):
        if "compacted_in" in entry:
            raise OSError("stopped")
        original_add(log, entry, number)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(CommitLog, "add", fail_on_table_commit)
        readings.merge(to_dataframe(spark, DOWNLOADED_ROWS))
    assert content(readings) == rows_before
    readings.merge(to_dataframe(spark, DOWNLOADED_ROWS))
    assert content(readings) == EXPECTED_MERGED_ROWS


def test_daily_totals_refresh_is_incremental_and_idempotent(spark, readings, tmp_path):
    totals = DailyTotals(readings, str(tmp_path / "totals"))
    totals.catch_up()
    for _ in range(2):
        readings.merge(to_dataframe(spark, DOWNLOADED_ROWS))
        totals.catch_up()
        assert to_sorted_rows(
            totals.read().select(
                "reading_date", "n_slots", "total_consumption_mw", "refreshed"
            )
        ) == [
            ("2023-01-05", 1, 10, False),
            ("2023-02-05", 2, 30, True),
            ("2023-02-06", 1, 40, False),
            ("2023-03-01", 1, 50, True),
        ]
    # 2023-02-06 is not rewritten, even though it is in the same month as an updated day.
    rewritten_dates_df = totals.table.written_after(0).select("reading_date").distinct()
    assert to_sorted_rows(rewritten_dates_df) == [("2023-02-05",), ("2023-03-01",)]
