"""Tests for late-arriving files, archiving and ingestion from a watched directory. All file contents are synthetic."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gridflow.operators.rollups import grand_totals
from gridflow.sources import files
from gridflow.sources.arrivals import FilePolicy
from gridflow.sources.delimited import stream_readings
from gridflow.sources.stored import BatchTable
from gridflow.streaming.intake import FileIntake, DuplicateFileNameError
from gridflow.streaming.monitor import RunningResult
from gridflow.streaming.replay import stream_parquet
from gridflow.streaming.runner import AppendOnlyTable
from gridflow.workspace import session_settings
from tests.awkward import HEADER
from tests.comparing import to_sorted_rows


def make_csv_line(consumption: object, nature: str = "") -> str:
    return f"11;Nord;{nature};2023-01-04;10:00;;{consumption}"


def backdate(path: Path, days: int) -> None:
    mtime = time.time() - timedelta(days=days).total_seconds()
    os.utime(path, (mtime, mtime))


def deliver(path: Path, *lines: str, days_old: int = 0, header: str = HEADER) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\r\n".join([header, *lines]).encode())
    backdate(path, days_old)


def read_file_contents(directory: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in directory.rglob("[!.]*")
        if path.is_file()
    }


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


def run_and_get_total_consumption(spark, inbox: Path, policy: FilePolicy) -> int:
    aggregate = RunningResult(spark, str(inbox.parent / "monitor"))
    aggregate.start(
        grand_totals(stream_readings(spark, str(inbox), policy)), availableNow=True
    ).awaitTermination()
    return aggregate.read().first()["total_consumption_mw"]


@pytest.mark.parametrize(
    ("policy", "total"),
    [(FilePolicy(), 1111), (FilePolicy(max_age=timedelta(days=30)), 1101)],
)
def test_old_file_is_counted_once_after_restart_unless_max_age_is_set(
    spark, inbox, policy, total
):
    deliver(inbox / "a.csv", make_csv_line(1))
    assert run_and_get_total_consumption(spark, inbox, policy) == 1
    for name, consumption, days_old in (
        ("b.csv", 10, 366),
        ("c.csv", 100, 10),
        ("d.csv", 1000, 0),
    ):
        deliver(inbox / name, make_csv_line(consumption), days_old=days_old)
    assert [run_and_get_total_consumption(spark, inbox, policy) for _ in range(2)] == [
        total,
        total,
    ]


def test_running_query_ingests_old_parquet_file(spark, inbox, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path / "table"))
    query = table.start(stream_parquet(spark.range(1), str(inbox)))
    for index, days_old in enumerate([0, 4000]):
        spark.range(index, index + 1).write.parquet(str(tmp_path / "staged"))
        for path in (tmp_path / "staged").iterdir():
            backdate(path, days_old)
        (tmp_path / "staged").rename(inbox / str(index))
        query.processAllAvailable()
    query.stop()
    assert to_sorted_rows(table.read()) == [(0,), (1,)]


def test_monitor_archives_files_from_completed_batches(spark, tmp_path):
    inbox = tmp_path / "inbox"
    archive = tmp_path / "archive"
    for index in range(3):
        deliver(inbox / f"{index}.csv", make_csv_line(10**index), days_old=400 - index)
    source_files = read_file_contents(inbox)
    assert (
        run_and_get_total_consumption(
            spark, inbox, FilePolicy(archive=str(archive), files_per_batch=1)
        )
        == 111
    )
    # Poll because Spark archives source files on a background thread.
    deadline = time.time() + 30
    while len(list(inbox.iterdir())) > 1 and time.time() < deadline:
        time.sleep(0.1)
    assert set(read_file_contents(inbox)) <= {"2.csv"}
    assert (
        read_file_contents(archive / inbox.relative_to(inbox.anchor))
        | read_file_contents(inbox)
        == source_files
    )


@pytest.mark.parametrize(
    "settings", [{"max_age": timedelta(0)}, {"files_per_batch": 0}]
)
def test_policy_rejects_zero_max_age_or_batch_size(settings):
    with pytest.raises(ValueError):
        FilePolicy(**settings)


def make_file_intake(spark, inbox: Path) -> FileIntake:
    return FileIntake(
        spark, str(inbox), str(inbox.parent / "tables"), str(inbox.parent / "archive")
    )


def test_files_of_any_age_are_loaded_once_and_archived_unchanged(
    spark, inbox, tmp_path
):
    edge_case_lines = [
        make_csv_line(5, "￾￿"),
        "",
        "  ",
        "\t",
        HEADER,
        make_csv_line("ND"),
    ]
    deliver(inbox / "day=1/é 100%+.csv", *edge_case_lines)
    deliver(inbox / "only header.csv")
    deliver(inbox / "blank header.csv", make_csv_line(7), header="")
    source_files = read_file_contents(inbox)
    make_file_intake(spark, inbox).run(files_per_batch=2)
    deliver(inbox / "late.csv", *[make_csv_line(1)] * 90, days_old=366)
    source_files |= read_file_contents(inbox)
    assert to_sorted_rows(make_file_intake(spark, inbox).waiting()) == [
        ("late.csv", len(source_files["late.csv"]))
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 900}):
        make_file_intake(spark, inbox).run()
    (loader := make_file_intake(spark, inbox)).run()

    assert (
        read_file_contents(inbox) == {}
        and read_file_contents(tmp_path / "archive") == source_files
    )
    assert to_sorted_rows(loader.account()) == [
        ("blank header.csv", 1, 1, 7, 1, len(make_csv_line(7))),
        ("day=1/é 100%+.csv", 1, 4, 5, 4, len("".join(edge_case_lines).encode()) - 2),
        ("late.csv", 2, 90, 90, 90, 90 * len(make_csv_line(1))),
        ("only header.csv", 1, 0, None, 0, 0),
    ]
    batch_log = loader.batches.read_all().orderBy("version").collect()
    assert [(batch.run, batch.n_files) for batch in batch_log] == [
        (1, 2),
        (1, 1),
        (2, 1),
    ]
    assert sum(batch.n_records for batch in batch_log) == loader.records().count() == 95
    assert to_sorted_rows(
        loader.records().filter("consumption_mw = 5").select("line_no", "nature")
    ) == [(2, "￾￿")]


def test_file_is_not_archived_before_its_counts_are_written(
    spark, inbox, tmp_path, monkeypatch
):
    deliver(inbox / "a.csv", make_csv_line(1))
    original_write = BatchTable.write

    def fail_on_counts_write(table, df, version):
        if table.folder.endswith("/files"):
            raise OSError("stopped")
        original_write(table, df, version)

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patcher.setattr(BatchTable, "write", fail_on_counts_write)
        make_file_intake(spark, inbox).run()
    assert (
        set(read_file_contents(inbox)) == {"a.csv"}
        and make_file_intake(spark, inbox).account().isEmpty()
    )
    (loader := make_file_intake(spark, inbox)).run()
    assert read_file_contents(inbox) == {} and loader.records().count() == 1


def test_restart_after_partial_archiving_does_not_double_count(
    spark, inbox, monkeypatch
):
    deliver(inbox / "a.csv", make_csv_line(1))
    deliver(inbox / "b.csv", make_csv_line(10))
    original_move = files.move

    def fail_on_second_file(session, source, target):
        if source.endswith("b.csv"):
            raise OSError("stopped")
        original_move(session, source, target)

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patcher.setattr(files, "move", fail_on_second_file)
        make_file_intake(spark, inbox).run()
    assert set(read_file_contents(inbox)) == {"b.csv"}
    (loader := make_file_intake(spark, inbox)).run()
    assert read_file_contents(inbox) == {}
    assert [row[:5] for row in to_sorted_rows(loader.account())] == [
        ("a.csv", 1, 1, 1, 1),
        ("b.csv", 1, 1, 10, 1),
    ]


def test_duplicate_file_name_raises_and_preserves_both_files(spark, inbox, tmp_path):
    deliver(inbox / "a.csv", make_csv_line(1))
    first_delivery = read_file_contents(inbox)
    make_file_intake(spark, inbox).run()
    deliver(inbox / "a.csv", make_csv_line(2))
    (inbox / "no bytes.csv").touch()
    second_delivery = read_file_contents(inbox)
    with pytest.raises(DuplicateFileNameError, match="a.csv"):
        make_file_intake(spark, inbox).run()
    assert (read_file_contents(tmp_path / "archive"), read_file_contents(inbox)) == (
        first_delivery,
        second_delivery,
    )


def test_rejects_archive_inside_watched_directory(spark, inbox, tmp_path):
    with pytest.raises(ValueError, match="outside"):
        FileIntake(spark, str(inbox), str(tmp_path / "tables"), str(inbox / "done"))
