"""End-to-end tests for the CLI commands on local files of synthetic readings."""

import random
from datetime import datetime, timedelta

import pytest

from gridflow.cli import find_jobs, main
from gridflow.model.store import ModelStore
from gridflow.sources.ingest import FileIngest
from gridflow.streaming.monitor import RollupMonitor, SeparateRollups
from gridflow.streaming.supervision import BatchLog
from tests.awkward import HEADER, REGIONS, as_line, make_valid_reading
from tests.comparing import to_sorted_rows

N_TIMESTAMPS = 30


@pytest.fixture
def delivered(spark, tmp_path):
    """Write one CSV file per year and return the directory and the total consumption."""
    rng = random.Random(0)
    input_dir = tmp_path / "delivered"
    total_consumption = 0
    input_dir.mkdir()
    for year in (2020, 2021):
        timestamps = [
            datetime(year, 1, 1) + timedelta(hours=7 * step)
            for step in range(N_TIMESTAMPS)
        ]
        rows = [
            make_valid_reading(rng, region, ts)
            for ts in timestamps
            for region in REGIONS
        ]
        (input_dir / f"{year}.csv").write_text(
            "\n".join([HEADER, *map(as_line, rows)]), encoding="utf-8"
        )
        total_consumption += sum(row["consumption_mw"] for row in rows)
    return input_dir, total_consumption


def command(*args) -> None:
    main([str(arg) for arg in args])


@pytest.mark.parametrize(
    ("options", "monitor"), [([], RollupMonitor), (["--separate"], SeparateRollups)]
)
def test_export_then_monitor(spark, delivered, tmp_path, capsys, options, monitor):
    input_dir, total_consumption = delivered
    command("export", input_dir, tmp_path / "chunks", "--chunk-rows", 100)
    assert "240 records in 3 chunks" in capsys.readouterr().out
    command(
        "monitor",
        tmp_path / "chunks",
        tmp_path / "monitor",
        "--until-idle",
        "--files-per-batch",
        2,
        *options,
    )
    stdout = capsys.readouterr().out
    assert str(total_consumption) in stdout and "input rows" in stdout
    input_counts_df = (
        BatchLog(spark, str(tmp_path / "monitor/batches"))
        .read()
        .groupBy("query")
        .sum("n_input_rows")
    )
    assert [n_rows for _, n_rows in input_counts_df.collect()] == [240] * (
        4 if options else 1
    )
    rollups_df = monitor(spark, str(tmp_path / "monitor")).read()
    assert to_sorted_rows(
        rollups_df.filter("grain = 'total'").select("total_consumption_mw")
    ) == [(total_consumption,)]


def test_distinct_export_deduplicates_and_restore_rolls_back(
    spark, delivered, tmp_path, capsys
):
    input_dir, _ = delivered
    (input_dir / "again.csv").write_bytes((input_dir / "2020.csv").read_bytes())
    for options, expected in (([], "360 records"), (["--distinct"], "240 records")):
        command("export", input_dir, tmp_path / "chunks", *options)
        assert expected in capsys.readouterr().out
    command("restore", tmp_path / "chunks")
    assert spark.read.csv(str(tmp_path / "chunks"), header=True).count() == 360


def test_monitor_rejects_archive_with_separate_queries(tmp_path):
    with pytest.raises(SystemExit):
        command(
            "monitor",
            tmp_path / "in",
            tmp_path / "out",
            "--separate",
            "--archive",
            tmp_path / "archive",
        )


def test_intake_archives_files_and_is_idempotent(spark, delivered, tmp_path, capsys):
    for expected in ("240", "No new files"):
        command("intake", delivered[0], tmp_path / "tables")
        assert expected in capsys.readouterr().out
    assert (
        not any(delivered[0].iterdir())
        and (tmp_path / "tables/archive/2020.csv").exists()
    )


def test_repair_then_resample_then_train(spark, tiny_dir, tmp_path, capsys):
    feed_path, history_path = (
        f"{tiny_dir}/{name}.parquet" for name in ("feed_readings", "history_2021")
    )
    command("repair", feed_path, tmp_path / "repaired", "--names-from", history_path)
    command(
        "resample",
        tmp_path / "years",
        tmp_path / "repaired/readings",
        f"{tiny_dir}/feed_refresh.parquet",
    )
    stdout = capsys.readouterr().out
    assert "renamed" in stdout and "lack a region or a valid time" in stdout
    command("train", tmp_path / "model", tmp_path / "years", "--trees", 3, "--depth", 4)
    metrics = ModelStore(spark, str(tmp_path / "model")).load().evaluation["test"]
    assert metrics["mae"] < metrics["baseline_mae"]


def test_export_table_is_idempotent(spark, awkward_dir, tmp_path, capsys):
    for expected in ("1 chunks written", "0 chunks written"):
        command("export-table", f"{awkward_dir}/feed_readings.parquet", tmp_path)
        assert expected in capsys.readouterr().out


def test_load(spark, delivered, tmp_path):
    input_dir, _ = delivered
    (input_dir / "short.csv").write_text("Date;Heure\n2020-01-01;00:00\n")
    command("load", input_dir, tmp_path / "loaded", "--by-header")

    def read_table(name: str):
        return spark.read.parquet(f"{tmp_path}/loaded/{name}")

    assert read_table("records/status=accepted").count() == 2 * N_TIMESTAMPS * len(
        REGIONS
    )
    assert to_sorted_rows(
        read_table("records/status=rejected").select("line_no", "reason")
    ) == [(2, "field_count")]
    assert to_sorted_rows(read_table("headers").select("status")) == [
        ("mismatch",),
        ("ok",),
        ("ok",),
    ]
    assert to_sorted_rows(
        read_table("by_header").filter("region IS NULL").select("reading_date")
    ) == [("2020-01-01",)]


def test_ingest_rerun_skips_duplicate_file(spark, delivered, tmp_path):
    input_dir, total_consumption = delivered
    command("ingest", input_dir, tmp_path / "store")
    (input_dir / "again.csv").write_bytes((input_dir / "2020.csv").read_bytes())
    command("ingest", input_dir, tmp_path / "store")
    ingest = FileIngest(spark, str(tmp_path / "store"))
    assert to_sorted_rows(ingest.account().select("n_skipped", "n_current")) == [
        (0, 120),
        (0, 120),
        (120, 0),
    ]
    assert (
        sum(row.total_consumption_mw for row in ingest.days.read().collect())
        == total_consumption
    )


def test_train_with_explicit_or_sampled_holdout(spark, delivered, tmp_path):
    holdout_times_df = spark.sql("SELECT timestamp_ntz'2020-01-01 07:00' AS ts")
    holdout_times_df.write.parquet(str(tmp_path / "times"))
    for holdout_args in (
        ["--hold-out-times", tmp_path / "times"],
        ["--hold-out-rows", 1],
    ):
        command(
            "train",
            tmp_path / "model",
            *sorted(delivered[0].iterdir()),
            "--trees",
            2,
            "--depth",
            2,
            *holdout_args,
        )
        assert ModelStore(spark, str(tmp_path / "model")).load().n_train == (
            2 * N_TIMESTAMPS - 1
        ) * len(REGIONS)


def test_prepare_train_and_forecast_from_yearly_csv_files(
    spark, delivered, tmp_path, capsys
):
    yearly_files = sorted(delivered[0].iterdir())
    command("prepare", tmp_path / "prepared", *yearly_files)
    assert spark.read.parquet(
        f"{tmp_path}/prepared/table"
    ).dropna().count() == 2 * N_TIMESTAMPS * len(REGIONS)

    command(
        "train",
        tmp_path / "model",
        *yearly_files,
        "--trees",
        3,
        "--depth",
        3,
        "--region",
        24,
        "--day",
        "2022-05-01",
    )
    stdout = capsys.readouterr().out
    command(
        "forecast",
        tmp_path / "model",
        "--region",
        24,
        "--day",
        "2022-05-01",
        "--output",
        tmp_path / "forecast",
    )
    assert (
        f"{spark.read.parquet(str(tmp_path / 'forecast')).first()['total_prediction']:.2f}"
        in stdout
    )


def test_train_deep_then_forecast(spark, delivered, tmp_path, capsys):
    yearly_files = sorted(delivered[0].iterdir())
    command(
        "train-deep", tmp_path / "model", *yearly_files, "--trees", 3, "--leaf-rows", 2
    )
    assert "baseline_mae" in capsys.readouterr().out
    command(
        "forecast",
        tmp_path / "model",
        "--region",
        24,
        "--day",
        "2022-05-01",
        "--output",
        tmp_path / "forecast",
    )
    assert spark.read.parquet(str(tmp_path / "forecast")).first()["n_hours"] == 24
    with pytest.raises(FileExistsError, match="deep forest"):
        command("train", tmp_path / "model", *yearly_files)


def test_list_and_run_jobs(spark, awkward_dir, tmp_path, capsys):
    command("jobs")
    assert len(capsys.readouterr().out.splitlines()) == len(find_jobs())
    command("run", "rollups.grand_totals", awkward_dir, "--output", tmp_path / "totals")
    assert spark.read.parquet(str(tmp_path / "totals")).count() == 1
