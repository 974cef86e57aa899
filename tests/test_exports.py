import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from gridflow.operators.ranking import Ranking
from gridflow.operators.rollups import build_region_snapshots
from gridflow.plans import exports, loading, rollups
from gridflow.schema import FIELDS, HEADERS
from gridflow.sources import chunks
from gridflow.sources.archive import (
    RESTORED_READ_OPTIONS,
    make_archive_file_order,
    restore_files,
)
from gridflow.sources.delimited import read_raw
from gridflow.sources.tables import load_feed, load_lines
from gridflow.workspace import session_settings
from tests.awkward import to_dataframe, make_reading
from tests.comparing import assert_matches_sql, run_sql
from tests.faults import fail_first_task_attempts


def with_chunk_rows(statement: str, chunk_rows: int) -> str:
    return statement.replace(str(chunks.CHUNK_ROWS), str(chunk_rows))


def read_records_by_chunk(export_dir: Path) -> dict[int, list[list[str]]]:
    """Read an export with Python's csv module and return its records keyed by chunk ID."""
    records_by_chunk = {}
    for part_path in sorted(export_dir.glob("chunk_id=*/*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file, delimiter=";")
        assert header[: len(FIELDS)] == list(HEADERS.values())
        records_by_chunk.setdefault(
            int(part_path.parent.name.split("=")[1]), []
        ).extend(records)
    return records_by_chunk


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (exports.plan_chunks, exports.CHUNK_PLAN_SQL),
        (exports.first_chunk, exports.FIRST_CHUNK_SQL),
        (exports.chunks_by_time, exports.CHUNKS_BY_TIME_SQL),
        (exports.export_raw_feed, exports.RAW_CHUNKS_SQL),
        (exports.drain_feed, exports.DRAINED_CHUNKS_SQL),
        (rollups.snapshots_by_chunk, rollups.SNAPSHOTS_BY_CHUNK_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_matches_sql_with_many_small_chunks(spark, awkward_dir, job, statement):
    assert_matches_sql(
        job(spark, awkward_dir, chunk_rows=37),
        awkward_dir,
        with_chunk_rows(statement, 37),
    )


def test_snapshots_accumulate_totals_across_spans(spark, awkward_dir):
    ranking = Ranking(load_feed(spark, awkward_dir), ["row_id"])
    snapshots_df = build_region_snapshots(
        chunks.assign_chunks(ranking, 20),
        chunks.count_chunks(ranking.n_rows, 20),
        span=4,
    )
    assert_matches_sql(
        snapshots_df, awkward_dir, with_chunk_rows(rollups.SNAPSHOTS_BY_CHUNK_SQL, 20)
    )


@pytest.mark.parametrize(
    ("n_rows", "sizes"), [(0, {}), (6, {0: 3, 1: 3}), (7, {0: 3, 1: 3, 2: 1})]
)
def test_export_overwrites_previous_export_and_writes_no_empty_chunks(
    spark, tmp_path, n_rows, sizes
):
    chunks.export_table(
        to_dataframe(spark, [make_reading(i) for i in range(20)]),
        str(tmp_path),
        chunk_rows=3,
    )
    chunks.export_table(
        to_dataframe(spark, [make_reading(i) for i in range(n_rows)]),
        str(tmp_path),
        chunk_rows=3,
    )
    assert {
        chunk: len(records)
        for chunk, records in read_records_by_chunk(tmp_path).items()
    } == sizes


def test_raw_export_preserves_order_and_values_across_parts_and_splits(
    spark, awkward_dir, tmp_path
):
    restore_files(
        load_lines(spark, awkward_dir),
        str(tmp_path / "files"),
        deliveries=2,
        lines_per_part=9,
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        raw_df = read_raw(spark, str(tmp_path / "files"), **RESTORED_READ_OPTIONS)
        chunks.export_records(
            raw_df,
            str(tmp_path / "chunks"),
            50,
            make_archive_file_order(load_lines(spark, awkward_dir)),
        )

    ordered_rows = run_sql(
        awkward_dir, f"{loading.RAW_RECORDS_SQL} ORDER BY file_name, line_no"
    ).to_pylist()
    expected = [[row[name] or "" for name in FIELDS] for row in ordered_rows]
    actual = read_records_by_chunk(tmp_path / "chunks")
    assert [sorted(actual[chunk]) for chunk in sorted(actual)] == [
        sorted(expected[start : start + 50]) for start in range(0, len(expected), 50)
    ]


def test_distinct_export_keeps_first_occurrence_of_each_record(spark, tmp_path):
    natures = ["b", "a", "b", None, "c", None, "a"]
    df = to_dataframe(
        spark,
        [make_reading(row_id, nature=nature) for row_id, nature in enumerate(natures)],
    )
    assert (
        chunks.export_table(df, str(tmp_path / "table"), chunk_rows=2, distinct=True)
        == 4
    )
    (tmp_path / "feed.csv").write_text(
        "\n".join(["header", *(f";;{nature or ''}" for nature in natures)])
    )
    chunks.export_records(
        read_raw(spark, str(tmp_path / "feed.csv")),
        str(tmp_path / "raw"),
        2,
        distinct=True,
    )
    for name in ("raw", "table"):
        actual = read_records_by_chunk(tmp_path / name)
        assert {
            chunk: sorted(record[2] for record in actual[chunk]) for chunk in actual
        } == {0: ["a", "b"], 1: ["", "c"]}
    assert sorted(record[-1] for records in actual.values() for record in records) == [
        "0",
        "1",
        "3",
        "4",
    ]


def test_export_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        chunks.export_table(to_dataframe(spark, [make_reading()]), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_interrupted_export_resumes_without_rewriting_committed_chunks(
    spark, awkward_dir, tmp_path
):
    feed_df = load_feed(spark, awkward_dir)
    export_dir = tmp_path / "stopped"
    export = chunks.ResumableExport(spark, str(export_dir), chunk_rows=100)
    assert export.run(feed_df, until_chunk=3) == 3
    committed_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(export_dir).items()
        if "chunk_id=" in str(path)
    }
    # Simulate a truncated file left by an interrupted write of the next chunk.
    (export_dir / "chunk_id=3").mkdir()
    (export_dir / "chunk_id=3" / "part-cut-off.csv").write_text("header\n11;Nor")

    report = (
        exports.resume_export(spark, awkward_dir, str(export_dir), chunk_rows=100)
        .orderBy("chunk_id")
        .collect()
    )
    assert [row["finished_in_run"] for row in report] == [1] * 3 + [2] * (
        len(report) - 3
    )
    assert committed_mtimes.items() <= get_file_mtimes(export_dir).items()

    chunks.export_table(feed_df, str(tmp_path / "unbroken"), chunk_rows=100)
    resumed = read_records_by_chunk(export_dir)
    uninterrupted = read_records_by_chunk(tmp_path / "unbroken")
    assert {chunk: sorted(records) for chunk, records in resumed.items()} == {
        chunk: sorted(records) for chunk, records in uninterrupted.items()
    }

    final_mtimes = get_file_mtimes(export_dir)
    assert export.run(feed_df) == 0
    assert get_file_mtimes(export_dir) == final_mtimes


def test_task_retries_write_identical_chunks(spark, awkward_dir, tmp_path):
    feed_df = load_feed(spark, awkward_dir)
    flaky_df = fail_first_task_attempts(feed_df.repartition(3))
    exported = []
    for name, readings_df in (("steady", feed_df), ("flaky", flaky_df)):
        chunks.export_table(readings_df, str(tmp_path / name), chunk_rows=100)
        exported.append(
            {
                chunk: sorted(records)
                for chunk, records in read_records_by_chunk(tmp_path / name).items()
            }
        )
    assert exported[0] == exported[1]


def test_resume_fails_without_progress_log(spark, tmp_path):
    readings_df = to_dataframe(spark, [make_reading()])
    chunks.export_table(readings_df, str(tmp_path))
    with pytest.raises(FileExistsError, match="progress"):
        chunks.ResumableExport(spark, str(tmp_path)).run(readings_df)


def test_resume_fails_when_input_changes(spark, awkward_dir, tmp_path):
    feed_df = load_feed(spark, awkward_dir)
    export = chunks.ResumableExport(spark, str(tmp_path), chunk_rows=100)
    export.run(feed_df, until_chunk=1)
    with pytest.raises(ValueError, match="cannot continue"):
        export.run(feed_df.filter(col("row_id") > 0))
    shifted_ids_df = feed_df.withColumn(
        "row_id", expr("if(row_id > 0, row_id, row_id + 1000000000)")
    )
    with pytest.raises(ValueError, match="cannot continue"):
        export.run(shifted_ids_df)


def test_unordered_export_avoids_shuffle_and_respects_chunk_size(
    spark, awkward_dir, tmp_path, capsys
):
    feed_df = load_feed(spark, awkward_dir)
    feed_df = feed_df.union(feed_df)
    chunks.assign_chunks_within_partitions(feed_df, 70).explain()
    assert "Exchange" not in capsys.readouterr().out
    chunks.export_unordered(feed_df, str(tmp_path), 70)
    sizes = [len(records) for records in read_records_by_chunk(tmp_path).values()]
    assert sum(sizes) == feed_df.count() and max(sizes) == 70


@pytest.mark.parametrize(
    ("n_records", "most", "ranges"),
    [
        (0, 4, []),
        (5, 1, [[0], [1], [2]]),
        (19, 3, [[0], [1, 2], [3, 4, 5], [6, 7, 8], [9]]),
        (24, 4, [[0], [1, 2], [3, 4, 5, 6], [7, 8, 9, 10], [11]]),
    ],
)
def test_each_incremental_commit_reads_only_its_chunk_range(
    spark, tmp_path, monkeypatch, n_records, most, ranges
):
    source_path = tmp_path / "feed.csv"
    export_dir = tmp_path / "chunks"
    source_path.write_text(
        "\n".join([";".join(HEADERS.values()), *map(str, range(n_records))]),
        encoding="utf-8",
    )
    original_write = chunks._write
    commits = []
    files_read = []

    def spy_write(chunked_df, output_dir):
        original_write(chunked_df, output_dir)
        files_read.extend(chunked_df.inputFiles())
        commits.append(
            sorted(read_records_by_chunk(export_dir))[sum(map(len, commits)) :]
        )

    monkeypatch.setattr(chunks, "_write", spy_write)
    n_chunks = chunks.export_records_incrementally(
        read_raw(spark, str(source_path)),
        str(export_dir),
        2,
        max_chunks_per_commit=most,
    )
    assert commits == ranges and n_chunks == sum(map(len, ranges))
    assert len(files_read) == len(set(files_read))
    exported = [
        (chunk, int(record[0]))
        for chunk, records in sorted(read_records_by_chunk(export_dir).items())
        for record in records
    ]
    assert exported == [(i // 2, i) for i in range(n_records)]
