"""Test incremental file ingestion and edge-case files. All file contents are synthetic test data."""

import pytest

from gridflow.plans import exports, loading, monitoring
from gridflow.sources.delimited import read_raw
from gridflow.sources.ingest import FileIngest
from gridflow.sources.stored import KeyedTable
from gridflow.workspace import create_local_dataframe
from tests.awkward import HEADER
from tests.comparing import to_sorted_rows

SHORT = "Code INSEE région;Date;Heure;Consommation (MW)"
SWAPPED = "Consommation (MW);Heure;Date;Code INSEE région"
FIRST_FILE_LINES = [
    SHORT,
    "11;2023-01-04;10:00;5",
    "11;2023-01-04;10:15;7",
    "",
    ";2023-01-04;10:00;9",
    "11;2023-01-04;10:15;8",
]
LINES_BY_FILE = {
    "a": FIRST_FILE_LINES,
    "b": [
        SWAPPED,
        "ND;10:00;2023-01-04;11",
        "3;24:00;2023-01-04;11",
        "20;10:00;2023-01-05;11",
    ],
    "c": FIRST_FILE_LINES,
    "d": [SHORT],
}
EXPECTED_AUDIT_ROWS = [
    ("a", None, 4, 0, 1, 2, 1, 8),
    ("b", None, 3, 0, 1, 0, 2, 20),
    ("c", "a", 4, 4, 0, 0, 0, None),
    ("d", None, 0, 0, 0, 0, 0, None),
]


def make_lines_df(spark, lines_by_file):
    rows = [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "file_name string, line_no bigint, line string"
    )


def assert_ingested_exactly_once(ingest):
    assert [row[:8] for row in to_sorted_rows(ingest.account())] == EXPECTED_AUDIT_ROWS
    assert to_sorted_rows(
        ingest.rejected.read_all().select("file_name", "line_no", "reason")
    ) == [
        ("a", 5, "no_region"),
        ("b", 3, "bad_time"),
    ]
    daily_totals_df = ingest.days.read().select(
        "reading_date", "n_slots", "total_consumption_mw"
    )
    assert to_sorted_rows(daily_totals_df) == [
        ("2023-01-04", 2, 8),
        ("2023-01-05", 1, 20),
    ]


@pytest.mark.parametrize("runs", [["abcd"], ["a", "ab", "ab", "cd"]])
def test_single_and_incremental_runs_produce_same_tables(spark, tmp_path, runs):
    ingest = FileIngest(spark, str(tmp_path))
    for file_names in runs:
        ingest.take_in(
            make_lines_df(spark, {name: LINES_BY_FILE[name] for name in file_names})
        )
    assert_ingested_exactly_once(ingest)
    assert ingest.files.last_version() == len(set(runs)) - 1


def test_next_run_completes_interrupted_ingest(spark, tmp_path, monkeypatch):
    def fail_upsert(*args):
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(KeyedTable, "upsert", fail_upsert)
        FileIngest(spark, str(tmp_path)).take_in(
            make_lines_df(spark, {"a": FIRST_FILE_LINES})
        )
    ingest = FileIngest(spark, str(tmp_path))
    with pytest.raises(ValueError, match="missing"):
        ingest.take_in(make_lines_df(spark, {"b": LINES_BY_FILE["b"]}))
    ingest.take_in(make_lines_df(spark, LINES_BY_FILE))
    assert_ingested_exactly_once(ingest)


SPECIAL_CHAR_TEXT = "\uffff\ufffe\0\\#\x1f\u2028\ufffe"
LONG_FILE_NAME = "dépôt/électricité " * 17 + ".csv"


@pytest.fixture(scope="module")
def extreme_dir(spark, tmp_path_factory) -> str:
    """Write feed lines with a 25,000-field line, a special-character line and a file name over 300 characters long."""
    data_dir = tmp_path_factory.mktemp("extreme")
    wide_line = "11;Nord;;2023-01-04;10:00;;5" + ";1" * 24_993
    special_char_line = f"\uffff;Nord;{SPECIAL_CHAR_TEXT};2023-01-04;10:15;;7"
    lines_by_file = {LONG_FILE_NAME: [HEADER, wide_line, special_char_line]}
    make_lines_df(spark, lines_by_file).write.parquet(f"{data_dir}/feed_lines.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", [loading.raw_records, monitoring.typed_records])
def test_truncates_wide_lines_and_preserves_special_characters_and_long_file_names(
    spark, extreme_dir, job
):
    actual_df = job(spark, extreme_dir).selectExpr(
        "file_name", "int(consumption_mw)", "trailing_empty", "nature"
    )
    assert to_sorted_rows(actual_df) == [
        (LONG_FILE_NAME, 5, "1", None),
        (LONG_FILE_NAME, 7, None, SPECIAL_CHAR_TEXT),
    ]


@pytest.mark.parametrize(
    "job",
    [
        exports.export_raw_feed,
        monitoring.monitor_files,
        monitoring.monitor_files_separately,
        monitoring.live_snapshots,
    ],
)
def test_totals_include_records_with_wide_lines_special_characters_and_long_file_names(
    spark, extreme_dir, job
):
    assert to_sorted_rows(
        job(spark, extreme_dir).select("total_consumption_mw").dropna().distinct()
    ) == [(12,)]


def test_export_preserves_special_characters(spark, extreme_dir, tmp_path):
    exports.export_raw_feed(spark, extreme_dir, str(tmp_path))
    exported_df = read_raw(spark, str(tmp_path)).select("region_code", "nature")
    assert set(to_sorted_rows(exported_df)) == {
        ("11", None),
        ("\uffff", SPECIAL_CHAR_TEXT),
    }
