"""Tests for resampling the feed into yearly files of half-hourly readings, against hand-computed results."""

import csv
from datetime import datetime

import pytest
from pyspark.sql.functions import raise_error

from gridflow.operators.features import to_numeric_table
from gridflow.schema import HEADERS, YEARLY_PLACEHOLDER_HEADER
from gridflow.sources.tables import read_history_files
from gridflow.sources.yearly import ResamplingReport, YearlyFiles
from tests.awkward import to_dataframe, at
from tests.comparing import to_sorted_rows

FEED_ROWS = [
    at(1, "2023-03-26 02:30", 10, battery_charge="0.0001", tco_wind_pct=float("nan")),
    at(2, "2023-03-26 02:45", 99, region="two\nlines;"),
    at(
        3,
        "2023-03-26 02:45",
        15,
        region="two\nlines;",
        battery_charge="2,5",
        tco_wind_pct=float("inf"),
    ),
    at(9, "2023-12-31 23:59", 70),
    at(5, "2024-01-01 00:00", 7, 2**40, battery_charge="12345678900"),
    at(6, "2023-02-30 10:00", 1),
    at(7, "2023-03-26 02:30", 1, None),
]
REFRESH_ROWS = [at(1, "2023-12-31 23:59", None), at(2, "2023-03-26 24:00", 1)]
EXPECTED_HALF_HOURLY_ROWS = [
    (2023, 11, datetime(2023, 3, 26, 2, 30), 12.5, 0.0001, float("inf")),
    (2023, 11, datetime(2023, 12, 31, 23, 30), None, None, None),
    (2024, 2**40, datetime(2024, 1, 1), 7.0, 12345678900.0, None),
]
COMPARED_COLUMNS = [
    "source_year",
    "region_code",
    "ts",
    "consumption_mw",
    "battery_charge",
    "tco_wind_pct",
]


@pytest.fixture
def years(spark, tmp_path):
    yearly_files = YearlyFiles(spark, str(tmp_path / "years"))
    yearly_files.replace(
        [to_dataframe(spark, FEED_ROWS), to_dataframe(spark, REFRESH_ROWS)]
    )
    return yearly_files


def test_resampling_averages_latest_readings_and_accounts_for_every_row(years):
    assert (
        sorted(to_sorted_rows(years.read().select(COMPARED_COLUMNS)))
        == EXPECTED_HALF_HOURLY_ROWS
    )
    assert years.report() == ResamplingReport(
        n_unplaced=3, n_superseded=2, n_current=4, n_half_hours=3
    )


def test_yearly_files_use_history_headers_and_are_readable_as_history(
    spark, years, tmp_path
):
    for part_file in tmp_path.glob("years/source_year=*/*.csv"):
        header, *records = csv.reader(
            part_file.read_text(encoding="utf-8").splitlines(), delimiter=";"
        )
        assert header == [*list(HEADERS.values())[:-1], YEARLY_PLACEHOLDER_HEADER]
        assert {len(record) for record in records} == {30}
    history_df = read_history_files(spark, [f"{years.folder}/source_year=2024"])
    assert to_sorted_rows(
        to_numeric_table(history_df).select("consumption_mw", "battery_charge")
    ) == [(7, 12345678900)]


def test_replace_changes_nothing_on_failure_and_overwrites_all_years_on_success(
    spark, years
):
    new_df = to_dataframe(spark, [at(1, "2025-01-01 00:29", 4)]).repartition(2)
    original_report = years.report()
    with pytest.raises(Exception, match="a made-up failure"):
        years.replace(
            [new_df.withColumn("wind_mw", raise_error("a made-up failure").cast("int"))]
        )
    assert (
        sorted(to_sorted_rows(years.read().select(COMPARED_COLUMNS)))
        == EXPECTED_HALF_HOURLY_ROWS
        and years.report() == original_report
    )
    assert years.replace([new_df]) == ResamplingReport(0, 0, 1, 1)
    assert to_sorted_rows(years.read().select(COMPARED_COLUMNS[:4])) == [
        (2025, 11, datetime(2025, 1, 1), 4)
    ]
