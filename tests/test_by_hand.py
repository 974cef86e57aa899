"""Tests for audits, profiles, the baseline and drift on small synthetic inputs with hand-computed expected values."""

from datetime import date, datetime

import pytest
from gridflow.operators import audits, profiles
from gridflow.operators.completeness import measure_drift
from gridflow.workspace import create_local_dataframe
from tests.awkward import to_dataframe, at, make_reading


def found(df) -> set[tuple]:
    rows = [tuple(row) for row in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def time(text: str) -> datetime:
    return datetime.fromisoformat(text)


def test_timestamp_audit_reports_first_failed_check(spark):
    rows = [
        make_reading(reading_date="2023-02-30"),
        at(1, "2023-02-30 25:61", 1),
        at(2, "2023-01-04 24:00", 1),
        at(3, "2023-01-04 10:00", 1),
        at(4, "2023-03-26 02:30", 1, date_time_raw="2023-03-26T03:30:00+02:00"),
        *(
            at(
                5,
                "2023-01-04 10:00",
                1,
                code,
                date_time_raw="2023-01-04T10:00:00+01:00",
            )
            for code in (11, 11, 24, None)
        ),
    ]
    failures = {
        ("feed", status, 1, 1)
        for status in ("bad_date", "bad_time", "raw_missing", "raw_differs")
    }
    expected = {("feed", "missing", 1, 0), *failures, ("feed", "ok", 4, 2)}
    assert (
        found(audits.audit_timestamps({"feed": to_dataframe(spark, rows)})) == expected
    )


def test_outages_span_nulls_midnight_and_unaligned_timestamps(spark):
    timestamps = [
        "04 10:00",
        "04 10:00",
        "04 10:15",
        "04 10:45",
        "04 11:01",
        "06 00:01",
    ]
    rows = [at(0, f"2023-01-{ts}", 1) for ts in timestamps]
    rows += [at(0, "2023-01-04 10:30", None), at(0, "2023-01-05 10:00", 1, 24)]
    assert found(audits.find_outages(to_dataframe(spark, rows))) == {
        (11, time("2023-01-04 10:15"), time("2023-01-04 10:45"), 1),
        (11, time("2023-01-04 10:45"), time("2023-01-04 11:01"), 1),
        (11, time("2023-01-04 11:01"), time("2023-01-06 00:01"), 37 * 4 - 1),
    }


def test_lateness_is_measured_against_max_event_time_per_region(spark):
    event_times = ["05 00:15", "05 00:00", "05 00:15", "04 23:30", "05 25:00"]
    rows = [
        *(at(n, f"2023-01-{ts}", None) for n, ts in enumerate(event_times)),
        at(9, "2023-01-01 00:00", 1, 24),
    ]
    assert found(audits.summarize_late_arrivals(to_dataframe(spark, rows))) == {
        (11, 4, 2, 1, 45, 30.0),
        (24, 1, 0, 0, 0, None),
    }


def test_energy_balance_avoids_overflow_and_reports_first_row_with_max_gap(spark):
    rows = [
        at(7, "2023-01-04 10:00", 100, exchange_mw=10, wind_mw=96, pumping_mw=-3),
        at(5, "2023-01-04 10:15", 100, exchange_mw=97),
        at(1, "2023-01-04 10:30", 100),
        at(2, "2023-01-05 10:00", -2, exchange_mw=0, thermal_mw=2**31 - 1),
        at(3, "2023-01-06 10:00", None, exchange_mw=0),
    ]
    assert found(audits.audit_energy_balance(to_dataframe(spark, rows))) == {
        ("2023-01-04", 11, 3, 2, 3, 3.0, 5),
        ("2023-01-05", 11, 1, 1, 2**31 + 1, 2.0**31 + 1, 2),
        ("2023-01-06", 11, 1, 0, None, None, None),
    }


def test_mix_shares_exclude_pumping_and_are_null_for_zero_generation(spark):
    january_reading = at(
        1, "2023-01-04 10:00", 1, wind_mw=30, solar_mw=10, pumping_mw=-9
    )
    shares_df = profiles.compute_monthly_mix_shares(
        to_dataframe(spark, [january_reading, at(2, "2023-02-04 10:00", 1, wind_mw=0)])
    )
    assert shares_df.count() == 12
    assert found(
        shares_df.filter("total_mw IS NOT NULL").drop("region_code", "year")
    ) == {
        (1, "wind", 30, 0.75),
        (1, "solar", 10, 0.25),
        (2, "wind", 0, None),
    }


def test_year_over_year_compares_only_consecutive_years(spark):
    values = [(2020, 0), (2021, 10), (2021, 30), (2022, 30), (2024, 5)]
    rows = [at(0, f"{year}-03-01 10:00", value) for year, value in values]
    assert found(
        profiles.compute_year_over_year(to_dataframe(spark, rows)).drop(
            "region_code", "month"
        )
    ) == {
        (2020, 1, 0.0, None, None),
        (2021, 2, 20.0, 0.0, None),
        (2022, 1, 30.0, 20.0, 1.5),
        (2024, 1, 5.0, None, None),
    }


def test_weekly_profile_starts_on_monday_and_counts_duplicates(spark):
    monday_readings = [
        ("02 08:00", 1),
        ("02 08:00", 1),
        ("09 08:45", 4),
        ("16 08:15", 10),
    ]
    rows = [at(0, f"2023-01-{ts}", value) for ts, value in monday_readings]
    assert found(profiles.compute_weekly_profile(to_dataframe(spark, rows))) == {
        (11, 0, 8, 4, 4.0, 2.5, 1, 10)
    }


def test_daily_energy_and_total_load_use_latest_non_null_reading_per_timestamp(spark):
    rows = [
        at(1, "2023-01-04 10:00", 999),
        at(2, "2023-01-04 10:00", 40),
        at(3, "2023-01-04 10:00", None),
        at(0, "2023-01-04 18:00", 40),
        at(4, "2023-01-04 10:00", 2, 24),
    ]
    ten_am = time("2023-01-04 10:00")
    day = date(2023, 1, 4)
    readings_df = to_dataframe(spark, rows)
    assert found(profiles.compute_daily_energy(readings_df)) == {
        (11, day, 2, 20.0, 40, ten_am),
        (24, day, 1, 0.5, 2, ten_am),
    }
    load_curve_df = profiles.compute_total_load_curve(readings_df).select(
        "ts", "n_regions", "total_consumption_mw"
    )
    assert found(load_curve_df) == {(ten_am, 2, 42), (time("2023-01-04 18:00"), 1, 40)}


def test_drift_is_scaled_by_history_stddev_and_null_for_constant_column(spark):
    history_df = create_local_dataframe(
        spark, [(1.0, 5.0), (5.0, 5.0), (None, 5.0), (None, 5.0)], "a double, b double"
    )
    feed_df = create_local_dataframe(
        spark, [(9.0, 6.0), (9.0, None)], "a double, b double"
    )
    columns = [
        "history_mean",
        "history_stddev",
        "history_missing_share",
        "feed_mean",
        "feed_missing_share",
        "shift",
    ]
    stats_by_column = {
        row.column_name: [row[name] for name in columns]
        for row in measure_drift(history_df, feed_df, ["a", "b"]).collect()
    }
    assert stats_by_column == {
        "a": pytest.approx([3, 2, 0.5, 9, 0, 3]),
        "b": [5, 0, 0, 6, 0.5, None],
    }
