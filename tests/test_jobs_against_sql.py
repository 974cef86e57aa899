"""Compare every job that has a SQL equivalent with its reference query on realistic, edge-case and empty tables."""

import pytest

from gridflow.plans import (
    audits,
    baselines,
    downloads,
    exports,
    forests,
    history,
    loading,
    monitoring,
    profiles,
    regions,
    rollups,
    splits,
)
from tests.comparing import assert_matches_sql

FEED_JOBS = [
    (exports.plan_chunks, exports.CHUNK_PLAN_SQL),
    (exports.first_chunk, exports.FIRST_CHUNK_SQL),
    (exports.chunks_by_time, exports.CHUNKS_BY_TIME_SQL),
    (exports.export_raw_feed, exports.RAW_CHUNKS_SQL),
    (exports.drain_feed, exports.DRAINED_CHUNKS_SQL),
    (loading.raw_records, loading.RAW_RECORDS_SQL),
    (loading.column_types, loading.COLUMN_TYPES_SQL),
    (loading.records_by_header, loading.RECORDS_BY_HEADER_SQL),
    (loading.inferred_measures, loading.INFERRED_MEASURES_SQL),
    (loading.ingest_files, loading.FILE_ACCOUNTS_SQL),
    (loading.header_report, loading.HEADER_REPORT_SQL),
    (loading.quarantine, loading.REJECTED_LINES_SQL),
    (loading.write_and_read_back, loading.READ_BACK_SQL),
    (rollups.daily_consumption, rollups.DAILY_CONSUMPTION_SQL),
    (rollups.daily_region_mix, rollups.DAILY_REGION_MIX_SQL),
    (rollups.region_mix, rollups.REGION_MIX_SQL),
    (rollups.grand_totals, rollups.GRAND_TOTALS_SQL),
    (rollups.snapshots_by_chunk, rollups.SNAPSHOTS_BY_CHUNK_SQL),
    (monitoring.running_daily_consumption, rollups.DAILY_CONSUMPTION_SQL),
    (monitoring.running_daily_region_mix, rollups.DAILY_REGION_MIX_SQL),
    (monitoring.running_region_mix, rollups.REGION_MIX_SQL),
    (monitoring.running_grand_totals, rollups.GRAND_TOTALS_SQL),
    (monitoring.latest_readings, monitoring.LATEST_READINGS_SQL),
    (monitoring.monitor_files, monitoring.FILE_ROLLUPS_SQL),
    (monitoring.monitor_files_separately, monitoring.FILE_ROLLUPS_SQL),
    (monitoring.supervised_rollups, monitoring.SUPERVISED_ROLLUPS_SQL),
    (monitoring.typed_records, monitoring.TYPED_RECORDS_SQL),
    (monitoring.export_and_monitor, monitoring.RECONCILED_REGIONS_SQL),
    (monitoring.totals_across_restart, monitoring.TOTALS_OF_BOTH_DOWNLOADS_SQL),
    (monitoring.distinct_totals, monitoring.DISTINCT_TOTALS_SQL),
    (monitoring.corrected_totals, monitoring.CORRECTED_TOTALS_SQL),
    (monitoring.hourly_consumption, monitoring.HOURLY_CONSUMPTION_SQL),
    (history.calendar_features, history.CALENDAR_FEATURES_SQL),
    (history.history_from_feed, history.HISTORY_FROM_FEED_SQL),
    (regions.repaired_feed, regions.REPAIRED_FEED_SQL),
    (splits.feed_sample, splits.FEED_SAMPLE_SQL),
    (downloads.new_records, downloads.NEW_RECORDS_SQL),
    (downloads.merged_readings, downloads.MERGED_READINGS_SQL),
    (downloads.refreshed_daily_totals, downloads.REFRESHED_DAILY_TOTALS_SQL),
    (audits.repeated_slots, audits.REPEATED_SLOTS_SQL),
    (audits.outages, audits.OUTAGES_SQL),
    (audits.timestamp_audit, audits.TIMESTAMP_AUDIT_SQL),
    (audits.late_arrivals, audits.LATE_ARRIVALS_SQL),
    (audits.balance_gaps, audits.BALANCE_GAPS_SQL),
    (profiles.daily_energy, profiles.DAILY_ENERGY_SQL),
    (profiles.total_load_curve, profiles.TOTAL_LOAD_CURVE_SQL),
]
HISTORY_JOBS = [
    (history.appended_history, history.APPENDED_HISTORY_SQL),
    (history.prepared_history, history.PREPARED_HISTORY_SQL),
    (history.fill_report, history.FILL_REPORT_SQL),
    (history.null_profile, history.NULL_PROFILE_SQL),
    (history.null_total, history.NULL_TOTAL_SQL),
    (history.completeness_by_year, history.COMPLETENESS_BY_YEAR_SQL),
    (history.column_medians, history.COLUMN_MEDIANS_SQL),
    (history.filled_from_training_rows, history.FILLED_FROM_TRAINING_ROWS_SQL),
    (history.filled_by_region, history.FILLED_BY_REGION_SQL),
    (history.feature_drift, history.FEATURE_DRIFT_SQL),
    (splits.holdout_split, splits.HOLDOUT_SPLIT_SQL),
    (splits.split_by_draw, splits.SPLIT_BY_DRAW_SQL),
    (splits.split_by_list, splits.SPLIT_BY_LIST_SQL),
    (splits.rows_at_listed_times, splits.ROWS_AT_LISTED_TIMES_SQL),
    (splits.unlisted_times, splits.UNLISTED_TIMES_SQL),
    (baselines.baseline_errors, baselines.BASELINE_ERRORS_SQL),
    (baselines.baseline_bands, baselines.BASELINE_BANDS_SQL),
    (baselines.baseline_forecasts, baselines.BASELINE_FORECASTS_SQL),
    (baselines.feature_means, baselines.FEATURE_MEANS_SQL),
    (baselines.future_features, baselines.FUTURE_FEATURES_SQL),
    (forests.streamed_features, forests.STREAMED_FEATURES_SQL),
    (profiles.monthly_mix_shares, profiles.MONTHLY_MIX_SHARES_SQL),
    (profiles.year_over_year, profiles.YEAR_OVER_YEAR_SQL),
    (profiles.weekly_profile, profiles.WEEKLY_PROFILE_SQL),
]


def parametrize_jobs(jobs):
    return pytest.mark.parametrize(
        ("job", "statement"), jobs, ids=[job.__name__ for job, _ in jobs]
    )


@parametrize_jobs(FEED_JOBS + HISTORY_JOBS)
def test_matches_sql_on_sample_tables(spark, sample_dir, job, statement):
    assert_matches_sql(job(spark, sample_dir), sample_dir, statement)


@parametrize_jobs(FEED_JOBS + HISTORY_JOBS)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, job, statement):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, statement)


@parametrize_jobs(FEED_JOBS)
def test_matches_sql_on_empty_feed(spark, empty_dir, job, statement):
    assert_matches_sql(job(spark, empty_dir), empty_dir, statement)
