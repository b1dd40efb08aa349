"""Every job with a reference SQL file matches it on the sf0.01 tables and the odd copy."""

from __future__ import annotations

import pytest

from gridflow import jobs
from gridflow.plans.sql_text import oracle_queries

from oracle import assert_same_rows

# Job name and its function, with the key its rows are unique on (None: multiset).
SD = ["site_id", "day"]
SDT = ["site_id", "day", "time"]
JOBS = {
    "pivot_first_wide": (jobs.pivot_first_wide, SDT),
    "pivot_mean_wide": (jobs.pivot_mean_wide, SDT),
    "complete_site_days": (jobs.complete_site_days, SD),
    "daily_emissions_ingest": (jobs.daily_emissions, SDT),
    "daily_basic_ingest": (jobs.daily_basic, SDT),
    "interval_sustainability": (jobs.interval_sustainability, SDT),
    "hourly_last": (jobs.hourly_last_rows, SDT),
    "monthly_hourly_backfill": (jobs.monthly_hourly, SDT),
    "daily_renewable_trend": (jobs.daily_renewable_trend, SD),
    "rows_per_day": (jobs.rows_per_day, SD),
    "hourly_profile": (jobs.hourly_profile, ["site_id", "hour"]),
    "zone_daily_trend": (jobs.zone_daily_trend, ["zone_code", "day"]),
    "day_profile": (jobs.day_profile, SDT),
    "history_calendar": (jobs.history_calendar, ["site_id"]),
    "label_counts_daily": (jobs.label_counts_daily, None),
    "import_dependency_peaks": (jobs.import_dependency_peaks, SD),
    "recent_basic_rows": (jobs.recent_basic_rows, SDT),
    "earliest_rows": (jobs.earliest_rows, SDT),
    "net_flow_consistency": (jobs.net_flow_consistency, SDT),
    "daily_score_summary": (jobs.daily_score_summary, SD),
    "time_format_mix": (jobs.time_format_mix, ["feed", "time_format"]),
    "parse_effective_time": (jobs.parse_effective_time, ["reading_id"]),
    "readings_conform": (jobs.readings_conform, ["reading_id"]),
    "redelivered_readings": (jobs.redelivered_readings, ["reading_id"]),
    "late_arrivals": (jobs.late_arrivals, ["site_id", "day", "feed"]),
    "site_day_ready_times": (jobs.site_day_ready_times, SD),
    "conflicting_readings": (jobs.conflicting_readings, ["site_id", "day", "time", "field_name"]),
    "latest_readings": (jobs.latest_readings, ["site_id", "field_name"]),
    "unmapped_fields": (jobs.unmapped_fields, ["feed", "field_name"]),
    "zone_code_mismatches": (jobs.zone_code_mismatches, ["site_id", "zone_code"]),
    "trailing_window": (jobs.trailing_window, None),
    "date_spine": (jobs.date_spine, SD),
    "missing_dates": (jobs.missing_dates, SD),
    "feed_row_counts": (jobs.feed_row_counts, ["site_id", "day", "feed"]),
    "site_coverage_summary": (jobs.site_coverage_summary, ["site_id"]),
    "legacy_emissions_migration": (jobs.legacy_migration, ["site_id", "time"]),
    "sustainability_score": (jobs.sustainability_score, None),
    "latest_score_board": (jobs.latest_score_board, ["site_id"]),
    "score_band_counts": (jobs.score_band_counts, ["zone_code", "band"]),
    "dashboard_series": (jobs.dashboard_series, SD),
    "sustainability_series": (jobs.sustainability_series, SD),
    "legacy_junk_cells": (jobs.legacy_junk_cells, ["column_name"]),
    "legacy_repeated_loads": (jobs.legacy_repeated_loads, SD),
    "legacy_derived_check": (jobs.legacy_derived_check, ["site_id", "time"]),
    "co2_zero_runs": (jobs.co2_zero_runs, ["site_id", "day", "start_time"]),
    "legacy_rebuild_reconciliation": (jobs.legacy_rebuild_reconciliation, SD),
    "emissions_history_upsert": (jobs.emissions_history_upsert, SDT),
    "payload_outcomes": (jobs.payload_outcomes, ["payload_id"]),
    "payload_rows": (jobs.payload_rows, ["payload_id", "seq"]),
    "latest_payloads": (jobs.latest_payloads, ["site_id", "day", "feed"]),
    "payload_emissions_ingest": (jobs.payload_emissions, SDT),
    "payload_basic_ingest": (jobs.payload_basic, SDT),
    "feed_request_plan": (jobs.feed_request_plan, ["site_id", "day", "feed"]),
    "refetch_queue": (jobs.refetch_queue, ["site_id", "day", "feed"]),
    "inactive_site_payloads": (jobs.inactive_site_payloads, SD),
    "payload_readings_land": (jobs.payload_readings_land, ["payload_id", "seq"]),
    "payload_monthly_backfill": (jobs.payload_monthly, SDT),
    "interval_completeness": (jobs.interval_completeness, ["site_id", "day", "feed"]),
    "missing_interval_runs": (jobs.missing_interval_runs, ["site_id", "day", "feed", "start_time"]),
    "payload_revisions": (jobs.payload_revisions, ["payload_id", "time", "field_name"]),
    "site_daily_energy": (jobs.site_daily_energy, SD),
    "zone_daily_energy": (jobs.zone_daily_energy, ["zone_code", "day"]),
}


def _cases():
    names = sorted(oracle_queries())
    return [(n, folder) for n in names if n in JOBS for folder in ("sf001", "odd_dir")]


@pytest.mark.parametrize("name,folder", _cases())
def test_job_matches_reference_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    job, key = JOBS[name]
    assert_same_rows(job(spark, base), oracle_queries()[name], base, key=key)


def test_every_sql_file_has_a_job():
    assert set(oracle_queries()) <= set(JOBS)
