"""Plan shape: native expressions only, pushed filters, no single-task windows, partition independence."""

from __future__ import annotations

import datetime as dt

import pytest

from gridflow import jobs
from gridflow.plans import ingest, scores
from gridflow.sources import tables
from gridflow.sources.sinks import stored_bytes

READING_JOBS = [
    jobs.daily_emissions, jobs.daily_basic, jobs.monthly_hourly, jobs.interval_sustainability,
    jobs.feed_row_counts, jobs.conflicting_readings, jobs.latest_readings, jobs.recent_basic_rows,
    jobs.payload_emissions, jobs.sustainability_score, jobs.dashboard_series, jobs.co2_zero_runs,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READING_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_the_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("job", READING_JOBS, ids=lambda j: j.__name__)
def test_single_task_exchanges_only_feed_partial_aggregates(spark, sf0001, job):
    lines = _plan(job(spark, sf0001)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate" in lines[i + 1] and "partial_" in lines[i + 1], line


def test_day_window_reaches_the_scan(spark, sf0001):
    plan = _plan(ingest.monthly_rows(tables.readings(spark, sf0001), as_of=dt.date(2026, 2, 1)))
    assert "PushedFilters: [IsNotNull(day), GreaterThanOrEqual(day,2026-01-02)" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.complete_site_days(spark, sf0001))
    assert "ReadSchema: struct<site_id:bigint,day:date,feed:string>" in plan


def test_day_filter_of_scores_runs_after_scoring(spark, sf0001):
    day = scores.legacy_scores(tables.legacy_emissions(spark, sf0001)).agg({"day": "max"}).collect()[0][0]
    whole = {(r["site_id"], r["time"]): r["sustainability"]
             for r in scores.legacy_scores(tables.legacy_emissions(spark, sf0001)).collect()
             if r["time"].date() == day}
    one = {(r["site_id"], r["time"]): r["sustainability"]
           for r in scores.legacy_scores(tables.legacy_emissions(spark, sf0001), day).collect()}
    assert one and one == whole


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    readings = tables.readings(spark, sf0001)
    a = sorted(tuple(r) for r in ingest.emissions_rows(readings.repartition(1)).collect())
    b = sorted(tuple(r) for r in ingest.emissions_rows(readings.repartition(7, "reading_id")).collect())
    c = sorted(tuple(r) for r in ingest.basic_rows(readings.repartition(1)).collect())
    d = sorted(tuple(r) for r in ingest.basic_rows(readings.repartition(5)).collect())
    assert a == b and c == d


DEALT_JOBS = [
    jobs.parse_effective_time,
    jobs.time_format_mix,
    jobs.readings_conform,
    jobs.feed_row_counts,
    jobs.daily_emissions, jobs.daily_basic,
    jobs.earliest_rows,
    jobs.emissions_history_upsert,
    jobs.legacy_rebuild_reconciliation,
    jobs.redelivered_readings, jobs.late_arrivals, jobs.conflicting_readings,
    jobs.site_daily_energy,
    jobs.zero_fill_audit,
    jobs.zone_daily_energy,
]


@pytest.mark.parametrize("job", DEALT_JOBS, ids=lambda j: j.__name__)
def test_readings_are_dealt_out_before_they_are_grouped(spark, sf0001, job):
    _, *dealt = _plan(job(spark, sf0001)).split("REPARTITION_BY_NUM")
    assert dealt
    for below in dealt:
        steps = below.split("FileScan")[0]
        assert "Aggregate" not in steps and "Sort" not in steps


def test_dealt_readings_get_more_tasks_as_the_table_grows(spark, sf0001):
    size = stored_bytes(spark, tables.table_path(sf0001, "grid_readings"))
    few, many = (tables.dealt_readings(spark, sf0001, task_bytes=size // n) for n in (10, 40))
    assert 10 <= few.rdd.getNumPartitions() <= 11 and 40 <= many.rdd.getNumPartitions() <= 41
    assert many.count() == tables.readings(spark, sf0001).count()


def test_dealt_readings_are_written_unsorted_until_tasks_are_large(spark, sf0001):
    size = stored_bytes(spark, tables.table_path(sf0001, "grid_readings"))
    unsorted, large = (tables.dealt_readings(spark, sf0001, task_bytes=size // n) for n in (300, 1000))
    assert unsorted.rdd.getNumPartitions() == 200
    assert 250 <= large.rdd.getNumPartitions() <= 255
