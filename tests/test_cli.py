"""The command line lists the jobs and writes a job's result."""

from __future__ import annotations

from gridflow import jobs
from gridflow.__main__ import job_names, main


def test_list_names_every_folder_job():
    names = job_names()
    assert "daily_emissions" in names and "interval_sustainability" in names
    assert "build_emissions_table" not in names and "csv_day_export" in names


def test_run_writes_the_result(spark, sf0001, scratch):
    out = f"{scratch}/complete"
    assert main(["run", "complete_site_days", sf0001, out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == jobs.complete_site_days(spark, sf0001).count()
