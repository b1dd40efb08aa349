"""Table writes over the small test tables: reruns and reloads change nothing."""

from __future__ import annotations

import pytest

from gridflow import jobs
from gridflow.schemas import EMISSIONS_TABLE
from gridflow.sources import sinks


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_history_upsert_is_idempotent(spark, sf0001, scratch):
    history, staging = f"{scratch}/history", f"{scratch}/staging"
    sinks.write_days(jobs.legacy_migration(spark, sf0001).select(*EMISSIONS_TABLE.fieldNames()), history)
    jobs.upsert_history_table(spark, sf0001, history, staging)
    once = _rows(spark.read.schema(EMISSIONS_TABLE).parquet(history).select(*EMISSIONS_TABLE.fieldNames()))
    jobs.upsert_history_table(spark, sf0001, history, staging)
    twice = _rows(spark.read.schema(EMISSIONS_TABLE).parquet(history).select(*EMISSIONS_TABLE.fieldNames()))
    expected = _rows(jobs.emissions_history_upsert(spark, sf0001).drop("origin"))
    assert once == twice == expected


def test_reloading_landed_readings_changes_nothing(spark, sf0001, scratch):
    table, quarantine = f"{scratch}/landed", f"{scratch}/quarantine"
    jobs.land_payload_readings(spark, sf0001, table, quarantine)
    first = spark.read.parquet(table).count()
    jobs.land_payload_readings(spark, sf0001, table, quarantine)
    assert spark.read.parquet(table).count() == first == jobs.payload_readings_land(spark, sf0001).count()


def test_legacy_migration_write_and_quarantine(spark, odd_dir, scratch):
    table, quarantine = f"{scratch}/legacy", f"{scratch}/legacy_quarantine"
    jobs.write_legacy_migration(spark, odd_dir, table, quarantine)
    assert spark.read.parquet(table).count() == jobs.legacy_migration(spark, odd_dir).count()
    reasons = {r["reason"] for r in spark.read.parquet(quarantine).collect()}
    assert "ambiguous" in reasons


def test_monthly_table_build_replaces_whole_table(spark, sf0001, scratch):
    table = f"{scratch}/hourly"
    assert jobs.build_monthly_table(spark, sf0001, table)
    assert spark.read.parquet(table).count() == jobs.monthly_hourly(spark, sf0001).count()
    assert not jobs.build_monthly_table(spark, sf0001, table, as_of="2020-01-01")
    assert spark.read.parquet(table).count() == jobs.monthly_hourly(spark, sf0001).count()


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_builds_can_be_repeated(spark, request, scratch, folder):
    base = request.getfixturevalue(folder)
    tables = {
        "emissions": (lambda p: jobs.build_emissions_table(spark, base, p), jobs.daily_emissions),
        "basic": (lambda p: jobs.build_basic_table(spark, base, p, f"{p}-csv"), jobs.daily_basic),
        "readings": (lambda p: jobs.land_readings(spark, base, p, f"{p}-bad"), jobs.readings_conform),
        "payload_emissions": (lambda p: jobs.build_payload_emissions_table(spark, base, p, f"{p}-bad"), jobs.payload_emissions),
        "payload_basic": (lambda p: jobs.build_payload_basic_table(spark, base, p, f"{p}-bad"), jobs.payload_basic),
        "payload_monthly": (lambda p: jobs.build_payload_monthly_table(spark, base, p, f"{p}-bad"), jobs.payload_monthly),
    }
    for name, (build, job) in tables.items():
        want = _keyed(job(spark, base))
        for _ in range(2):
            build(f"{scratch}/{name}")
            assert _keyed(spark.read.schema(job(spark, base).schema).parquet(f"{scratch}/{name}")) == want, name
    stored = spark.read.schema(jobs.daily_basic(spark, base).schema).parquet(f"{scratch}/basic")
    assert spark.read.option("header", True).csv(f"{scratch}/basic-csv").count() == stored.count()
    assert spark.read.parquet(f"{scratch}/readings-bad").count() == jobs.readings_conform(spark, base).where("not time_ok").count()
    assert jobs.gate_report(spark, base).where("complete_emissions").count() == 0


def _keyed(df):
    """Rows as text in the order of column names, to compare tables that store columns in another order."""
    return sorted(str(sorted(r.asDict().items())) for r in df.collect())
