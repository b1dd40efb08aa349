"""Fetching, the nightly run and the exports, over the stored tables and small made-up ones."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gridflow import jobs
from gridflow.plans.payload_ingest import payload_emissions_rows
from gridflow.schemas import HOURLY_FILE, PAYLOADS, RECORDINGS
from gridflow.sources import sinks, tables
from gridflow.sources.fetch import fetch_attempts, recorded_answers
from gridflow.sources.payloads import outcomes

from oracle import duckdb_over

REQUEST = ["site_id", "day", "feed"]

# What the recorded answers say to every planned request.
RECORDED = """
WITH days AS (SELECT CAST(unnest(generate_series(min(day), max(day) + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM feed_payloads),
feeds(feed, chart, areas) AS (VALUES ('generation', 'default', 'solaractual,windactual'), ('demand', 'demand', 'demandactual'),
  ('interconnection', 'interconnection', 'interconnection'), ('co2', 'co2', 'co2emission')),
plan AS (SELECT site_id, upper(trim(zone_code)) AS zone_code, day, feed, 'region=' || site_code || '&chartType=' || chart || '&dateRange=day&dateFrom='
    || strftime(day, '%d-%b-%Y') || '&dateTo=' || strftime(day, '%d-%b-%Y') || '&areas=' || areas AS request
  FROM grid_sites, days, feeds WHERE day >= commissioned AND (retired IS NULL OR day <= retired)),
last AS (SELECT * FROM feed_recordings QUALIFY row_number() OVER (PARTITION BY request ORDER BY recording_id DESC) = 1)
SELECT site_id, zone_code, day, feed, CASE WHEN wait_ms <= 10000 THEN status END AS status, CASE WHEN wait_ms <= 10000 THEN body END AS body,
  coalesce(wait_ms <= 10000, false) AS answered
FROM plan LEFT JOIN last USING (request)"""


def test_attempts_replay_the_recorded_answers(spark, sf001):
    found = jobs.fetch_attempts(spark, sf001).collect()
    want = duckdb_over(sf001).execute(RECORDED).fetchall()
    assert sorted((r["site_id"], r["day"], r["feed"], r["zone_code"], r["status"] or 0, r["body"] or "", r["error"] is None) for r in found) \
        == sorted((s, d, f, z, st or 0, b or "", ok) for s, z, d, f, st, b, ok in want)
    assert all(r["fetched_at"] is not None and r["error"] != "" for r in found)


def test_latest_recording_in_time_answers(spark):
    day, text = dt.date(2026, 4, 5), "region=S&chartType=co2&dateRange=day&dateFrom=05-Apr-2026&dateTo=05-Apr-2026&areas=co2emission"
    # made-up answers: the later one of the first request took too long, the second request has none
    recordings = spark.createDataFrame([(1, text, 5, 200, "{}"), (2, text, 10_001, 200, "{}")], RECORDINGS)
    plan = spark.createDataFrame([(1, "S", "Z", day, "co2"), (1, "S", "Z", day, "demand")], "site_id long, site_code string, zone_code string, day date, feed string")
    none = spark.createDataFrame([], PAYLOADS)
    found = {r["feed"]: (r["status"], r["body"], bool(r["error"])) for r in fetch_attempts(plan, recorded_answers(recordings), none).collect()}
    assert found == {"co2": (None, None, True), "demand": (None, None, True)}
    found = fetch_attempts(plan, recorded_answers(recordings.where("recording_id = 1")), none)
    assert found.where("status = 200 and body = '{}' and error is null").count() == 1


def test_second_night_sends_only_what_is_still_open(spark, sf001, scratch):
    payloads = tables.payloads(spark, sf001)
    usable = lambda df: {tuple(r) for r in outcomes(df).where("outcome = 'ok'").select(*REQUEST).collect()}
    first = jobs.nightly_report(spark, sf001, root=scratch)
    asked = {tuple(r) for r in first.attempts.select(*REQUEST).collect()}
    assert asked and not asked & usable(payloads)
    rows = {tuple(r) for r in first.rows.collect()}
    touched = {k[:2] for k in usable(first.attempts)}
    known = payloads.select(*PAYLOADS.fieldNames()).unionByName(first.attempts)
    assert rows == {tuple(r) for r in payload_emissions_rows(known).collect() if (r["site_id"], r["day"]) in touched}
    exported = spark.read.option("header", True).csv(first.csv_path)
    assert exported.count() == len(rows)
    assert first.failed.count() == len(asked) - len(usable(first.attempts))

    second = jobs.nightly_report(spark, sf001, root=scratch)
    assert {tuple(r) for r in second.attempts.select(*REQUEST).collect()} == asked - usable(first.attempts)
    landed = spark.read.schema(PAYLOADS).parquet(f"{scratch}/attempts").unionByName(payloads.select(*PAYLOADS.fieldNames()))
    assert landed.count() == landed.select("payload_id").distinct().count()
    assert second.rows.count() == 0
    assert {tuple(r) for r in spark.read.schema(first.rows.schema).parquet(f"{scratch}/emissions").select(*first.rows.columns).collect()} == rows


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_chart_documents_read_back_equal(spark, request, scratch, folder):
    base = request.getfixturevalue(folder)
    series = jobs.dashboard_series(spark, base).collect()
    names = ["time", "wind", "solar", "co2", "renewable", "interconnection", "sustainability"]
    want = {(r["site_id"], r["day"], i, *values, r["latest_sustainability"]) for r in series for i, values in enumerate(zip(*(r[n] for n in names)))}
    for _ in range(2):
        found = jobs.chart_json_export(spark, base, out_path=scratch).collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want
    document = json.loads(spark.read.parquet(scratch).first()["document"])
    assert set(document) == {*names, "latest_sustainability"}


def test_tied_chart_rows_are_ordered_by_score(spark):
    names = ["sustainability", "wind", "solar", "co2emission", "renewable_percentage", "interconnection"]
    day = dt.datetime(2026, 1, 1)
    rows = spark.createDataFrame([(1, day.date(), day, "f", 90.0, 1.0, *[0.0] * 4), (1, day.date(), day, "f", 10.0, 2.0, *[0.0] * 4)],
                                 "site_id long, day date, time timestamp_ntz, source_file string, " + ", ".join(f"{n} double" for n in names))
    found = jobs.scores.dashboard_series(rows).first()
    assert found["sustainability"] == [10.0, 90.0] and found["latest_sustainability"] == 90.0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_hourly_file_holds_every_row_in_order(spark, request, scratch, folder):
    base, path = request.getfixturevalue(folder), f"{scratch}/hourly.csv"
    want = sorted((tuple(r) for r in jobs.monthly_hourly(spark, base).select(*HOURLY_FILE.fieldNames()).collect()), key=lambda r: (r[1], r[2], r[0]))
    for _ in range(2):
        found = sorted(tuple(r) for r in jobs.hourly_csv_file(spark, base, out_path=path).collect())
        assert [r[0] for r in found] == list(range(1, len(want) + 1)) and [r[1:] for r in found] == want
    lines = open(path).read().splitlines()
    assert len(lines) == len(want) + 1 and lines[0] == ",".join(HOURLY_FILE.fieldNames())
    assert jobs.hourly_csv_file(spark, base, "1999-01-01", path).count() == len(want)
    assert open(path).read().splitlines() == lines


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_rebuilt_day_without_rows_is_emptied(spark, scratch, fmt):
    days = spark.createDataFrame([(1, dt.date(2026, 1, d), float(d)) for d in (1, 2, 3)], "site_id long, day date, v double")
    read = lambda: {r["day"].day for r in spark.read.format(fmt).option("header", True).schema(days.schema).load(scratch).collect()}
    write = lambda df, rebuilt: sinks.write_csv_days(df, scratch, rebuilt=rebuilt) if fmt == "csv" else sinks.write_days(df, scratch, rebuilt=rebuilt)
    write(days, days)
    write(days.where("v = 2"), days.where("v < 3"))
    assert read() == {2, 3}
    write(days.where("v > 3"), days.where("v = 3").withColumn("day", F.col("day")))
    assert read() == {2}
