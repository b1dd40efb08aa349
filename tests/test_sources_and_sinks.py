"""Landed responses, fetching, table writers and streams, on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import json
import sys
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from gridflow.plans import ingest
from gridflow.plans.payload_ingest import payload_emissions_rows
from gridflow.schemas import EMISSIONS_TABLE, READINGS
from gridflow.sources import payloads as pl
from gridflow.sources import sinks
from gridflow.sources.fetch import body_of, fetch_attempts, http_answers
from gridflow.streaming.dedup_stream import read_clean_table, readings_dedup_stream
from gridflow.streaming.site_day_streams import (
    incremental_payload_stream,
    late_readings_stream,
    read_stream_table,
)

from builders import payloads_df, readings_df

# Functions of this module run inside Python workers, which cannot import it by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

D1 = dt.date(2026, 4, 1)
FETCHED = dt.datetime(2026, 4, 2, 1, 0)


def _element(time, field, value, **extra):
    return {"EffectiveTime": time, "FieldName": field, "Region": "ZN-TST", "Value": value, **extra}


# Response bodies for each outcome; all are made up for the test.
BODIES = {
    "ok": body_of([_element("2026-04-01 00:00:00", "WIND_ACTUAL", 5.0),
                   _element("2026-04-01 00:15:00", "WIND_ACTUAL", "7"),
                   {"FieldName": "WIND_ACTUAL", "Value": 1}]),
    "bad_json": '{"Rows": [{"EffectiveTime": "2026-04-01 00:00:00"',
    "array_body": "[1, 2]",
    "no_rows": json.dumps({"Status": "Error", "Message": "No data"}),
    "rows_not_array": json.dumps({"Rows": {"a": 1}}),
    "empty_rows": json.dumps({"Rows": []}),
    "no_effective_time": json.dumps({"Rows": [{"FieldName": "WIND_ACTUAL", "Value": 1}]}),
    "lower_case_key": json.dumps({"rows": [{"EffectiveTime": "x"}]}),
}


def _attempts(spark):
    rows = [
        (1, 1, D1, "generation", FETCHED, 200, BODIES["ok"], None),
        (2, 1, D1, "generation", FETCHED, 200, BODIES["bad_json"], None),
        (3, 1, D1, "generation", FETCHED, 200, BODIES["array_body"], None),
        (4, 1, D1, "generation", FETCHED, 200, BODIES["no_rows"], None),
        (5, 1, D1, "generation", FETCHED, 200, BODIES["rows_not_array"], None),
        (6, 1, D1, "generation", FETCHED, 200, BODIES["empty_rows"], None),
        (7, 1, D1, "generation", FETCHED, 200, BODIES["no_effective_time"], None),
        (8, 1, D1, "generation", FETCHED, 200, BODIES["lower_case_key"], None),
        (9, 1, D1, "generation", FETCHED, 503, "<html>busy</html>", None),
        (10, 1, D1, "generation", FETCHED, None, None, "read timed out"),
        (11, 1, D1, "generation", FETCHED, 200, None, None),
    ]
    return payloads_df(spark, rows)


def test_every_outcome_kind(spark):
    got = {r["payload_id"]: (r["outcome"], r["n_elements"]) for r in pl.outcomes(_attempts(spark)).collect()}
    assert got == {
        1: ("ok", 3), 2: ("bad_json", 0), 3: ("bad_json", 0), 4: ("no_rows", 0), 5: ("no_rows", 0),
        6: ("empty_rows", 0), 7: ("no_effective_time", 1), 8: ("no_rows", 0), 9: ("http_error", 0),
        10: ("timeout", 0), 11: ("bad_json", 0),
    }


def test_elements_keep_position_and_only_json_numbers(spark):
    rows = pl.payload_rows(_attempts(spark)).orderBy("seq").collect()
    assert [(r["seq"], r["effective_time"], r["value"]) for r in rows] == [
        (0, "2026-04-01 00:00:00", 5.0), (1, "2026-04-01 00:15:00", None), (2, None, 1.0)]


def test_latest_usable_attempt_is_chosen(spark):
    later = FETCHED + dt.timedelta(hours=5)
    rows = [
        (1, 1, D1, "co2", FETCHED, 200, body_of([_element("2026-04-01 00:00:00", "CO2_EMISSIONS", 1.0)]), None),
        (2, 1, D1, "co2", later, 200, body_of([_element("2026-04-01 00:00:00", "CO2_EMISSIONS", 2.0)]), None),
        (3, 1, D1, "co2", later + dt.timedelta(hours=1), 500, "oops", None),
    ]
    latest = pl.latest_attempts(payloads_df(spark, rows)).collect()[0]
    assert (latest["n_attempts"], latest["chosen_payload_id"], latest["last_outcome"]) == (3, 2, "http_error")
    chosen = pl.chosen_readings(payloads_df(spark, rows), ("co2",)).collect()
    assert [r["value"] for r in chosen] == [2.0]


def _complete_day_payloads(spark, day=D1, site=1, first_id=100, wind=5.0):
    text = f"{day} 00:00:00"
    feeds = {
        "generation": [_element(text, "WIND_ACTUAL", wind), _element(text, "SOLAR_ACTUAL", 1.0)],
        "demand": [_element(text, "SYSTEM_DEMAND", 10.0)],
        "interconnection": [_element(text, "INTER_NET_ROI", -2.0)],
        "co2": [_element(text, "CO2_EMISSIONS", 3.0)],
    }
    return [(first_id + i, site, day, feed, FETCHED, 200, body_of(rows), None)
            for i, (feed, rows) in enumerate(feeds.items())]


def test_payload_emissions_needs_all_four_feeds(spark):
    full = payload_emissions_rows(payloads_df(spark, _complete_day_payloads(spark))).collect()
    assert len(full) == 1 and full[0]["renewable_percentage"] == pytest.approx(60.0)
    partial = payloads_df(spark, _complete_day_payloads(spark)[:3])
    assert payload_emissions_rows(partial).count() == 0


def test_fetch_with_injected_transport(spark):
    plan = spark.createDataFrame([(1, "ST-1", "ZN-TST", D1, "generation"), (1, "ST-1", "ZN-TST", D1, "demand"), (2, "ST-2", "ZN-TST", D1, "co2")],
                                 "site_id long, site_code string, zone_code string, day date, feed string")

    def transport(url, query, timeout):
        assert timeout == 10.0 and "dateFrom=01-Apr-2026&dateTo=01-Apr-2026" in query and query.startswith("region=ST-")
        if "chartType=co2" in query:
            raise TimeoutError("read timed out")
        if "chartType=demand" in query:
            return 502, "<html>bad gateway</html>"
        return 200, body_of([_element("2026-04-01 00:00:00", "WIND_ACTUAL", 4.0)])

    answers = http_answers("http://feed.invalid/api", transport, max_parallel=2, clock=lambda: FETCHED)
    attempts = fetch_attempts(plan, answers, payloads_df(spark, [(70, 1, D1, "co2", FETCHED, 200, "", None)])).cache()
    outcomes = {(r["site_id"], r["feed"]): r["outcome"] for r in pl.outcomes(attempts).collect()}
    assert outcomes == {(1, "generation"): "ok", (1, "demand"): "http_error", (2, "co2"): "timeout"}
    assert all(r["payload_id"] > 70 and r["fetched_at"] == FETCHED for r in attempts.collect())


def _emissions_rows(spark, day, site, value):
    return spark.createDataFrame(
        [(site, day, dt.datetime.combine(day, dt.time(0)), 1.0, 1.0, 1.0, value, 1.0, 1.0 + value, 10.0, "Import")],
        EMISSIONS_TABLE)


def test_rerun_of_a_day_replaces_it(spark, scratch):
    path = f"{scratch}/emissions"
    d2 = D1 + dt.timedelta(days=1)
    sinks.write_days(_emissions_rows(spark, D1, 1, 1.0).unionByName(_emissions_rows(spark, d2, 1, 1.0)), path)
    sinks.write_days(_emissions_rows(spark, D1, 1, 9.0), path)
    got = sorted((r["day"], r["wind"]) for r in spark.read.parquet(path).collect())
    assert got == [(D1, 9.0), (d2, 1.0)]


def test_replace_table_never_with_empty(spark, scratch):
    path = f"{scratch}/hourly"
    assert sinks.replace_table(_emissions_rows(spark, D1, 1, 1.0), path)
    assert not sinks.replace_table(_emissions_rows(spark, D1, 1, 1.0).limit(0), path)
    assert spark.read.parquet(path).count() == 1


def test_replace_site_days_keeps_other_sites(spark, scratch):
    path, staging = f"{scratch}/table", f"{scratch}/staging"
    first = _emissions_rows(spark, D1, 1, 1.0).unionByName(_emissions_rows(spark, D1, 2, 1.0))
    sinks.replace_site_days(spark, first, first.select("site_id", "day").distinct(), path,
                            EMISSIONS_TABLE, staging)
    fresh = _emissions_rows(spark, D1, 2, 5.0)
    sinks.replace_site_days(spark, fresh, fresh.select("site_id", "day"), path, EMISSIONS_TABLE, staging)
    got = sorted((r["site_id"], r["wind"]) for r in spark.read.schema(EMISSIONS_TABLE).parquet(path).collect())
    assert got == [(1, 1.0), (2, 5.0)]


def test_csv_export_round_trip_in_plain_notation(spark, scratch):
    rows = _emissions_rows(spark, D1, 1, 12345678.0).withColumn("renewable_percentage", F.lit(5.631578947368421))
    path = f"{scratch}/csv"
    sinks.write_csv_days(rows, path)
    text = "".join(p.read_text() for p in Path(path).rglob("*.csv"))
    assert "E7" not in text and "12345678" in text and "2026-04-01 00:00:00" in text
    assert text.splitlines()[0].startswith("site_id,time,")
    back = sinks.read_csv_days(spark, path, EMISSIONS_TABLE)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in rows.select(*EMISSIONS_TABLE.fieldNames()).collect()]


def _land(spark, df, folder, parts):
    for part in parts:
        df.where(part).repartition(1).write.mode("append").parquet(folder)


def _complete_readings(spark, day, site, wind):
    text = f"{day} 00:00:00"
    return [(day, text, "WIND_ACTUAL", wind), (day, text, "SOLAR_ACTUAL", 1), (day, text, "SYSTEM_DEMAND", 10),
            (day, text, "INTER_NET_ROI", 2), (day, text, "CO2_EMISSIONS", 3)]


def test_late_readings_stream_matches_batch_and_survives_restart(spark, scratch):
    d2 = D1 + dt.timedelta(days=1)
    readings = readings_df(spark, _complete_readings(spark, D1, 1, 5) + _complete_readings(spark, d2, 1, 7))
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    # First run sees the day-one readings without CO2: the site-day waits for it.
    _land(spark, readings, landing, [(F.col("day") == D1) & (F.col("feed") != "co2")])
    late_readings_stream(spark, landing, root, max_files_per_trigger=1)
    table = Path(f"{root}/table")
    assert not table.exists() or read_stream_table(spark, root).count() == 0
    # Restart after the rest lands, CO2 of day one arriving late with day two.
    _land(spark, readings, landing, [(F.col("day") == d2), (F.col("day") == D1) & (F.col("feed") == "co2")])
    late_readings_stream(spark, landing, root, max_files_per_trigger=1)
    streamed = sorted(tuple(r) for r in read_stream_table(spark, root).collect())
    batch = sorted(tuple(r) for r in ingest.emissions_rows(readings).collect())
    assert streamed == batch and len(batch) == 2


def test_payload_stream_matches_batch(spark, scratch):
    rows = _complete_day_payloads(spark) + _complete_day_payloads(spark, first_id=200, wind=9.0)[:1]
    attempts = payloads_df(spark, [(p, s, d, f, FETCHED + dt.timedelta(hours=i), st, b, e)
                                   for i, (p, s, d, f, _, st, b, e) in enumerate(rows)])
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    _land(spark, attempts, landing, [F.col("payload_id") < 102, F.col("payload_id").between(102, 199),
                                     F.col("payload_id") >= 200])
    incremental_payload_stream(spark, landing, root, max_files_per_trigger=1)
    streamed = [tuple(r) for r in read_stream_table(spark, root).collect()]
    batch = [tuple(r) for r in payload_emissions_rows(attempts).collect()]
    assert streamed == batch and streamed[0][6] == 9.0


def test_dedup_stream_appends_unseen_ids_only(spark, scratch):
    base = readings_df(spark, _complete_readings(spark, D1, 1, 5), zone=" zn-tst")
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    base.write.mode("append").parquet(landing)
    readings_dedup_stream(spark, landing, root)
    base.where("field_name = 'WIND_ACTUAL'").write.mode("append").parquet(landing)
    readings_dedup_stream(spark, landing, root)
    clean = read_clean_table(spark, root)
    assert clean.count() == 5 and {r["zone_code"] for r in clean.collect()} == {"ZN-TST"}
    assert clean.columns == READINGS.fieldNames()
