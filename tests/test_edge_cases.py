"""Edge cases with known answers: the hand-built day, score inputs, thresholds, calendars."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridflow.functions import indicators as ind
from gridflow.functions.timeparse import parse_feed_time, time_format_class
from gridflow.operators.pivot import pivot_wide
from gridflow.operators.scoring import score_intervals
from gridflow.plans import coverage, ingest, reports
from gridflow.schemas import BASIC_FIELDS, EMISSIONS_FIELDS

from builders import readings_df

D1 = dt.date(2026, 1, 1)
T = "2026-01-01 {}:00"

# A day of readings with repeats, gaps and an export; values are made up for the test.
EDGE_DAY = [
    (D1, T.format("00:00"), "WIND_ACTUAL", 10), (D1, T.format("00:00"), "WIND_ACTUAL", 30),
    (D1, T.format("00:00"), "SOLAR_ACTUAL", 20), (D1, T.format("00:00"), "SYSTEM_DEMAND", 100),
    (D1, T.format("00:00"), "INTER_NET_ROI", 50),
    (D1, T.format("00:45"), "WIND_ACTUAL", None), (D1, T.format("00:45"), "SOLAR_ACTUAL", 40),
    (D1, T.format("00:45"), "SYSTEM_DEMAND", 200),
    (D1, T.format("01:30"), "WIND_ACTUAL", None),
    (D1, T.format("02:00"), "WIND_ACTUAL", 150), (D1, T.format("02:00"), "SOLAR_ACTUAL", 0),
    (D1, T.format("02:00"), "SYSTEM_DEMAND", 100), (D1, T.format("02:00"), "INTER_NET_ROI", -20),
]


def _by_time(df, *cols):
    return {r["time"].strftime("%H:%M"): tuple(r[c] for c in cols) for r in df.collect()}


def test_first_and_mean_rules_on_repeated_readings(spark):
    readings = readings_df(spark, EDGE_DAY)
    first = _by_time(pivot_wide(readings, EMISSIONS_FIELDS, "first"), "wind")
    mean = _by_time(pivot_wide(readings, BASIC_FIELDS, "mean"), "wind")
    assert first == {"00:00": (10.0,), "00:45": (None,), "02:00": (150.0,)}
    assert mean == {"00:00": (20.0,), "00:45": (None,), "02:00": (150.0,)}


def test_emissions_features_then_zero_fill(spark):
    wide = pivot_wide(readings_df(spark, EDGE_DAY), EMISSIONS_FIELDS, "first")
    rows = ingest.zero_fill(ingest.emissions_features(wide), ingest.EMISSIONS_NUMBERS)
    got = _by_time(rows, "renewable_contribution", "renewable_percentage", "interconnection",
                   "interconnection_status")
    assert got == {
        "00:00": (30.0, 30.0, 50.0, "Import"),
        "00:45": (0.0, 0.0, 0.0, "Unknown"),
        "02:00": (150.0, 100.0, -20.0, "Export"),
    }


def test_emissions_gate_drops_day_without_co2(spark):
    readings = readings_df(spark, EDGE_DAY)
    assert ingest.emissions_rows(readings).count() == 0
    report = coverage.complete_site_days(readings).collect()[0]
    assert report["missing_feeds"] == ["co2"] and report["complete_basic"]


def test_hourly_rows_and_labels(spark):
    hourly = ingest.monthly_rows(readings_df(spark, EDGE_DAY), as_of=dt.date(2026, 1, 2), n_days=1)
    got = _by_time(hourly, "wind", "solar", "actual_demand", "interconnection", "renewable_ratio",
                   "energy_status", "interconnection_status", "sustainability_status")
    assert got == {
        "00:00": (20.0, 40.0, 200.0, 50.0, 0.3, "Low Renewable", "Import", "High Carbon Risk"),
        "01:00": (None, None, None, None, None, "Unknown", "Unknown", "Balanced"),
        "02:00": (150.0, 0.0, 100.0, -20.0, 1.5, "High Renewable", "Export", "Green Export"),
    }


def test_absent_field_becomes_zero_but_partial_gap_stays_missing(spark):
    day = [(D1, T.format("00:00"), "WIND_ACTUAL", 5), (D1, T.format("00:15"), "SOLAR_ACTUAL", 1),
           (D1, T.format("00:00"), "SYSTEM_DEMAND", 10), (D1, T.format("00:15"), "SYSTEM_DEMAND", 10),
           (D1, T.format("00:00"), "INTER_EWIC", 3)]
    basic = ingest.basic_rows(readings_df(spark, day))
    got = _by_time(basic, "wind", "solar", "interconnection", "interconnection_status")
    # INTER_NET_ROI never arrives: its column is 0 all day (Neutral); wind is missing at 00:15.
    assert got == {"00:00": (5.0, None, 0.0, "Neutral"), "00:15": (None, 1.0, 0.0, "Neutral")}


SCORE_CASES = {
    "a": (50.0, 20.0, 100.0, 200.0),
    "b": (40.0, 10.0, 100.0, 100.0),
    "c": (50.0, 10.0, 100.0, 100.0),
    "d": (50.0, 10.0, 0.0, 100.0),
}


def _score_table(spark, cases):
    rows = [(1, name, *SCORE_CASES[name]) for name in cases]
    return spark.createDataFrame(
        rows, "site_id long, case string, renewable_percentage double, interconnection double, "
              "actual_demand double, co2emission double")


@pytest.mark.parametrize("case,import_pct,raw,score", [
    ("a", 20.0, 6.0, 50.0), ("b", 10.0, 2.0, 50.0), ("c", 10.0, 8.0, 50.0), ("d", None, None, None),
])
def test_single_row_scores(spark, case, import_pct, raw, score):
    row = score_intervals(_score_table(spark, [case])).collect()[0]
    got = (row["import_pct"], row["sustainability_raw"], row["sustainability"])
    assert got == ((import_pct, raw, score) if raw is None else pytest.approx((import_pct, raw, score)))


def test_scores_scale_within_one_site(spark):
    rows = {r["case"]: r for r in score_intervals(_score_table(spark, "abcd")).collect()}
    assert [rows[c]["sustainability_raw"] for c in "abc"] == pytest.approx([6.0, 12.0, 18.0])
    assert [rows[c]["sustainability"] for c in "abc"] == pytest.approx([0.0, 50.0, 100.0])
    assert rows["d"]["sustainability"] is None


def test_empty_input_scores_to_empty_frame(spark):
    scored = score_intervals(_score_table(spark, ""))
    assert scored.count() == 0 and "sustainability" in scored.columns


def test_one_sites_rows_never_change_anothers_scores(spark):
    base = _score_table(spark, "abc")
    other = base.withColumn("site_id", F.lit(2)).withColumn("co2emission", F.col("co2emission") * 7)
    alone = {r["case"]: r["sustainability"] for r in score_intervals(base).collect()}
    mixed = {r["case"]: r["sustainability"] for r in score_intervals(base.unionByName(other))
             .where("site_id = 1").collect()}
    assert alone == mixed


def test_zero_co2_maximum_gives_zero_norm(spark):
    table = _score_table(spark, "ab").withColumn("co2emission", F.lit(0.0))
    assert {r["co2_norm"] for r in score_intervals(table).collect()} == {0.0}


def test_thresholds_are_strict(spark):
    df = spark.createDataFrame([(0.6,), (0.3,), (0.61,), (None,)], "r double")
    got = [r[0] for r in df.select(ind.energy_status(F.col("r"))).collect()]
    assert got == ["Medium Renewable", "Low Renewable", "High Renewable", "Unknown"]
    bands = spark.createDataFrame([(70.0,), (40.0,), (70.01,), (40.5,)], "s double")
    assert [r[0] for r in bands.select(ind.score_band(F.col("s"))).collect()] == ["amber", "red", "green", "amber"]


def test_percent_label_rounds_half_up(spark):
    df = spark.createDataFrame([(72.45,), (0.0,), (99.95,), (12.34,)], "s double")
    assert [r[0] for r in df.select(ind.percent_label(F.col("s"))).collect()] == ["72.5%", "0.0%", "100.0%", "12.3%"]


def test_percentage_cap_keeps_missing_missing(spark):
    df = spark.createDataFrame([(150.0, 100.0), (None, 100.0), (50.0, 0.0), (-10.0, 100.0)], "c double, d double")
    got = [r[0] for r in df.select(ind.renewable_percentage(F.col("c"), F.col("d"))).collect()]
    assert got == [100.0, None, None, -10.0]


@pytest.mark.parametrize("text,expected,layout", [
    ("2026-01-05T00:15:00", dt.datetime(2026, 1, 5, 0, 15), "iso_t"),
    ("2026-01-05 00:15:00", dt.datetime(2026, 1, 5, 0, 15), "iso_space"),
    ("05-Jan-2026 00:15:00", dt.datetime(2026, 1, 5, 0, 15), "day_month"),
    ("05-JAN-2026 23:45:00", dt.datetime(2026, 1, 5, 23, 45), "day_month"),
    (" 2026-03-29 01:30:00 ", dt.datetime(2026, 3, 29, 1, 30), "iso_space"),
    ("2026-02-30 00:00:00", None, "other"),
    ("2026-01-05 24:00:00", None, "other"),
    ("24:00", None, "other"),
    ("2026-01-05", None, "other"),
    ("05-Jnx-2026 00:15:00", None, "other"),
    ("N/A", None, "other"),
    ("", None, "other"),
    (None, None, "null"),
])
def test_time_parsing(spark, text, expected, layout):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(parse_feed_time(F.col("t")).alias("p"), time_format_class(F.col("t")).alias("c")).collect()[0]
    assert (row["p"], row["c"]) == (expected, layout)


def test_parsing_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Dublin")
    try:
        df = spark.createDataFrame([("2026-03-29 01:30:00",)], "t string")
        assert df.select(parse_feed_time(F.col("t"))).collect()[0][0] == dt.datetime(2026, 3, 29, 1, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


MONTH_END = [dt.date(2026, 3, 30), dt.date(2026, 3, 31), dt.date(2026, 4, 1), dt.date(2026, 4, 3)]


def _hourly_days(spark, days):
    rows = [(1, d, dt.datetime.combine(d, dt.time(h)), 0.4) for d in days for h in (0, 1)]
    return spark.createDataFrame(rows, "site_id long, day date, time timestamp_ntz, renewable_ratio double") \
        .withColumns({"wind": F.lit(1.0), "actual_demand": F.lit(2.0)})


def test_month_boundary_latest_day_and_gap(spark):
    hourly = _hourly_days(spark, MONTH_END)
    cal = reports.history_calendar(hourly).collect()[0]
    assert (cal["first_day"], cal["last_day"], cal["n_days"]) == (MONTH_END[0], MONTH_END[-1], 4)
    assert cal["missing_days"] == [dt.date(2026, 4, 2)]
    profile = reports.day_profile(hourly).collect()
    assert {r["day"] for r in profile} == {dt.date(2026, 4, 3)} and len(profile) == 2


def test_missing_dates_across_month_end(spark):
    rows = [(d, f"{d} 00:00:00", "WIND_ACTUAL", 1) for d in MONTH_END]
    missing = coverage.missing_reading_days(readings_df(spark, rows)).collect()
    assert [r["day"] for r in missing] == [dt.date(2026, 4, 2)]


def test_next_day_midnight_row_stays_with_requested_day(spark):
    rows = [(D1, T.format("23:45"), "WIND_ACTUAL", 1), (D1, "2026-01-02 00:00:00", "WIND_ACTUAL", 2)]
    hourly = ingest.monthly_rows(
        readings_df(spark, rows + [(D1, T.format("23:45"), "SYSTEM_DEMAND", 5),
                                   (D1, T.format("23:45"), "INTER_NET_ROI", 1)]),
        as_of=dt.date(2026, 1, 2), n_days=1)
    got = sorted((r["day"], r["time"]) for r in hourly.collect())
    assert got == [(D1, dt.datetime(2026, 1, 1, 23)), (D1, dt.datetime(2026, 1, 2, 0))]
