"""Estimates learn from other days only, cover every interval they can, and beat a plain baseline."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridflow import jobs
from gridflow.plans import estimates
from gridflow.sources import tables

from builders import readings_df


def keyed(df, column):
    return {(r["site_id"], r["day"], r["time"]): r[column] for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_co2_estimates(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = jobs.co2_estimates(spark, base).collect()
    whole = ["actual_demand", "wind", "solar", "interconnection"]
    wide = jobs.pivot_first_wide(spark, base).dropna(subset=whole).where("to_date(time) = day AND minute(time) % 15 = 0 AND second(time) = 0")
    skipped = [(c["starts_at"], c["ends_at"]) for c in tables.clock_changes(spark, base).where("kind = 'skipped'").collect()]
    wanted = {k: v for k, v in keyed(wide, "co2emission").items() if not any(a <= k[2] < b for a, b in skipped)}
    assert {(r["site_id"], r["day"], r["time"]): r["actual_co2"] for r in rows} == wanted and len(rows) == len(wanted)
    known = defaultdict(lambda: defaultdict(list))
    for (site, day, _), value in wanted.items():
        if value is not None:
            known[site][day].append(value)
    error = plain = 0.0
    for r in rows:
        others = [v for day, values in known[r["site_id"]].items() if day != r["day"] for v in values]
        assert (r["estimated_co2"] is None) == (not others)
        assert not others or r["estimated_co2"] >= 0
        if others and r["actual_co2"] is not None:
            error += abs(r["estimated_co2"] - r["actual_co2"])
            plain += abs(sum(others) / len(others) - r["actual_co2"])
    assert error <= plain / 2


def test_co2_of_a_day_never_reaches_its_own_estimate(spark, sf0001):
    readings, changes = tables.readings(spark, sf0001), tables.clock_changes(spark, sf0001)
    day = readings.agg(F.min("day")).first()[0]
    own = (F.col("day") == day) & (F.col("feed") == "co2")
    before = keyed(estimates.co2_estimates(readings, changes).where(F.col("day") == day), "estimated_co2")
    changed = readings.withColumn("value", F.when(own, F.col("value") * 1e12 + 7).otherwise(F.col("value")))
    assert keyed(estimates.co2_estimates(changed, changes).where(F.col("day") == day), "estimated_co2") == pytest.approx(before)
    assert keyed(estimates.co2_estimates(readings.where(~own), changes).where(F.col("day") == day), "estimated_co2") == pytest.approx(before)


def test_forecast_beats_the_last_day(spark, sf001):
    changes = tables.clock_changes(spark, sf001)
    demand = keyed(estimates.at_expected_intervals(jobs.pivot_first_wide(spark, sf001), changes).dropna(subset=["actual_demand"]), "actual_demand")
    days = defaultdict(set)
    for site, day, _ in demand:
        days[site].add(day)
    rows = jobs.demand_forecast(spark, sf001).collect()
    error = plain = 0.0
    for r in rows:
        assert r["actual_demand"] == demand.get((r["site_id"], r["day"], r["time"]))
        earlier = sorted(d for d in days[r["site_id"]] if d < r["day"])
        assert (r["forecast_demand"] is None) == (not earlier)
        if len(earlier) >= 7 and r["actual_demand"] is not None:
            last = demand.get((r["site_id"], earlier[-1], dt.datetime.combine(earlier[-1], r["time"].time())))
            if last is not None:
                error, plain = error + abs(r["forecast_demand"] - r["actual_demand"]), plain + abs(last - r["actual_demand"])
    assert 0 < error < plain


def test_forecast_reads_earlier_days_only(spark, sf0001):
    """Made-up readings: two equal days, a third that differs, and a site whose demand is never read."""
    changes = tables.clock_changes(spark, sf0001)
    at = lambda day, hour, value, field="SYSTEM_DEMAND": (dt.date(2026, 1, day), f"0{day}-Jan-2026 0{hour}:00:00", field, value)
    readings = readings_df(spark, [at(1, 0, 100), at(1, 1, 200), at(2, 0, 100), at(2, 1, 200), at(3, 0, 900)]).unionByName(
        readings_df(spark, [at(1, 0, 5, "WIND_ACTUAL"), at(1, 1, float("nan"))], site_id=2))
    forecast = lambda day: {(r["site_id"], r["time"].hour, r["time"].minute): (r["actual_demand"], r["forecast_demand"])
                            for r in estimates.demand_forecast(readings, changes, day).collect()}
    third, later = forecast("2026-01-03"), forecast("2027-05-01")
    assert len(third) == len(later) == 192
    assert third[1, 0, 0] == (900, pytest.approx(100)) and third[1, 1, 0] == (None, pytest.approx(200)) and third[1, 7, 15] == (None, pytest.approx(150))
    assert third[2, 0, 0] == (None, None) and later[1, 0, 0][0] is None and 100 < later[1, 0, 0][1] < 900
    assert {f for _, f in forecast("2026-01-01").values()} == {None}
