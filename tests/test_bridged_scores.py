"""Bridged gaps, best stretches of hours and replayed nights against plain Python over the same inputs."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridflow import jobs
from gridflow.plans import bridged, history
from gridflow.schemas import EMISSIONS_MEASURES
from gridflow.sources import tables

from builders import readings_df

QUARTER = dt.timedelta(minutes=15)


def near(a, b, tolerance=1e-6):
    return a is b is None or None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)


def expected_times(day, changes):
    midnight = dt.datetime.combine(day, dt.time())
    skipped = [(c["starts_at"], c["ends_at"]) for c in changes if c["kind"] == "skipped"]
    return [t for t in (midnight + k * QUARTER for k in range(96)) if not any(a <= t < b for a, b in skipped)]


def bridge(values):
    known = [k for k, v in enumerate(values) if v is not None]
    out = list(values)
    for a, b in zip(known, known[1:]):
        for k in range(a + 1, b):
            out[k] = values[a] + (values[b] - values[a]) * (k - a) / (b - a)
    return out


def site_scores(rows):
    """Scores of one site's rows, given as dicts of measures that may be None, after the published formula."""
    top = max((r["co2emission"] for r in rows if r["co2emission"] is not None), default=None)
    raw = []
    for r in rows:
        demand, parts = r["actual_demand"], [r[c] for c in EMISSIONS_MEASURES]
        if None in parts or demand == 0:
            raw.append(None)
            continue
        # stored rows carry their share, which is 0 where a part of it was missing
        share = r.get("renewable_percentage", min((r["wind"] + r["solar"]) / demand * 100, 100))
        raw.append(0.6 * share - 0.2 * r["interconnection"] / demand * 100 - 0.2 * (r["co2emission"] / top if top else 0) * 100)
    known = [x for x in raw if x is not None]
    if not known:
        return raw
    lo, hi = min(known), max(known)
    return [50.0 if hi == lo else None if x is None else (x - lo) / (hi - lo) * 100 for x in raw]


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_bridged_scores_equal_plain_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    changes = tables.clock_changes(spark, base).collect()
    wide = {(r["site_id"], r["day"], r["time"]): r for r in jobs.pivot_first_wide(spark, base).collect()}
    sites = defaultdict(list)
    for d in jobs.complete_site_days(spark, base).where("complete_emissions").collect():
        times = expected_times(d["day"], changes)
        read = [wide.get((d["site_id"], d["day"], t)) for t in times]
        columns = {c: bridge([r and r[c] for r in read]) for c in EMISSIONS_MEASURES}
        for k, t in enumerate(times):
            row = {c: v[k] for c, v in columns.items()}
            bridged_here = sum(v is not None and (read[k] is None or read[k][c] is None) for c, v in row.items())
            sites[d["site_id"]].append(row | {"day": d["day"], "time": t, "n_bridged": bridged_here})
    found = {(r["site_id"], r["day"], r["time"]): r for r in jobs.gap_bridged_scores(spark, base).collect()}
    assert len(found) == sum(map(len, sites.values())) and any(r["n_bridged"] for r in found.values())
    for site, rows in sites.items():
        for row, score in zip(rows, site_scores(rows)):
            got = found[site, row["day"], row["time"]]
            assert got["n_bridged"] == row["n_bridged"] and near(got["sustainability"], score)
            assert all(near(got[c], row[c]) for c in EMISSIONS_MEASURES)


def test_missing_co2_has_no_score_where_the_rest_is_zero(spark, sf0001):
    """Made-up readings: CO2 is 0 throughout and ends early, so the last interval can't be scored."""
    day = dt.date(2026, 1, 1)
    rows = [(day, f"01-Jan-2026 0{k}:00:00", field, value) for k in range(3) for field, value in
            [("WIND_ACTUAL", 10.0 * k), ("SOLAR_ACTUAL", 1.0), ("SYSTEM_DEMAND", 100.0), ("INTER_NET_ROI", 5.0), ("CO2_EMISSIONS", 0.0 if k < 2 else None)]]
    scores = {r["time"].hour * 4 + r["time"].minute // 15: r for r in
              bridged.bridged_scores(readings_df(spark, rows), tables.clock_changes(spark, sf0001)).collect()}
    assert len(scores) == 96 and scores[0]["sustainability"] == 0 and scores[4]["sustainability"] == 100
    assert near(scores[1]["wind"], 2.5) and scores[1]["n_bridged"] == 5 and near(scores[5]["wind"], 12.5)
    assert scores[8]["renewable_percentage"] == 21 and scores[8]["sustainability"] is None and scores[9]["wind"] is None


def best_stretches(day):
    """(hours, start, last, mean) of one day's (time, score) in order."""
    for hours in range(1, 25):
        n, best = 4 * hours, None
        for s in range(len(day) - n + 1):
            part = [score for _, score in day[s:s + n]]
            if None not in part and (best is None or round(sum(part) / n, 6) > best[3]):
                best = (hours, day[s][0], day[s + n - 1][0], round(sum(part) / n, 6))
        if best:
            yield best


def test_best_windows_equal_all_windows(spark):
    """Made-up scores: random ones with gaps, a short day, a flat day with ties, a day without scores."""
    rng, midnight = random.Random(5), dt.datetime(2026, 3, 29)
    days = {1: [rng.choice([None] + [rng.randrange(100) + 0.5] * 30) for _ in range(96)], 2: [float(k % 7) for k in range(92)],
            3: [50.0] * 96, 4: [None] * 96}
    times = [midnight + k * QUARTER for k in range(100)]
    skip = lambda site: times[:4] + times[8:96] if site == 2 else times[:96]
    rows = [(site, midnight.date(), t, score) for site, scores in days.items() for t, score in zip(skip(site), scores)]
    frame = spark.createDataFrame(rows, "site_id long, day date, time timestamp_ntz, sustainability double").orderBy(F.rand(3))
    found = sorted((r["site_id"], r["hours"], r["start_time"], r["last_time"], r["mean_score"]) for r in bridged.best_windows(frame).collect())
    wanted = sorted((site, *best) for site, scores in days.items() for best in best_stretches(list(zip(skip(site), scores))))
    assert [f[:4] for f in found] == [w[:4] for w in wanted] and all(near(f[4], w[4]) for f, w in zip(found, wanted))
    assert sum(f[0] == 2 for f in found) == 23 and not any(f[0] == 4 for f in found)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_replayed_nights_equal_scoring_every_night(spark, request, folder):
    readings = tables.readings(spark, request.getfixturevalue(folder))
    in_time = readings.where("received_at <= cast(date_add(day, 1) AS timestamp_ntz) + INTERVAL 24 HOURS")
    sites = defaultdict(list)
    for r in history.emissions_rows(in_time).orderBy("day").collect():
        sites[r["site_id"]].append(r.asDict())
    published = {}
    for site, rows in sites.items():
        for day in {r["day"] for r in rows}:
            known = [r for r in rows if r["day"] <= day]
            published |= {(site, day, r["time"]): s for r, s in zip(known, site_scores(known)) if r["day"] == day}
    final = {(r["site_id"], r["day"], r["time"]): r["sustainability"] for r in jobs.interval_sustainability(spark, request.getfixturevalue(folder)).collect()}
    found = {(r["site_id"], r["day"], r["time"]): r for r in history.nightly_replay(readings).collect()}
    assert set(found) == set(published) | set(final) and set(published) != set(final)
    for key, row in found.items():
        assert near(row["published_score"], published.get(key)) and near(row["final_score"], final.get(key))
