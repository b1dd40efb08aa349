"""Emissions and basic builds against a plain-Python statement of their rules, on random readings.

The generated readings are made up for the test: few sites, days and times, so
that repeats, copies, gaps, junk times, NaN values and missing feeds collide often.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridflow.plans import ingest
from gridflow.schemas import BASIC_FEEDS, BASIC_FIELDS, EMISSIONS_FIELDS, FEEDS, READINGS

FIELD_FEED = {
    "WIND_ACTUAL": "generation", "SOLAR_ACTUAL": "generation", "SYSTEM_DEMAND": "demand",
    "INTER_NET_ROI": "interconnection", "INTER_EWIC": "interconnection", "INTER_GRNLK": "interconnection",
    "INTER_SPARE": "interconnection", "CO2_EMISSIONS": "co2",
}
DAYS = [dt.date(2026, 1, 1), dt.date(2026, 1, 2)]
TEXTS = ["{d} 00:00:00", "{d}T00:15:00", "{d} 00:15:00", "{n} 00:00:00", "N/A", None, "24:00"]
RECEIVED = dt.datetime(2026, 1, 3)


def _text(template, day):
    if template is None:
        return None
    return template.format(d=day.isoformat(), n=(day + dt.timedelta(days=1)).isoformat())


def _parse(text):
    if text is None:
        return None
    t = text.strip()
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"):
        try:
            return dt.datetime.strptime(t, fmt) if len(t) == 19 else None
        except ValueError:
            continue
    return None


reading = st.tuples(
    st.sampled_from([1, 2]), st.sampled_from(DAYS), st.sampled_from(sorted(FIELD_FEED)),
    st.sampled_from(TEXTS), st.one_of(st.none(), st.just(math.nan), st.integers(-50, 300).map(float)),
    st.integers(1, 2),
)


def _rows(draws):
    rows, seq = [], defaultdict(int)
    for i, (site, day, field, template, value, copies) in enumerate(draws):
        feed = FIELD_FEED[field]
        s = seq[(site, day, feed)]
        seq[(site, day, feed)] += 1
        row = (100 + i, "ZN-TST", site, day, feed, s, _text(template, day), field, value, RECEIVED)
        rows.extend([row] * copies)
    return rows


def _valid(rows, feeds=None):
    seen = {}
    for r in rows:
        seen[r[0]] = r
    for rid, _, site, day, feed, seq, text, field, value, _ in seen.values():
        t = _parse(text)
        if feeds is not None and feed not in feeds:
            continue
        if t is None or value is None or math.isnan(value):
            continue
        yield site, day, t, field, value, seq, rid


def _complete(rows, feeds):
    present = defaultdict(set)
    for r in rows:
        present[(r[2], r[3])].add(r[4])
    return {k for k, v in present.items() if all(f in v for f in feeds)}


def _wide(rows, fields, how, feeds):
    keep = _complete(rows, FEEDS if how == "first" else BASIC_FEEDS)
    cells = defaultdict(lambda: defaultdict(list))
    for site, day, t, field, value, seq, rid in _valid(rows, None if how == "first" else feeds):
        if (site, day) not in keep:
            continue
        cells[(site, day, t)]
        if field in fields:
            cells[(site, day, t)][fields[field]].append((seq, rid, value))
    out = {}
    for key, cols in cells.items():
        row = {}
        for col in fields.values():
            vals = cols.get(col, [])
            if not vals:
                row[col] = None
            elif how == "first":
                row[col] = min(vals)[2]
            else:
                row[col] = sum(v for _, _, v in vals) / len(vals)
        out[key] = row
    for site, day in {(k[0], k[1]) for k in out}:
        keys = [k for k in out if k[:2] == (site, day)]
        for col in fields.values():
            if all(out[k][col] is None for k in keys):
                for k in keys:
                    out[k][col] = 0.0
    return out


def _div(a, b):
    return None if a is None or b is None or b == 0 else a / b


def _status(flow):
    if flow is None:
        return "Unknown"
    return "Import" if flow > 0 else "Export" if flow < 0 else "Neutral"


def _zero(v):
    return 0.0 if v is None else v


def _expected_emissions(rows):
    out = {}
    for key, r in _wide(rows, EMISSIONS_FIELDS, "first", None).items():
        contribution = None if r["wind"] is None or r["solar"] is None else r["wind"] + r["solar"]
        share = _div(contribution, r["actual_demand"])
        pct = None if share is None else min(share * 100.0, 100.0)
        out[key] = (_zero(r["actual_demand"]), _zero(r["interconnection"]), _zero(r["solar"]),
                    _zero(r["wind"]), _zero(r["co2emission"]), _zero(contribution), _zero(pct),
                    _status(r["interconnection"]))
    return out


def _expected_basic(rows):
    out = {}
    for key, r in _wide(rows, BASIC_FIELDS, "mean", BASIC_FEEDS).items():
        ratio = _div(None if r["wind"] is None or r["solar"] is None else r["wind"] + r["solar"],
                     r["actual_demand"])
        energy = ("Unknown" if ratio is None else "High Renewable" if ratio > 0.6
                  else "Medium Renewable" if ratio > 0.3 else "Low Renewable")
        flow = _status(r["interconnection"])
        label = ("High Carbon Risk" if flow == "Import" and energy == "Low Renewable"
                 else "Green Export" if flow == "Export" and energy == "High Renewable" else "Balanced")
        out[key] = (r["solar"], r["wind"], r["actual_demand"], r["inter_ewic"], r["inter_grnlk"],
                    r["interconnection"], ratio, energy, flow, label)
    return out


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12):
                return False
        elif x != y:
            return False
    return True


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=40))
def test_builds_follow_their_rules(spark, draws):
    rows = _rows(draws)
    readings = spark.createDataFrame(rows, READINGS)

    got = {(r["site_id"], r["day"], r["time"]): tuple(r)[3:] for r in ingest.emissions_rows(readings).collect()}
    want = _expected_emissions(rows)
    assert set(got) == set(want)
    assert all(_close(got[k], want[k]) for k in want), [(k, got[k], want[k]) for k in want
                                                         if not _close(got[k], want[k])][:3]

    cols = ["solar", "wind", "actual_demand", "inter_ewic", "inter_grnlk", "interconnection",
            "renewable_ratio", "energy_status", "interconnection_status", "sustainability_status"]
    got_b = {(r["site_id"], r["day"], r["time"]): tuple(r[c] for c in cols)
             for r in ingest.basic_rows(readings).collect()}
    want_b = _expected_basic(rows)
    assert set(got_b) == set(want_b)
    assert all(_close(got_b[k], want_b[k]) for k in want_b)


def _expected_hourly(rows):
    wide = _wide(rows, BASIC_FIELDS, "mean", BASIC_FEEDS)
    by_day = defaultdict(list)
    for (site, day, t), r in wide.items():
        by_day[(site, day)].append((t, r))
    out = {}
    for (site, day), items in by_day.items():
        hours = [t.replace(minute=0, second=0) for t, _ in items]
        h, last = min(hours), max(hours)
        while h <= last:
            inside = sorted((t, r) for t, r in items if h <= t < h + dt.timedelta(hours=1))
            row = {}
            for col in BASIC_FIELDS.values():
                vals = [r[col] for _, r in inside if r[col] is not None]
                row[col] = vals[-1] if vals else None
            out[(site, day, h)] = row
            h += dt.timedelta(hours=1)
    labelled = {}
    for key, r in out.items():
        ratio = _div(None if r["wind"] is None or r["solar"] is None else r["wind"] + r["solar"],
                     r["actual_demand"])
        labelled[key] = (r["solar"], r["wind"], r["actual_demand"], r["inter_ewic"], r["inter_grnlk"],
                         r["interconnection"], ratio)
    return labelled


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=40))
def test_hourly_build_follows_its_rules(spark, draws):
    rows = _rows(draws)
    readings = spark.createDataFrame(rows, READINGS)
    hourly = ingest.monthly_rows(readings, as_of=DAYS[-1] + dt.timedelta(days=1), n_days=30)
    cols = ["solar", "wind", "actual_demand", "inter_ewic", "inter_grnlk", "interconnection",
            "renewable_ratio"]
    got = {(r["site_id"], r["day"], r["time"]): tuple(r[c] for c in cols) for r in hourly.collect()}
    want = _expected_hourly(rows)
    assert set(got) == set(want)
    assert all(_close(got[k], want[k]) for k in want)
