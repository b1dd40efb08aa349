"""Site scoring against a plain-Python statement of its rules, on random rows made up for the test."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridflow.operators.scoring import score_intervals

value = st.one_of(st.none(), st.integers(-20, 200).map(float))
row = st.tuples(st.sampled_from([1, 2, 3]), value, value, st.one_of(st.none(), st.integers(0, 400).map(float)),
                st.one_of(st.none(), st.just(0.0), st.integers(0, 50).map(float)))


def _expected(rows):
    by_site: dict = {}
    for i, (site, pct, flow, demand, co2) in enumerate(rows):
        by_site.setdefault(site, []).append((i, pct, flow, demand, co2))
    out = {}
    for site, items in by_site.items():
        co2s = [c for *_, c in items if c is not None]
        top = max(co2s) if co2s else None
        raws = {}
        for i, pct, flow, demand, co2 in items:
            imp = None if flow is None or demand in (None, 0.0) else flow / demand * 100.0
            norm = 0.0 if top == 0.0 else (None if co2 is None or top is None else co2 / top)
            raw = None if None in (pct, imp, norm) else 0.6 * pct - 0.2 * imp - 0.2 * (norm * 100.0)
            raws[i] = raw
        present = [r for r in raws.values() if r is not None]
        lo, hi = (min(present), max(present)) if present else (None, None)
        for i, raw in raws.items():
            if hi is None:
                out[i] = None
            elif hi == lo:
                out[i] = 50.0
            else:
                out[i] = None if raw is None else (raw - lo) / (hi - lo) * 100.0
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_scores_follow_their_rules(spark, rows):
    df = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)],
        "row long, site_id long, renewable_percentage double, interconnection double, "
        "actual_demand double, co2emission double")
    got = {r["row"]: r["sustainability"] for r in score_intervals(df, materialized=False).collect()}
    want = _expected(rows)
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g is None and w is None) or (g is not None and w is not None
                                             and math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9)), (k, g, w)
