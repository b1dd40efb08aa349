"""Scores from summaries, restatements and the merged history against full rescoring."""

from __future__ import annotations

import math
import random

import pytest

from gridflow import jobs
from gridflow.operators.history import convex_hull
from gridflow.plans import history
from gridflow.plans.sql_text import oracle_query
from gridflow.sources import tables

from builders import legacy_df

INPUTS = ["site_id", "time", "source_file", "wind", "solar", "actual_demand", "interconnection", "co2emission", "renewable_percentage"]


def scored(con, table="legacy_emissions"):
    sql = oracle_query("sustainability_score").replace("FROM legacy_emissions", f"FROM {table}")
    return [dict(zip((c[0] for c in con.description), row)) for row in con.execute(sql).fetchall()]


def close(a, b):
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(x, float) and isinstance(y, float) else x == y for x, y in zip(a, b))


def same_rows(a, b):
    key = lambda r: tuple(str(v) for v in tuple(r)[:10])
    a, b = sorted(map(tuple, a), key=key), sorted(map(tuple, b), key=key)
    return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_day_scores_equal_full_scoring_after_changes(spark, request, scratch, folder):
    legacy = tables.legacy_emissions(spark, request.getfixturevalue(folder))
    rows = history.score_inputs(legacy).cache()
    history.store_site_days(rows, rows.select("site_id", "day").distinct(), scratch)
    days = sorted({r["day"] for r in rows.select("day").distinct().collect()})
    whole = jobs.scores.legacy_scores(legacy).collect()
    for day in (None, days[0], days[len(days) // 2]):
        assert same_rows(history.day_scores(spark, scratch, day).collect(), [r for r in whole if r["day"] == (day or days[-1])])
    # the site-day with the highest CO2 of all goes; every other day's scores must follow
    top = rows.orderBy("co2emission", ascending=False).first()
    gone = rows.where((rows.site_id == top["site_id"]) & (rows.day == top["day"])).select("site_id", "day").distinct()
    history.store_site_days(rows.limit(0), gone, scratch)
    left = rows.join(gone, ["site_id", "day"], "left_anti")
    again = jobs.scores.score_intervals(left).select(*jobs.scores.SCORED_LEGACY_COLUMNS).collect()
    for day in (days[0], top["day"], days[-1]):
        assert same_rows(history.day_scores(spark, scratch, day).collect(), [r for r in again if r["day"] == day])


def test_day_scores_read_one_day_only(spark, sf0001, scratch):
    rows = history.score_inputs(tables.legacy_emissions(spark, sf0001))
    history.store_site_days(rows, rows.select("site_id", "day").distinct(), scratch)
    plan = history.day_scores(spark, scratch, "2026-01-02")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "= 2026-01-02" in plan


def test_sites_without_co2_or_with_zero_co2(spark, scratch):
    """Made-up rows: site 1 has only zero CO2, site 2 none at all, site 3 a single interval."""
    row = lambda site, time, wind, co2: (site, f"2026-01-0{time}", "100", "10", "0", wind, co2, "0", wind, "Import", "f")
    legacy = legacy_df(spark, [row(1, "1 00:00:00", "10", "0"), row(1, "1 00:15:00", "40", "n/a"), row(1, "2 00:00:00", "20", "0"),
                               row(2, "1 00:00:00", "10", "-"), row(2, "2 00:00:00", "30", ""), row(3, "1 00:00:00", "10", "5")])
    rows = history.score_inputs(legacy)
    history.store_site_days(rows, rows.select("site_id", "day").distinct(), scratch)
    whole = jobs.scores.legacy_scores(legacy).collect()
    for day in ("2026-01-01", "2026-01-02"):
        assert same_rows(history.day_scores(spark, scratch, day).collect(), [r for r in whole if str(r["day"]) == day])


def test_hull_keeps_every_extreme():
    rng = random.Random(4)
    for n in (1, 2, 3, 50):
        points = [(rng.randrange(20), rng.randrange(20)) for _ in range(n)]
        hull = convex_hull(sorted(set(points)))
        assert set(hull) <= set(points)
        for slope in (-3.7, -0.2, 0.0, 0.1, 1.3, 40.0):
            values = lambda ps: [y - slope * x for x, y in ps]
            assert min(values(points)) == min(values(hull)) and max(values(points)) == max(values(hull))
