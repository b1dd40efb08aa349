"""Jobs without reference SQL: an exact round trip and a brute-force rank check."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

from gridflow import jobs
from gridflow.functions.text import norm_code
from gridflow.sources import tables
from pyspark.sql import functions as F


def test_csv_export_reads_back_the_emissions_rows(spark, sf0001, scratch):
    back = jobs.csv_day_export(spark, sf0001, out_path=f"{scratch}/csv")
    built = jobs.daily_emissions(spark, sf0001)
    assert back.columns == built.columns
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in built.collect())


def test_approximate_percentiles_lie_within_the_allowed_ranks(spark, sf001):
    got = {(r["zone_code"], r["day"]): r for r in jobs.score_percentiles_approx(spark, sf001).collect()}
    zones = {r["site_id"]: r["zone"] for r in tables.sites(spark, sf001)
             .select("site_id", norm_code(F.col("zone_code")).alias("zone")).collect()}
    groups = defaultdict(list)
    for r in jobs.interval_sustainability(spark, sf001).where("sustainability IS NOT NULL").collect():
        if r["site_id"] in zones:
            groups[(zones[r["site_id"]], r["day"])].append(r["sustainability"])
    assert set(got) == set(groups)
    for key, scores in groups.items():
        scores.sort()
        n = len(scores)
        assert got[key]["n_scores"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact = math.ceil(q * n)
            lo, hi = bisect_left(scores, got[key][col]) + 1, bisect_right(scores, got[key][col])
            assert lo <= hi, "returned value is not a score of the group"
            assert min(abs(p - exact) for p in (lo, hi)) <= 0.01 * n or lo <= exact <= hi
