"""Properties: score range on real tables, time layouts round-trip for any clock time."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridflow import jobs
from gridflow.functions.timeparse import parse_feed_time, time_format_class

MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def test_scores_lie_between_0_and_100(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        for df in (jobs.interval_sustainability(spark, folder), jobs.sustainability_score(spark, folder)):
            bounds = df.agg(F.min("sustainability"), F.max("sustainability")).collect()[0]
            assert bounds[0] >= 0.0 and bounds[1] <= 100.0


def _layouts(t: dt.datetime, upper: bool) -> list[tuple[str, str]]:
    month = MONTH_NAMES[t.month - 1]
    month = month.upper() if upper else month
    return [
        (t.strftime("%Y-%m-%dT%H:%M:%S"), "iso_t"),
        (t.strftime("%Y-%m-%d %H:%M:%S"), "iso_space"),
        (f"{t.day:02d}-{month}-{t.year:04d} {t.strftime('%H:%M:%S')}", "day_month"),
    ]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2999, 12, 31))
                .map(lambda t: t.replace(microsecond=0)), min_size=1, max_size=20),
       st.booleans())
def test_every_layout_parses_back_exactly(spark, times, upper):
    rows = [(text, layout, t) for t in times for text, layout in _layouts(t, upper)]
    df = spark.createDataFrame(rows, "text string, layout string, t timestamp_ntz")
    out = df.select("t", parse_feed_time(F.col("text")).alias("p"), "layout",
                    time_format_class(F.col("text")).alias("c")).collect()
    assert all(r["p"] == r["t"] and r["c"] == r["layout"] for r in out)
