"""Alignment of per-feed frames equals the single-aggregation pivot; small combinators."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from gridflow.functions.timeparse import day_label
from gridflow.operators.align import align_feeds, numeric_columns, series_json, sorted_by_time, union_days
from gridflow.operators.pivot import pivot_wide
from gridflow.schemas import EMISSIONS_FIELDS
from gridflow.sources import tables


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_outer_join_of_feeds_equals_pivot_of_union(spark, sf0001):
    readings = tables.readings(spark, sf0001)
    cols = ["site_id", "day", "time", *EMISSIONS_FIELDS.values()]
    frames = []
    for feed in ("generation", "demand", "interconnection", "co2"):
        part = readings.where(F.col("feed") == feed)
        fields = {f: c for f, c in EMISSIONS_FIELDS.items()
                  if part.where(F.col("field_name") == f).limit(1).count()}
        frames.append(pivot_wide(part, fields, "first"))
    aligned = align_feeds(frames)
    for c in EMISSIONS_FIELDS.values():
        if c not in aligned.columns:
            aligned = aligned.withColumn(c, F.lit(None).cast("double"))
    direct = pivot_wide(readings.where(F.col("field_name").isin(*EMISSIONS_FIELDS)), EMISSIONS_FIELDS, "first")
    assert _rows(aligned, cols) == _rows(direct, cols)


def test_union_days_keeps_repeats_and_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, 2.0)], "site_id long, wind double")
    b = spark.createDataFrame([(1, 3.0), (1, 3.0)], "site_id long, solar double")
    got = sorted((tuple(r) for r in union_days([a, b]).collect()), key=str)
    assert got == sorted([(1, 2.0, None), (1, None, 3.0), (1, None, 3.0)], key=str)


def test_numeric_columns_and_time_order(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1, 1), 2.0, "Import"),
         (1, dt.date(2026, 1, 1), None, 1.0, "Export"),
         (1, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1, 0), 3.0, "Import")],
        "site_id long, day date, time timestamp_ntz, wind double, status string")
    assert numeric_columns(df).columns == ["site_id", "day", "time", "wind"]
    assert [r["wind"] for r in sorted_by_time(df).collect()] == [3.0, 2.0, 1.0]


def test_series_json_and_day_label(spark):
    df = spark.createDataFrame([(1, dt.date(2026, 4, 5), ["00:00"], [1.5])],
                               "site_id long, day date, time array<string>, wind array<double>")
    row = series_json(df).collect()[0]
    assert json.loads(row["json"]) == {"time": ["00:00"], "wind": [1.5]}
    assert df.select(day_label(F.col("day"))).collect()[0][0] == "05-Apr-2026"
