"""Hourly resampling of 15-minute wide rows, per site and requested day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.timeparse import hour_start

KEYS = ["site_id", "day"]


def hourly_last(wide: DataFrame, columns: list[str]) -> DataFrame:
    """One row per hour of each site-day, each column its last non-missing value.

    Hours run from the hour of the site-day's earliest time to the hour of its
    latest time; an hour without input rows is a row of NULLs. Values of one
    output row may come from different quarters. Site-days never merge, even
    when a row of one requested day falls on the next date.

    The empty hours are generated from each hour's successor in a window over
    the site-day (a few dozen rows), so no spine is joined back and the input
    is aggregated once. Input already partitioned by site-day is not shuffled.
    """
    hours = wide.withColumn("_hour", hour_start(F.col("time")))
    last = hours.groupBy(*KEYS, "_hour").agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col("time"))).alias(c) for c in columns
    ])
    step = F.expr("INTERVAL 1 HOUR")
    following = F.lead("_hour").over(Window.partitionBy(*KEYS).orderBy("_hour"))
    bounded = last.withColumn("_until", F.coalesce(following - step, F.col("_hour")))
    spread = bounded.select(*KEYS, *columns, F.posexplode(
        F.sequence(F.col("_hour"), F.col("_until"), step)).alias("_gap", "time"))
    return spread.select(*KEYS, "time", *[
        F.when(F.col("_gap") == 0, F.col(c)).alias(c) for c in columns
    ])
