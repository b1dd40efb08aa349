"""Preparation of long readings: parsed time, NaN as missing, one row per delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.functions.numeric import nan_to_null
from gridflow.functions.text import norm_code
from gridflow.functions.timeparse import parse_feed_time


def with_parsed_time(readings: DataFrame, text_col: str = "effective_time") -> DataFrame:
    """Adds ``time`` (parsed clock time or NULL) and turns NaN values into NULL."""
    return readings.withColumns({
        "time": parse_feed_time(F.col(text_col)),
        "value": nan_to_null(F.col("value")),
    })


def is_valid(time: str = "time", value: str = "value") -> Column:
    """A reading that can enter a pivot: it has a time and a value."""
    return F.col(time).isNotNull() & F.col(value).isNotNull()


def distinct_deliveries(readings: DataFrame, *columns: str) -> DataFrame:
    """One row per ``reading_id``, keeping ``columns`` (all when none are named).

    Re-delivered copies repeat the whole row, so a distinct over the needed
    columns is a dedup by id. It is planned as a hash aggregation with a
    map-side combine, so copies collapse before the shuffle even when one
    delivery was repeated very often, and only the named columns are read.
    """
    if columns:
        readings = readings.select("reading_id", *[c for c in columns if c != "reading_id"])
    return readings.distinct()


def conform(readings: DataFrame) -> DataFrame:
    """Clean typed copy: one row per delivery, normalised zone, parsed time."""
    parsed = with_parsed_time(distinct_deliveries(readings))
    return parsed.select(
        "reading_id",
        norm_code(F.col("zone_code")).alias("zone_code"),
        "site_id", "day", "feed", "seq",
        F.col("effective_time").alias("time_text"),
        "time",
        F.col("time").isNotNull().alias("time_ok"),
        "field_name", "value", "received_at",
    )
