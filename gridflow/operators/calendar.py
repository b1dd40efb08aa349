"""Calendars of days: spans, spines and the days missing from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def days_between(start: Column, end: Column) -> Column:
    """Every date from start to end inclusive; empty when start > end or either is NULL."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(
        F.array().cast("array<date>"))


def day_span(df: DataFrame, keys: list[str], day: str = "day") -> DataFrame:
    """First and last day per key."""
    return df.groupBy(*keys).agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))


def spine(span: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key and day of its span, with the span repeated."""
    return span.select(
        *keys,
        F.explode(days_between(F.col("first_day"), F.col("last_day"))).alias("day"),
        "first_day", "last_day",
    )


def missing_days(span_spine: DataFrame, present: DataFrame, keys: list[str]) -> DataFrame:
    """Days of the spine for which ``present`` has no row."""
    return span_spine.join(present.select(*keys, "day").distinct(), [*keys, "day"], "left_anti")
