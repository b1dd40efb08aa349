"""Building the emissions, basic and hourly tables from long readings.

Each build is one declarative plan over all site-days at once; ``day`` is a
grouping key, not a loop. The order of steps matters and follows the tables'
definitions:

* emissions: gate on four feeds, first-wins pivot, all-day-absent columns to
  0, derived measures, *then* every remaining gap to 0;
* basic: gate on three feeds, mean pivot, all-day-absent columns to 0,
  ratio, dependency and labels; other gaps stay missing;
* hourly: as basic up to the absent rule, then the last value per hour, then
  the labels on the hourly rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.functions import indicators as ind
from gridflow.operators.pivot import pivot_wide
from gridflow.operators.resample import hourly_last
from gridflow.schemas import (
    BASIC_COLUMNS,
    BASIC_FEEDS,
    BASIC_FIELDS,
    BASIC_MEASURES,
    EMISSIONS_COLUMNS,
    EMISSIONS_FIELDS,
    EMISSIONS_MEASURES,
    FEEDS,
)

EMISSIONS_NUMBERS = [*EMISSIONS_MEASURES, "renewable_contribution", "renewable_percentage"]


def emissions_features(wide: DataFrame) -> DataFrame:
    contribution = ind.renewable_contribution(F.col("wind"), F.col("solar"))
    return wide.withColumns({
        "renewable_contribution": contribution,
        "renewable_percentage": ind.renewable_percentage(contribution, F.col("actual_demand")),
        "interconnection_status": ind.interconnection_status(F.col("interconnection")),
    })


def emissions_before_fill(readings: DataFrame, *, order: tuple[str, ...] = ("seq", "reading_id"),
                          keep_absent_flags: bool = False) -> DataFrame:
    """Emissions rows of complete site-days with features, before the zero fill."""
    wide = pivot_wide(readings, EMISSIONS_FIELDS, "first", gate_feeds=FEEDS, absent_zero=True,
                      order=order, keep_absent_flags=keep_absent_flags)
    return emissions_features(wide)


def zero_fill(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every NULL number becomes 0; labels keep what they say."""
    return df.na.fill(0.0, subset=columns)


def emissions_rows(readings: DataFrame, *, order: tuple[str, ...] = ("seq", "reading_id")) -> DataFrame:
    """The 15-minute emissions table, one row per (site_id, day, time)."""
    rows = emissions_before_fill(readings, order=order)
    return zero_fill(rows, EMISSIONS_NUMBERS).select(*EMISSIONS_COLUMNS)


def basic_features(wide: DataFrame) -> DataFrame:
    ratio = ind.renewable_ratio(F.col("wind"), F.col("solar"), F.col("actual_demand"))
    energy = ind.energy_status(ratio)
    flow = ind.interconnection_status(F.col("interconnection"))
    return wide.withColumns({
        "hour": F.hour("time"),
        "renewable_ratio": ratio,
        "energy_status": energy,
        "interconnection_status": flow,
        "import_dependency": ind.import_dependency(F.col("interconnection"), F.col("actual_demand")),
        "sustainability_status": ind.sustainability_status(flow, energy),
    }).select(*BASIC_COLUMNS)


def basic_wide(readings: DataFrame, *, dedup: bool = True) -> DataFrame:
    """Mean-pivoted rows of site-days complete for the basic table, absent columns 0."""
    return pivot_wide(readings, BASIC_FIELDS, "mean", feeds=BASIC_FEEDS, gate_feeds=BASIC_FEEDS,
                      absent_zero=True, dedup=dedup)


def basic_rows(readings: DataFrame, *, dedup: bool = True) -> DataFrame:
    """The 15-minute basic table; missing values stay missing."""
    return basic_features(basic_wide(readings, dedup=dedup))


def as_of_default(readings: DataFrame) -> Column:
    """The day after the latest requested day, as a lazy scalar subquery."""
    return F.date_add(readings.agg(F.max("day")).scalar(), 1)


def as_date_column(value: dt.date | str | Column | None, fallback: Column) -> Column:
    if value is None:
        return fallback
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def trailing_days(df: DataFrame, as_of: Column, n: int, day: str = "day") -> DataFrame:
    """Rows whose requested day lies in the ``n`` days ending the day before ``as_of``."""
    return df.where(F.col(day).between(F.date_sub(as_of, n), F.date_sub(as_of, 1)))


def monthly_rows(readings: DataFrame, as_of: dt.date | str | Column | None = None, n_days: int = 30,
                 *, dedup: bool = True) -> DataFrame:
    """The hourly table of the ``n_days`` before ``as_of``, labels computed per hour."""
    window = trailing_days(readings, as_of_date(readings, as_of), n_days)
    wide = basic_wide(window, dedup=dedup)
    return basic_features(hourly_last(wide, BASIC_MEASURES))


def as_of_date(readings: DataFrame, as_of) -> Column:
    return as_date_column(as_of, as_of_default(readings))
