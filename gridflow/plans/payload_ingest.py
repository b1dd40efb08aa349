"""Building the grid tables from landed feed responses instead of readings.

The latest usable attempt of each (site, day, feed) is flattened into readings
and then goes through exactly the same plans as delivered readings. A
site-day needs a usable attempt of every feed the table uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridflow.plans.ingest import (
    as_of_date,
    basic_features,
    basic_wide,
    emissions_rows,
    monthly_rows,
    trailing_days,
)
from gridflow.schemas import BASIC_FEEDS, FEEDS
from gridflow.sources.payloads import chosen_readings

PAYLOAD_ORDER = ("seq", "payload_id")


def payload_emissions_rows(payloads: DataFrame) -> DataFrame:
    return emissions_rows(chosen_readings(payloads, FEEDS), order=PAYLOAD_ORDER)


def payload_basic_rows(payloads: DataFrame) -> DataFrame:
    # Each element is one reading, even when it repeats another: no dedup.
    return basic_features(basic_wide(chosen_readings(payloads, BASIC_FEEDS), dedup=False))


def payload_monthly_rows(payloads: DataFrame, as_of=None, n_days: int = 30) -> DataFrame:
    as_of_col = as_of_date(payloads, as_of)
    window = trailing_days(payloads, as_of_col, n_days)
    return monthly_rows(chosen_readings(window, BASIC_FEEDS), as_of=as_of_col, n_days=n_days,
                        dedup=False)
