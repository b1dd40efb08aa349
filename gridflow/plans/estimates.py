"""Estimates from a site's other days: CO2 from the energy balance, and the demand of a day to come."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from gridflow.operators.intervals import at_expected_intervals, expected_intervals
from gridflow.operators.pivot import pivot_wide
from gridflow.plans.ingest import as_date_column
from gridflow.schemas import EMISSIONS_FIELDS

SITE_DAY = ["site_id", "day"]
#: What CO2 is estimated from, besides a constant.
BALANCE = ("actual_demand", "wind", "solar", "interconnection")
#: A past day's weight in a forecast falls by this factor with each day of age; the same weekday counts as several days.
DAILY_DECAY = 0.9
SAME_WEEKDAY = 3.0


@F.pandas_udf(ArrayType(DoubleType()))
def _least_squares(sums: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Coefficients from the sums of products of (1, features, target), row by row of the square matrix."""
    def solve(flat) -> np.ndarray | None:
        products = np.asarray(flat, float).reshape(len(BALANCE) + 2, -1)
        if not products[0, 0]:
            return None
        scale = np.sqrt(np.diag(products)[:-1])
        scale[scale == 0] = 1
        # columns that are constant or depend on each other share their effect
        return np.linalg.lstsq(products[:-1, :-1] / np.outer(scale, scale), products[:-1, -1] / scale, rcond=1e-9)[0] / scale

    for batch in sums:
        yield batch.map(solve)


def co2_estimates(readings: DataFrame, clock_changes: DataFrame) -> DataFrame:
    """(site_id, day, time, actual_co2, estimated_co2) of each expected interval with a full energy balance.

    CO2 is linear in the balance, fitted by least squares for each site-day to the site's other days. The fit needs only
    sums of products: each day's are added up once, and a day gets the sums of the days before and after it, so its
    own CO2 never takes part.
    """
    rows = at_expected_intervals(pivot_wide(readings, EMISSIONS_FIELDS, "first"), clock_changes).dropna(subset=list(BALANCE))
    values = [F.lit(1.0), *map(F.col, BALANCE), F.col("co2emission")]
    known = F.col("co2emission").isNotNull()
    names = {(i, j): f"_{i}_{j}" for i in range(len(values)) for j in range(i, len(values))}
    days = rows.groupBy(*SITE_DAY).agg(*[F.coalesce(F.sum(F.when(known, values[i] * values[j])), F.lit(0.0)).alias(name)
                                         for (i, j), name in names.items()])
    site = Window.partitionBy("site_id").orderBy("day")
    earlier, later = site.rowsBetween(Window.unboundedPreceding, -1), site.rowsBetween(1, Window.unboundedFollowing)
    others = {pair: F.coalesce(F.sum(name).over(earlier), F.lit(0.0)) + F.coalesce(F.sum(name).over(later), F.lit(0.0))
              for pair, name in names.items()}
    days = days.select(*SITE_DAY, *[c.alias(names[pair]) for pair, c in others.items()])
    square = F.array(*[F.col(names[min(i, j), max(i, j)]) for i in range(len(values)) for j in range(len(values))])
    fits = days.select(*SITE_DAY, _least_squares(square).alias("_fit"))
    estimate = sum((F.col("_fit")[k] * values[k] for k in range(1, len(values) - 1)), F.col("_fit")[0])
    return rows.join(fits, SITE_DAY).select(*SITE_DAY, "time", F.col("co2emission").alias("actual_co2"),
                                            F.when(F.col("_fit").isNotNull(), F.greatest(estimate, F.lit(0.0))).alias("estimated_co2"))


def demand_forecast(readings: DataFrame, clock_changes: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """(site_id, day, time, actual_demand, forecast_demand) of each site's expected intervals on ``day``.

    The forecast is a weighted mean of the demand at the same clock time on earlier days; recent days and the same
    weekday weigh more. A clock time never read before gets the site's mean over all clock times.
    """
    targets = readings.groupBy("site_id").agg(F.max("day").alias("_latest")).select("site_id", as_date_column(day, F.col("_latest")).alias("day"))
    demand = pivot_wide(readings.where("field_name = 'SYSTEM_DEMAND'"), {"SYSTEM_DEMAND": "actual_demand"}, "first")
    demand = at_expected_intervals(demand, clock_changes)
    clock = F.date_format("time", "HH:mm")

    past = demand.join(targets.withColumnRenamed("day", "_target"), "site_id").where("day < _target")
    age = F.date_diff("_target", "day")
    # ages count from the site's last day with demand, so that weights never vanish
    age = age - F.min(age).over(Window.partitionBy("site_id"))
    weight = F.pow(F.lit(DAILY_DECAY), age) * F.when(F.weekday("day") == F.weekday("_target"), SAME_WEEKDAY).otherwise(1.0)
    profile = (past.withColumn("_weight", weight).groupBy("site_id", clock.alias("_clock"))
               .agg(F.try_divide(F.sum(F.col("actual_demand") * F.col("_weight")), F.sum("_weight")).alias("_same_time")))
    level = profile.groupBy("site_id").agg(F.avg("_same_time").alias("_level"))
    return (expected_intervals(targets, clock_changes).withColumn("_clock", clock)
            .join(profile, ["site_id", "_clock"], "left").join(level, "site_id", "left").join(demand, [*SITE_DAY, "time"], "left")
            .select(*SITE_DAY, "time", "actual_demand", F.coalesce("_same_time", "_level").alias("forecast_demand")))
