"""A small summary of each site-day from which its site's score extremes follow for any CO2 maximum.

The raw score of a row is linear in 1 / (CO2 maximum of the site). Whatever that maximum is, the lowest and
highest raw scores of a day therefore lie on the convex hull of its points (CO2, rest of the score). Keeping the
hull's rows, a handful a day, lets a site be rescored, with days added or left out, without its history's rows.

When a site's maximum is 0, CO2 counts as 0 on every row, rows without CO2 included; the lowest and highest rest of
the score cover that case.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, DoubleType, LongType, StructField, StructType

from gridflow.functions.indicators import import_pct, sustainability_raw
from gridflow.operators.scoring import co2_normalised, minmax_scaled

HULL = ArrayType(StructType([StructField(name, DoubleType()) for name in ("co2", "pct", "imp")]))
SUMMARY = StructType([StructField("site_id", LongType()), StructField("day", DateType()),
                      *[StructField(name, DoubleType()) for name in ("co2_max", "rest_min", "rest_max")], StructField("hull", HULL)])


def _rest(pct: Column, imp: Column) -> Column:
    """The raw score without its CO2 part."""
    return sustainability_raw(pct, imp, F.lit(0.0))


def convex_hull(points: list[tuple]) -> list[tuple]:
    """The corners of the points' hull by their first two values; points on an edge are left out."""
    points = sorted(points)
    if len(points) < 3:
        return points
    corners: list[tuple] = []
    for line in (points, points[::-1]):
        side: list[tuple] = []
        for p in line:
            while len(side) > 1 and ((side[-1][0] - side[-2][0]) * (p[1] - side[-2][1])
                                     <= (side[-1][1] - side[-2][1]) * (p[0] - side[-2][0])):
                side.pop()
            side.append(p)
        corners += side[:-1]
    return corners or points[:1]


@F.pandas_udf(HULL)
def _hulls(days: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in days:
        yield batch.map(lambda rows: [{"co2": c[0], "pct": c[2], "imp": c[3]} for c in convex_hull(
            [(r["co2"], r["rest"], r["pct"], r["imp"]) for r in rows])])


def summarise_days(rows: DataFrame) -> DataFrame:
    """One summary per (site_id, day) of ``rows``, which carry the measures that a score needs.

    A site-day holds at most a few hundred rows at the 15-minute grain, so its points fit in one array.
    """
    pct, imp = F.col("renewable_percentage"), import_pct(F.col("interconnection"), F.col("actual_demand"))
    rest = _rest(pct, imp)
    point = F.struct(F.col("co2emission").alias("co2"), rest.alias("rest"), pct.alias("pct"), imp.alias("imp"))
    days = rows.groupBy("site_id", "day").agg(
        F.max("co2emission").alias("co2_max"), F.min(rest).alias("rest_min"), F.max(rest).alias("rest_max"),
        F.collect_set(F.when(F.col("co2emission").isNotNull() & rest.isNotNull(), point)).alias("_points"))
    return days.select("site_id", "day", "co2_max", "rest_min", "rest_max", _hulls("_points").alias("hull"))


def _raw_ends() -> tuple[Column, Column]:
    """The lowest and highest raw score of a summary's rows when the site's CO2 maximum is ``_co2_max``."""
    raw = F.transform("hull", lambda p: sustainability_raw(p["pct"], p["imp"], F.try_divide(p["co2"], F.col("_co2_max"))))
    flat = F.col("_co2_max") == 0
    return (F.when(flat, F.col("rest_min")).otherwise(F.array_min(raw)), F.when(flat, F.col("rest_max")).otherwise(F.array_max(raw)))


def _up_to_each_day(days: pd.DataFrame) -> pd.DataFrame:
    """Turns one site's daily summaries into summaries of all its days so far."""
    days, hull, hulls = days.sort_values("day"), [], []
    for points in days["hull"]:
        hull = convex_hull(hull + [(p["co2"], p["rest"], p["pct"], p["imp"]) for p in points])
        hulls.append([{"co2": c[0], "pct": c[2], "imp": c[3]} for c in hull])
    return days.assign(hull=hulls, co2_max=days["co2_max"].cummax().ffill(), rest_min=days["rest_min"].cummin().ffill(),
                       rest_max=days["rest_max"].cummax().ffill())


def scales_up_to_each_day(summaries: DataFrame) -> DataFrame:
    """(site_id, day, _co2_max, _raw_min, _raw_max): what a site's days up to and including each day normalise scores by.

    A site's summaries are a few numbers a day, so they are walked through in one task.
    """
    with_rest = F.transform("hull", lambda p: F.struct(p["co2"].alias("co2"), p["pct"].alias("pct"), p["imp"].alias("imp"),
                                                       _rest(p["pct"], p["imp"]).alias("rest")))
    so_far = summaries.withColumn("hull", with_rest).groupBy("site_id").applyInPandas(_up_to_each_day, SUMMARY)
    lo, hi = _raw_ends()
    return so_far.withColumnRenamed("co2_max", "_co2_max").select("site_id", "day", "_co2_max", lo.alias("_raw_min"), hi.alias("_raw_max"))


def site_scales(summaries: DataFrame) -> DataFrame:
    """(site_id, _co2_max, _raw_min, _raw_max): what all days of a site together normalise its scores by."""
    maxima = summaries.groupBy("site_id").agg(F.max("co2_max").alias("_co2_max"))
    lo, hi = _raw_ends()
    days = summaries.join(maxima, "site_id").select("site_id", "_co2_max", lo.alias("lo"), hi.alias("hi"))
    return days.groupBy("site_id", "_co2_max").agg(F.min("lo").alias("_raw_min"), F.max("hi").alias("_raw_max"))


def scored_by(scale: str) -> Column:
    """The score of a row of measures, normalised by the figures in the struct column ``scale``."""
    raw = sustainability_raw(F.col("renewable_percentage"), import_pct(F.col("interconnection"), F.col("actual_demand")),
                             co2_normalised(co2_max=f"{scale}._co2_max"))
    lo, hi = F.col(f"{scale}._raw_min"), F.col(f"{scale}._raw_max")
    # a hull's sums may differ from a row's in the last bit, which must not push a score out of its range
    inside = F.when(raw.isNotNull(), F.greatest(F.least(raw, hi), lo))
    return minmax_scaled(inside, lo, hi)


def score_with(rows: DataFrame, scales: DataFrame) -> DataFrame:
    """``rows`` with import_pct, co2_norm, sustainability_raw and sustainability, normalised by their site's scale."""
    scored = rows.join(scales.select("site_id", F.struct("_co2_max", "_raw_min", "_raw_max").alias("_scale")), "site_id", "left")
    imp, norm = import_pct(F.col("interconnection"), F.col("actual_demand")), co2_normalised(co2_max="_scale._co2_max")
    return scored.withColumns({
        "import_pct": imp, "co2_norm": norm,
        "sustainability_raw": sustainability_raw(F.col("renewable_percentage"), imp, norm),
        "sustainability": scored_by("_scale"),
    }).drop("_scale")
