"""Scores over days without holes, and the hours of a day that suit flexible load best.

The emissions table stores gaps as 0, which passes for no emissions or no wind. Here a missing value lies on the
straight line between its neighbours instead, and stays missing where it has none on one side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.indicators import renewable_contribution, renewable_percentage
from gridflow.operators.intervals import expected_intervals
from gridflow.operators.pivot import pivot_wide
from gridflow.operators.scoring import score_intervals
from gridflow.plans.coverage import complete_site_days
from gridflow.schemas import EMISSIONS_FIELDS, EMISSIONS_MEASURES

SITE_DAY = ["site_id", "day"]
MAX_HOURS = 24


def _bridged(column: str) -> Column:
    """The column's value, else the one on the line between the nearest values of its site-day, by place."""
    day = Window.partitionBy(*SITE_DAY).orderBy("place")
    known = F.when(F.col(column).isNotNull(), F.struct("place", F.col(column).alias("value")))
    before = F.last(known, True).over(day.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(known, True).over(day.rowsBetween(0, Window.unboundedFollowing))
    share = F.try_divide(F.col("place") - before["place"], after["place"] - before["place"])
    return F.coalesce(F.col(column), before["value"] + (after["value"] - before["value"]) * share)


def bridged_rows(readings: DataFrame, clock_changes: DataFrame) -> DataFrame:
    """Every expected interval of site-days with all four feeds, gaps bridged, and how many values were."""
    days = complete_site_days(readings).where("complete_emissions").select(*SITE_DAY)
    wide = pivot_wide(readings, EMISSIONS_FIELDS, "first")
    rows = expected_intervals(days, clock_changes).join(wide, [*SITE_DAY, "time"], "left")
    filled = rows.select(*SITE_DAY, "time", *[F.struct(F.col(c).alias("read"), _bridged(c).alias("value")).alias(c) for c in EMISSIONS_MEASURES])
    count = sum((F.col(f"{c}.read").isNull() & F.col(f"{c}.value").isNotNull()).cast("int") for c in EMISSIONS_MEASURES)
    return filled.select(*SITE_DAY, "time", *[F.col(f"{c}.value").alias(c) for c in EMISSIONS_MEASURES], count.alias("n_bridged"))


def bridged_scores(readings: DataFrame, clock_changes: DataFrame) -> DataFrame:
    """The bridged rows with their renewable share and their score against the site's bridged history."""
    share = renewable_percentage(renewable_contribution(F.col("wind"), F.col("solar")), F.col("actual_demand"))
    rows = bridged_rows(readings, clock_changes).withColumn("_share", share)
    # without CO2 a row has no raw score, also where the site's CO2 maximum is 0 and would hide the gap
    scored = score_intervals(rows.withColumn("renewable_percentage", F.when(F.col("co2emission").isNotNull(), F.col("_share"))))
    return scored.select(*SITE_DAY, "time", "actual_demand", "interconnection", "solar", "wind", "co2emission", "n_bridged",
                         F.col("_share").alias("renewable_percentage"), "sustainability")


def best_windows(scores: DataFrame) -> DataFrame:
    """(site_id, day, hours, start_time, last_time, mean_score): the best stretch of each number of whole hours.

    A stretch is a run of scored intervals (site_id, day, time, sustainability) of one day, four an hour. Means are
    compared at six decimals; of equal ones the earliest wins. A day has at most 96 intervals, so its running sums fit in one array, and
    a stretch's mean is the difference of two of them.
    """
    so_far = Window.partitionBy(*SITE_DAY).orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    sums = scores.select(*SITE_DAY, F.struct(
        "time", F.coalesce(F.sum("sustainability").over(so_far), F.lit(0.0)).alias("total"),
        F.count("sustainability").over(so_far).alias("n")).alias("_sum"))
    start = F.struct(F.lit(None).cast("timestamp_ntz").alias("time"), F.lit(0.0).alias("total"), F.lit(0).cast("long").alias("n"))
    days = sums.groupBy(*SITE_DAY).agg(F.concat(F.array(start), F.array_sort(F.collect_list("_sum"))).alias("_sums"))
    hours = F.filter(F.array(*[F.lit(h) for h in range(1, MAX_HOURS + 1)]), lambda h: h * 4 < F.size("_sums"))
    days = days.select(*SITE_DAY, "_sums", F.explode(hours).alias("hours"))

    length, sums_at = F.col("hours") * 4, lambda place: F.col("_sums")[place]
    starts = F.filter(F.sequence(F.lit(0), F.size("_sums") - 1 - length), lambda s: sums_at(s + length)["n"] - sums_at(s)["n"] == length)
    best = F.array_max(F.transform(starts, lambda s: F.struct(
        F.round((sums_at(s + length)["total"] - sums_at(s)["total"]) / length, 6).alias("mean_score"), (-s).alias("back"))))
    return (days.withColumn("_best", best).where("_best IS NOT NULL")
            .select(*SITE_DAY, "hours", sums_at(1 - F.col("_best.back"))["time"].alias("start_time"),
                    sums_at(F.col("hours") * 4 - F.col("_best.back"))["time"].alias("last_time"), F.col("_best.mean_score").alias("mean_score")))
