"""Scores that depend on which days of a site's history exist: stored summaries, restatements, merged sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridflow.operators.history import SUMMARY, scales_up_to_each_day, score_with, scored_by, site_scales, summarise_days
from gridflow.operators.scoring import score_intervals
from gridflow.plans.coverage import on_time
from gridflow.plans.ingest import as_date_column, emissions_rows
from gridflow.plans.legacy import typed_legacy
from gridflow.plans.scores import LEGACY_SCORE_INPUTS, SCORED_LEGACY_COLUMNS
from gridflow.schemas import EMISSIONS_COLUMNS
from gridflow.session import materialize
from gridflow.sources.sinks import replace_site_days

SITE_DAY = ["site_id", "day"]
INPUT_ROWS = ("site_id long, time timestamp_ntz, day date, source_file string, wind double, solar double, actual_demand double, "
              "interconnection double, co2emission double, renewable_percentage double")
#: Where a day's rows come from, the source that replaces all others last.
ORIGINS = ("legacy", "rebuilt", "fetched")


def score_inputs(legacy: DataFrame) -> DataFrame:
    """The rows that ``sustainability_score`` scores, before scoring."""
    return typed_legacy(legacy).where(F.col("time").isNotNull()).select(*LEGACY_SCORE_INPUTS)


def store_site_days(rows: DataFrame, changed: DataFrame, root: str) -> None:
    """Replaces the changed site-days (site_id, day) in the score store at ``root``, rows and summaries alike.

    ``rows`` are all rows of the changed site-days; a changed one without rows is removed. Others are not touched.
    """
    spark, rows = rows.sparkSession, materialize(rows)
    replace_site_days(spark, rows, changed, f"{root}/rows", StructType.fromDDL(INPUT_ROWS), f"{root}/staging")
    replace_site_days(spark, summarise_days(rows), changed, f"{root}/summaries", SUMMARY, f"{root}/staging")


def day_scores(spark: SparkSession, root: str, day: dt.date | str | None = None) -> DataFrame:
    """The scored rows of one day, by default the latest, from that day's rows and the summaries."""
    summaries = spark.read.schema(SUMMARY).parquet(f"{root}/summaries")
    if day is None:
        # found first and passed as a value, so that the scan opens only that day's folder
        day = summaries.agg(F.max("day")).first()[0]
    rows = spark.read.schema(INPUT_ROWS).parquet(f"{root}/rows").where(F.col("day") == as_date_column(day, F.lit(None).cast("date")))
    return score_with(rows, site_scales(summaries)).select(*SCORED_LEGACY_COLUMNS)


def score_restatements(legacy: DataFrame) -> DataFrame:
    """Per site-day before a site's latest day: how far adding the latest day moved the scores.

    The history without its latest day is never rescored: its extremes follow from the other days' summaries.
    """
    rows = materialize(score_inputs(legacy))
    summaries = materialize(summarise_days(rows))
    latest = summaries.groupBy("site_id").agg(F.max("day").alias("_latest"))
    earlier = summaries.join(latest, "site_id").where("day < _latest").drop("_latest")
    scales = (site_scales(summaries).select("site_id", F.struct("_co2_max", "_raw_min", "_raw_max").alias("_after"))
              .join(site_scales(earlier).select("site_id", F.struct("_co2_max", "_raw_min", "_raw_max").alias("_before")), "site_id"))
    # the scales ride on the site's days, so rows stay spread by site and day
    scored = rows.join(earlier.select(*SITE_DAY).join(scales, "site_id"), SITE_DAY)
    after, before = scored_by("_after"), scored_by("_before")
    return scored.select(*SITE_DAY, (after - before).alias("_shift")).groupBy(*SITE_DAY).agg(
        F.count("_shift").alias("n_scores"), F.round(F.max(F.abs("_shift")), 6).alias("max_shift"), F.round(F.avg("_shift"), 6).alias("mean_shift"))


def nightly_replay(readings: DataFrame) -> DataFrame:
    """The score of each interval when its night's run first published it, next to its score over all readings.

    A night knows the readings that came in time, and the days up to its own. The scales of all nights follow from
    the days' summaries, so no history is scored more than once.
    """
    inputs = [*SITE_DAY, "time", "interconnection", "actual_demand", "co2emission", "renewable_percentage"]
    first = materialize(emissions_rows(readings.where(on_time())).select(*inputs))
    scales = scales_up_to_each_day(summarise_days(first)).select(*SITE_DAY, F.struct("_co2_max", "_raw_min", "_raw_max").alias("_scale"))
    published = first.join(scales, SITE_DAY).select(*SITE_DAY, "time", scored_by("_scale").alias("published_score"))
    final = score_intervals(emissions_rows(readings).select(*inputs)).select(*SITE_DAY, "time", F.col("sustainability").alias("final_score"))
    return published.join(final, [*SITE_DAY, "time"], "full")


def merged_history(old_and_rebuilt: DataFrame, fetched: DataFrame) -> DataFrame:
    """Emissions rows of all sources; of each site-day only the rows of its last source in ``ORIGINS``.

    Sources meet in one shuffle by site-day, where each row sees which sources its day has.
    """
    rows = old_and_rebuilt.select(*EMISSIONS_COLUMNS, "origin").unionByName(
        fetched.select(*EMISSIONS_COLUMNS, F.lit(ORIGINS[-1]).alias("origin")))
    rank = F.array_position(F.array(*[F.lit(o) for o in ORIGINS]), F.col("origin"))
    ranked = rows.withColumn("_rank", rank).withColumn("_last", F.max("_rank").over(Window.partitionBy(*SITE_DAY)))
    return ranked.where("_rank = _last").drop("_rank", "_last")


def full_history_scores(legacy: DataFrame, rebuilt: DataFrame, fetched: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """Every interval of the merged history, scored against all of its site's rows; ``day`` keeps one day."""
    old_and_rebuilt = (legacy.select(*EMISSIONS_COLUMNS).withColumn("origin", F.lit(ORIGINS[0]))
                       .unionByName(rebuilt.select(*EMISSIONS_COLUMNS).withColumn("origin", F.lit(ORIGINS[1]))))
    inputs = merged_history(old_and_rebuilt, fetched).select(
        *SITE_DAY, "time", "origin", "interconnection", "actual_demand", "co2emission", "renewable_percentage")
    scored = score_intervals(inputs).select(*SITE_DAY, "time", "origin", "renewable_percentage", "import_pct", "co2_norm",
                                            "sustainability_raw", "sustainability")
    return scored if day is None else scored.where(F.col("day") == as_date_column(day, F.lit(None)))
