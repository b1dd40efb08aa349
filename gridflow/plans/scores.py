"""Sustainability scores and the dashboard views built on them.

Scores are computed on read over a site's whole history and never stored:
new rows change the normalisation of old ones. Day filters therefore run only
after both normalising reductions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.functions import indicators as ind
from gridflow.functions.text import norm_code
from gridflow.functions.timeparse import hh_mm
from gridflow.operators.scoring import score_intervals
from gridflow.plans.legacy import typed_legacy

# Stored columns a scored legacy row keeps, then the score columns added to them.
LEGACY_SCORE_INPUTS = [
    "site_id", "time", "day", "source_file", "wind", "solar", "actual_demand", "interconnection",
    "co2emission", "renewable_percentage",
]
SCORED_LEGACY_COLUMNS = [*LEGACY_SCORE_INPUTS, "import_pct", "co2_norm", "sustainability_raw",
                         "sustainability"]


def interval_scores(emissions: DataFrame) -> DataFrame:
    """Scores of emissions rows per site, one row per (site_id, day, time).

    Only the score's inputs are kept before the input is materialised.
    """
    inputs = emissions.select("site_id", "day", "time", "interconnection", "actual_demand",
                              "co2emission", "renewable_percentage")
    return score_intervals(inputs).select(
        "site_id", "day", "time", "renewable_percentage", "import_pct", "co2_norm",
        "sustainability_raw", "sustainability")


def on_day(df: DataFrame, day: dt.date | str | None, column: str = "time") -> DataFrame:
    """Rows whose time falls on ``day``; all rows when no day is given.

    The test is a half-open time range, which reaches the Parquet scan as a
    pushed filter, unlike a comparison of formatted text.
    """
    if day is None or day == "":
        return df
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    # Bounds are built from text: a Python datetime literal would pass through a time zone.
    return df.where((F.col(column) >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))
                    & (F.col(column) < F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")))


def legacy_scores(legacy: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """Every stored row of the old emissions table, scored against its site's history."""
    rows = (typed_legacy(legacy).where(F.col("time").isNotNull())
            .select(*LEGACY_SCORE_INPUTS))
    scored = score_intervals(rows).select(*SCORED_LEGACY_COLUMNS)
    return on_day(scored, day)


def _ordered_group(scored: DataFrame, fields: dict[str, str]):
    """Rows of each (site_id, day) as an array sorted by time, then source file.

    A site-day holds at most a few hundred rows at the 15-minute grain, so the
    packed array is bounded.
    """
    item = F.struct(F.col("time"), F.col("source_file"),
                    *[F.col(src).alias(dst) for dst, src in fields.items()])
    return scored.groupBy("site_id", "day").agg(F.array_sort(F.collect_list(item)).alias("_rows"))


def _zero_filled(field: str):
    return lambda r: F.coalesce(r[field], F.lit(0.0))


def dashboard_series(scored: DataFrame) -> DataFrame:
    """Chart arrays per site-day, gaps as 0, with the latest score before filling."""
    # rows of one time and source file are ordered by these values, in this order
    fields = {"sustainability": "sustainability", "wind": "wind", "solar": "solar", "co2": "co2emission",
              "renewable": "renewable_percentage", "interconnection": "interconnection"}
    packed = _ordered_group(scored, fields)
    arrays = {name: F.transform("_rows", _zero_filled(name)) for name in fields}
    scored_only = F.filter("_rows", lambda r: r["sustainability"].isNotNull())
    latest = F.coalesce(F.try_element_at(scored_only, F.lit(-1))["sustainability"], F.lit(0.0))
    return packed.select(
        "site_id", "day",
        F.transform("_rows", lambda r: hh_mm(r["time"])).alias("time"),
        *[arrays[n].alias(n) for n in ("wind", "solar", "co2", "renewable", "interconnection", "sustainability")],
        latest.alias("latest_sustainability"),
    )


def sustainability_series(scored: DataFrame) -> DataFrame:
    packed = _ordered_group(scored, {"sustainability": "sustainability"})
    return packed.select(
        "site_id", "day",
        F.transform("_rows", lambda r: hh_mm(r["time"])).alias("time"),
        F.transform("_rows", lambda r: F.coalesce(r["sustainability"], F.lit(0.0))).alias("sustainability"),
    )


def latest_score_board(scored: DataFrame) -> DataFrame:
    """Per site: the latest non-missing score, its gauge band, remainder and label."""
    order = F.when(F.col("sustainability").isNotNull(),
                   F.struct("time", "source_file", "sustainability"))
    latest = scored.groupBy("site_id").agg(
        F.max_by(F.struct("time", "sustainability"), order).alias("_latest"))
    score = F.coalesce(F.col("_latest.sustainability"), F.lit(0.0))
    return latest.select(
        "site_id",
        F.col("_latest.time").alias("latest_time"),
        score.alias("latest_sustainability"),
        ind.score_band(score).alias("band"),
        (F.lit(100.0) - score).alias("remainder"),
        ind.percent_label(score).alias("label"),
    )


def score_band_counts(board: DataFrame, sites: DataFrame) -> DataFrame:
    zoned = board.join(sites.select("site_id", norm_code(F.col("zone_code")).alias("zone_code")),
                       "site_id", "inner")
    return zoned.groupBy("zone_code", "band").agg(
        F.count("*").alias("n_sites"), F.avg("latest_sustainability").alias("avg_latest"))


def daily_score_summary(scores: DataFrame) -> DataFrame:
    """Per site-day: rows, scored rows, spread and the latest non-missing score."""
    s = F.col("sustainability")
    return scores.groupBy("site_id", "day").agg(
        F.count("*").alias("n_rows"),
        F.count(s).alias("n_scored"),
        F.min(s).alias("min_score"),
        F.max(s).alias("max_score"),
        F.avg(s).alias("avg_score"),
        F.coalesce(F.max_by(s, F.when(s.isNotNull(), F.col("time"))), F.lit(0.0))
        .alias("latest_sustainability"),
    )


def score_percentiles(scores: DataFrame, sites: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of scores per zone and day.

    ``percentile_approx`` merges partial sketches, so a zone holding a large
    share of all rows is still reduced map-side.
    """
    zoned = (scores.where(F.col("sustainability").isNotNull())
             .join(sites.select("site_id", norm_code(F.col("zone_code")).alias("zone_code")),
                   "site_id", "inner"))
    q = F.percentile_approx("sustainability", [0.5, 0.9], accuracy)
    return zoned.groupBy("zone_code", "day").agg(q.alias("_q"), F.count("*").alias("n_scores")).select(
        "zone_code", "day", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), "n_scores")
