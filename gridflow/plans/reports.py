"""Reports over the built tables: trends, profiles, label counts, recent rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.functions.text import norm_code
from gridflow.operators.calendar import days_between
from gridflow.operators.ranking import top_n_per_key
from gridflow.schemas import BASIC_COLUMNS, BASIC_MEASURES, EMISSIONS_COLUMNS

SITE_DAY = ["site_id", "day"]


def daily_renewable_trend(hourly: DataFrame) -> DataFrame:
    """Per site-day: the plain mean of hourly ratios (a mean of ratios, not of sums)."""
    r = F.col("renewable_ratio")
    return hourly.groupBy(*SITE_DAY).agg(
        F.avg(r).alias("avg_renewable_ratio"), F.count(r).cast("int").alias("n_ratio"))


def rows_per_day(hourly: DataFrame) -> DataFrame:
    empty = None
    for c in BASIC_MEASURES:
        e = F.col(c).isNull()
        empty = e if empty is None else (empty & e)
    return hourly.groupBy(*SITE_DAY).agg(F.count("*").alias("n_rows"), F.count_if(empty).alias("n_empty"))


def hourly_profile(hourly: DataFrame) -> DataFrame:
    r = F.col("renewable_ratio")
    return hourly.groupBy("site_id", "hour").agg(
        F.avg(r).alias("avg_renewable_ratio"), F.count(r).alias("n_ratio"), F.count("*").alias("n_rows"))


def zone_daily_trend(hourly: DataFrame, sites: DataFrame) -> DataFrame:
    zoned = hourly.join(sites.select("site_id", norm_code(F.col("zone_code")).alias("zone_code")),
                        "site_id", "inner")
    return zoned.groupBy("zone_code", "day").agg(
        F.avg("renewable_ratio").alias("avg_renewable_ratio"),
        F.count_distinct("site_id").alias("n_sites"),
        F.count("*").alias("n_rows"))


def label_counts_daily(basic: DataFrame) -> DataFrame:
    labels = ["energy_status", "interconnection_status", "sustainability_status"]
    return basic.groupBy(*SITE_DAY, *labels).agg(F.count("*").alias("n_rows"))


def import_dependency_peaks(basic: DataFrame) -> DataFrame:
    """Per site-day: highest import dependency and deepest export, each at its earliest time."""
    dep = F.col("import_dependency")
    item = F.struct(dep.alias("v"), F.col("time").alias("t"))
    grouped = basic.groupBy(*SITE_DAY).agg(
        F.count(dep).alias("_n"),
        F.min_by(item, F.when(dep.isNotNull(), F.struct(-dep, F.col("time")))).alias("_hi"),
        F.min_by(item, F.when(dep.isNotNull(), F.struct(dep, F.col("time")))).alias("_lo"),
        F.count_if(F.col("interconnection_status") == "Import").alias("n_import"),
        F.count_if(F.col("interconnection_status") == "Export").alias("n_export"),
    )
    return grouped.where(F.col("_n") > 0).select(
        *SITE_DAY,
        F.col("_hi.v").alias("max_import_dependency"), F.col("_hi.t").alias("max_time"),
        F.col("_lo.v").alias("min_import_dependency"), F.col("_lo.t").alias("min_time"),
        "n_import", "n_export")


def recent_rows(basic: DataFrame, n: int = 50) -> DataFrame:
    """The newest ``n`` rows of each site, ranked from the newest and returned oldest first."""
    ranked = top_n_per_key(basic, ["site_id"], [F.col("time").desc(), F.col("day").desc()], n,
                           "rank_recent")
    return ranked.select(*BASIC_COLUMNS, F.col("rank_recent").cast("int")).orderBy("site_id", F.desc("rank_recent"))


def earliest_rows(emissions: DataFrame, n: int = 10) -> DataFrame:
    ranked = top_n_per_key(emissions, ["site_id"], [F.col("time").asc(), F.col("day").asc()], n,
                           "rank_early")
    return ranked.select(*EMISSIONS_COLUMNS, F.col("rank_early").cast("int"))


def day_profile(hourly: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """One day of each site's hourly history; by default each site's latest day."""
    cols = ["site_id", "day", "time", "wind", "actual_demand", "renewable_ratio"]
    if day is not None:
        if isinstance(day, str):
            day = dt.date.fromisoformat(day)
        return hourly.where(F.col("day") == F.lit(day)).select(*cols)
    latest = hourly.groupBy("site_id").agg(F.max("day").alias("day"))
    return hourly.join(latest, SITE_DAY, "left_semi").select(*cols)


def history_calendar(hourly: DataFrame) -> DataFrame:
    """Per site: first and last day held, days held, and the days missing between."""
    days = hourly.select(*SITE_DAY).distinct()
    per_site = days.groupBy("site_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count("*").cast("int").alias("n_days"),
        F.collect_set("day").alias("_held"))
    return per_site.select(
        "site_id", "first_day", "last_day", "n_days",
        F.array_sort(F.array_except(days_between(F.col("first_day"), F.col("last_day")), F.col("_held")))
        .alias("missing_days"))


def zero_fill_audit(prefill: DataFrame) -> DataFrame:
    """Per emissions site-day: absent columns and the gaps the final fill turns into 0."""
    absent_names = ["wind", "solar", "actual_demand", "interconnection", "co2emission"]
    filled = {"filled_wind": "wind", "filled_solar": "solar", "filled_demand": "actual_demand",
              "filled_interconnection": "interconnection", "filled_co2": "co2emission",
              "filled_percentage": "renewable_percentage"}
    grouped = prefill.groupBy(*SITE_DAY).agg(
        F.count("*").alias("n_rows"),
        *[F.bool_or(F.col(f"_absent_{c}")).alias(f"_abs_{c}") for c in absent_names],
        *[F.count_if(F.col(c).isNull()).alias(name) for name, c in filled.items()],
    )
    absent = F.filter(F.array(*[F.when(F.col(f"_abs_{c}"), F.lit(c)) for c in sorted(absent_names)]),
                      lambda x: x.isNotNull())
    return grouped.select(*SITE_DAY, "n_rows", absent.alias("absent_columns"), *filled.keys())


def net_flow_consistency(wide: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Intervals whose net flow differs from the sum of the two link flows."""
    diff = F.col("interconnection") - (F.col("inter_ewic") + F.col("inter_grnlk"))
    return wide.where(
        F.col("interconnection").isNotNull() & F.col("inter_ewic").isNotNull()
        & F.col("inter_grnlk").isNotNull() & (F.abs(diff) > F.lit(tolerance))
    ).select(*SITE_DAY, "time", "inter_ewic", "inter_grnlk", "interconnection", diff.alias("difference"))


# Hours covered by one 15-minute row.
INTERVAL_HOURS = 0.25


# Sums that the ratios of a day or zone are made of: only intervals that know both sides count.
RATIO_SUMS = ("_green", "_green_demand", "_emitted", "_emitted_demand")


def site_energy_sums(measured: DataFrame) -> DataFrame:
    """Per site-day energy in MWh and CO2 in tonnes, with the sums that its ratios need.

    ``measured`` holds 15-minute rows before gaps are filled with 0. Each interval counts on its own date, so
    midnight of the next date, which some responses add, is not counted twice. Each row covers a
    quarter hour (CO2 is in tonnes per hour). Flows split into import and export energy.
    """
    q = F.lit(INTERVAL_HOURS)
    flow, demand, co2 = F.col("interconnection"), F.col("actual_demand"), F.col("co2emission")
    green = F.col("wind") + F.col("solar")
    both = lambda value, other: F.sum(F.when(other.isNotNull(), value))
    return measured.where(F.to_date("time") == F.col("day")).groupBy(*SITE_DAY).agg(
        F.count("*").alias("n_intervals"),
        (F.sum("wind") * q).alias("wind_mwh"),
        (F.sum("solar") * q).alias("solar_mwh"),
        (F.sum(demand) * q).alias("demand_mwh"),
        (F.sum(F.when(flow > 0, flow).otherwise(F.lit(0.0))) * q).alias("import_mwh"),
        (F.sum(F.when(flow < 0, -flow).otherwise(F.lit(0.0))) * q).alias("export_mwh"),
        (F.sum(co2) * q).alias("co2_tonnes"),
        both(green, demand).alias("_green"), both(demand, green).alias("_green_demand"),
        both(co2, demand).alias("_emitted"), both(demand, co2).alias("_emitted_demand"),
    )


def energy_ratios(sums: DataFrame) -> DataFrame:
    """Renewable share and CO2 intensity of demand, as ratios of sums over the same intervals."""
    return sums.withColumns({
        "renewable_share": F.try_divide("_green", "_green_demand"),
        "co2_intensity": F.try_divide("_emitted", "_emitted_demand"),
    }).drop(*RATIO_SUMS)


def zone_energy_sums(site_sums: DataFrame, sites: DataFrame) -> DataFrame:
    """Per zone-day totals of the site energies, for sites in the register."""
    zoned = site_sums.join(sites.select("site_id", norm_code(F.col("zone_code")).alias("zone_code")),
                           "site_id", "inner")
    return zoned.groupBy("zone_code", "day").agg(
        F.count("*").alias("n_sites"),
        *[F.sum(c).alias(c) for c in ("wind_mwh", "solar_mwh", "demand_mwh", "import_mwh", "export_mwh",
                                      "co2_tonnes", *RATIO_SUMS)],
    )
