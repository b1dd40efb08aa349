"""Coverage and delivery audits over readings, responses and the site register.

Counts that say "each reading once" de-duplicate deliveries with a grouped
aggregation; a distinct count inside a group is planned by Spark as a
two-level aggregation, so no group's values are ever gathered in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.functions.text import norm_code
from gridflow.functions.timeparse import day_end, parse_feed_time, time_format_class
from gridflow.operators.calendar import day_span, missing_days, spine
from gridflow.operators.readings import distinct_deliveries, is_valid, with_parsed_time
from gridflow.plans.ingest import as_date_column
from gridflow.schemas import BASIC_FEEDS, FEEDS
from gridflow.sources.payloads import OK, outcomes

SITE_DAY = ["site_id", "day"]
#: Readings that come longer than this after their day's end are late.
LATE_HOURS = 24.0


def _feed_flags(feeds: tuple[str, ...] = FEEDS) -> list[Column]:
    return [F.bool_or(F.col("feed") == F.lit(f)).alias(f"has_{f}") for f in feeds]


def complete_site_days(readings: DataFrame) -> DataFrame:
    """Per site-day with readings: present feeds and whether each table can use it."""
    flags = readings.groupBy(*SITE_DAY).agg(*_feed_flags())
    present = {f: F.col(f"has_{f}") for f in FEEDS}
    n_feeds = sum(F.when(c, 1).otherwise(0) for c in present.values())
    missing = F.filter(F.array(*[F.when(~present[f], F.lit(f)) for f in FEEDS]),
                       lambda x: x.isNotNull())
    return flags.select(
        *SITE_DAY,
        n_feeds.cast("int").alias("n_feeds"),
        _all(present[f] for f in FEEDS).alias("complete_emissions"),
        _all(present[f] for f in BASIC_FEEDS).alias("complete_basic"),
        F.array_sort(missing).alias("missing_feeds"),
    )


def _all(cols) -> Column:
    out = None
    for c in cols:
        out = c if out is None else (out & c)
    return out


def site_day_ready_times(readings: DataFrame) -> DataFrame:
    """When each complete site-day had a first reading of every feed."""
    firsts = readings.groupBy(*SITE_DAY).agg(
        *[F.min(F.when(F.col("feed") == f, F.col("received_at"))).alias(f"first_{f}") for f in FEEDS],
        F.max("received_at").alias("last_received_at"),
    )
    complete = _all(F.col(f"first_{f}").isNotNull() for f in FEEDS)
    ready = F.greatest(*[F.col(f"first_{f}") for f in FEEDS])
    last_feed = F.coalesce(*[F.when(F.col(f"first_{f}") == ready, F.lit(f)) for f in FEEDS])
    return firsts.where(complete).select(
        *SITE_DAY, ready.alias("ready_at"), last_feed.alias("last_feed"), "last_received_at")


def _delay_hours() -> Column:
    return F.timestamp_diff("MICROSECOND", day_end(F.col("day")), F.col("received_at")) / F.lit(3.6e9)


def on_time(late_hours: float = LATE_HOURS) -> Column:
    """Whether a reading came before it counts as late."""
    return _delay_hours() <= F.lit(late_hours)


def late_arrivals(readings: DataFrame, late_hours: float = LATE_HOURS) -> DataFrame:
    """Per site, day and feed with late readings: counts and the worst delay in hours."""
    once = distinct_deliveries(readings, "site_id", "day", "feed", "received_at")
    grouped = once.withColumn("_delay", _delay_hours()).groupBy("site_id", "day", "feed").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("_delay") > F.lit(late_hours)).alias("n_late"),
        F.max("_delay").alias("max_delay_hours"),
    )
    return grouped.where(F.col("n_late") > 0)


def redelivered_readings(readings: DataFrame) -> DataFrame:
    """Deliveries stored more than once, with their number of copies.

    Copies repeat the whole row, so site, day and feed are grouping keys of
    a hash aggregation rather than values picked from each group.
    """
    return (readings.groupBy("reading_id", "site_id", "day", "feed")
            .agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """Times at which one field was reported more than once in a site-day."""
    once = distinct_deliveries(readings, "site_id", "day", "seq", "effective_time", "field_name", "value")
    valid = with_parsed_time(once).where(is_valid())
    order = F.struct("seq", "reading_id")
    grouped = valid.groupBy("site_id", "day", "time", "field_name").agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("value").alias("n_values"),
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("last_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return grouped.where(F.col("n_readings") >= 2)


def time_format_mix(readings: DataFrame) -> DataFrame:
    """Readings and sites per feed and time layout."""
    once = distinct_deliveries(readings, "feed", "site_id", "effective_time").withColumn(
        "time_format", time_format_class(F.col("effective_time")))
    return once.groupBy("feed", "time_format").agg(
        F.count("*").alias("n_readings"), F.count_distinct("site_id").alias("n_sites"))


def parse_check(readings: DataFrame) -> DataFrame:
    """Per delivery: parsed time, whether it parsed, and whether it lies on its day."""
    once = distinct_deliveries(readings, "site_id", "day", "feed", "effective_time")
    time = parse_feed_time(F.col("effective_time"))
    return once.select(
        "reading_id", "site_id", "day", "feed",
        time.alias("time"),
        time.isNotNull().alias("time_ok"),
        F.when(time.isNotNull(), F.to_date(time) == F.col("day")).alias("on_day"),
    )


def unmapped_fields(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Field names the feed catalog does not list for their feed."""
    known = catalog.select("field_name", "feed")
    unknown = readings.join(known, ["field_name", "feed"], "left_anti")
    once = distinct_deliveries(unknown, "feed", "field_name", "site_id", "day")
    return once.groupBy("feed", "field_name").agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("site_id").alias("n_sites"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def zone_code_mismatches(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Stored zone codes that are badly written or disagree with the site's zone.

    Readings are reduced to (site, stored code) first; only that small table
    meets the site register.
    """
    per_code = readings.groupBy("site_id", "zone_code").agg(
        F.count_distinct("reading_id").alias("n_readings"))
    register = sites.select("site_id", norm_code(F.col("zone_code")).alias("site_zone"),
                            F.lit(True).alias("_known"))
    joined = per_code.join(register, "site_id", "left")
    normalised = norm_code(F.col("zone_code"))
    known = F.coalesce(F.col("_known"), F.lit(False))
    kind = (F.when(~known, F.lit("unknown_site"))
            .when(normalised == F.col("site_zone"), F.lit("format"))
            .otherwise(F.lit("mismatch")))
    flagged = joined.where(~known | ~F.col("zone_code").eqNullSafe(F.col("site_zone")))
    return flagged.select("site_id", "zone_code", normalised.alias("normalised"), "site_zone",
                          kind.alias("kind"), "n_readings")


def _activity(sites: DataFrame, *extra: str) -> DataFrame:
    return sites.select("site_id", *extra, "commissioned", "retired",
                        norm_code(F.col("zone_code")).alias("zone_code"))


def inactive_site_payloads(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """Site-days with fetch attempts for sites unknown or not active that day."""
    per_day = payloads.groupBy(*SITE_DAY).agg(F.count("*").alias("n_attempts"))
    joined = per_day.join(_activity(sites).withColumn("_known", F.lit(True)), "site_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_site"))
              .when(F.col("day") < F.col("commissioned"), F.lit("not_commissioned"))
              .when(F.col("retired").isNotNull() & (F.col("day") > F.col("retired")), F.lit("retired")))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *SITE_DAY, "reason", "n_attempts")


def feed_request_plan(sites: DataFrame, start: Column, end: Column,
                      feeds: tuple[str, ...] = FEEDS, extra: tuple[str, ...] = ()) -> DataFrame:
    """One request per active site, day and feed from ``start`` to ``end``, with the site's ``extra`` columns.

    Each site expands only its own active days, so the plan grows with the
    register and the range without pairing every site with every day.
    """
    active_from = F.greatest(start, F.col("commissioned"))
    active_to = F.when(F.col("retired").isNull(), end).otherwise(F.least(end, F.col("retired")))
    days = F.when(active_from <= active_to, F.sequence(active_from, active_to)).otherwise(
        F.array().cast("array<date>"))
    return _activity(sites, *extra).select(
        "site_id", *extra, "zone_code", F.explode(days).alias("day"),
    ).select("site_id", *extra, "zone_code", "day",
             F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed"))


def payload_day_range(payloads: DataFrame) -> tuple[Column, Column]:
    bounds = payloads.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    return bounds.select("lo").scalar(), bounds.select("hi").scalar()


def default_request_plan(sites: DataFrame, payloads: DataFrame,
                         start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    lo, hi = payload_day_range(payloads)
    return feed_request_plan(sites, as_date_column(start, lo), as_date_column(end, hi))


def refetch_queue(plan: DataFrame, payloads: DataFrame) -> DataFrame:
    """Planned requests without a usable response yet, with their attempts so far."""
    order = F.struct("fetched_at", "payload_id")
    attempts = outcomes(payloads).groupBy("site_id", "day", "feed").agg(
        F.count("*").alias("_n"),
        F.bool_or(F.col("outcome") == OK).alias("_satisfied"),
        F.max_by("outcome", order).alias("last_outcome"),
    )
    joined = plan.join(attempts, ["site_id", "day", "feed"], "left")
    return joined.where(~F.coalesce(F.col("_satisfied"), F.lit(False))).select(
        "site_id", "day", "feed",
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("n_attempts"),
        "last_outcome",
    )


def reporting_spine(readings: DataFrame) -> DataFrame:
    """Every calendar day of each site's reporting span in the readings."""
    return spine(day_span(readings, ["site_id"]), ["site_id"])


def missing_reading_days(readings: DataFrame) -> DataFrame:
    return missing_days(reporting_spine(readings), readings, ["site_id"]).select("site_id", "day")


def feed_row_counts(readings: DataFrame, feeds: tuple[str, ...] = FEEDS, days: DataFrame | None = None) -> DataFrame:
    """Deliveries and usable readings per site, day and feed over each site's span, or over its ``days``."""
    days = (days or reporting_spine(readings)).select("site_id", "day")
    grid = days.select("site_id", "day", F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed"))
    once = with_parsed_time(distinct_deliveries(readings, "site_id", "day", "feed", "effective_time", "value"))
    counts = once.groupBy("site_id", "day", "feed").agg(
        F.count("*").alias("n_rows"), F.count_if(is_valid()).alias("n_values"))
    return grid.join(counts, ["site_id", "day", "feed"], "left").select(
        "site_id", "day", "feed",
        F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.col("n_values"), F.lit(0)).alias("n_values"),
    )


def site_coverage(sites: DataFrame, readings: DataFrame) -> DataFrame:
    """Per registered site: reporting span, days with data, complete and missing days."""
    per_day = complete_site_days(readings)
    per_site = per_day.groupBy("site_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("_n_days"),
        F.count_if("complete_emissions").alias("_n_complete"),
    )
    joined = sites.select("site_id", "site_code", norm_code(F.col("zone_code")).alias("zone_code")).join(
        per_site, "site_id", "left")
    span = F.datediff(F.col("last_day"), F.col("first_day")) + 1
    return joined.select(
        "site_id", "site_code", "zone_code", "first_day", "last_day",
        F.coalesce(F.col("_n_days"), F.lit(0)).cast("int").alias("n_days"),
        F.coalesce(F.col("_n_complete"), F.lit(0)).cast("int").alias("n_complete"),
        F.coalesce(span - F.col("_n_days"), F.lit(0)).cast("int").alias("n_missing"),
    )


def latest_readings(readings: DataFrame) -> DataFrame:
    """The most recent valid value of every field of every site."""
    valid = with_parsed_time(readings).where(is_valid())
    order = F.struct(F.col("time"), F.col("day"), -F.col("seq"), -F.col("reading_id"))
    latest = valid.groupBy("site_id", "field_name").agg(
        F.max_by(F.struct("time", "day", "value", "received_at"), order).alias("_r"))
    return latest.select("site_id", "field_name", "_r.time", "_r.day", "_r.value", "_r.received_at")
