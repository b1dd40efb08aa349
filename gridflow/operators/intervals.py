"""Which 15-minute intervals of a day have usable readings, as bit maps per site, day and feed.

A day has 96 quarters. Each reading sets one bit, and maps are merged with a bitwise OR before anything is
shuffled, so a day costs a few numbers however many readings it has. A map takes two longs of 48 bits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.operators.readings import is_valid, with_parsed_time

QUARTERS = 96
HALF = 48
#: Fields that a feed must report for an interval to be usable.
STORED_FIELDS = {
    "generation": ("SOLAR_ACTUAL", "WIND_ACTUAL"),
    "demand": ("SYSTEM_DEMAND",),
    "interconnection": ("INTER_NET_ROI",),
    "co2": ("CO2_EMISSIONS",),
}
_MOST_FIELDS = max(map(len, STORED_FIELDS.values()))


def quarter_of(time: Column) -> Column:
    """The quarter, 0 to 95, that starts exactly at a clock time; NULL for any other time."""
    start = F.minute(time) % 15 == 0
    whole = F.date_trunc("minute", time) == time
    return F.when(start & whole, F.hour(time) * 4 + (F.minute(time) / 15).cast("int"))


def _bit(quarter: Column, half: int) -> Column:
    """The quarter's bit in one half of a map, NULL if it lies in the other."""
    inside = (quarter >= half * HALF) & (quarter < (half + 1) * HALF)
    return F.when(inside, F.call_function("shiftleft", F.lit(1).cast("long"), quarter - half * HALF))


def _or_zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("long"))


def usable_quarters(readings: DataFrame) -> DataFrame:
    """(site_id, day, feed, usable_0, usable_1): quarters with a value for every stored field of the feed."""
    rows = with_parsed_time(readings).where(is_valid() & (F.to_date("time") == F.col("day")))
    quarter = quarter_of(F.col("time"))
    merged = []
    for k in range(_MOST_FIELDS):
        # a feed with fewer fields repeats its last one
        wanted = reduce(lambda a, b: a | b, [(F.col("feed") == feed) & (F.col("field_name") == fields[min(k, len(fields) - 1)])
                                             for feed, fields in STORED_FIELDS.items()])
        merged += [_or_zero(F.bit_or(F.when(wanted, _bit(quarter, half)))).alias(f"_{k}_{half}") for half in (0, 1)]
    both = lambda half: reduce(lambda a, b: a.bitwiseAND(b), [F.col(f"_{k}_{half}") for k in range(_MOST_FIELDS)])
    return (rows.groupBy("site_id", "day", "feed").agg(*merged)
            .select("site_id", "day", "feed", *[both(half).alias(f"usable_{half}") for half in (0, 1)]))


def skipped_quarters(clock_changes: DataFrame) -> DataFrame:
    """(day, skipped_0, skipped_1): quarters that the local clock jumps over."""
    quarters = F.sequence(F.date_trunc("hour", "starts_at").cast("timestamp_ntz"), F.col("ends_at"), F.expr("INTERVAL 15 MINUTES"))
    times = (clock_changes.where("kind = 'skipped'").select("starts_at", "ends_at", F.explode(quarters).alias("time"))
             .where("time >= starts_at and time < ends_at"))
    quarter = quarter_of(F.col("time"))
    return times.groupBy(F.to_date("time").alias("day")).agg(
        *[_or_zero(F.bit_or(_bit(quarter, half))).alias(f"skipped_{half}") for half in (0, 1)])


def _has(name: str, quarter: Column) -> Column:
    half = lambda h: F.call_function("getbit", F.col(f"{name}_{h}"), quarter - h * HALF)
    return F.when(quarter < HALF, half(0)).otherwise(half(1)) == 1


def _expected_quarters() -> Column:
    return F.filter(F.array(*[F.lit(q) for q in range(QUARTERS)]), lambda q: ~_has("skipped", q))


def _clock(quarter: Column) -> Column:
    return F.col("day").cast("timestamp_ntz") + F.make_dt_interval(mins=quarter * 15)


def expected_intervals(site_days: DataFrame, clock_changes: DataFrame) -> DataFrame:
    """(site_id, day, place, time) of every interval that the clock doesn't skip, numbered from 0 within its day."""
    marked = site_days.join(F.broadcast(skipped_quarters(clock_changes)), "day", "left")  # two days a year
    marked = marked.withColumns({f"skipped_{half}": _or_zero(F.col(f"skipped_{half}")) for half in (0, 1)})
    return (marked.select("site_id", "day", F.posexplode(_expected_quarters()).alias("place", "quarter"))
            .select("site_id", "day", "place", _clock(F.col("quarter")).alias("time")))


def at_expected_intervals(rows: DataFrame, clock_changes: DataFrame) -> DataFrame:
    """``rows`` (day, time and others) whose time is an expected interval of their day."""
    quarter = quarter_of(F.col("time"))
    marked = rows.where((F.to_date("time") == F.col("day")) & quarter.isNotNull()).join(
        F.broadcast(skipped_quarters(clock_changes)), "day", "left")  # two days a year
    return marked.where(F.col("skipped_0").isNull() | ~_has("skipped", quarter)).select(*rows.columns)


def interval_maps(site_days: DataFrame, readings: DataFrame, clock_changes: DataFrame) -> DataFrame:
    """Every feed of every row of ``site_days`` (site_id, day) with its usable and skipped quarters."""
    grid = site_days.select("site_id", "day", F.explode(F.array(*[F.lit(f) for f in STORED_FIELDS])).alias("feed"))
    joined = grid.join(usable_quarters(readings), ["site_id", "day", "feed"], "left").join(
        F.broadcast(skipped_quarters(clock_changes)), "day", "left")  # one row per clock change, two a year
    maps = [f"{name}_{half}" for name in ("usable", "skipped") for half in (0, 1)]
    return joined.select("site_id", "day", "feed", *[_or_zero(F.col(c)).alias(c) for c in maps])


def completeness(maps: DataFrame) -> DataFrame:
    """Expected and usable intervals of each map, and the share of the first that the second makes up."""
    skipped = F.bit_count("skipped_0") + F.bit_count("skipped_1")
    usable = sum(F.bit_count(F.col(f"usable_{h}").bitwiseAND(F.bitwise_not(F.col(f"skipped_{h}")))) for h in (0, 1))
    return maps.select("site_id", "day", "feed", (F.lit(QUARTERS) - skipped).cast("int").alias("n_expected"),
                       usable.cast("int").alias("n_usable")).withColumn("completeness", F.col("n_usable") / F.col("n_expected"))


def missing_runs(maps: DataFrame) -> DataFrame:
    """Runs of expected intervals without usable readings, with the clock times of their first and last one.

    Runs are read off the list of a day's expected quarters, so a skipped hour neither breaks nor lengthens one.
    """
    gaps = maps.withColumn("_expected", _expected_quarters()).withColumn(
        "_gap", F.filter(F.sequence(F.lit(0), F.size("_expected") - 1), lambda i: ~_has("usable", F.col("_expected")[i])))
    # a place whose neighbour on one side is no gap starts or ends a run
    edge = lambda step: F.filter("_gap", lambda i: ~F.array_contains("_gap", i + step))
    runs = gaps.select("site_id", "day", "feed", "_expected", F.explode(F.arrays_zip(edge(-1).alias("first"), edge(1).alias("last"))).alias("r"))
    clock = lambda place: _clock(F.col("_expected")[place])
    return runs.select("site_id", "day", "feed", clock(F.col("r.first")).alias("start_time"), clock(F.col("r.last")).alias("end_time"),
                       (F.col("r.last") - F.col("r.first") + 1).cast("int").alias("n_intervals"))
