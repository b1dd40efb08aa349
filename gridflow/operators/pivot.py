"""Long readings to wide rows, one per site, requested day and time.

The feeds have disjoint field names, so aligning them on time is a single
aggregation keyed by ``(site_id, day, time)`` with one conditional aggregate
per field; no join between feeds is needed. Two rules for repeated readings
of one field at one time:

* ``first``: the value with the smallest ``(seq, reading_id)`` wins. Copies
  of a delivery do not change a minimum, so no dedup shuffle is needed.
* ``mean``: the values are averaged, each delivery once, so copies are
  removed first.

The optional gate and the all-day-absent rule apply per site-day. They are
computed in the same pass: the aggregation keeps a row for readings whose time
did not parse (time NULL), so feed presence counts every delivered row, and a
window over the site-day (bounded by the 15-minute grain) evaluates both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.operators.readings import distinct_deliveries, is_valid, with_parsed_time

KEYS = ["site_id", "day"]


def _value_aggs(fields: dict[str, str], how: str, usable, order: tuple[str, ...]):
    aggs = []
    for field, column in fields.items():
        hit = usable & (F.col("field_name") == F.lit(field))
        if how == "first":
            aggs.append(F.min_by("value", F.when(hit, F.struct(*order))).alias(column))
        elif how == "mean":
            aggs.append(F.avg(F.when(hit, F.col("value"))).alias(column))
        else:
            raise ValueError(f"unknown pivot rule {how!r}")
    return aggs


def pivot_wide(readings: DataFrame, fields: dict[str, str], how: str = "first", *,
               feeds: tuple[str, ...] | None = None,
               gate_feeds: tuple[str, ...] | None = None,
               absent_zero: bool = False,
               dedup: bool | None = None,
               order: tuple[str, ...] = ("seq", "reading_id"),
               keep_absent_flags: bool = False) -> DataFrame:
    """Wide rows keyed by ``(site_id, day, time)``.

    ``readings`` carry ``site_id, day, feed, seq, reading_id, effective_time,
    field_name, value``. ``feeds`` restricts the readings used (None: all).
    With ``gate_feeds``, a site-day is kept only if every listed feed has at
    least one delivered row, whatever its time or value. With
    ``absent_zero``, a column without any value in its site-day becomes 0 on
    all rows of that site-day; partial gaps stay NULL. ``dedup`` defaults to
    True for ``mean`` and False for ``first``.
    """
    columns = list(fields.values())
    rows = readings
    if feeds is not None:
        rows = rows.where(F.col("feed").isin(*feeds))
    if dedup is None:
        dedup = how == "mean"
    if dedup:
        rows = distinct_deliveries(rows, *KEYS, "feed", *order, "effective_time", "field_name", "value")
    rows = with_parsed_time(rows)
    usable = is_valid()

    if gate_feeds is None and not absent_zero:
        return (rows.where(usable)
                .groupBy(*KEYS, "time")
                .agg(*_value_aggs(fields, how, F.lit(True), order))
                .select(*KEYS, "time", *columns))

    presence = [F.bool_or(F.col("feed") == F.lit(f)).alias(f"_has_{f}") for f in gate_feeds or ()]
    grouped = rows.groupBy(*KEYS, "time").agg(
        F.count_if(usable).alias("_n_usable"),
        *presence,
        *_value_aggs(fields, how, usable, order),
    )
    site_day = Window.partitionBy(*KEYS)
    out = grouped
    if gate_feeds:
        complete = reduce(lambda a, b: a & b,
                          [F.bool_or(F.col(f"_has_{f}")).over(site_day) for f in gate_feeds])
        out = out.withColumn("_complete", complete)
    if absent_zero:
        absent = {f"_absent_{c}": F.count(c).over(site_day) == 0 for c in columns}
        out = out.withColumns(absent)
        out = out.withColumns({
            c: F.when(F.col(f"_absent_{c}"), F.lit(0.0)).otherwise(F.col(c)) for c in columns
        })
    keep = F.col("time").isNotNull() & (F.col("_n_usable") > 0)
    if gate_feeds:
        keep = keep & F.col("_complete")
    out = out.where(keep)
    flags = [f"_absent_{c}" for c in columns] if (absent_zero and keep_absent_flags) else []
    return out.select(*KEYS, "time", *columns, *flags)
