"""Parsing of the clock-time texts that feeds and old files carry.

Feeds send reading times in one of three layouts, chosen per response:

* ``2026-01-05T00:15:00`` (``iso_t``)
* ``2026-01-05 00:15:00`` (``iso_space``)
* ``05-Jan-2026 00:15:00`` (``day_month``, English month abbreviation, any case)

Anything else, impossible calendar values and NULL give no time. The result is
a naive local clock time; no zone is ever applied, so the parse is independent
of ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridflow.functions.text import strip

ISO_T = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
ISO_SPACE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_EITHER = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$"
DAY_MONTH = r"^\d{2}-[A-Za-z]{3}-\d{4} \d{2}:\d{2}:\d{2}$"

# English month abbreviations in calendar order; position + 1 is the month.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _iso_to_ntz(text: Column) -> Column:
    # try_cast validates the calendar (no 30 February, no hour 24) and yields NULL.
    return text.try_cast("timestamp_ntz")


def _day_month_as_iso(text: Column) -> Column:
    """``05-Jan-2026 00:15:00`` as ``2026-01-05 00:15:00``; the layout has fixed positions."""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(F.substring(text, 4, 3)))
    return F.when(month > 0, F.concat(
        F.substring(text, 8, 4), F.lit("-"), F.lpad(month.cast("string"), 2, "0"), F.lit("-"),
        F.substring(text, 1, 2), F.lit(" "), F.substring(text, 13, 8)))


def time_layout(text: Column) -> Column:
    """Layout of a trimmed time text: iso_t, iso_space, day_month, or NULL."""
    t = strip(text)
    return (
        F.when(t.rlike(ISO_T), F.lit("iso_t"))
        .when(t.rlike(ISO_SPACE), F.lit("iso_space"))
        .when(t.rlike(DAY_MONTH), F.lit("day_month"))
    )


def parse_feed_time(text: Column) -> Column:
    """Feed time text to ``TIMESTAMP_NTZ``; NULL when it does not parse."""
    t = strip(text)
    return (
        F.when(t.rlike(ISO_EITHER), _iso_to_ntz(t))
        .when(t.rlike(DAY_MONTH), _iso_to_ntz(_day_month_as_iso(t)))
    )


def time_format_class(text: Column) -> Column:
    """iso_t, iso_space or day_month when the text parses; null when NULL; else other."""
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(parse_feed_time(text).isNotNull(), time_layout(text))
        .otherwise(F.lit("other"))
    )


def parse_stored_time(text: Column) -> Column:
    """Time text of the old emissions store (ISO with space or ``T``) to NTZ."""
    t = strip(text)
    return F.when(t.rlike(ISO_EITHER), _iso_to_ntz(t))


def hour_start(ts: Column) -> Column:
    """Start of the clock hour holding ``ts``, computed without any time zone."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def hh_mm(ts: Column) -> Column:
    """``HH:mm`` label of a naive time, independent of the session zone."""
    return F.format_string("%02d:%02d", F.hour(ts), F.minute(ts))


def day_end(day: Column) -> Column:
    """Midnight that ends a requested day (the next date at 00:00)."""
    return F.date_add(day, 1).cast("timestamp_ntz")


def day_label(day: Column) -> Column:
    """A date as ``05-Apr-2026`` for display; order and compare the date itself."""
    return F.date_format(day, "dd-MMM-yyyy")
