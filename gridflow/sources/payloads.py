"""Landed feed responses: classification, flattening and the attempt that counts.

A body is parsed once into a ``VARIANT``; ``try_parse_json`` yields NULL for
text that is not complete JSON, and typed extraction keeps JSON numbers apart
from strings that merely look like numbers. Keys match exactly, case counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.text import norm_code
from gridflow.functions.timeparse import parse_feed_time

OK = "ok"
# Failure kinds in the order the rules are tried.
OUTCOMES = ("timeout", "http_error", "bad_json", "no_rows", "empty_rows", "no_effective_time", OK)

_END_OF_BODY = "end-of-body"
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parse_attempts(payloads: DataFrame) -> DataFrame:
    """Adds ``_rows`` (the Rows array, or NULL), ``outcome`` and ``n_elements``."""
    # a marker after the body shows whether the parser read all of it
    parsed = payloads.withColumn("_body", F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f',"{_END_OF_BODY}"]'))))
    complete = F.try_variant_get(F.col("_body"), "$[1]", "string") == _END_OF_BODY
    parsed = parsed.withColumns({
        "_rows": F.try_variant_get(F.col("_body"), "$[0].Rows", "array<variant>"),
        "_is_object": F.coalesce(
            complete & F.schema_of_variant(F.try_variant_get(F.col("_body"), "$[0]", "variant")).startswith("OBJECT"),
            F.lit(False)),
    }).drop("_body")
    has_time = F.exists(
        F.col("_rows"),
        lambda e: F.try_variant_get(e, "$.EffectiveTime", "variant").isNotNull(),
    )
    outcome = (
        F.when(F.col("status").isNull(), F.lit("timeout"))
        .when(F.col("status") != 200, F.lit("http_error"))
        .when(~F.col("_is_object"), F.lit("bad_json"))
        .when(F.col("_rows").isNull(), F.lit("no_rows"))
        .when(F.size("_rows") == 0, F.lit("empty_rows"))
        .when(~has_time, F.lit("no_effective_time"))
        .otherwise(F.lit(OK))
    )
    return parsed.withColumns({
        "outcome": outcome,
        "n_elements": F.coalesce(F.size("_rows"), F.lit(0)).cast("int"),
    }).drop("_is_object")


def outcomes(payloads: DataFrame) -> DataFrame:
    """One row per attempt with its outcome and the number of elements it carries."""
    return parse_attempts(payloads).select(
        "payload_id", "site_id", "day", "feed", "fetched_at", "outcome", "n_elements")


def explode_elements(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per element of Rows of usable attempts, ``seq`` its 0-based position."""
    extra = extra or []
    exploded = parsed.where(F.col("outcome") == OK).select(
        "payload_id", "site_id", "day", "feed", *extra,
        F.posexplode("_rows").alias("seq", "_e"),
    )
    value = F.try_variant_get(F.col("_e"), "$.Value", "variant")
    return exploded.select(
        "payload_id", F.col("seq").cast("long").alias("seq"), "site_id", "day", "feed", *extra,
        F.try_variant_get(F.col("_e"), "$.EffectiveTime", "string").alias("effective_time"),
        F.try_variant_get(F.col("_e"), "$.FieldName", "string").alias("field_name"),
        F.when(F.schema_of_variant(value).rlike(_NUMERIC_VARIANT),
               F.try_variant_get(value, "$", "double")).alias("value"),
    )


def payload_rows(payloads: DataFrame) -> DataFrame:
    return explode_elements(parse_attempts(payloads))


def landed_readings(payloads: DataFrame) -> DataFrame:
    """Typed long readings of every usable attempt, with its fetch time and zone."""
    elements = explode_elements(parse_attempts(payloads), extra=["zone_code", "fetched_at"])
    return elements.select(
        "payload_id", "seq", "site_id", norm_code(F.col("zone_code")).alias("zone_code"),
        "day", "feed", "fetched_at",
        F.col("effective_time").alias("time_text"),
        parse_feed_time(F.col("effective_time")).alias("time"),
        "field_name", "value",
    )


def latest_attempts(payloads: DataFrame) -> DataFrame:
    """Per site, day and feed: attempts, the latest usable one and the last outcome."""
    attempts = outcomes(payloads)
    order = F.struct("fetched_at", "payload_id")
    chosen = F.max_by(F.struct("payload_id", "fetched_at"), F.when(F.col("outcome") == OK, order))
    return attempts.groupBy("site_id", "day", "feed").agg(
        F.count("*").cast("int").alias("n_attempts"),
        chosen.alias("_chosen"),
        F.max_by("outcome", order).alias("last_outcome"),
    ).select(
        "site_id", "day", "feed", "n_attempts",
        F.col("_chosen.payload_id").alias("chosen_payload_id"),
        F.col("_chosen.fetched_at").alias("chosen_fetched_at"),
        "last_outcome",
    )


def chosen_readings(payloads: DataFrame, feeds: tuple[str, ...]) -> DataFrame:
    """Elements of the latest usable attempt per site, day and feed, as readings.

    The attempt is chosen with a window over its (site, day, feed), a group
    of a few re-fetches, so each body is parsed once and shuffled once. Each
    element is one reading: ``reading_id`` is the attempt's id and ``seq``
    the element's position.
    """
    parsed = parse_attempts(payloads.where(F.col("feed").isin(*feeds)))
    w = Window.partitionBy("site_id", "day", "feed").orderBy(
        F.col("fetched_at").desc(), F.col("payload_id").desc())
    latest = (parsed.where(F.col("outcome") == OK)
              .withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1))
    return explode_elements(latest).withColumn("reading_id", F.col("payload_id"))


def unusable_attempts(payloads: DataFrame) -> DataFrame:
    """Attempts that yield no readings, with their outcome, for the quarantine."""
    return (parse_attempts(payloads).where(F.col("outcome") != OK)
            .drop("_rows"))
