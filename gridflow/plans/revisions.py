"""Values that the operator revised between two fetches of the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.timeparse import parse_feed_time
from gridflow.sources.payloads import OK, explode_elements, parse_attempts


def payload_revisions(payloads: DataFrame) -> DataFrame:
    """One row per value added, removed or changed from one usable attempt of a (site, day, feed) to the next.

    Each value is sent to its own attempt as the new one and to the next attempt as the old one, so versions are
    compared by one grouping and not by joining them.
    """
    versions = Window.partitionBy("site_id", "day", "feed").orderBy("fetched_at", "payload_id")
    usable = (parse_attempts(payloads).where(F.col("outcome") == OK)
              .withColumns({"_previous": F.lag("payload_id").over(versions), "_next": F.lead("payload_id").over(versions)})
              .where("_previous is not null or _next is not null"))
    values = (explode_elements(usable, extra=["_previous", "_next"])
              .withColumn("time", parse_feed_time(F.col("effective_time")))
              .where("time is not null and field_name is not null and value is not null")
              .groupBy("payload_id", "_previous", "_next", "site_id", "day", "feed", "time", "field_name")
              .agg(F.min_by("value", "seq").alias("value")))
    none = F.lit(None).cast("double")
    roles = F.array(F.struct(F.col("payload_id").alias("at"), F.col("_previous").alias("before"), F.col("value").alias("new"), none.alias("old")),
                    F.struct(F.col("_next").alias("at"), F.col("payload_id").alias("before"), none.alias("new"), F.col("value").alias("old")))
    versions_met = (values.select("site_id", "day", "feed", "time", "field_name", F.inline(roles))
                    .where("at is not null and before is not null")
                    .groupBy("at", "before", "site_id", "day", "feed", "time", "field_name")
                    .agg(F.max("old").alias("old_value"), F.max("new").alias("new_value")))
    change = (F.when(F.col("old_value").isNull(), F.lit("added")).when(F.col("new_value").isNull(), F.lit("removed")).otherwise(F.lit("changed")))
    return versions_met.where("not (old_value <=> new_value)").select(
        F.col("at").alias("payload_id"), F.col("before").alias("previous_payload_id"), "site_id", "day", "feed", "time", "field_name",
        change.alias("change"), "old_value", "new_value")
