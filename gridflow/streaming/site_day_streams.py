"""Keeping the emissions table current as readings or responses land.

Both streams are stateless in Spark's sense: each micro-batch

1. lands its raw rows under ``landed/day=…/batch_id=…`` (overwriting that
   batch's folder, so a replayed batch lands the same rows again),
2. finds the site-days it touched,
3. rebuilds each touched site-day from *all* rows landed for it so far, with
   the same batch plan as a full rebuild, and
4. replaces those site-days in the day-partitioned table.

A site-day's feeds may arrive in different batches and readings may arrive
days late; since every rebuild starts from everything received, the final
table equals the batch plan over all rows, whatever the batch boundaries.
Progress is recorded in the checkpoint, and every step is idempotent, so a
restarted query neither loses nor duplicates rows. Landed rows are pruned by
day, which keeps a rebuild proportional to the touched days, not the history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from gridflow.plans.ingest import emissions_rows
from gridflow.plans.payload_ingest import payload_emissions_rows
from gridflow.schemas import EMISSIONS_TABLE, PAYLOADS, READINGS
from gridflow.sources.sinks import replace_site_days
from gridflow.sources.payloads import unusable_attempts


def stream_layout(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {name: f"{root}/{name}" for name in ("landed", "table", "checkpoint", "staging", "quarantine")}


def _landed_schema(source: StructType) -> StructType:
    return StructType([*source.fields, StructField("batch_id", LongType(), True)])


def run_site_day_stream(spark: SparkSession, source: DataFrame, source_schema: StructType, root: str,
                        rebuild: Callable[[DataFrame], DataFrame],
                        on_batch: Callable[[DataFrame, int], None] | None = None,
                        wait: bool = True) -> StreamingQuery:
    """Runs a site-day rebuilding stream until the available input is processed."""
    paths = stream_layout(root)
    landed_schema = _landed_schema(source_schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(paths["landed"]))
        landed = spark.read.schema(landed_schema).parquet(paths["landed"])
        touched = landed.where(F.col("batch_id") == batch_id).select("site_id", "day").distinct()
        days = touched.select("day").distinct()
        history = (landed.join(days, "day", "left_semi")
                   .join(touched, ["site_id", "day"], "left_semi")
                   .drop("batch_id"))
        replace_site_days(spark, rebuild(history), touched, paths["table"], EMISSIONS_TABLE,
                          paths["staging"])
        if on_batch is not None:
            on_batch(batch, batch_id)

    query = (source.writeStream
             .foreachBatch(process)
             .option("checkpointLocation", paths["checkpoint"])
             .trigger(availableNow=True)
             .start())
    if wait:
        query.awaitTermination()
    return query


def late_readings_stream(spark: SparkSession, source_path: str, root: str,
                         max_files_per_trigger: int | None = None, wait: bool = True) -> StreamingQuery:
    """Maintains the emissions table at ``<root>/table`` from a folder of readings files."""
    reader = spark.readStream.schema(READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return run_site_day_stream(spark, reader.parquet(source_path), READINGS, root, emissions_rows,
                               wait=wait)


def incremental_payload_stream(spark: SparkSession, source_path: str, root: str,
                               max_files_per_trigger: int | None = None,
                               wait: bool = True) -> StreamingQuery:
    """Maintains the emissions table at ``<root>/table`` from a folder of landed responses.

    Unusable attempts of each batch are also written to ``<root>/quarantine``.
    """
    paths = stream_layout(root)
    reader = spark.readStream.schema(PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        bad = unusable_attempts(batch).select("payload_id", "site_id", "day", "feed", "fetched_at",
                                              "status", "error", "outcome")
        (bad.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(paths["quarantine"]))

    return run_site_day_stream(spark, reader.parquet(source_path), PAYLOADS, root,
                               payload_emissions_rows, on_batch=quarantine, wait=wait)


def read_stream_table(spark: SparkSession, root: str) -> DataFrame:
    table = spark.read.schema(EMISSIONS_TABLE).parquet(stream_layout(root)["table"])
    return table.select(*EMISSIONS_TABLE.fieldNames())
