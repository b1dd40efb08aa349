"""Streaming delivered readings into a clean table that holds each delivery once.

The clean table itself is the record of seen ids: each micro-batch drops
copies within the batch, then drops ids already stored. Copies of a delivery
share its requested day, so only the batch's day partitions are consulted,
and no unbounded streaming state is kept. A replayed batch finds its rows
already stored and appends nothing, so restarts never duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridflow.functions.text import norm_code
from gridflow.schemas import READINGS
from gridflow.sources.sinks import path_exists
from gridflow.streaming.site_day_streams import stream_layout


def readings_dedup_stream(spark: SparkSession, source_path: str, root: str,
                          max_files_per_trigger: int | None = None, wait: bool = True) -> StreamingQuery:
    paths = stream_layout(root)
    reader = spark.readStream.schema(READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = (batch.dropDuplicates(["reading_id"])
                 .withColumn("zone_code", norm_code(F.col("zone_code")))
                 .select(*READINGS.fieldNames()))
        if path_exists(spark, paths["table"]):
            days = batch.select("day").distinct()
            stored = (spark.read.schema(READINGS).parquet(paths["table"])
                      .join(days, "day", "left_semi").select("reading_id"))
            fresh = fresh.join(stored, "reading_id", "left_anti")
        fresh.write.mode("append").partitionBy("day").parquet(paths["table"])

    query = (reader.parquet(source_path).writeStream
             .foreachBatch(process)
             .option("checkpointLocation", paths["checkpoint"])
             .trigger(availableNow=True)
             .start())
    if wait:
        query.awaitTermination()
    return query


def read_clean_table(spark: SparkSession, root: str) -> DataFrame:
    table = spark.read.schema(READINGS).parquet(stream_layout(root)["table"])
    return table.select(*READINGS.fieldNames())
