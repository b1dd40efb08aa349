"""Scans of the stored tables with their fixed schemas.

Each table lives at ``<base>/<name>.parquet``. Reading with a declared schema
skips inference and keeps column pruning and filter pushdown intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflow.schemas import TABLE_SCHEMAS
from gridflow.sources.sinks import stored_bytes

#: Stored bytes of readings that one task groups; about a million rows.
TASK_BYTES = 16 << 20
#: Times ``TASK_BYTES`` that a task may group before readings go to more tasks than a shuffle writes to unsorted.
MOST_TASK_SHARES = 4


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))


def readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "grid_readings")


def dealt_readings(spark: SparkSession, base: str, *keys: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """The readings dealt out by ``keys``, by default whole site-days, to tasks that grow in number with the table.

    Hardly two readings share a delivery or a pivot cell of the same file split, so grouping them where they are read
    would only hold whole splits in memory. Grouping by columns that include ``keys`` needs no further shuffle.
    For more tasks than ``spark.shuffle.sort.bypassMergeThreshold`` a shuffle holds the rows of a split to sort them,
    so tasks first grow to ``MOST_TASK_SHARES`` times their size before there are more.
    """
    size = stored_bytes(spark, table_path(base, "grid_readings"))
    context = spark.sparkContext
    unsorted = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    tasks = max(context.defaultParallelism, min(unsorted, -(-size // task_bytes)), -(-size // (MOST_TASK_SHARES * task_bytes)))
    return readings(spark, base).repartition(tasks, *(keys or ("site_id", "day")))


def payloads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_payloads")


def legacy_emissions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "legacy_emissions")


def sites(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "grid_sites")


def zones(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "grid_zones")


def feed_fields(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_fields")


def recordings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_recordings")


def clock_changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "clock_changes")
