"""Positions of rows in a global order, without a window that sees a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.llm.corpus import Scratch


def numbered(scratch: Scratch, rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``pos``, the place in their group's order from 0, and ``size``, the rows of the group.

    Rows are range-partitioned by group and order, so a group of any size spreads over many tasks; what the
    tasks before hold of a group comes from one count per task and group. ``group`` holds no NULL.
    """
    ordered = scratch.write(
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .withColumn("_at", F.monotonically_increasing_id()), f"{name}-ordered")
    # the upper bits of the running number tell the task, the lower 33 count its rows
    task = F.shiftright("_at", 33).alias("_task")
    counts = ordered.groupBy(group, task).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    groups = Window.partitionBy(group)
    before = F.sum("_rows").over(groups.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    starts = scratch.write(counts.select(
        group, "_task", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(groups).alias("size")), f"{name}-starts")
    return (ordered.withColumn("_task", task).join(starts, [group, "_task"])
            .withColumn("pos", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift"))
