"""Combining frames of several feeds or days.

``align_feeds`` joins per-feed wide frames on time with full outer joins, as a
user holding one wide frame per feed would. The table builds do not use it:
feeds have disjoint field names, so one aggregation over the union of the long
readings gives the same rows with a single shuffle, while each outer join
shuffles both sides and cannot be broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def align_feeds(frames: list[DataFrame], keys: tuple[str, ...] = ("site_id", "day")) -> DataFrame:
    """Full outer join of wide frames on ``keys`` and ``time``; gaps are NULL."""
    on = [*keys, "time"]
    return reduce(lambda a, b: a.join(b, on, "full_outer"), frames)


def union_days(frames: list[DataFrame]) -> DataFrame:
    """Union by column name; columns absent from a frame are NULL; repeats stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def numeric_columns(df: DataFrame, keys: tuple[str, ...] = ("site_id", "day", "time")) -> DataFrame:
    """The key columns and every numeric column, in their order."""
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, NumericType) and f.name not in keys]
    return df.select(*keys, *numeric)


def sorted_by_time(df: DataFrame, time: str = "time") -> DataFrame:
    """Rows by ascending time, missing times last."""
    return df.orderBy(F.asc_nulls_last(time))


def series_json(series: DataFrame, keys: tuple[str, ...] = ("site_id", "day")) -> DataFrame:
    """Chart arrays of each key packed as one JSON object per row."""
    payload: Column = F.to_json(F.struct(*[c for c in series.columns if c not in keys]))
    return series.select(*keys, payload.alias("json"))
