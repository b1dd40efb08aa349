"""First and last rows per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(df: DataFrame, keys: list[str], order: list[Column], n: int,
                  rank_col: str) -> DataFrame:
    """The first ``n`` rows of each key in ``order``, numbered from 1.

    A ``row_number() <= n`` filter is planned with a group limit before the
    shuffle, so each map task sends at most ``n`` rows per key and a hot key
    does not gather its whole history in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
