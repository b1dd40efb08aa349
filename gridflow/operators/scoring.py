"""Sustainability score of intervals, normalised against each site's history.

The score needs two per-site reductions (the CO2 maximum, then the minimum and
maximum raw score). Both are grouped first by site-day and then by site, and the
per-site figures go back onto the small table of site-days. The rows join that table
on site and day, so they stay spread evenly by site-day: no task holds a whole
site, and one partitioning serves both joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.functions.indicators import SCORE_WEIGHTS, import_pct, sustainability_raw
from gridflow.session import materialize

FLAT_SCORE = 50.0


def co2_normalised(co2: str = "co2emission", co2_max: str = "_co2_max"):
    """``co2 / max``; 0 on every row when the maximum is 0; NULL without a maximum."""
    return (F.when(F.col(co2_max) == F.lit(0.0), F.lit(0.0))
            .otherwise(F.try_divide(F.col(co2), F.col(co2_max))))


def minmax_scaled(raw: Column, lo: Column, hi: Column, flat_score: float = FLAT_SCORE) -> Column:
    """Min-max scaling to 0..100; a flat history scores ``flat_score`` everywhere."""
    return (F.when(hi.isNull(), F.lit(None).cast("double"))
            .when(hi == lo, F.lit(float(flat_score)))
            .otherwise(F.try_divide(raw - lo, hi - lo) * F.lit(100.0)))


def _with_history(rows: DataFrame, keys: list[str], figures: dict) -> DataFrame:
    """Adds reductions over all rows of each key, brought back by key and, where rows have one, day."""
    spread = [*keys, *(["day"] if "day" in rows.columns else [])]
    by_day = rows.groupBy(*spread).agg(*(reduce(column).alias(name) for name, (reduce, column) in figures.items()))
    whole = by_day.groupBy(*keys).agg(*(reduce(name).alias(name) for name, (reduce, _) in figures.items()))
    days = by_day.select(*spread).join(whole, keys)
    return rows.join(days, spread, "left")


def score_intervals(rows: DataFrame, keys: tuple[str, ...] = ("site_id",), *,
                    weights: tuple[float, float, float] = SCORE_WEIGHTS,
                    flat_score: float = FLAT_SCORE, materialized: bool = True) -> DataFrame:
    """Adds import_pct, co2_norm, sustainability_raw and sustainability.

    ``rows`` carry ``interconnection, actual_demand, co2emission`` and
    ``renewable_percentage``. Every row is scored against all rows sharing its
    ``keys``, so one site's rows never change another site's scores. The input
    feeds three branches (two reductions and the scored rows); with
    ``materialized`` it is computed once into the checkpoint folder first.
    """
    keys = list(keys)
    if materialized:
        rows = materialize(rows)
    scored = rows.withColumn("import_pct", import_pct(F.col("interconnection"), F.col("actual_demand")))
    scored = _with_history(scored, keys, {"_co2_max": (F.max, "co2emission")})
    scored = scored.withColumn("co2_norm", co2_normalised()).drop("_co2_max")
    scored = scored.withColumn(
        "sustainability_raw",
        sustainability_raw(F.col("renewable_percentage"), F.col("import_pct"), F.col("co2_norm"), weights),
    )
    scored = _with_history(scored, keys, {"_raw_min": (F.min, "sustainability_raw"), "_raw_max": (F.max, "sustainability_raw")})
    return (scored.withColumn("sustainability", minmax_scaled(
                F.col("sustainability_raw"), F.col("_raw_min"), F.col("_raw_max"), flat_score))
            .drop("_raw_min", "_raw_max"))
