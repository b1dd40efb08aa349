"""Migration and audits of the former application's text emissions store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions import indicators as ind
from gridflow.functions.numeric import coerce_decimal_text, is_padded, is_plain_decimal
from gridflow.functions.timeparse import parse_stored_time
from gridflow.schemas import EMISSIONS_COLUMNS

# Numeric text columns of the old store, in stored order.
LEGACY_NUMBERS = [
    "actual_demand", "interconnection", "solar", "wind", "co2emission",
    "renewable_contribution", "renewable_percentage",
]
LEGACY_MEASURES = ["actual_demand", "interconnection", "solar", "wind", "co2emission"]
MIGRATED_COLUMNS = [*EMISSIONS_COLUMNS, "source_file"]


def typed_legacy(legacy: DataFrame) -> DataFrame:
    """Exact repeated rows once, time parsed, numbers coerced; ``time`` may be NULL."""
    distinct_rows = legacy.distinct()
    return distinct_rows.withColumns({
        "time_text": F.col("time"),
        "time": parse_stored_time(F.col("time")),
        **{c: coerce_decimal_text(F.col(c)) for c in LEGACY_NUMBERS},
    }).withColumn("day", F.to_date("time"))


def _resolved(typed: DataFrame) -> DataFrame:
    """Marks rows that win their (site_id, time): the latest load, if unique."""
    rows = typed.where(F.col("time").isNotNull())
    latest = Window.partitionBy("site_id", "time").orderBy(F.col("source_file").desc())
    rows = rows.withColumn("_rank", F.rank().over(latest))
    at_latest = Window.partitionBy("site_id", "time")
    rows = rows.withColumn("_n_latest", F.count_if(F.col("_rank") == 1).over(at_latest))
    return rows.withColumn("_wins", (F.col("_rank") == 1) & (F.col("_n_latest") == 1))


def migrated(legacy: DataFrame) -> DataFrame:
    """Typed history: one row per (site_id, time), the latest unambiguous load."""
    return _resolved(typed_legacy(legacy)).where(F.col("_wins")).select(*MIGRATED_COLUMNS)


def migration_quarantine(legacy: DataFrame) -> DataFrame:
    """Rows left out of the migration, with the reason."""
    typed = typed_legacy(legacy)
    unparsed = (typed.where(F.col("time").isNull())
                .withColumn("reason", F.lit("bad_time")))
    ambiguous = (_resolved(typed).where((F.col("_rank") == 1) & ~F.col("_wins"))
                 .withColumn("reason", F.lit("ambiguous")))
    superseded = (_resolved(typed).where(F.col("_rank") > 1)
                  .withColumn("reason", F.lit("superseded")))
    cols = ["site_id", "time_text", "source_file", "reason"]
    return unparsed.select(*cols).unionByName(ambiguous.select(*cols)).unionByName(superseded.select(*cols))


def junk_cells(legacy: DataFrame) -> DataFrame:
    """Per numeric column: cells, cells that are not numbers, and padded numbers."""
    aggs = []
    for c in LEGACY_NUMBERS:
        aggs += [
            F.count_if(~is_plain_decimal(F.col(c))).alias(f"{c}__junk"),
            F.count_if(is_plain_decimal(F.col(c)) & is_padded(F.col(c))).alias(f"{c}__padded"),
        ]
    totals = legacy.agg(F.count("*").alias("n_cells"), *aggs)
    stacked = ", ".join(f"'{c}', `{c}__junk`, `{c}__padded`" for c in LEGACY_NUMBERS)
    return totals.selectExpr(
        "n_cells", f"stack({len(LEGACY_NUMBERS)}, {stacked}) as (column_name, n_junk, n_padded)"
    ).select("column_name", "n_cells", "n_junk", "n_padded")


def repeated_loads(legacy: DataFrame) -> DataFrame:
    """Site-days where some time was stored in more than one row."""
    rows = (legacy.withColumn("time", parse_stored_time(F.col("time")))
            .where(F.col("time").isNotNull())
            .withColumn("day", F.to_date("time")))
    per_time = rows.groupBy("site_id", "day", "time").agg(F.count("*").alias("copies"))
    per_day = per_time.groupBy("site_id", "day").agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_times"),
        F.max("copies").alias("max_copies"),
    ).where(F.col("max_copies") > 1)
    files = rows.groupBy("site_id", "day").agg(F.count_distinct("source_file").alias("n_files"))
    return per_day.join(files, ["site_id", "day"], "left").select(
        "site_id", "day", "n_rows", "n_times", "max_copies", "n_files")


def _differs(a, b):
    return ~a.eqNullSafe(b)


def derived_check(history: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Migrated rows whose stored derived columns disagree with recomputed ones."""
    contribution = ind.renewable_contribution(F.col("wind"), F.col("solar"))
    pct = ind.renewable_percentage(contribution, F.col("actual_demand"))
    status = ind.interconnection_status(F.col("interconnection"))
    stored_pct = F.col("renewable_percentage")
    pct_differs = (
        F.when(stored_pct.isNull() & pct.isNull(), F.lit(False))
        .when(stored_pct.isNull() | pct.isNull(), F.lit(True))
        .otherwise(F.abs(stored_pct - pct) > F.lit(tolerance) * F.abs(pct))
    )
    flagged = history.select(
        "site_id", "time", "day",
        _differs(F.col("renewable_contribution"), contribution).alias("bad_contribution"),
        pct_differs.alias("bad_percentage"),
        _differs(F.col("interconnection_status"), status).alias("bad_status"),
    )
    return flagged.where(F.col("bad_contribution") | F.col("bad_percentage") | F.col("bad_status"))


def co2_zero_runs(history: DataFrame, min_rows: int = 4) -> DataFrame:
    """Maximal runs of exactly-zero CO2 within a site-day, of at least ``min_rows`` rows.

    A running count of non-zero rows numbers the runs (gaps and islands), in a
    window per site-day, which the 15-minute grain keeps small.
    """
    w = (Window.partitionBy("site_id", "day").orderBy("time")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    is_zero = F.coalesce(F.col("co2emission") == F.lit(0.0), F.lit(False))
    marked = history.select("site_id", "day", "time", is_zero.alias("_zero")).withColumn(
        "_run", F.sum(F.when(F.col("_zero"), 0).otherwise(1)).over(w))
    runs = marked.where("_zero").groupBy("site_id", "day", "_run").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"),
        F.count("*").alias("n_rows"))
    return runs.where(F.col("n_rows") >= min_rows).select(
        "site_id", "day", "start_time", "end_time", "n_rows")


def rebuild_reconciliation(history: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Per site-day held by both, rows, shared times and times whose measures differ."""
    legacy = history.select("site_id", "time", *[F.col(c).alias(f"l_{c}") for c in LEGACY_MEASURES],
                            F.lit(True).alias("_in_legacy"))
    new = (rebuilt.where(F.to_date("time") == F.col("day"))
           .select("site_id", "time", *[F.col(c).alias(f"r_{c}") for c in LEGACY_MEASURES],
                   F.lit(True).alias("_in_rebuilt")))
    both = legacy.join(new, ["site_id", "time"], "full_outer")
    in_l = F.coalesce(F.col("_in_legacy"), F.lit(False))
    in_r = F.coalesce(F.col("_in_rebuilt"), F.lit(False))
    any_diff = None
    for c in LEGACY_MEASURES:
        d = _differs(F.col(f"l_{c}"), F.col(f"r_{c}"))
        any_diff = d if any_diff is None else (any_diff | d)
    per_day = both.groupBy("site_id", F.to_date("time").alias("day")).agg(
        F.count_if(in_l).alias("n_legacy"),
        F.count_if(in_r).alias("n_rebuilt"),
        F.count_if(in_l & in_r).alias("n_both"),
        F.count_if(in_l & in_r & any_diff).alias("n_diff"),
    )
    return per_day.where((F.col("n_legacy") > 0) & (F.col("n_rebuilt") > 0))


def upsert_history(history: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """History with every site-day the rebuild covers replaced by the rebuilt rows."""
    covered = rebuilt.select("site_id", "day").distinct()
    kept = (history.select(*EMISSIONS_COLUMNS)
            .join(covered, ["site_id", "day"], "left_anti")
            .withColumn("origin", F.lit("legacy")))
    fresh = rebuilt.select(*EMISSIONS_COLUMNS).withColumn("origin", F.lit("rebuilt"))
    return kept.unionByName(fresh)
