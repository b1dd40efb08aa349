"""Mix sources to target weights by Poisson replication.

A source's target repetition rate is its wanted share of the mix over its share of the corpus. Each
document draws how often it appears from a Poisson distribution with that mean, by inverting the
distribution at a uniform number hashed from the seed and the document, so a rerun or a lost task
draws the same counts. The copies are then put in one global random order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

#: Without explicit weights, a source's wanted share is its own share to this power: small sources gain.
TEMPERATURE = 0.7
#: Means above this are drawn as a sum of independent parts, so that the inversion stays exact.
_PART = 32.0
#: Expected characters of the mix per partition, at most.
PARTITION_CHARS = 64 << 20


def poisson_counts(seeds: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Poisson counts with means ``rates``, inverted at uniforms derived from 64-bit ``seeds``."""
    counts = np.zeros(len(rates), np.int64)
    parts = np.maximum(np.ceil(rates / _PART), 1)
    mean = rates / parts
    for part in range(int(parts.max()) if len(parts) else 0):
        live = np.flatnonzero(part < parts)
        h = seeds[live].astype(np.uint64) + np.uint64((part + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            h = (h ^ (h >> np.uint64(29))) * np.uint64(factor)
        uniform = ((h ^ (h >> np.uint64(32))) >> np.uint64(11)).astype(float) / (1 << 53)
        mass = np.exp(-mean[live])
        below, k = mass.copy(), 0
        while len(more := np.flatnonzero((uniform >= below) & (mass > 0))):
            live, uniform, mass, below = live[more], uniform[more], mass[more], below[more]
            k += 1
            counts[live] += 1
            mass *= mean[live] / k
            below += mass
    return counts


def _copies(seed: pd.Series, rate: pd.Series) -> pd.Series:
    return pd.Series(poisson_counts(seed.to_numpy(np.int64).view(np.uint64), rate.fillna(0).to_numpy(float)))


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, size: float = 1.0) -> tuple[DataFrame, float]:
    """(source, rate), the mean number of copies of a document of each source, and the expected length of the mix.

    ``size`` is the expected length of the mix in characters over that of ``docs``. Sources are measured
    in characters, so a source of long documents does not outweigh the others. Sources that ``weights``
    does not name get nothing. NULL is a source of its own, which only a default mix includes.
    """
    length = F.coalesce(F.length("text"), F.lit(0)) + 1
    sizes = docs.groupBy("source").agg(F.sum(length).cast("double").alias("chars"))
    if weights is None:
        wanted = F.pow("chars", F.lit(TEMPERATURE))
    else:
        wanted = F.lit(0.0)
        for source, weight in weights.items():
            wanted = F.when(F.col("source") == source, float(weight)).otherwise(wanted)
    sizes = sizes.withColumn("wanted", wanted)
    total = sizes.agg(F.sum("chars").alias("c"), F.sum("wanted").alias("w")).first()
    if not total["w"]:
        return sizes.select("source", F.lit(0.0).alias("rate")), 0.0
    rate = F.col("wanted") / total["w"] * total["c"] * size / F.col("chars")
    return sizes.select("source", rate.alias("rate")), total["c"] * size


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, size: float = 1.0,
                seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, text, source and any others) repeated to the target weights, in a global random order.

    Each row appears as often as its document drew; equal doc_ids draw alike. Rows without a doc_id draw
    from a hash of their text. Sources are never dealt to one task: the rates join as a small table, and
    the order comes from a hash of document and copy number. Partitions grow in number with the mix, not in
    size. Other columns may have any name: each row travels as one value.
    """
    spark = docs.sparkSession
    rates, chars = source_rates(docs, weights, size)
    identity = F.coalesce(F.xxhash64("doc_id", F.lit(seed)), F.lit(0))
    identity = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(identity)
    rows = docs.select(F.struct("*").alias("row"), identity.alias("seed"), F.col("source").alias("origin"))
    drawn = (rows.join(rates, rows["origin"].eqNullSafe(rates["source"]), "left")
             .select("row", "seed", F.pandas_udf(_copies, LongType())("seed", "rate").alias("copies"))
             .where("copies > 0")
             .select("row", "seed", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
             .select("row", F.xxhash64("seed", "copy").alias("order")))
    partitions = math.ceil(chars / PARTITION_CHARS)
    more = [partitions] if partitions > int(spark.conf.get("spark.sql.shuffle.partitions")) else []
    return drawn.repartition(*more, "order").sortWithinPartitions("order").select("row.*")
