"""Exact top-k inner products by norm-bucketed retrieval.

Vectors are grouped by length. A query's k-th best product so far is a lower bound of its threshold; over
the query's length and a bucket's greatest length it gives the least cosine that a vector of the bucket needs
(the local threshold). Buckets where that exceeds 1 are skipped. Otherwise the bucket picks a way to prune:

* low thresholds: only vectors long enough for the threshold are multiplied;
* high thresholds: a vector must also be close to the query in the query's largest coordinate. The range
  of that coordinate follows from the threshold, since both are unit vectors.

What remains is multiplied, so results are exact. Components are whole numbers and products are exact in
doubles. Work is dealt as blocks of queries against blocks of vectors, both of bounded size, however many
vectors are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.llm.corpus import Scratch

#: Vectors in a block.
BLOCK = 4096
#: Norm buckets per doubling of the length.
PER_DOUBLING = 4
#: Local cosine thresholds from which a bucket prunes by coordinate.
BY_COORDINATE = 0.6


def whole_components(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; NULL for a vector that is or holds NULL or a non-finite number."""
    usable = vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(F.coalesce(usable, F.lit(False)), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are padded with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def search_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """Up to ``k`` best (query_id, vec_id, score) of each query among ``vectors``, none below its ``bound``.

    Ties go to the smaller vec_id. A query does not meet itself.
    """
    queries = queries.reset_index(drop=True)
    vectors = vectors.sort_values(["norm", "vec_id"], ascending=[False, True])
    width = max(max(map(len, queries["vector"]), default=0), max(map(len, vectors["vector"]), default=0))
    q, v = _matrix(queries["vector"], width), _matrix(vectors["vector"], width)
    ids, norms = vectors["vec_id"].to_numpy(np.int64), vectors["norm"].to_numpy(float)
    q_norms, bounds = queries["norm"].to_numpy(float), queries["bound"].to_numpy(float)
    found = []
    unit = v / np.maximum(norms, 1e-300)[:, None] if width else v
    for i, query_id in enumerate(queries["query_id"].to_numpy(np.int64)):
        least, pool = bounds[i], slice(0, len(ids))
        if least > 0 and len(ids):
            # a product is at most the product of the lengths; a hair is allowed for rounding
            pool = slice(0, int(np.searchsorted(-norms * q_norms[i], -least * (1 - 1e-9), "right")))
            local = min(1.0, least / (q_norms[i] * norms[0])) if pool.stop else 0.0
            if local >= BY_COORDINATE:
                axis = int(np.abs(q[i]).argmax())
                here = q[i, axis] / q_norms[i]
                reach = np.sqrt((1 - local ** 2) * max(0.0, 1 - here ** 2)) + abs(here) * (1 - local) + 1e-9
                pool = np.flatnonzero(np.abs(unit[pool, axis] - here * local) <= reach)
        scores, pool = v[pool] @ q[i], np.arange(len(ids))[pool]
        keep = (scores >= least) & (ids[pool] != query_id)
        pool, scores = pool[keep], scores[keep]
        if len(pool) > k:
            cut = np.partition(scores, len(scores) - k)[len(scores) - k]
            keep = scores >= cut
            pool, scores = pool[keep], scores[keep]
        best = np.lexsort((ids[pool], -scores))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[pool[best]], "score": scores[best].astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Meets every (block, query block) pair of ``queries`` with the vectors of the block."""
    pairs = queries.select("bucket", "part", "query_block").distinct()
    dealt = vectors.join(pairs, ["bucket", "part"])
    # both sides come from one table: new names keep their columns apart
    dealt = dealt.toDF(*(f"v_{c}" for c in dealt.columns)).toDF(*dealt.columns)
    keys = ["bucket", "part", "query_block"]
    return (queries.groupBy(*keys).cogroup(dealt.groupBy(*keys))
            .applyInPandas(lambda q, v: search_block(q, v, k), "query_id long, vec_id long, score long"))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256, block: int = BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` greatest inner products of each query with all other rows.

    ``vectors`` has (vec_id, embedding); ``queries`` says which of its rows are queries. Components are taken as
    ``floor(scale * x)``. Vectors that are or hold NULL or non-finite numbers take no part, nor do rows without
    a vec_id; shorter vectors count as padded with zeros. Queries with fewer than ``k`` other rows return all.
    Rows that repeat a vec_id count once. Other columns are not read.
    """
    scratch = Scratch(vectors.sparkSession, "vector_search")
    rows = (vectors.where("vec_id is not null").withColumn("is_query", queries)
            .select(F.col("vec_id").cast("long").alias("vec_id"), "is_query", whole_components(F.col("embedding"), scale).alias("vector"))
            .where("vector is not null").dropDuplicates(["vec_id"])
            .withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
            .withColumn("bucket", F.when(F.col("norm") > 0, F.floor(F.log2("norm") * PER_DOUBLING)).otherwise(-1).cast("int")))
    rows = scratch.write(rows, "vectors")
    # there are only as many buckets as lengths have quarter powers of two, so the driver may hold them
    buckets = (rows.groupBy("bucket").agg(F.max("norm").alias("longest"), F.ceil(F.count("*") / block).cast("int").alias("parts"))
               .orderBy(F.desc("longest")).collect())
    if not buckets:
        return scratch.spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # parts deal a crowded bucket to many tasks
    parts = F.create_map(*(F.lit(x) for b in buckets for x in (b["bucket"], b["parts"])))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts[F.col("bucket")]).cast("int"))
    first = buckets[0]["bucket"]

    asked = rows.where("is_query")
    per_block = max(1, -(-asked.count() // block))
    asked = asked.select(F.col("vec_id").alias("query_id"), "vector", "norm",
                         F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(per_block)).cast("int").alias("query_block"))
    opening = asked.select("*", F.lit(float("-inf")).alias("bound"), F.lit(first).alias("bucket"), F.lit(0).alias("part"))
    vectors = rows.select("vec_id", "vector", "norm", "bucket", "part")
    seed = scratch.write(_best(_search(opening, vectors, k), k), "seed")

    bounds = seed.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("bound"))
    targets = F.array(*(F.struct(F.lit(b["bucket"]).alias("bucket"), F.lit(b["longest"]).alias("longest"), F.lit(b["parts"]).alias("parts"))
                        for b in buckets))
    rest = (asked.join(bounds, "query_id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))
            .withColumn("to", F.explode(targets))
            .where(F.col("norm") * F.col("to.longest") * (1 + 1e-9) >= F.col("bound"))
            .select("query_id", "vector", "norm", "query_block", "bound", "to.bucket", F.explode(F.sequence(F.lit(0), F.col("to.parts") - 1)).alias("part"))
            .where((F.col("bucket") != first) | (F.col("part") != 0)))
    found = seed.select("query_id", "vec_id", "score").unionByName(_search(rest, vectors, k))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")
