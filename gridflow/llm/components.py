"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm.corpus import Scratch


def _pointed_at_least(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``least``, the smallest node among u and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("least"))
    return edges.join(least, "u")


def connected_components(scratch: Scratch, links: DataFrame, name: str = "components") -> DataFrame:
    """(node, component): the smallest node reachable from each node of ``links`` (a, b).

    Every pass points a node's larger, then its smaller neighbours at the smallest node it knows of,
    which at least halves long chains. Minima combine before the shuffle and the joins are plain
    equi-joins, so a node with very many links can be split. Nodes without a link are not returned.
    """
    edges = scratch.write(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        f"{name}-0")
    state, step = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _pointed_at_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _pointed_at_least(large)
        merged = (small.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
                  .where("u <> v").distinct())
        step += 1
        edges = scratch.write(merged, f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
