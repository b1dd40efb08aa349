"""Near-duplicate documents from an LSH forest over MinHash signatures.

The forest is ``TREES`` sorted orders of the documents. In each, a document's key is a sequence of
``DEPTH`` MinHash values of its own, so similar documents share long prefixes and sort next to each other.
Equal shingle sets are one document here; their copies never meet.

* First each document is compared with its neighbours in ``FIRST_TREES`` orders. Those links join most of a
  group of near copies at once. Neighbours in all orders follow, but only those in different groups.
* Then documents that are still in different groups are compared within regions, runs of one order that
  share a prefix. A region starts at ``MIN_DEPTH`` values and goes deeper wherever more than ``REGION`` documents
  share them, so crowded parts ask for more agreement than sparse ones. Where even whole keys leave
  more, a document meets the ``REGION`` nearest in each order.

A pair is dropped at once if too many of ``CELLS`` hash ranges hold an odd number of shingles in only one of
the two, since each such range is a difference, and next if the signatures agree far less than linked ones do. The others are confirmed on their full
sets, so every link holds. Two documents of similarity s share a region of depth d in some order with a
probability of 1 - (1 - s^d)^TREES: 0.99999 at 0.85 and the least depth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm.components import connected_components
from gridflow.llm.corpus import Scratch
from gridflow.llm.ranking import numbered
from gridflow.llm.shingle_pairs import linked_pairs
from gridflow.llm.words import binary_column, distinct_by_doc, mix, offsets_of, shingles, words

PERCENT = 85
TREES = 12
FIRST_TREES = 3
DEPTH = 10
MIN_DEPTH = 3
REGION = 32
#: Rows of an order that are searched in one call; each block also sees the last ``REGION`` of the one before.
BLOCK = 1 << 13
CELLS = 256
#: How far below the threshold the share of equal signature values may lie, about six standard deviations.
SLACK = 0.2

_FACTORS = np.random.Generator(np.random.PCG64(13)).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document: set size, two set sums, which hash ranges are odd, and all trees' keys in one binary value."""
    for batch in batches:
        for chunk in words(batch.column("text")):
            doc, grams = distinct_by_doc(*shingles(chunk))
            bounds = offsets_of(doc, chunk.docs)
            filled = np.flatnonzero(np.diff(bounds))
            sums = np.zeros((2, chunk.docs), np.uint64)
            least = np.zeros((chunk.docs, TREES * DEPTH), np.uint64)
            if len(filled):
                for salt in (0, 1):
                    sums[salt, filled] = np.add.reduceat(mix(grams + np.uint64(salt)), bounds[filled])
                for k, factor in enumerate(_FACTORS):
                    least[filled, k] = np.minimum.reduceat(grams * factor, bounds[filled])
            cells = np.bincount(doc * CELLS + (mix(grams) % np.uint64(CELLS)).astype(np.int64), minlength=chunk.docs * CELLS)
            odd = np.packbits((cells & 1).astype(np.uint8))
            values = (mix(least) >> np.uint64(32)).astype(">u4").ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(chunk.first_row, chunk.docs), pa.array(np.diff(bounds)),
                 *(pa.array(s.view(np.int64)) for s in sums),
                 binary_column(odd, np.arange(chunk.docs + 1) * (CELLS // 8)),
                 binary_column(values, np.arange(chunk.docs + 1) * TREES * DEPTH)],
                names=["doc_id", "n_shingles", "sum_a", "sum_b", "odd", "signature"])


def _shared_prefix(rows: pa.Table) -> np.ndarray:
    """How many values each row's key shares with the key before it; 0 for the first row."""
    keys = np.frombuffer(b"".join(rows.column("key").to_pylist()), ">u4").reshape(-1, DEPTH)
    shared = np.zeros(len(keys), np.int64)
    shared[1:] = np.cumprod(keys[1:] == keys[:-1], axis=1).sum(axis=1)
    return shared


def _regions(shared: np.ndarray) -> np.ndarray:
    """The first row of each row's region: the least depth at which no more than ``REGION`` rows share a prefix."""
    region = np.full(len(shared), -1)
    for depth in range(MIN_DEPTH, DEPTH + 1):
        first = np.flatnonzero(shared < depth)
        size = np.diff(np.append(first, len(shared)))
        settled = (region < 0) & np.repeat((size <= REGION) | (depth == DEPTH), size)
        region[settled] = np.repeat(first, size)[settled]
    return region


def _pair_table(rows: pa.Table, left: np.ndarray, right: np.ndarray, percent: int) -> pa.Table:
    """The pairs of rows that set sizes and odd hash ranges allow to link, each with the smaller id first."""
    ids, n = (np.asarray(rows.column(c)) for c in ("doc_id", "n_shingles"))
    odd = np.frombuffer(b"".join(rows.column("odd").to_pylist()), np.uint64).reshape(len(ids), -1)
    keep = np.zeros(len(left), bool)
    for k in range(0, len(left), BLOCK):
        a, b = left[k:k + BLOCK], right[k:k + BLOCK]
        total = n[a] + n[b]
        most = total - 2 * -(-percent * total // (100 + percent))
        keep[k:k + BLOCK] = ((100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b]))
                             & (np.bitwise_count(odd[a] ^ odd[b]).sum(axis=1, dtype=np.int64) <= most))
    a, b = ids[left[keep]], ids[right[keep]]
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _next_to_each_other(percent: int):
    """Neighbours in different groups that share a prefix."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("pos")
        group = np.asarray(rows.column("component"))
        right = np.flatnonzero((_shared_prefix(rows) >= MIN_DEPTH) & (group != np.roll(group, 1)))
        return _pair_table(rows, right - 1, right, percent)

    return run


def _within_regions(percent: int):
    """Pairs of a region in different groups, up to ``REGION`` places apart; neighbours have met before."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("pos")
        region = _regions(_shared_prefix(rows))
        group = np.asarray(rows.column("component"))
        found = [np.zeros((2, 0), np.int64)]
        for gap in range(2, min(REGION + 1, len(region))):
            left = np.flatnonzero((region[gap:] == region[:-gap]) & (group[gap:] != group[:-gap]))
            found.append(np.stack((left, left + gap)))
        return _pair_table(rows, *np.concatenate(found, axis=1), percent)

    return run


def _alike(percent: int):
    least = (percent / 100 - SLACK) * TREES * DEPTH

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, TREES * DEPTH)
                    for c in ("signature_a", "signature_b"))
            yield batch.select(["a", "b"]).filter(pa.array((x == y).sum(axis=1) >= least))

    return run


def _links(scratch: Scratch, docs: DataFrame, firsts: DataFrame, pairs: DataFrame, percent: int, name: str) -> DataFrame:
    pairs = scratch.write(pairs.distinct(), f"{name}-met")
    side = lambda x: firsts.select(F.col("doc_id").alias(x), F.col("signature").alias(f"signature_{x}"))
    pairs = scratch.write(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_alike(percent), "a long, b long"), f"{name}-pairs")
    return linked_pairs(scratch, docs, pairs, percent, name)


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs`` (doc_id, text).

    Documents link when their sets of distinct five-word shingles have a Jaccard similarity of ``percent`` / 100 or
    more. ``component_id`` is the smallest doc_id that links reach, the row's own included, and ``kept`` tells
    whether the row is that one. NULL, empty and blank texts have no shingles and link with nothing. Repeated
    rows each keep their row. A row without a doc_id has the component of equal texts, if any, and is not kept. Other columns
    are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scratch = Scratch(docs.sparkSession, "lsh_forest")
    profiles = scratch.write(docs.mapInArrow(_signatures, "doc_id long, n_shingles long, sum_a long, sum_b long, odd binary, signature binary"), "profiles")
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = scratch.write(profiles.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                            .agg(F.min("doc_id").alias("first_id"), *(F.first(c).alias(c) for c in ("odd", "signature"))), "classes")
    firsts = classes.select(F.col("first_id").alias("doc_id"), "n_shingles", "odd", "signature").dropDuplicates(["doc_id"])

    keys = F.array(*(F.substring("signature", 4 * DEPTH * t + 1, 4 * DEPTH) for t in range(TREES)))
    forest = numbered(scratch, firsts.select("doc_id", "n_shingles", "odd", F.posexplode(keys).alias("tree", "key")), "tree", ["key", "doc_id"], "forest")
    block = F.floor(F.col("pos") / BLOCK)
    # the end of a block is searched again with the next one, so no region is cut
    seen_by = F.when(F.col("pos") % BLOCK >= BLOCK - REGION, F.array(block, block + 1)).otherwise(F.array(block))
    forest = scratch.write(forest.select("tree", "pos", "key", "doc_id", "n_shingles", "odd", F.explode(seen_by).alias("block")), "blocks")

    links = docs.sparkSession.createDataFrame([], "a long, b long")
    groups = links.toDF("node", "component")
    for step, trees, search in (("first", FIRST_TREES, _next_to_each_other), ("next", TREES, _next_to_each_other), ("regions", TREES, _within_regions)):
        grouped = (forest.where(F.col("tree") < trees).join(groups, F.col("doc_id") == F.col("node"), "left").drop("node")
                   .withColumn("component", F.coalesce("component", "doc_id")))
        pairs = grouped.groupBy("tree", "block").applyInArrow(search(percent), "a long, b long")
        links = links.unionByName(_links(scratch, docs, firsts, pairs, percent, step))
        groups = connected_components(scratch, links, f"{step}-groups")

    found = (classes.join(groups, F.col("first_id") == F.col("node"), "left")
             .select(*same, F.coalesce("component", "first_id").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (profiles.join(found, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")))
