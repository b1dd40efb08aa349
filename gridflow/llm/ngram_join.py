"""Jaccard similarity join of documents on their word shingles, and the groups it forms.

Two documents link when their sets of distinct five-word shingles have a Jaccard similarity of at
least ``percent`` / 100, decided in whole numbers. The join is exact:

* Equal sets are one class, found by count and two independent 64-bit sums; only its smallest
  document goes on. Copies never meet as pairs.
* Shingles are ordered rare-first by document frequency, taken from a count array of fixed size.
  Two sets that link must share a shingle among the first ``n - ceil(t n) + 1`` of each.
* Of the documents that share a prefix shingle, all are first compared with two of them: the smallest
  id, and the most central one, whose prefix holds the most shared shingles (an edit puts shingles of
  its own there). Those links join most of a group of near copies at once. A second join then takes
  only pairs that are still in different components, so a group never yields all its pairs.
* Length, positional and suffix filters drop pairs before their sets are fetched. The suffix filter
  splits the shingles into ``CELLS`` hash ranges and compares whether each holds an odd number; the
  symmetric difference has at least as many shingles as there are ranges that disagree. Sets of more than
  ``CELLS`` shingles are compared again over about as many ranges as they have shingles, since a fixed
  number of ranges tells nothing about long texts.
* Every remaining pair is verified once, on the whole sets; the second join leaves out what the first rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.llm.components import connected_components
from gridflow.llm.corpus import Scratch, releasing, short_batches, summed_counts, without
from gridflow.llm.shingle_pairs import linked_pairs
from gridflow.llm.words import (binary_column, distinct_by_doc, list_column, mix, offsets_of, shingles, words)

PERCENT = 80
FREQUENCY_SLOTS = 1 << 20
CELLS = 256
_PARITY = [f"odd_{k}" for k in range(CELLS // 64)]

_PROFILE = ("doc_id long, n_shingles long, sum_a long, sum_b long, prefix array<long>, sketch binary, "
            + ", ".join(f"{c} long" for c in _PARITY))


def _slot(grams: np.ndarray, slots: int) -> np.ndarray:
    return (grams % np.uint64(slots)).astype(np.int64)


def document_frequencies(docs: DataFrame, slots: int = FREQUENCY_SLOTS) -> np.ndarray:
    """In how many documents the shingles of each hash slot occur, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(slots, np.int64)
        for batch in batches:
            for chunk in words(batch.column("text")):
                total += np.bincount(_slot(distinct_by_doc(*shingles(chunk))[1], slots), minlength=slots)
        return total

    return summed_counts(docs.select("text"), count, slots)


def _rarity(frequencies: np.ndarray) -> np.ndarray:
    """Six-bit frequency ranks on a logarithmic scale, fine enough to set shared passages apart."""
    typical = max(1.0, float(np.median(frequencies)))
    return np.clip(np.round(8 * np.log2(np.maximum(frequencies, 1) / typical)) + 16, 0, 63).astype(np.uint8)


def _sketches(doc: np.ndarray, grams: np.ndarray, n: np.ndarray) -> pa.Array:
    """A bit per hash range: whether it holds an odd number of the document's shingles; NULL up to ``CELLS`` shingles.

    The number of ranges is the power of two that follows the set size.
    """
    long = n > CELLS
    cells = np.where(long, 1 << np.ceil(np.log2(np.maximum(n, 1))).astype(np.int64), 0)
    starts = np.concatenate(([0], np.cumsum(cells)))
    kept = long[doc]
    doc, grams = doc[kept], grams[kept]
    cell = starts[doc] + (mix(grams) & (cells[doc] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.packbits((np.bincount(cell, minlength=starts[-1]) & 1).astype(np.uint8)).view(np.uint64)
    return pc.if_else(pa.array(long), binary_column(odd, starts // 64), pa.scalar(None, pa.binary()))


def _profiles(rarity, percent: int):
    """One row per document: set size, set sums, the rare-first prefix and what the suffix filter compares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = rarity.value
        for batch in batches:
            ids = batch.column("doc_id")
            for chunk in words(batch.column("text")):
                doc, grams = distinct_by_doc(*shingles(chunk))
                bounds = offsets_of(doc, chunk.docs)
                n = np.diff(bounds)
                sums = []
                for salt in (1, 2):
                    run_sum = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams * np.uint64(2 * salt + 1) + np.uint64(salt)))))
                    sums.append((run_sum[bounds[1:]] - run_sum[bounds[:-1]]).view(np.int64))
                cells = np.bincount(doc * CELLS + (mix(grams) % np.uint64(CELLS)).astype(np.int64),
                                    minlength=chunk.docs * CELLS)
                odd = np.packbits((cells & 1).astype(np.uint8)).view(np.int64).reshape(chunk.docs, -1)
                sketches = _sketches(doc, grams, n)
                order = (doc.astype(np.uint64) << np.uint64(53)) | (rank[_slot(grams, len(rank))].astype(np.uint64) << np.uint64(47)) | (grams >> np.uint64(6))
                grams = grams[np.argsort(order, kind="stable")].view(np.int64)
                size = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
                keep = np.arange(len(grams)) - bounds[doc] < size[doc]
                yield pa.RecordBatch.from_arrays([
                    ids.slice(chunk.first_row, chunk.docs), pa.array(n), pa.array(sums[0]), pa.array(sums[1]),
                    list_column(grams[keep], np.concatenate(([0], np.cumsum(size)))), sketches,
                    *(pa.array(np.ascontiguousarray(odd[:, k])) for k in range(len(_PARITY))),
                ], names=["doc_id", "n_shingles", "sum_a", "sum_b", "prefix", "sketch", *_PARITY])

    return run


def _side(rows: DataFrame, name: str, *keep: str) -> DataFrame:
    """``rows`` as one side of a pair: doc_id becomes ``name``, every other column but ``keep`` gets its suffix."""
    return rows.select(*keep, *(F.col(c).alias(name if c == "doc_id" else f"{c}_{name}") for c in rows.columns if c not in keep))


def _may_link(percent: int) -> Column:
    """The length and the suffix filter on a pair of sides."""
    total = F.col("n_shingles_a") + F.col("n_shingles_b")
    apart = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in _PARITY), F.lit(0))
    needed = F.ceil(percent * total / (100 + percent))
    return ((100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
            & (apart <= total - 2 * needed))


def _sketches_agree(percent: int):
    """The suffix filter on pairs of long documents; others pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            left, right = batch.column("sketch_a"), batch.column("sketch_b")
            total = (np.asarray(batch.column("n_shingles_a")) + np.asarray(batch.column("n_shingles_b"))).astype(np.int64)
            most = total - 2 * -(-percent * total // (100 + percent))
            for i in np.flatnonzero(np.asarray(pc.and_(left.is_valid(), right.is_valid()).cast(pa.int8()))):
                x, y = sorted((np.frombuffer(side[i].as_buffer(), np.uint64) for side in (left, right)), key=len)
                while len(y) > len(x):  # two ranges become one
                    y = y[:len(y) // 2] ^ y[len(y) // 2:]
                keep[i] = np.bitwise_count(x ^ y).sum() <= most[i]
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _links(scratch: Scratch, docs: DataFrame, profiles: DataFrame, pairs: DataFrame, percent: int, name: str) -> DataFrame:
    """The pairs that link: those that pass the finer suffix filter are verified on their whole sets."""
    sketches = profiles.select("doc_id", "n_shingles", "sketch").where("sketch is not null").dropDuplicates(["doc_id"])
    pairs = scratch.write(pairs.join(_side(sketches, "a"), "a", "left").join(_side(sketches, "b"), "b", "left")
                          .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("n_shingles_a", "n_shingles_b")})
                          .mapInArrow(releasing(_sketches_agree(percent)), "a long, b long"), f"{name}-pairs")
    return linked_pairs(scratch, docs, pairs, percent, name)


def similar_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach, the row's own included. NULL, empty and
    blank texts have no shingles and link with nothing. Repeated rows each keep their row. A row
    without a doc_id has no component. Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spark = docs.sparkSession
    scratch = Scratch(spark, "ngram_join")
    rarity = spark.sparkContext.broadcast(_rarity(document_frequencies(docs)))
    with short_batches(spark):
        profiles = scratch.write(docs.mapInArrow(releasing(_profiles(rarity, percent)), _PROFILE), "profiles")

    same = ["n_shingles", "sum_a", "sum_b"]
    classes = scratch.write(profiles.where("n_shingles > 0 and doc_id is not null")
                            .groupBy(*same).agg(F.min("doc_id").alias("first_id")), "classes")
    # few documents are copies: their short list spares the prefixes a shuffle
    copies = profiles.join(classes, same).where("doc_id <> first_id").select("doc_id")
    grams = (without(profiles.where("n_shingles > 0 and doc_id is not null"), copies, "ngram_join")
             .select("doc_id", F.posexplode("prefix").alias("pos", "gram")))
    # aggregated sides are written before they are joined, so that Spark can split a join on a hot key
    ends = scratch.write(grams.groupBy("gram").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                         .where("low < high").select("gram", "low"), "ends")
    shared = scratch.write(grams.join(ends, "gram"), "shared")

    sizes = profiles.select("doc_id", "n_shingles", *_PARITY).dropDuplicates(["doc_id"])
    hubs = _pairs_with_hubs(scratch, shared).join(_side(sizes, "a"), "a").join(_side(sizes, "b"), "b").where(_may_link(percent))
    hubs = scratch.write(hubs.select("a", "b"), "hub-pairs")
    links = _links(scratch, docs, profiles, hubs, percent, "hub-links")
    groups = connected_components(scratch, links, "hub-groups")
    others = scratch.write(_pairs_between(scratch, shared, sizes, groups, percent).join(hubs, ["a", "b"], "left_anti"), "other-pairs")
    rest = _links(scratch, docs, profiles, others, percent, "other-links")
    groups = connected_components(scratch, links.unionByName(rest), "groups")

    found = (classes.join(groups, F.col("first_id") == F.col("node"), "left")
             .select(*same, F.coalesce("component", "first_id").alias("component")))
    return (profiles.join(found, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def first_of_each_group(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of similar documents."""
    return without(docs, similar_groups(docs, percent).where("doc_id <> component_id"), "ngram_join")


def _pairs_with_hubs(scratch: Scratch, shared: DataFrame) -> DataFrame:
    """Each document with the first and with the most central document of every prefix shingle it shares."""
    common = scratch.write(shared.groupBy("doc_id").agg(F.count("*").alias("common")), "common")
    hubs = scratch.write(shared.join(common, "doc_id").groupBy("gram").agg(F.max(F.struct("common", "doc_id")).alias("hub")), "hubs")
    met = shared.join(hubs, "gram").select("doc_id", F.explode(F.array("low", "hub.doc_id")).alias("other"))
    return (met.where("doc_id <> other")
            .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct())


def _telling_shingles(labelled: DataFrame) -> DataFrame:
    """Prefix shingles that different groups share, but only the earliest of those that the same documents hold.

    A pair is judged by its first common shingle, and no shingle of the same documents can come before that one.
    """
    holders = [F.bit_xor(F.xxhash64("doc_id", F.lit(salt))).alias(f"holders_{salt}") for salt in (1, 2)]
    per_gram = labelled.groupBy("gram").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"), *holders, F.min_by("pos", "doc_id").alias("at"))
    return (per_gram.where("x < y").groupBy("n", "holders_1", "holders_2")
            .agg(F.min(F.struct("at", "gram")).alias("first")).select("first.gram"))


def _pairs_between(scratch: Scratch, shared: DataFrame, sizes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs in different groups that share a prefix shingle and pass the length, positional and suffix filters."""
    labelled = (shared.drop("low").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .withColumn("component", F.coalesce("component", "doc_id")))
    telling = scratch.write(_telling_shingles(labelled), "telling")
    open_rows = scratch.write(labelled.join(telling, "gram", "left_semi").join(sizes, "doc_id"), "open")
    # at a pair's first common shingle, all that it shares still lies ahead
    ahead = F.least(F.col("n_shingles_a") - F.col("pos_a"), F.col("n_shingles_b") - F.col("pos_b"))
    return (_side(open_rows, "a", "gram").join(_side(open_rows, "b", "gram"), "gram")
            .where("a < b and component_a <> component_b")
            .where((100 + percent) * ahead >= percent * (F.col("n_shingles_a") + F.col("n_shingles_b")))
            .where(_may_link(percent))
            .select("a", "b").distinct())
