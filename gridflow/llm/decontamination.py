"""Find benchmark items inside documents by size-partitioned MinHash containment search.

An item lies in a document when at least ``percent`` of its distinct five-word shingles do, words
being runs of letters or digits without regard to the case of A-Z. Items are far shorter than
documents, so the search estimates containment, not similarity: an item is indexed under the
smallest of its shingles by several hash functions, and a document becomes a candidate when it holds
one of them. An item with a share ``c`` of its shingles in a document escapes all ``HASHES`` with a
probability of (1 - c) to that power, below 1e-11 at 0.8. Items are partitioned by size, and a document is only
looked up in the partitions whose items it is long enough to hold.

Every candidate is then verified exactly: its shingles meet the items' shingles in a plain join, and the
distinct matches are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm.corpus import Scratch, releasing, summed_counts, without
from gridflow.llm.words import LETTERS, SHINGLE_WORDS, distinct_by_doc, mix, offsets_of, shingles, words

PERCENT = 80
HASHES = 16
#: Item sizes from a power of two up to the next share a partition.
SIZE_CLASSES = 24
#: Bits of the lookup tables that go to every task, for each size partition and for all shingles.
INDEX_SLOTS = 1 << 17
SHINGLE_SLOTS = 1 << 22

ALPHANUMERIC = LETTERS.copy()
ALPHANUMERIC[48:58] = True


def _size_class(n: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(n, 1)).astype(np.int64), SIZE_CLASSES - 1)


def _slots(grams: np.ndarray, slots: int) -> np.ndarray:
    return (mix(grams) % np.uint64(slots)).astype(np.int64)


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item_id, gram, size, signature): an item's distinct shingles, and which of them its MinHash signature holds."""
    for batch in batches:
        for chunk in words(batch.column("text"), ALPHANUMERIC):
            doc, grams = distinct_by_doc(*shingles(chunk))
            keep = chunk.per_doc()[doc] >= SHINGLE_WORDS
            doc, grams = doc[keep], grams[keep]
            size = np.bincount(doc, minlength=chunk.docs)
            signature = np.zeros(len(grams), bool)
            for k in range(HASHES if len(grams) else 0):
                order = np.lexsort((mix(grams + np.uint64(k * 0x9E3779B97F4A7C15 % (1 << 64))), doc))
                signature[order[offsets_of(doc, chunk.docs)[:-1][size > 0]]] = True
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(doc + chunk.first_row)), pa.array(grams.view(np.int64)),
                 pa.array(size[doc]), pa.array(signature)],
                names=["item_id", "gram", "size", "signature"])


def _lookup_tables(items: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Which hash slots hold a signature shingle, per size partition, and which hold any item shingle."""
    index = SIZE_CLASSES * INDEX_SLOTS

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(index + SHINGLE_SLOTS, np.uint8)  # marks, not counts
        for batch in batches:
            grams = np.asarray(batch.column("gram")).view(np.uint64)
            chosen = np.asarray(batch.column("signature").cast(pa.int8())) > 0
            part = _size_class(np.asarray(batch.column("size")))
            total[(part * INDEX_SLOTS + _slots(grams, INDEX_SLOTS))[chosen]] = 1
            total[index + _slots(grams, SHINGLE_SLOTS)] = 1
        return total

    found = summed_counts(items, count, index + SHINGLE_SLOTS) > 0
    return found[:index].reshape(SIZE_CLASSES, INDEX_SLOTS), found[index:]


def _candidates(tables, percent: int):
    """The shingles of candidate documents that may belong to an item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, members = tables.value
        used = [k for k in range(SIZE_CLASSES) if index[k].any()]
        for batch in batches:
            for chunk in words(batch.column("text"), ALPHANUMERIC):
                doc, grams = distinct_by_doc(*shingles(chunk))
                size = np.bincount(doc, minlength=chunk.docs)[doc]
                slot = _slots(grams, INDEX_SLOTS)
                hit = np.zeros(len(grams), bool)
                for k in used:
                    hit |= index[k][slot] & (100 * size >= percent * (1 << k))
                candidate = np.zeros(chunk.docs, bool)
                candidate[doc[hit]] = True
                keep = np.flatnonzero(candidate[doc] & members[_slots(grams, SHINGLE_SLOTS)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(doc[keep] + chunk.first_row)), pa.array(grams[keep].view(np.int64))],
                    names=["doc_id", "gram"])

    return run


def contained_items(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, item_id, shared, size) of every ``benchmark`` item (item_id, text) inside a document (doc_id, text).

    ``size`` counts the item's distinct shingles and ``shared`` those in the document. Items with fewer
    than five words are too common to tell a leak and match nothing, as do NULL and empty texts. Rows
    without an id are left out; rows that repeat an id count as one text. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = Scratch(docs.sparkSession, "decontamination").write(
        items.where("item_id is not null").dropDuplicates(["item_id"])
        .mapInArrow(_item_shingles, "item_id long, gram long, size long, signature boolean"), "items")
    tables = docs.sparkSession.sparkContext.broadcast(_lookup_tables(items))
    found = docs.where("doc_id is not null").mapInArrow(releasing(_candidates(tables, percent)), "doc_id long, gram long").distinct()
    return (found.join(items.drop("signature"), "gram")
            .groupBy("doc_id", "item_id").agg(F.count("*").alias("shared"), F.first("size").alias("size"))
            .where(100 * F.col("shared") >= percent * F.col("size")))


def clean_documents(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without a doc_id stay."""
    return without(docs, contained_items(docs, benchmark, percent), "decontamination")
