"""The exact check of candidate pairs of documents on their whole sets of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm.corpus import Scratch, releasing, short_batches, summed_counts
from gridflow.llm.words import distinct_by_doc, list_column, mix, offsets_of, shingles, words

#: Entries of the array that tells a scan which documents are in a pair.
MEMBER_SLOTS = 1 << 20


def _fetch_sets(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """(doc_id, grams) of the documents in ``pairs``, their shingle ids.

    A membership array of fixed size lets the scan skip most other documents; the joins that
    follow are exact.
    """

    def slot_of(ids: pa.Array) -> np.ndarray:
        ids = np.asarray(ids.fill_null(0)).astype(np.int64).view(np.uint64)
        return (mix(ids) % np.uint64(MEMBER_SLOTS)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(MEMBER_SLOTS, np.int64)
        for batch in batches:
            total[slot_of(batch.column("id"))] = 1
        return total

    wanted = summed_counts(pairs.select(F.explode(F.array("a", "b")).alias("id")), count, MEMBER_SLOTS) > 0
    member = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(member.value[slot_of(batch.column("doc_id"))]))
            for chunk in words(batch.column("text")):
                doc, grams = distinct_by_doc(*shingles(chunk))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(chunk.first_row, chunk.docs), list_column(grams.view(np.int64), offsets_of(doc, chunk.docs))],
                    names=["doc_id", "grams"])

    return docs.mapInArrow(releasing(run), "doc_id long, grams array<long>")


def linked_pairs(scratch: Scratch, docs: DataFrame, pairs: DataFrame, percent: int, name: str) -> DataFrame:
    """The ``pairs`` (a, b) of documents (doc_id, text) whose sets have a Jaccard similarity of ``percent`` / 100 or more."""
    with short_batches(docs.sparkSession):
        sets = scratch.write(_fetch_sets(docs, pairs), f"{name}-sets")
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("grams").alias(f"grams_{x}"))
    # compared row by row in the JVM: a batch of long documents' sets would not fit a Python worker
    shared, both = F.size(F.array_intersect("grams_a", "grams_b")), F.size("grams_a") + F.size("grams_b")
    links = scratch.write(pairs.join(side("b"), "b").join(side("a"), "a")
                          .where(100 * shared.cast("long") >= percent * (both - shared)).select("a", "b"), name)
    scratch.drop(f"{name}-sets")
    return links
