"""Toxicity classifier by non-negative positive-unlabelled learning.

Only confirmed toxic documents serve as labelled examples; everything else is unlabelled, toxic or not. The
risk of calling unlabelled text clean is corrected for the toxic share it holds, the class prior, and kept
from going below zero, so the classifier cannot gain by memorising the positives.

Documents are sets of hashed words. Training takes a bounded sample; scoring covers every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm.corpus import fold
from gridflow.llm.words import LETTERS, distinct_by_doc, list_column, offsets_of, words

FEATURES = 1 << 20
#: Bounds of the training sample, in documents.
MAX_POSITIVE = 4000
MAX_UNLABELLED = 12000
#: A word is only used if it occurs in this many standard deviations more toxic documents than chance explains.
MIN_EXCESS = 4.0
STEPS = 400
RATE = 0.1
SHRINK = 1e-4


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, int, np.ndarray, np.ndarray]]:
    """Per chunk: batch, first row, documents, and (document, feature) of each distinct word."""
    for batch in batches:
        for chunk in words(batch.column("text"), LETTERS):
            doc, word = distinct_by_doc(chunk.doc, chunk.hashes)
            yield batch, chunk.first_row, chunk.docs, doc, (word % np.uint64(FEATURES)).astype(np.int64)


def _sets_as_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, row, docs, doc, feature in _word_sets(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column("positive").slice(row, docs), batch.column("unlabelled").slice(row, docs),
             list_column(feature.astype(np.int32), offsets_of(doc, docs))],
            names=["positive", "unlabelled", "features"])


def fit(doc: np.ndarray, feature: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray,
        prior: float) -> tuple[np.ndarray, float]:
    """Word weights and bias that minimise the non-negative risk over documents given as (doc, feature) pairs.

    A confirmed toxic document may also be part of the unlabelled sample, which stands for all text.
    """
    prior = min(max(prior, 1e-3), 0.5)
    n_positive, n_rest = max(int(positive.sum()), 1), max(int(unlabelled.sum()), 1)
    inside = np.bincount(feature[positive[doc]], minlength=FEATURES)
    outside = np.bincount(feature[unlabelled[doc]], minlength=FEATURES)
    chance = n_positive * (outside + 1) / n_rest
    used = np.flatnonzero((inside >= 3) & (inside - chance >= MIN_EXCESS * np.sqrt(chance)))
    column = np.full(FEATURES, -1)
    column[used] = np.arange(len(used))
    keep = column[feature] >= 0
    doc, feature = doc[keep], column[feature[keep]]

    value, slope = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    value[-1] = np.log(prior / (1 - prior))
    spread = np.zeros(len(used) + 1)
    for step in range(1, STEPS + 1):
        score = np.bincount(doc, value[feature], len(positive)) + value[-1]
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        clean_loss = np.logaddexp(0, score)
        corrected = (clean_loss @ unlabelled) / n_rest - prior * (clean_loss @ positive) / n_positive
        # gradient of the risk by document; where the corrected clean risk is negative, only that part is undone
        clean = chance * (unlabelled / n_rest - prior * positive / n_positive)
        pull = clean + prior * positive * (chance - 1) / n_positive if corrected >= 0 else -clean
        gradient = np.append(np.bincount(feature, pull[doc], len(used)), pull.sum())
        gradient[:-1] += SHRINK * prior * value[:-1]
        slope = 0.9 * slope + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        value -= RATE * (slope / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(FEATURES, np.float32)
    weights[used] = value[:-1]
    return weights, float(value[-1])


def train_classifier(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fits the classifier on ``docs`` (doc_id, text) and the toxic rows of ``labels`` (doc_id, toxic).

    The sample holds at most about ``MAX_POSITIVE`` toxic and ``MAX_UNLABELLED`` other documents, drawn by a hash
    of their doc_id over the whole table.
    """
    drawn = lambda salt: F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1 << 30)) / float(1 << 30)
    labels = labels.where("toxic is not null and doc_id is not null")
    tally = labels.agg(F.sum((F.col("toxic") == 1).cast("int")).alias("toxic"), F.count("*").alias("n")).first()
    if not tally["toxic"]:
        return np.zeros(FEATURES, np.float32), -5.0
    confirmed = (labels.where("toxic = 1").where(drawn(1) < MAX_POSITIVE / tally["toxic"])
                 .select("doc_id", F.lit(True).alias("positive")).distinct())
    sample = (docs.join(F.broadcast(confirmed), "doc_id", "left")
              .select("text", F.coalesce("positive", F.lit(False)).alias("positive"),
                      (drawn(2) < MAX_UNLABELLED / max(docs.count(), 1)).alias("unlabelled"))
              .where("positive or unlabelled")
              .mapInArrow(_sets_as_rows, "positive boolean, unlabelled boolean, features array<int>").toArrow())
    features = sample["features"].combine_chunks()
    size = np.diff(np.asarray(features.offsets))
    return fit(np.repeat(np.arange(len(features)), size), np.asarray(features.flatten()).astype(np.int64),
               np.asarray(sample["positive"]).astype(bool), np.asarray(sample["unlabelled"]).astype(bool), tally["toxic"] / tally["n"])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs`` (doc_id, text).

    Learns only from ``labels`` (doc_id, toxic) outside the ``held_out`` fold. NULL and empty texts get the score
    of a text without telling words. Without a toxic label everything scores near 0. Other columns are not read.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), (fold(F.col("doc_id")) == 0).alias("held_out"))
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(fold(F.col("doc_id")) != 0)
    model = docs.sparkSession.sparkContext.broadcast(train_classifier(docs.where("not held_out"), labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model.value
        for batch, row, n, doc, feature in _word_sets(batches):
            score = 1 / (1 + np.exp(-np.clip(np.bincount(doc, weights[feature], n) + bias, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, n), batch.column("held_out").slice(row, n), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, held_out boolean, score double, predicted int")
