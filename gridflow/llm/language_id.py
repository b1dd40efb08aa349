"""Language identification with segmentation-marginalised unigram models.

Each language has a probability for every piece of a fixed public vocabulary. A word's likelihood is the
sum over all ways to split it into pieces, found by the forward algorithm; a text's is the product over its
words. Words are runs of letters with A-Z lower-cased, so a text's case, digits and marks do not count.

The pieces form a byte trie. Distinct words of a chunk are scored once, all of them side by side.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.llm.corpus import fold, releasing, without
from gridflow.llm.words import LETTERS, find_words, hash_ranges, text_chunks

#: Longer pieces of the vocabulary are not used.
PIECE_BYTES = 8
#: Longer words are cut into stretches of this many bytes, which no piece crosses.
WORD_BYTES = 32
#: How many distinct texts per language train its model, at most.
SAMPLE_DOCS = 400
ROUNDS = 4
#: Share of probability spread evenly over all pieces, so that every text has a likelihood in every language.
FLOOR = 0.02

#: Letters as the trie's alphabet: a-z, then the bytes of other characters; A-Z count as a-z.
_LETTER = np.zeros(256, np.int64)
_LETTER[97:123] = _LETTER[65:91] = np.arange(26)
_LETTER[128:] = np.arange(26, 154)
_ALPHABET = 154


@dataclass
class Trie:
    """``step[node, letter]`` is the next node or 0; node 0 is the root."""

    step: np.ndarray
    is_piece: np.ndarray


def load_pieces(path: str) -> list[bytes]:
    """Distinct pieces of letters in a rank file, case and leading space removed, with every single byte."""
    pieces = {bytes([b]) for b in np.flatnonzero(LETTERS) if not 65 <= b < 91}
    with open(path, "rb") as lines:
        for line in lines:
            piece = base64.b64decode(line.split()[0]).removeprefix(b" ").lower()
            if 0 < len(piece) <= PIECE_BYTES and LETTERS[np.frombuffer(piece, np.uint8)].all():
                pieces.add(piece)
    return sorted(pieces)


def build_trie(pieces: list[bytes]) -> Trie:
    nodes: dict[bytes, int] = {b"": 0}
    for piece in pieces:
        for end in range(1, len(piece) + 1):
            nodes.setdefault(piece[:end], len(nodes))
    step = np.zeros((len(nodes), _ALPHABET), np.int32)
    for text, node in nodes.items():
        if text:
            step[nodes[text[:-1]], _LETTER[text[-1]]] = node
    is_piece = np.zeros(len(nodes), bool)
    is_piece[[nodes[p] for p in pieces]] = True
    return Trie(step, is_piece)


def _arcs(trie: Trie, letters: np.ndarray, first: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every piece inside the words, as (word, start slot, node) arrays, grouped by start and length.

    Word ``w`` has the slots ``first[w] + w`` to ``first[w] + w + size[w]``, one for each position between letters.
    Words come longest first, so those that reach a position are a prefix of them.
    """
    base = first + np.arange(len(first))
    for start in range(int(size.max()) if len(size) else 0):
        live = np.arange(int(np.searchsorted(-size, -start, "left")))
        node = np.zeros(len(live), np.int32)
        for length in range(1, PIECE_BYTES + 1):
            keep = size[live] >= start + length
            live, node = live[keep], node[keep]
            node = trie.step[node, letters[first[live] + start + length - 1]]
            keep = node > 0
            live, node = live[keep], node[keep]
            if not len(live):
                break
            whole = trie.is_piece[node]
            yield base[live[whole]] + start, base[live[whole]] + start + length, node[whole]


def _word_slots(data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Letters of the words back to back, longest word first, with their order."""
    size = ends - starts
    order = np.argsort(-size, kind="stable")
    size = size[order]
    first = np.cumsum(size) - size
    letters = _LETTER[data[np.repeat(starts[order] - first, size) + np.arange(int(size.sum()))]]
    return order, letters, first, size


def forward(trie: Trie, probability: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log-likelihood of each word (rows) in each language (columns), over all segmentations."""
    order, letters, first, size = _word_slots(data, starts, ends)
    base = first + np.arange(len(first))
    mass = np.zeros((len(letters) + len(first), probability.shape[1]))
    mass[base] = 1
    for begin, end, node in _arcs(trie, letters, first, size):
        mass[end] += mass[begin] * probability[node]
    out = np.empty((len(first), probability.shape[1]))
    out[order] = np.log(mass[base + size])
    return out


def _split_long(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ranges cut into stretches of ``WORD_BYTES``, and the word each belongs to."""
    parts = -(-(ends - starts) // WORD_BYTES)
    word = np.repeat(np.arange(len(starts)), parts)
    begin = starts[word] + WORD_BYTES * (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts))
    return begin, np.minimum(begin + WORD_BYTES, ends[word]), word


def _distinct_words(data: np.ndarray, offsets: np.ndarray):
    """Ranges of a chunk's distinct word stretches, which one each stretch is, and its document."""
    starts, ends, word = _split_long(*find_words(data, offsets, LETTERS))
    doc = np.searchsorted(offsets, starts, "right") - 1
    _, at, which = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
    return starts[at], ends[at], which, doc


def fit_pieces(trie: Trie, texts: pa.Array, times: np.ndarray) -> np.ndarray:
    """Piece probabilities of one language by expectation maximisation over all segmentations of its words.

    ``times`` tells how often each text counts.
    """
    chunks = []
    for row, data, offsets in text_chunks(texts):
        starts, ends, which, doc = _distinct_words(data, offsets)
        order, letters, first, size = _word_slots(data, starts, ends)
        chunks.append((letters, first, size, np.bincount(which, times[row + doc], len(starts))[order]))
    even = trie.is_piece / trie.is_piece.sum()
    probability = even.copy()
    for _ in range(ROUNDS):
        expected = np.zeros(len(even))
        for letters, first, size, times in chunks:
            base = first + np.arange(len(first))
            arcs = list(_arcs(trie, letters, first, size))
            ahead, behind = np.zeros((2, len(letters) + len(first)))
            ahead[base] = behind[base + size] = 1
            for begin, end, node in arcs:
                ahead[end] += ahead[begin] * probability[node]
            for begin, end, node in reversed(arcs):
                behind[begin] += behind[end] * probability[node]
            weight = np.repeat(times / ahead[base + size], size + 1)
            for begin, end, node in arcs:
                expected += np.bincount(node, ahead[begin] * probability[node] * behind[end] * weight[begin], len(even))
        if not expected.sum():
            return even
        probability = (1 - FLOOR) * expected / expected.sum() + FLOOR * even
    return probability


def train_languages(docs: DataFrame, trie: Trie, sample: int = SAMPLE_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages of ``docs`` (text, lang) and their piece probabilities, from up to ``sample`` whole texts each.

    Distinct texts are drawn by hash and count as often as they occur, so every language has at least one and a text
    with very many copies reaches the driver once.
    """
    known = (docs.where("lang is not null and length(text) > 0")
             .select("lang", "text", F.xxhash64("text", F.lit(1)).alias("draw")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    drawn = (known.groupBy("lang", "draw").agg(F.count("*").alias("times"))
             .withColumn("place", place).where(F.col("place") <= sample).drop("place"))
    chosen = (known.join(F.broadcast(drawn), ["lang", "draw"])  # at most ``sample`` short rows a language
              .groupBy("lang", "draw", "times").agg(F.first("text").alias("text")).toArrow())
    languages = sorted(set(chosen["lang"].to_pylist()))
    if not languages:
        return [], np.zeros((len(trie.is_piece), 0))
    of = {name: chosen.filter(pc.equal(chosen["lang"], name)).sort_by("draw") for name in languages}
    return languages, np.stack([fit_pieces(trie, t["text"], np.asarray(t["times"], np.float64)) for t in of.values()], axis=1)


def identify_languages(docs: DataFrame, vocabulary: str, sample: int = SAMPLE_DOCS) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every row of ``docs`` (doc_id, text, lang).

    Models learn only from the four folds that are not ``held_out``. ``score`` is the prediction's share of the
    likelihood over all languages. NULL and empty texts, and texts without any letter, are ``und`` with score
    0, as is everything when no document names a language. Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"),
                       (fold(F.col("doc_id")) == 0).alias("held_out"))
    trie = build_trie(load_pieces(vocabulary))
    languages, probability = train_languages(docs.where("not held_out"), trie, sample)
    model = spark.sparkContext.broadcast((trie, probability))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, probability = model.value
        for batch in batches:
            best, score = np.full(batch.num_rows, len(languages)), np.zeros(batch.num_rows)
            for row, data, offsets in text_chunks(batch.column("text")) if languages else ():
                starts, ends, which, doc = _distinct_words(data, offsets)
                likely = forward(trie, probability, data, starts, ends)
                docs_here = len(offsets) - 1
                total = np.stack([np.bincount(doc, likely[which, k], docs_here) for k in range(len(languages))], axis=1)
                share = np.exp(total - total.max(axis=1, keepdims=True))
                plain = np.concatenate(([0], np.cumsum(LETTERS[data] & (data < 128))))
                lettered = plain[offsets[1:]] > plain[offsets[:-1]]
                for k in np.flatnonzero(~lettered & (np.bincount(doc, minlength=docs_here) > 0)):
                    text = data[offsets[k]:offsets[k + 1]].tobytes().decode("utf-8", "replace")
                    lettered[k] = any(map(str.isalpha, text))
                best[row:row + docs_here] = np.where(lettered, total.argmax(axis=1), len(languages))
                score[row:row + docs_here] = np.where(lettered, 1 / share.sum(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array([*languages, "und"], pa.string()).take(pa.array(best)), pa.array(score)],
                names=["doc_id", "held_out", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.drop("lang").mapInArrow(releasing(run), f"doc_id {kind}, held_out boolean, lang_pred string, score double")


def documents_with_language(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` without the documents in which no language can be told."""
    return without(docs, identify_languages(docs, vocabulary).where("lang_pred = 'und'"), "language_id")
