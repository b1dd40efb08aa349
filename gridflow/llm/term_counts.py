"""Counts of terms per group of documents, packed by length and sorted as numbers.

A term is a run of letters: A-Z in lower case, a-z and every character outside ASCII. Terms of up to 8 bytes
become one unsigned 64-bit word and those of up to 16 bytes two, the first byte the highest, so that
numbers sort like texts. They are radix-sorted, 16 bits at a time, and runs of equal ones are counted. Longer
terms wait in buckets of their own, one for each power of two of bytes, and are sorted as byte strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gridflow.llm.words import LETTERS, find_words, text_chunks

WORD = 8
#: Counted runs that a task holds before it hands them on.
HELD_RUNS = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: The bits of a word that a term of 0 to 8 bytes fills.
_FILLED = np.array([(1 << 64) - (1 << 8 * (WORD - n)) for n in range(WORD + 1)], np.uint64)


def radix_order(columns: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by unsigned integer ``columns``, the last one first in rank.

    Digits of 16 bits are sorted from the lowest up; one that no two rows differ in is skipped.
    """
    order = np.arange(len(columns[0]))
    for column in columns:
        for shift in range(0, 8 * column.itemsize, 16):
            digit = (column >> column.dtype.type(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _words_at(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The first up to 8 bytes of each range as a number; ``data`` has 8 bytes to spare at its end."""
    sliding = np.ndarray(len(data) - WORD + 1, ">u8", data, strides=(1,))
    return sliding[starts].astype(np.uint64) & _FILLED[np.clip(lengths, 0, WORD)]


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a sorted row differs from the one before."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


class _Bucket:
    """Terms of one length class: rows of (term, group) with occurrences and documents."""

    def __init__(self, width: int):
        self.width = width
        self.parts: list[tuple[np.ndarray, ...]] = []

    def _ordered(self, terms: list[np.ndarray], *minor: np.ndarray) -> np.ndarray:
        if self.width <= 2 * WORD:
            return radix_order([*minor, *reversed(terms)])
        order = radix_order(list(minor))
        return order[np.argsort(terms[0][order], kind="stable")]

    def add(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, doc: np.ndarray, group: np.ndarray) -> None:
        """Counts the terms at ``starts``: first per document, then per group."""
        if self.width <= 2 * WORD:
            terms = [_words_at(data, starts + k, lengths - k) for k in range(0, self.width, WORD)]
        else:
            cells = np.zeros((len(starts), self.width), np.uint8)
            for cell, start, length in zip(cells, starts.tolist(), lengths.tolist()):
                cell[:length] = data[start:start + length]
            terms = [cells.view(f"S{self.width}").ravel()]
        order = self._ordered(terms, doc)
        terms, doc = [t[order] for t in terms], doc[order]
        first = _run_starts(*terms, doc)
        self.parts.append((*(t[first] for t in terms), group[doc[first]],
                           np.diff(np.append(first, len(doc))), np.ones(len(first), np.int64)))
        if len(self) > 2 * len(self.parts[0][0]):  # so that each row is merged few times
            self.merge()

    def __len__(self) -> int:
        return sum(len(part[0]) for part in self.parts)

    def merge(self) -> None:
        *terms, group, count, docs = (np.concatenate(column) for column in zip(*self.parts))
        order = self._ordered(terms, group)
        terms, group = [t[order] for t in terms], group[order]
        first = _run_starts(*terms, group)
        self.parts = [(*(t[first] for t in terms), group[first],
                       np.add.reduceat(count[order], first), np.add.reduceat(docs[order], first))]

    def rows(self) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """(term, group, occurrences, documents); terms hold no zero byte, so the padding drops out."""
        self.merge()
        *terms, group, count, docs = self.parts[0]
        if self.width <= 2 * WORD:
            cells = np.stack(terms, axis=1).astype(">u8").view(np.uint8).reshape(len(group), -1)
        else:
            cells = terms[0].view(np.uint8).reshape(len(group), -1)
        filled = cells != 0
        offsets = np.concatenate(([0], np.cumsum(filled.sum(axis=1)))).astype(np.int64)
        text = pa.Array.from_buffers(pa.large_string(), len(group), [None, pa.py_buffer(offsets), pa.py_buffer(cells[filled])])
        return text.cast(pa.string()), group, count, docs


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, occurrences, documents) of the documents (lang, source, text) of one task.

    A group's term may come in several rows, one for each time that the task hands its counts on.
    """
    groups: dict[tuple[str, str], int] = {}
    buckets: dict[int, _Bucket] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        names = list(groups)
        for bucket in buckets.values():
            terms, group, count, docs = bucket.rows()
            lang, source = (pa.array([name[k] for name in names], pa.string()).take(pa.array(group)) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([lang, source, terms, pa.array(count), pa.array(docs)],
                                             names=["lang", "source", "term", "occurrences", "documents"])
        buckets.clear()
        groups.clear()

    for batch in batches:
        keys = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
        for row, data, offsets in text_chunks(batch.column("text")):
            starts, ends = find_words(data, offsets, LETTERS)
            if not len(starts):
                continue
            group = np.array([groups.setdefault(key, len(groups)) for key in keys[row:row + len(offsets) - 1]], np.uint32)
            doc = (np.searchsorted(offsets, starts, "right") - 1).astype(np.uint16)
            data = np.concatenate((_LOWER[data], np.zeros(2 * WORD, np.uint8)))
            lengths = ends - starts
            widths = np.maximum(WORD, 1 << np.ceil(np.log2(lengths)).astype(np.int64))
            for width in np.unique(widths).tolist():
                at = np.flatnonzero(widths == width)
                buckets.setdefault(width, _Bucket(width)).add(data, starts[at], lengths[at], doc[at], group)
            if sum(map(len, buckets.values())) > HELD_RUNS:
                yield from flush()
    yield from flush()
