"""Vectorised words and word shingles over Arrow text columns.

Texts are read as UTF-8 bytes straight from the Arrow buffers, so a task never
makes one Python object per word. A word is a maximal run of bytes that are not
ASCII white space, with A-Z lower-cased; every step takes whole texts. Work goes
in chunks of documents of about ``CHUNK_BYTES``; only a single longer text makes
a chunk larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
CHUNK_DOCS = 2048
#: A shingle id keeps the upper 53 bits of its hash; the other 11 number a chunk's documents.
GRAM_BITS = 53
SHINGLE_WORDS = 5

#: Base of the word hashes, and its inverse modulo 2 to the 64.
_BASE = 0x9E3779B97F4A7C55
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Powers are products of one below this step and one of its multiples, so that no worker holds a table as long as its texts.
_STEP = 1 << 12


def _powers(base: int, n: int) -> np.ndarray:
    """The powers of ``base`` from 0 to ``n`` - 1, modulo 2 to the 64."""
    table = np.full(n, base, np.uint64)
    table[:1] = 1
    return np.multiply.accumulate(table, out=table)


_LOW, _LOW_INVERSE = _powers(_BASE, _STEP), _powers(_INVERSE, _STEP)

#: What a byte adds to a hash: with and without regard to the case of A-Z.
EXACT = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED = EXACT.copy()
FOLDED[65:91] = FOLDED[97:123]
_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

#: Byte classes: what belongs to a word.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: ASCII letters and every byte of a non-ASCII character.
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective finaliser that spreads every input bit over the whole word."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@dataclass
class Words:
    """Words of a chunk in reading order: byte ranges in ``data``, document numbers and hashes."""

    first_row: int
    docs: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    hashes: np.ndarray

    def per_doc(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.docs)


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, text offsets) of each chunk of about ``size`` bytes of a string column; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(max(end, row + 1), row + CHUNK_DOCS, len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE, cuts: np.ndarray | None = None):
    """Byte ranges of the words of a chunk; no word crosses from one text into the next.

    ``cuts`` marks bytes before which a word ends even without a byte outside of words.
    """
    member = inside[data]
    opens = member.copy()
    opens[1:] &= ~member[:-1] if cuts is None else ~member[:-1] | cuts[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = member[edges]
    closes = member.copy()
    closes[:-1] &= ~member[1:] if cuts is None else ~member[1:] | cuts[1:]
    closes[edges - 1] = member[edges - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = FOLDED) -> np.ndarray:
    """64-bit hashes of byte ranges from one running sum; by default blind to the case of A-Z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    steps = -(-len(data) // _STEP)
    sums = np.zeros(steps * _STEP + 1, np.uint64)
    np.take(codes, data, out=sums[1:len(data) + 1], mode="clip")
    terms = sums[1:].reshape(steps, _STEP)
    terms *= _LOW
    terms *= _powers(pow(_BASE, _STEP, 1 << 64), steps)[:, None]
    np.add.accumulate(sums, out=sums)
    inverse = _LOW_INVERSE[starts % _STEP] * _powers(pow(_INVERSE, _STEP, 1 << 64), steps)[starts // _STEP]
    return mix((sums[ends] - sums[starts]) * inverse)


def words(column: pa.Array, inside: np.ndarray = NOT_SPACE) -> Iterator[Words]:
    for row, data, offsets in text_chunks(column):
        starts, ends = find_words(data, offsets, inside)
        doc = np.searchsorted(offsets, starts, "right") - 1
        yield Words(row, len(offsets) - 1, data, starts, ends, doc, hash_ranges(data, starts, ends))


def shingles(chunk: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(document number, shingle hash) of every ``size`` consecutive words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    n = len(chunk.hashes)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    full = np.ones(n, bool)
    for k in range(size):
        end = max(n - k, 0)
        same = chunk.doc[k:] == chunk.doc[:end]
        total[:end] += np.where(same, chunk.hashes[k:] * _FACTORS[k], np.uint64(0))
        if k == size - 1:
            full[:end] = same
            full[end:] = False
    first = np.ones(n, bool)
    first[1:] = chunk.doc[1:] != chunk.doc[:-1]
    keep = full | first & (chunk.per_doc()[chunk.doc] < size)
    return chunk.doc[keep], mix(total[keep])


def distinct_by_doc(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document number, 53-bit id) pairs, sorted by document, then id."""
    key = np.sort((doc.astype(np.uint64) << np.uint64(GRAM_BITS)) | (hashes >> np.uint64(64 - GRAM_BITS)))
    if len(key):
        key = key[np.concatenate(([True], key[1:] != key[:-1]))]
    return (key >> np.uint64(GRAM_BITS)).astype(np.int64), key & np.uint64((1 << GRAM_BITS) - 1)


def offsets_of(doc: np.ndarray, docs: int) -> np.ndarray:
    """Where each document's entries begin in arrays sorted by document number."""
    return np.searchsorted(doc, np.arange(docs + 1))


def list_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and list boundaries, without copying row by row."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow binary column holding each slice of ``values`` as little-endian bytes."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
