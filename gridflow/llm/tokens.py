"""Token ids of whole texts with a public tokenizer, one task's words encoded once each."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gridflow.llm.corpus import kept
from gridflow.llm.words import EXACT, FOLDED, Words, find_words, hash_ranges, text_chunks

_SLOTS = 1 << 20
_POOL = 1 << 22
_BATCH = 1 << 12
_CHUNK_BYTES = 1 << 18

#: ASCII letters, digits and marks. The tokenizer splits between them and at every digit; an apostrophe
#: or a non-ASCII character next to a byte leaves the split to the tokenizer.
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = 3
_KIND[48:58] = 2
_KIND[65:91] = _KIND[97:123] = 1
_KIND[39] = 0
#: UTF-8 bytes from U+00C0 to U+024F that are no letter, or one that takes a mark of its own in lower case: × ÷ İ.
_NOT_LATIN = np.array([0xC397, 0xC3B7, 0xC4B0], np.uint16)


def _pieces(column: pa.Array) -> Iterator[Words]:
    """Stretches of text that the tokenizer encodes independently of their neighbours.

    The tokenizer lower-cases, so A-Z does not count. Where a text may spell out a special token, words stay
    whole and exact.
    """
    for row, data, offsets in text_chunks(column, _CHUNK_BYTES):
        special = b"<|" in data.tobytes()
        cuts = None
        if not special:
            kind = _KIND[data]
            cuts = np.zeros(len(data), bool)
            cuts[1:] = (kind[1:] > 0) & (kind[:-1] > 0) & ((kind[1:] != kind[:-1]) | (kind[1:] == 2))
        starts, ends = find_words(data, offsets, cuts=cuts)
        doc = np.searchsorted(offsets, starts, "right") - 1
        yield Words(row, len(offsets) - 1, data, starts, ends, doc,
                    hash_ranges(data, starts, ends, EXACT if special else FOLDED))


@dataclass
class TokenChunk:
    """Token ids of a chunk of documents, each closed by the end id, and how many each has."""

    first_row: int
    docs: int
    ids: np.ndarray
    per_doc: np.ndarray


class WordEncoder:
    """Encodes texts piece by piece with a tokenizer that lower-cases and splits at white space.

    The ids of recent pieces stay in a direct-mapped table of a fixed size; only pieces that are not
    in it go through the tokenizer.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.word_end[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(_SLOTS, np.uint64)
        self.begin = np.zeros(_SLOTS, np.int32)
        self.count = np.zeros(_SLOTS, np.int32)
        self.pool = np.zeros(_POOL, np.uint32)
        self.used = 0

    def _one_by_one(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for k in range(0, len(texts), _BATCH):  # an encoding takes far more memory than its ids
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts[k:k + _BATCH], add_special_tokens=False)]
            yield np.array([len(x) for x in found]), np.fromiter((i for x in found for i in x), np.uint32)

    def _side_by_side(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """As ``_one_by_one`` for plain words, in half the time: each word of a joined text ends with an id for word ends."""
        for k in range(0, len(texts), _BATCH):
            batch = texts[k:k + _BATCH]
            (found,) = self.tokenizer.encode_batch_fast([" ".join(batch)], add_special_tokens=False)
            ids = np.array(found.ids, np.uint32)
            ends = np.flatnonzero(self.word_end[ids])
            if len(ends) == len(batch) and ends[-1] == len(ids) - 1:
                yield np.diff(ends, prepend=-1), ids
            else:
                yield from self._one_by_one(batch)

    def _encode_new(self, chunk: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kind = _KIND[chunk.data]
        pair = chunk.data[:-1].astype(np.uint16) << 8 | chunk.data[1:]
        latin = np.flatnonzero((pair >= 0xC380) & (pair < 0xCA00) & ~np.isin(pair, _NOT_LATIN))
        kind[latin] = kind[latin + 1] = 1
        mixed = kind == 0
        mixed[1:] |= (kind[1:] != kind[:-1]) | (kind[1:] == 2)
        # a plain word has one kind of bytes, accented Latin letters being letters; its first byte may differ from the byte before the word
        changes = np.concatenate(([0], np.cumsum(mixed)))
        plain = (kind[chunk.starts[at]] > 0) & (changes[chunk.ends[at]] == changes[chunk.starts[at] + 1])
        data = chunk.data.tobytes()
        order, found = [np.flatnonzero(plain), np.flatnonzero(~plain)], []
        for which, encode in zip(order, (self._side_by_side, self._one_by_one)):
            texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(chunk.starts[at[which]].tolist(), chunk.ends[at[which]].tolist())]
            found += encode(texts)
        count, begin = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        order, ids = np.concatenate(order), np.concatenate([i for _, i in found])
        count[order] = np.concatenate([c for c, _ in found])
        begin[order] = self.used + np.cumsum(count[order]) - count[order]
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate((self.pool[:self.used], np.zeros(max(_POOL, len(ids)), np.uint32)))
        self.pool[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        return begin, count

    def encode(self, column: pa.Array, end_id: int) -> Iterator[TokenChunk]:
        for chunk in _pieces(column):
            if self.used > _POOL:
                self._clear()
            slot = (chunk.hashes % np.uint64(_SLOTS)).astype(np.int64)
            begin, count = self.begin[slot], self.count[slot]
            missing = np.flatnonzero(self.keys[slot] != chunk.hashes)
            if len(missing):
                new, at, back = np.unique(chunk.hashes[missing], return_index=True, return_inverse=True)
                new_begin, new_count = self._encode_new(chunk, missing[at])
                begin[missing], count[missing] = new_begin[back], new_count[back]
                slot = (new % np.uint64(_SLOTS)).astype(np.int64)
                slot, last = np.unique(slot[::-1], return_index=True)
                last = len(new) - 1 - last
                self.keys[slot], self.begin[slot], self.count[slot] = new[last], new_begin[last], new_count[last]
            total = int(count.sum())
            within = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
            ids = np.full(total + chunk.docs, end_id, np.uint32)
            ids[np.arange(total) + np.repeat(chunk.doc, count)] = self.pool[np.repeat(begin, count) + within]
            per_doc = np.bincount(chunk.doc, weights=count, minlength=chunk.docs).astype(np.int64) + 1
            yield TokenChunk(chunk.first_row, chunk.docs, ids, per_doc)


def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task: filling its table anew takes longer than a task's texts."""
    return kept(path, lambda: WordEncoder(path))
