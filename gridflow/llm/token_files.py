"""Token ids of a corpus in compact files: canonical length-limited Huffman codes in independent blocks.

A token file is a folder with two Parquet tables. ``codebook`` holds the code length of every token id
that occurs, from its count in the whole corpus; canonical codes follow from the lengths. ``blocks``
holds the documents in ascending doc_id order or in the order they came in, about half a million ids
to a block:

    part, block    position of the block in the file
    doc_ids        documents of the block, in order
    n_tokens       how many ids each has, its end id included
    checkpoints    bit offset of every ``STEP``-th id in ``payload``
    payload        the codes, most significant bit first, padded with zero bytes

A block decodes by itself, all of its stretches between checkpoints side by side, one table lookup an id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflow.llm.corpus import Scratch, releasing, short_batches, summed_counts
from gridflow.llm.tokens import word_encoder
from gridflow.llm.words import binary_column, list_column

END_ID = 2
MAX_BITS = 16
STEP = 512
BLOCK_IDS = 1 << 19

_ENCODED = "part int, place long, doc_id long, ids binary"
_BLOCKS = ("part int, block long, doc_ids array<long>, n_tokens array<long>, checkpoints array<long>, payload binary")


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for the symbols with a count, 0 for the others.

    The limit rises where there are more symbols than it has codes for. Symbols are paired into packages,
    level by level; how far each level is used gives the lengths.
    """
    present = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(present) < 2:
        lengths[present] = 1
        return lengths
    present = present[np.argsort(counts[present], kind="stable")]
    weights = counts[present].astype(np.int64)
    row, levels = weights, [np.ones(len(weights), bool)]
    for _ in range(max(max_bits, int(len(present) - 1).bit_length()) - 1):
        packages = row[:len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        row = np.concatenate((weights, packages))
        order = np.argsort(row, kind="stable")
        levels.append(order < len(weights))
        row = row[order]
    taken, depth = 2 * len(present) - 2, np.zeros(len(present), np.int64)
    for single in reversed(levels):
        leaves = int(np.count_nonzero(single[:taken]))
        depth[:leaves] += 1
        taken = 2 * (taken - leaves)
    lengths[present] = depth
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Canonical codes: ascending by length, then by symbol."""
    codes = np.zeros(len(lengths), np.uint64)
    used = np.flatnonzero(lengths)
    if len(used):
        used = used[np.argsort(lengths[used], kind="stable")]
        widest = int(lengths.max())
        span = np.left_shift(1, widest - lengths[used])
        codes[used] = (np.cumsum(span) - span) >> (widest - lengths[used])
    return codes


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` as bytes, and the bit offset of every ``STEP``-th id."""
    size = lengths[ids]
    ends = np.cumsum(size)
    at = ends - size
    word, low = at >> 6, at & 63
    out = np.zeros((int(ends[-1]) >> 6) + 2 if len(ids) else 1, np.uint64)
    if len(ids):
        code, over = codes[ids], low + size - 64
        fits = np.where(over > 0, code >> np.maximum(over, 0).astype(np.uint64), code << np.maximum(-over, 0).astype(np.uint64))
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        out[word[first]] = np.bitwise_or.reduceat(fits, first)
        spilled = np.flatnonzero(over > 0)
        out[word[spilled] + 1] |= code[spilled] << (64 - over[spilled]).astype(np.uint64)
    return out.astype(">u8").tobytes(), at[::STEP]


def decoding_table(lengths: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Width of a lookup, and the symbol and code length for each value of so many bits."""
    widest = int(lengths.max()) if len(lengths) else 0
    used = np.flatnonzero(lengths)
    used = used[np.argsort(lengths[used], kind="stable")]
    symbol = np.repeat(used, np.left_shift(1, widest - lengths[used])).astype(np.uint32)
    symbol = np.concatenate((symbol, np.zeros((1 << widest) - len(symbol), np.uint32)))
    return widest, symbol, np.maximum(lengths[symbol], 1)


def unpack(payload: bytes, checkpoints: np.ndarray, n: int, table: tuple[int, np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``n`` ids of a block; its stretches between checkpoints are decoded side by side."""
    widest, symbol, size = table
    data = np.frombuffer(payload, np.uint8).astype(np.uint32)
    data = np.concatenate((data, np.zeros(4, np.uint32)))
    window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
    out = np.zeros((STEP, len(checkpoints)), np.uint32)
    at, last = np.array(checkpoints, np.int64), 8 * len(payload)
    for k in range(min(STEP, n)):
        value = (window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - widest)
        out[k] = symbol[value]
        at = np.minimum(at + size[value], last)
    return out.T.ravel()[:n]


def _encode(tokenizer: str, end_id: int, kind: np.dtype):
    """The token ids of each document and its place in the partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            for chunk in word_encoder(tokenizer).encode(batch.column("text"), end_id):
                part, ids = (batch.column(c).slice(chunk.first_row, chunk.docs) for c in ("part", "doc_id"))
                yield pa.RecordBatch.from_arrays(
                    [part, pa.array(np.arange(seen, seen + chunk.docs)), ids,
                     binary_column(chunk.ids.astype(kind), np.concatenate(([0], np.cumsum(chunk.per_doc))))],
                    names=["part", "place", "doc_id", "ids"])
                seen += chunk.docs

    return run


def _all_ids(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all documents of a batch in one array, and where each document begins."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1] // kind.itemsize
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[:len(data) // kind.itemsize * kind.itemsize].view(kind)[bounds[0]:bounds[-1]], bounds - bounds[0]


def token_counts(encoded: DataFrame, vocabulary: int, kind: np.dtype) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.bincount(_all_ids(batch.column("ids"), kind)[0], minlength=vocabulary)
        return total

    return summed_counts(encoded.select("ids"), count, vocabulary)


def _pack_blocks(book, kind: np.dtype):
    """Blocks of about ``BLOCK_IDS`` ids, each from one partition and named by the place of its first document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, bounds = _all_ids(batch.column("ids"), kind)
            part, place = np.asarray(batch.column("part")), np.asarray(batch.column("place"))
            turn = bounds[:-1] // BLOCK_IDS
            first = np.flatnonzero(np.concatenate(([True], (turn[1:] != turn[:-1]) | (part[1:] != part[:-1]))))
            for a, b in zip(first.tolist(), [*first[1:].tolist(), batch.num_rows]):
                payload, checkpoints = pack(ids[bounds[a]:bounds[b]], *book.value)
                whole = lambda x: list_column(np.asarray(x, np.int64), np.array([0, len(x)]))
                docs = pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), pa.concat_arrays([batch.column("doc_id").slice(a, b - a)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[a:a + 1]), pa.array(place[a:a + 1]), docs, whole(np.diff(bounds[a:b + 1])), whole(checkpoints), pa.array([payload], pa.binary())],
                    names=["part", "block", "doc_ids", "n_tokens", "checkpoints", "payload"])

    return run


def write_token_file(docs: DataFrame, scratch: Scratch, tokenizer: str, end_id: int = END_ID, by_id: bool = True) -> None:
    """Writes the token file of ``docs`` (doc_id, text) into ``scratch``.

    NULL texts count as empty and have only the end id. With ``by_id``, documents without a doc_id come first
    and rows that repeat a doc_id are ordered by a hash of their text; without it, each partition keeps the
    order of its rows, so a shuffled corpus stays shuffled. Other columns are not read.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    vocabulary = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)
    kind = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")
    if by_id:
        docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    # texts are tokenized once; their ids wait in a table for the counts that the codes follow from
    encode = releasing(_encode(tokenizer, end_id, kind), keep=tokenizer)
    with short_batches(spark):
        encoded = scratch.write(docs.withColumn("part", F.spark_partition_id()).mapInArrow(encode, _ENCODED), "ids")
    lengths = code_lengths(token_counts(encoded, vocabulary, kind))
    used = np.flatnonzero(lengths)
    scratch.write(spark.createDataFrame(pa.table({"token_id": pa.array(used), "bits": pa.array(lengths[used])})), "codebook")
    book = spark.sparkContext.broadcast((lengths, canonical_codes(lengths)))
    scratch.write(encoded.mapInArrow(releasing(_pack_blocks(book, kind)), _BLOCKS), "blocks")
    scratch.drop("ids")


def read_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document of a token file, decoded from its blocks.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the CRC-32 of the document's
    ids as little-endian 32-bit integers.
    """
    rows = spark.read.parquet(f"{folder}/codebook").collect()
    lengths = np.zeros(max((r["token_id"] for r in rows), default=0) + 1, np.int64)
    for row in rows:
        lengths[row["token_id"]] = row["bits"]
    table = spark.sparkContext.broadcast(decoding_table(lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                counts = np.asarray(batch.column("n_tokens")[i].values)
                ids = unpack(batch.column("payload")[i].as_py(), np.asarray(batch.column("checkpoints")[i].values),
                             int(counts.sum()), table.value).astype("<u4")
                ends = np.cumsum(counts)
                checks = [zlib.crc32(ids[a:b]) for a, b in zip((ends - counts).tolist(), ends.tolist())]
                same = lambda name: pa.array([batch.column(name)[i].as_py()] * len(counts), batch.column(name).type)
                yield pa.RecordBatch.from_arrays(
                    [same("part"), same("block"), batch.column("doc_ids")[i].values, pa.array(ends - counts), pa.array(counts), pa.array(checks, pa.int64())],
                    names=["part", "block", "doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = spark.read.parquet(f"{folder}/blocks")
    size = blocks.select("part", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("tokens"))
    # running totals first over the parts, then inside each part: no window sees every block
    before = lambda w: F.coalesce(F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = size.groupBy("part").agg(F.sum("tokens").alias("tokens")).select("part", before(Window.orderBy("part")).alias("part_start"))
    starts = (size.withColumn("block_start", before(Window.partitionBy("part").orderBy("block"))).join(parts, "part")
              .select("part", "block", (F.col("part_start") + F.col("block_start")).alias("base")))
    found = blocks.mapInArrow(releasing(run), "part int, block long, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "block"]).select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def tokenize_corpus(docs: DataFrame, tokenizer: str, end_id: int = END_ID, by_id: bool = True) -> DataFrame:
    """Writes ``docs`` as a token file in the cluster's shared folder and returns what reading it back gives."""
    scratch = Scratch(docs.sparkSession, "token_files")
    write_token_file(docs, scratch, tokenizer, end_id, by_id)
    return read_token_file(docs.sparkSession, scratch.folder)
