"""What the corpus operators share: table reads, scratch tables, folds and fixed-size counts."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.llm.words import CHUNK_DOCS
from gridflow.session import run_dir

#: Whether Spark deletes a query's shuffle files when it ends, instead of when the driver next collects garbage.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: How many rows Spark sends to a Python worker at once, and how many whole texts it may be.
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_TEXTS = CHUNK_DOCS
#: Entries of a count array that travel as one row.
BLOCK = 1 << 16


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(key: Column) -> Column:
    """Which of five folds a row belongs to: the CRC-32 of its key as text, modulo 5."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5, F.lit(0)).cast("int")


class Scratch:
    """Tables one run of an operator writes into the cluster's shared folder.

    A written table cuts the lineage, is computed once however often it is read,
    and survives the loss of an executor. ``drop`` removes a table this object wrote.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_dir(spark, job)
        self._written: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            if name in self._written:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
                path.getFileSystem(conf).delete(path, True)
                self._written.discard(name)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Tables that are planned and written inside leave no shuffle files behind."""
    return _setting(spark, CLEANUP_CONF, "true")


def short_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Texts that are read inside reach Python workers few at a time: a batch is held by Spark and by the worker."""
    rows = int(spark.conf.get(BATCH_CONF))
    return _setting(spark, BATCH_CONF, str(min(rows, BATCH_TEXTS) if rows > 0 else BATCH_TEXTS))


def without(docs: DataFrame, rejected: DataFrame, job: str) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``rejected``; rows without a doc_id stay.

    The ids are written first, so that Spark knows their size: it sends a short list to the documents and
    shuffles only for a long one.
    """
    with short_batches(docs.sparkSession):
        ids = Scratch(docs.sparkSession, job).write(rejected.select(F.col("doc_id").alias("_id")).distinct(), "rejected")
    return docs.join(ids, docs["doc_id"] == ids["_id"], "left_anti")


Batches = Iterator[pa.RecordBatch]
#: The one large object that this Python worker keeps from task to task, by name.
_kept: dict[str, Any] = {}


def keep_only(name: str | None) -> None:
    """Drops what this worker keeps, unless it is ``name``."""
    if name not in _kept:
        _kept.clear()


def kept(name: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returned when this worker first asked for ``name``; tasks that don't keep it drop it."""
    keep_only(name)
    if name not in _kept:
        _kept[name] = make()
    return _kept[name]


def releasing(run: Callable[[Batches], Batches], keep: str | None = None) -> Callable[[Batches], Batches]:
    """``run`` over a task's batches, after which the worker gives back all memory that it holds but doesn't use.

    Workers stay alive between tasks, and several share an executor's memory. Of what earlier tasks kept, only
    ``keep`` stays.
    """
    def rows(batches: Batches) -> Batches:
        keep_only(keep)
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
        if trim:
            trim(0)

    return rows


def _packed(counts: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    for block in range(0, len(counts), BLOCK):
        part = counts[block:block + BLOCK]
        if part.any():
            width = next(w for w in (1, 2, 4, 8) if part.max() < 1 << (8 * w - (w == 8)))
            yield block // BLOCK, width, part.astype(f"<u{width}").tobytes()


def summed_counts(df: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """Element-wise sum over all tasks of the count array that ``count`` makes of a task's rows.

    ``size`` is fixed by the caller, not by the data, so the array that reaches the driver is bounded.
    """
    schema = "block int, width int, counts binary"

    def rows(found) -> Iterator[pa.RecordBatch]:
        for block, width, data in found:
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()),
                                              "width": pa.array([width], pa.int32()),
                                              "counts": pa.array([data], pa.binary())})

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from rows(_packed(count(batches)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                part = np.frombuffer(row["counts"], f"<u{row['width']}")
                if row["block"] in sums:
                    sums[row["block"]] += part.astype(np.int64)
                else:
                    sums[row["block"]] = part.astype(np.int64)
        for block, values in sums.items():
            yield from rows((block + b, w, d) for b, w, d in _packed(values))

    blocks = -(-size // BLOCK)
    merged = df.mapInArrow(releasing(partial), schema).repartition(min(blocks, 64), "block").mapInArrow(releasing(merge), schema)
    total = np.zeros(size, np.int64)
    with short_batches(df.sparkSession):
        found = merged.collect()
    for row in found:
        part = np.frombuffer(row["counts"], f"<u{row['width']}")
        total[row["block"] * BLOCK:row["block"] * BLOCK + len(part)] += part.astype(np.int64)
    return total
