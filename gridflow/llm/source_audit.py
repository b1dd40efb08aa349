"""How the words of a corpus's sources differ, language by language.

Each language keeps the terms that occur in enough of its documents. A source's share of a term is its count
plus one over the count of all kept terms plus their number, in billionths and rounded down. Two
shares p and q differ by (p - q)^2 / q, rounded down; summed over all kept terms this tells how far one source
is from another, and term by term what a source says more often than its language does.

All arithmetic is on whole numbers, so results do not depend on how the work is split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.llm.corpus import Scratch
from gridflow.llm.term_counts import count_terms

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
#: Shares that a task compares at a time.
_CELLS = 1 << 20


def _share(count: Column, total: Column, kept: Column) -> Column:
    """The smoothed share in billionths; decimals keep products of large counts exact."""
    exact = lambda c: c.cast("decimal(19,0)")
    return F.lit(1) + F.call_function("div", exact(count + 1) * F.lit(SCALE).cast("decimal(10,0)"), exact(total + kept))


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, a, b, value): the summed difference of each two sources' shares over this task's terms."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs, shares = batch.column("lang"), batch.column("shares")
        for lang in langs.unique().to_pylist():
            at = np.flatnonzero(np.asarray(pa.compute.equal(langs, lang).cast(pa.int8())))
            width = len(shares[int(at[0])])
            total = sums.setdefault(lang, np.zeros((width, width), np.int64))
            for k in range(0, len(at), max(1, _CELLS // width)):
                p = np.asarray(shares.take(pa.array(at[k:k + max(1, _CELLS // width)])).flatten()).reshape(-1, width)
                for a in range(width):
                    gap = p[:, a:a + 1] - p
                    total[a] += (gap * gap // p).sum(axis=0)
    for lang, total in sums.items():
        a, b = np.divmod(np.arange(total.size), len(total))
        yield pa.RecordBatch.from_arrays([pa.array([lang] * total.size), pa.array(a), pa.array(b), pa.array(total.ravel())],
                                         names=["lang", "a", "b", "value"])


def _ranked(rows: DataFrame, part: str, limit: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    rows = rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return rows if limit is None else rows.where(F.col("rank") <= limit)


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) over all rows of ``docs`` (lang, source, text).

    In part ``pair`` the item is another source of the language, the farthest first; in part ``term`` it is
    a term that the source uses more than its language does, the ``top_terms`` most telling ones. Ties go by item.

    NULL text, language or source count as empty ones. A source whose documents hold no term still has its
    pairs; without kept terms all distances are 0. A source alone in its language has no pairs. Each row is a
    document of its own, repeated or not. Other columns of ``docs`` are not read.
    """
    scratch = Scratch(docs.sparkSession, "source_audit")
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = (docs.mapInArrow(count_terms, "lang string, source string, term string, occurrences long, documents long")
              .groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("n"), F.sum("documents").alias("documents")))
    # a term's row lists the sources that use it, so everything else follows without a join on terms
    kept = scratch.write(counts.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "n")).alias("uses"), F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= min_documents), "kept")

    uses = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("uses"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (docs.groupBy("lang", "source").agg(F.lit(0).alias("_")).join(totals, ["lang", "source"], "left")
               .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total")))
    languages = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("lang_total"))
    languages = scratch.write(
        sources.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"))
        .join(languages, "lang", "left"), "languages")

    share = _share(F.col("n"), F.col("s.total"), F.col("kept"))
    usual = _share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    by_source = languages.select("lang", "kept", "lang_total", F.explode("sources").alias("s"))
    terms = (uses.withColumnRenamed("lang", "l").join(by_source, (F.col("l") == F.col("lang")) & (F.col("source") == F.col("s.source")))
             .select("lang", F.col("s.source").alias("source"), F.col("term").alias("item"), share.alias("p"), usual.alias("q"))
             .where("p > q").withColumn("value", F.expr("(p - q) * (p - q) div q")))

    used = F.map_from_entries("uses")
    shares = F.transform("sources", lambda s: _share(F.coalesce(F.try_element_at(used, s["source"]), F.lit(0)), s["total"], F.col("kept")))
    distances = (kept.select("lang", "uses").join(languages, "lang").select("lang", shares.alias("shares"))
                 .mapInArrow(_distances, "lang string, a long, b long, value long")
                 .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    pairs = (languages.select("lang", "sources", F.posexplode("sources").alias("a", "x"))
             .select("lang", "a", "x", F.posexplode("sources").alias("b", "y")).where("a <> b")
             .join(distances, ["lang", "a", "b"], "left")
             .select("lang", F.col("x.source").alias("source"), F.col("y.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value")))
    return _ranked(pairs, "pair").unionByName(_ranked(terms, "term", top_terms))
