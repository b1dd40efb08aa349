"""Remove repeated runs of lines with a suffix array over line ids, in DataFrame operations only.

Texts become sequences of line ids, without blank lines. Prefix doubling sorts their suffixes: the rank of a suffix
by its first 2k lines comes from the pair of ranks by k lines at its start and k lines further on. Distinct
pairs are sorted, not suffixes, so a line that fills a third of the corpus is one row there, and pairs that
occur once drop out, since no repeated run can start with them.

A run counts once it has ``min_words`` words. For every suffix, the shortest start that is long enough names the
interval of the suffix array whose suffixes share it (their common prefix is at least that long); two
overlapping ranks identify it. The first document of an interval keeps its lines, all later copies lose
them. Shortest ends are treated the same way, so together they cover repeated runs to their last line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.llm.corpus import Scratch

MIN_WORDS = 50
_WORD = r"[^\x20\x09-\x0D]+"
#: A document, and which text it has should rows repeat its doc_id.
_DOC = ["doc_id", "version"]


def line_sequences(docs: DataFrame) -> DataFrame:
    """(doc_id, version, at, line, id, words) of every line that is not blank; ``at`` counts those lines only."""
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), F.xxhash64(x).alias("id"), F.regexp_count(x, F.lit(_WORD)).alias("words")))
    return (docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.filter(lines, lambda x: x.words > 0)).alias("at", "x"))
            .select(*_DOC, "at", "x.*"))


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, version, at, length) of the shortest long enough run from each line on and up to each line."""
    order = Window.partitionBy(*_DOC).orderBy("at")
    island = lines.withColumn("island", F.col("at") - F.row_number().over(order))
    place = [*_DOC, "island"]
    along = Window.partitionBy(*place).orderBy("at")
    whole = Window.partitionBy(*place)
    island = (island.withColumn("begin", F.sum("words").over(along) - F.col("words"))
              .withColumn("total", F.sum("words").over(whole)).withColumn("last", F.max("at").over(whole)))
    # lines that begin at least min_words after, or before, the current one begins
    after = Window.partitionBy(*place).orderBy(F.desc("begin")).rangeBetween(Window.unboundedPreceding, -min_words)
    before = Window.partitionBy(*place).orderBy("begin").rangeBetween(Window.unboundedPreceding, -min_words)
    tail = F.max(F.when(F.col("begin") <= F.col("total") - min_words, F.col("at"))).over(whole)
    enough = F.col("total") - F.col("begin") >= min_words
    runs = F.array(
        F.struct(F.col("at").alias("at"), F.coalesce(F.min("at").over(after), F.when(enough, F.col("last") + 1)).alias("end")),
        F.struct(F.max("at").over(before).alias("at"), F.col("at").alias("end")),
        F.struct(F.when(F.col("at") == F.col("last"), tail).alias("at"), (F.col("last") + 1).alias("end")))
    return (island.withColumn("runs", runs).select(*_DOC, F.explode("runs").alias("run")).where("run.at is not null and run.end is not null")
            .select(*_DOC, "run.at", (F.col("run.end") - F.col("run.at")).alias("length")).distinct())


def _doubled(ranks: DataFrame, width: int) -> DataFrame:
    """Ranks by ``2 * width`` lines from ranks by ``width`` lines, for suffixes whose start occurs again."""
    further = ranks.select(*_DOC, (F.col("at") - width).alias("at"), F.col("rank").alias("next"))
    pairs = ranks.join(further, [*_DOC, "at"])
    keys = (pairs.groupBy("rank", "next").count().where("count > 1").orderBy("rank", "next")
            .select(F.col("rank").alias("r"), F.col("next").alias("n"), F.monotonically_increasing_id().alias("new")))
    return (pairs.join(keys, (F.col("rank") == F.col("r")) & (F.col("next") == F.col("n")))
            .select(*_DOC, "at", F.col("new").alias("rank")))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, version, line) of every line inside a later copy of a run of at least ``min_words`` words."""
    scratch = Scratch(docs.sparkSession, "line_dedup")
    lines = scratch.write(line_sequences(docs), "lines")
    again = lines.groupBy("id").count().where("count > 1").select("id")
    lines = scratch.write(lines.join(again, "id", "left_semi").distinct(), "repeated")
    runs = scratch.write(_shortest_runs(lines, min_words).withColumn("level", F.floor(F.log2("length")).cast("int")), "runs")

    ranks, intervals = lines.select(*_DOC, "at", F.col("id").alias("rank")), []
    for level in range((runs.agg(F.max("level")).first()[0] or 0) + 1):
        if level:
            ranks = scratch.write(_doubled(ranks, 1 << (level - 1)), f"ranks-{level}")
        head = ranks.select(*_DOC, "at", F.col("rank").alias("head"))
        tail = ranks.select(*_DOC, F.col("at").alias("tail_at"), F.col("rank").alias("tail"))
        intervals.append(runs.where(F.col("level") == level).withColumn("tail_at", F.col("at") + F.col("length") - (1 << level))
                         .join(head, [*_DOC, "at"]).join(tail, [*_DOC, "tail_at"]).select(*_DOC, "at", "length", "head", "tail"))
    found = scratch.write(reduce(DataFrame.unionByName, intervals), "intervals")

    names = ["length", "head", "tail"]
    firsts = (found.groupBy(*names).agg(F.min(F.struct(*_DOC, "at")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    copies = (found.join(firsts, names).where(F.struct(*_DOC, "at") != F.col("first"))
              .select(*_DOC, F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("at")).distinct())
    return copies.join(lines.select(*_DOC, "at", "line"), [*_DOC, "at"]).select(*_DOC, "line")


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text, removed_lines) of every row of ``docs`` (doc_id, text), later copies of line runs cut out.

    The first copy, by doc_id and then by position, stays; this also holds inside one document. Texts without a
    repeated run are unchanged, NULL and empty ones too, and so are rows without a doc_id. Rows that repeat a
    doc_id with the same text count as one document and end up alike. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    cut = (repeated_lines(docs.where("doc_id is not null and text is not null"), min_words)
           .groupBy(*_DOC).agg(F.collect_set("line").alias("cut")))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("cut", i)), "\n")
    return (docs.withColumn("version", F.xxhash64("text")).join(cut, _DOC, "left")
            .select("doc_id", F.when(F.col("cut").isNull(), F.col("text")).otherwise(kept).alias("text"),
                    F.coalesce(F.size("cut"), F.lit(0)).alias("removed_lines")))
