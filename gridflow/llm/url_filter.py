"""URL filter: explicit host and path rules, and a character-model ratio for all other URLs.

URLs that an allow rule accepts and URLs that a block rule rejects train one smoothed variable-order
Markov model each. A URL without a rule gets the difference of its two log-likelihoods per
character, and is allowed from a threshold on that is calibrated on ruled URLs kept out of training.

Counts of characters after their contexts live in hash tables of a fixed size, summed over all tasks,
so the models stay small however many URLs train them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.llm.corpus import fold, summed_counts
from gridflow.llm.words import mix, text_chunks

#: (verdict, rule): a rule is a host, a slash and the start of a path.
Rules = Sequence[tuple[str, str]]

MAX_ORDER = 5
SLOTS = 1 << 16
#: How many characters' worth of evidence the shorter context contributes.
STRENGTH = 2.0
_BINS = 2000


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Rules) -> Column:
    """The longest fitting (verdict, rule) as a struct, or NULL. A rule fits its host and all subdomains."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _contexts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per order, the table slots of each character's context and of the context with the character."""
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    position = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    context = np.zeros(len(data), np.uint64)
    for order in range(MAX_ORDER + 1):
        if order:
            before = np.zeros(len(data), np.uint64)
            before[order:] = data[:-order] + np.uint64(1)
            before[position < order] = 0
            context = context * np.uint64(0x100000001B3) + before + np.uint64(order)
        yield tuple((mix(x) % np.uint64(SLOTS)).astype(np.int64)
                    for x in (context * np.uint64(2), (context * np.uint64(257) + data) * np.uint64(2) + np.uint64(1)))


def train(labelled: DataFrame) -> np.ndarray:
    """Context and character counts [accepted, order, context or joint, slot] of ``labelled`` (url, accepted)."""
    shape = (2, MAX_ORDER + 1, 2, SLOTS)

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            for side in (0, 1):
                urls = batch.filter(pa.array(np.asarray(batch.column("accepted")) == side)).column("url")
                for _, data, offsets in text_chunks(urls):
                    for order, slots in enumerate(_contexts(data, offsets)):
                        for k in (0, 1):
                            total[side, order, k] += np.bincount(slots[k], minlength=SLOTS)
        return total.ravel()

    return summed_counts(labelled.select("url", "accepted"), count, int(np.prod(shape))).reshape(shape)


def _ratio(counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Log-likelihood difference per character, accepted minus rejected; 0 for an empty URL."""
    p = np.full((2, len(data)), 1 / 256)
    for order, (context, joint) in enumerate(_contexts(data, offsets)):
        for side in (0, 1):
            seen = counts[side, order, 0][context]
            p[side] = (np.minimum(counts[side, order, 1][joint], seen) + STRENGTH * p[side]) / (seen + STRENGTH)
    total = np.concatenate(([0.0], np.cumsum(np.log(p[1]) - np.log(p[0]))))
    return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)


def scored(rows: DataFrame, counts: np.ndarray) -> DataFrame:
    """``rows`` with ``ratio``, the length-normalised log-likelihood difference of ``url``."""
    model = rows.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ratios = [_ratio(model.value, data, offsets) for _, data, offsets in text_chunks(batch.column("url"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *ratios]))],
                                             names=[*batch.schema.names, "ratio"])

    return rows.mapInArrow(run, ", ".join(f"`{n}` {t}" for n, t in rows.dtypes) + ", ratio double")


def calibrated_threshold(held_out: DataFrame) -> float:
    """The ratio that best separates ``held_out`` (accepted, ratio), both classes weighing the same; 0 if one is missing."""
    level = F.floor(F.greatest(F.least(F.col("ratio"), F.lit(5.0)), F.lit(-5.0)) * (_BINS / 10)).cast("int")
    found = held_out.groupBy("accepted", level.alias("level")).count().collect()
    tally = np.zeros((2, _BINS + 1))
    for row in found:
        tally[int(row["accepted"]), row["level"] + _BINS // 2] += row["count"]
    if not tally.sum(axis=1).all():
        return 0.0
    share = tally / tally.sum(axis=1, keepdims=True)
    right = np.concatenate(([0.0], np.cumsum(share[0]))) + np.concatenate((np.cumsum(share[1][::-1])[::-1], [0.0]))
    best = np.flatnonzero(right >= right.max() - 1e-12)
    return float((best[len(best) // 2] - _BINS // 2) * 10 / _BINS)


def judge_urls(pages: DataFrame, rules: Rules) -> DataFrame:
    """(page_id, host, path, rule, verdict, ratio) of every row of ``pages`` (page_id, url).

    ``verdict`` is ``allow`` or ``block``: the longest fitting rule's, else the models'. NULL URLs and
    URLs without ``://`` have an empty host and path and no rule; an empty text has a ratio of 0. If
    the rules leave a class without URLs, the models see no difference and everything else is allowed.
    Repeated rows are judged alike. Other columns of ``pages`` are not read.
    """
    urls = pages.select("page_id", F.col("url").cast("string").alias("url"))
    urls = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    urls = urls.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    urls = urls.select("page_id", "url", "host", "path", F.col("match.rule").alias("rule"), F.col("match.verdict").alias("verdict"))
    ruled = urls.where("rule is not null").select("url", (F.col("verdict") == "allow").cast("int").alias("accepted"))
    tested = fold(F.col("url")) == 0
    counts = train(ruled.where(~tested))
    if not counts[:, 0, 0].any(axis=1).all():
        counts = np.zeros_like(counts)
    threshold = calibrated_threshold(scored(ruled.where(tested), counts))
    return scored(urls, counts).select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("ratio") >= threshold, "allow").otherwise("block")).alias("verdict"), "ratio")
