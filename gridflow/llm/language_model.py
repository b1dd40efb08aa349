"""Document scores from a hierarchical Pitman-Yor language model.

Each context is a restaurant whose customers are the words that followed it. A context is the previous word
itself, or the start of a text, so the number of restaurants grows with the vocabulary. A context's words come
from a shared parent restaurant, and the parent's from an even distribution over the vocabulary; each table of
a context sends one customer to the parent. Seating is sampled by Gibbs sweeps, and the tables that a word's
predictive probability rests on are averaged over samples.

The corpus becomes postings: per chunk of documents and per shard of the vocabulary, the distinct words, the
contexts they follow and the documents they are in. A shard holds all counts of its words, so exact unigram
counts and the seating of a word need no other shard. A context's words are spread over the shards. After every
round each shard sends its part of the contexts' totals to their homes, ranges of context ids, and gets the sums
back. Shards and homes grow in number with the corpus, not in size; so do the groups of documents that a shard
is scored against.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm.corpus import Scratch, fold, short_lived_shuffles
from gridflow.llm.words import CHUNK_DOCS, Words, words

#: A context's id is the upper 48 bits of its word's hash.
CONTEXT_BITS = 48
#: Text bytes per vocabulary shard, shards per home, and documents per group that a shard is scored against.
SHARD_BYTES = 12 << 20
HOME_SHARDS = 4
GROUP_DOCS = 1 << 22
#: How many rounds update the table totals; sweeps per round; samples that the last round averages.
ROUNDS = 2
SWEEPS = 2
SAMPLES = 4
STRENGTH = 1.0
#: Closes each text, and is the context of the next one's first word.
END = np.uint64(0x454E44)

_POSTINGS = ("chunk long, part int, shard int, doc_ids array<long>, held_out array<boolean>, sizes array<int>, words binary, "
             "pairs binary, contexts binary, trained binary, entries binary, docs binary, times binary")
_MERGED = "shard int, words binary, pairs binary, contexts binary, trained binary"
_COUNTS = "shard int, known binary, pairs binary, contexts binary, context binary, count binary"
#: What a shard sends: to each home its contexts with their customers and tables, and once its own seating.
_SEATED = "shard int, home int, contexts binary, customers binary, tables binary, parent_tables binary, sums array<long>"
_TOTALS = "shard int, home int, customers binary, tables binary, sums array<long>"


def _id_bytes(ids: np.ndarray) -> bytes:
    return np.ascontiguousarray(ids.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :CONTEXT_BITS // 8]).tobytes()


def _ids(data: bytes) -> np.ndarray:
    part = np.frombuffer(data, np.uint8).reshape(-1, CONTEXT_BITS // 8)
    out = np.zeros((len(part), 8), np.uint8)
    out[:, :CONTEXT_BITS // 8] = part
    return out.view("<u8").ravel()


def _number_bytes(numbers: np.ndarray, kind: str = "<i8") -> bytes:
    """Integers with all lowest bytes first, then all second ones and so on: small numbers compress well."""
    return numbers.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes()


def _numbers(data: bytes, kind: str = "<i8") -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _rising_bytes(ids: np.ndarray) -> bytes:
    """Ascending ids as the steps between them, which are smaller numbers."""
    return _number_bytes(np.diff(ids, prepend=np.uint64(0)), "<u8")


def _rising(data: bytes) -> np.ndarray:
    return np.cumsum(_numbers(data, "<u8"), dtype=np.uint64)


def _with_ends(chunk: Words) -> tuple[np.ndarray, np.ndarray]:
    """(document, word) of every token; each text is closed by an end token."""
    per_doc = chunk.per_doc()
    hashes = np.full(len(chunk.hashes) + chunk.docs, END, np.uint64)
    hashes[np.arange(len(chunk.hashes)) + chunk.doc] = chunk.hashes
    return np.repeat(np.arange(chunk.docs), per_doc + 1), hashes


def _postings(shards: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # numbered by task, so that a repeated task gives its chunks the same names
        name = TaskContext.get().partitionId() << 32
        for batch in batches:
            held_out = np.asarray(batch.column("held_out").cast(pa.int8())) > 0
            for chunk in words(batch.column("text")):
                name, rows = name + 1, slice(chunk.first_row, chunk.first_row + chunk.docs)
                doc, hashes = _with_ends(chunk)
                found, which = np.unique(hashes, return_inverse=True)
                order = np.argsort(found % np.uint64(shards), kind="stable")
                found, place = found[order], np.empty(len(order), np.int64)
                place[order] = np.arange(len(order))
                word = place[which]
                context = np.concatenate((place[which[-1:]], word[:-1]))
                # one entry for each word, context and document, in this order
                key, times = np.unique((word * len(found) + context) * CHUNK_DOCS + doc, return_counts=True)
                doc, pair = key % CHUNK_DOCS, key // CHUNK_DOCS
                new_pair = np.flatnonzero(np.concatenate(([True], pair[1:] != pair[:-1])))
                trained = np.add.reduceat(times * ~held_out[rows][doc], new_pair)
                pair = pair[new_pair]
                contexts = found[pair % len(found)] >> np.uint64(64 - CONTEXT_BITS)
                entries = np.diff(np.append(new_pair, len(key)))
                bounds = np.searchsorted(found % np.uint64(shards), np.arange(shards + 1))
                pair_bounds = np.searchsorted(pair, bounds * len(found))
                entry_bounds = np.append(new_pair, len(key))[pair_bounds]
                pairs = np.bincount(pair // len(found), minlength=len(found))
                ids = batch.column("doc_id").slice(chunk.first_row, chunk.docs).to_pylist()
                # the chunk's documents travel with one of its words, so their shard has counts
                out = [{"chunk": name, "part": name % parts, "shard": int(found[name % len(found)] % np.uint64(shards)), "doc_ids": ids,
                        "held_out": held_out[rows].tolist(), "sizes": (chunk.per_doc() + 1).tolist()}]
                for k in range(shards):
                    w, p, e = (slice(b[k], b[k + 1]) for b in (bounds, pair_bounds, entry_bounds))
                    if w.stop > w.start:
                        out.append({"chunk": name, "part": name % parts, "shard": k, "words": _rising_bytes(found[w]),
                                    "pairs": _number_bytes(pairs[w], "<u4"), "contexts": _id_bytes(contexts[p]),
                                    "trained": _number_bytes(trained[p], "<u4"), "entries": _number_bytes(entries[p], "<u2"),
                                    "docs": _number_bytes(doc[e], "<u2"), "times": _number_bytes(times[e], "<u4")})
                yield pa.RecordBatch.from_pylist(out, schema=_SCHEMA)

    return run


_SCHEMA = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                     ("held_out", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int32())),
                     *((name, pa.binary()) for name in ("words", "pairs", "contexts", "trained", "entries", "docs", "times"))])


def _merge(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and contexts of a shard in order; word, context and training count of each pair, in order."""
    found, which = np.unique(np.concatenate([_rising(x) for x in rows["words"]]), return_inverse=True)
    which = np.repeat(which, np.concatenate([_numbers(x, "<u4") for x in rows["pairs"]]))
    contexts, context = np.unique(np.concatenate([_ids(x) for x in rows["contexts"]]), return_inverse=True)
    key, back = np.unique(which * len(contexts) + context, return_inverse=True)
    trained = np.bincount(back, np.concatenate([_numbers(x, "<u4") for x in rows["trained"]]), len(key)).astype(np.int64)
    return found, contexts, key // len(contexts), key % len(contexts), trained


def _merge_part(rows: pd.DataFrame) -> pd.DataFrame:
    """The postings of a shard in one group of documents as a single row without documents."""
    found, contexts, word, context, trained = _merge(rows)
    return pd.DataFrame([{"shard": int(rows["shard"].iloc[0]), "words": _rising_bytes(found), "contexts": _id_bytes(contexts[context]),
                          "pairs": _number_bytes(np.bincount(word, minlength=len(found)), "<u4"), "trained": _number_bytes(trained, "<u4")}])


def _merge_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """Training counts of a shard: its words in order, the contexts of each, and how often each pair occurs.

    ``contexts`` also has those that the shard's words only follow in held-out texts: other shards may know them.
    """
    found, contexts, word, context, trained = _merge(rows)
    keep = trained > 0
    known, word = np.unique(word[keep], return_inverse=True)
    return pd.DataFrame([{"shard": int(rows["shard"].iloc[0]), "known": _rising_bytes(found[known]), "contexts": _rising_bytes(contexts),
                          "pairs": _number_bytes(np.bincount(word, minlength=len(known)), "<u4"),
                          "context": _number_bytes(context[keep], "<u4"), "count": _number_bytes(trained[keep], "<u4")}])


def _seat(customers: np.ndarray, fresh: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables after seating ``customers`` of a dish one after another; ``fresh`` weighs opening a table.

    From the sixteenth customer on, they are seated in groups of a sixteenth of those present, within which the
    chance of a new table is held.
    """
    tables = np.minimum(customers, 1)
    live, seated = np.flatnonzero(customers > 1), 1
    while len(live):
        group = max(1, seated // 16)
        weight = fresh[live]
        chance = weight / (weight + np.maximum(seated - discount * tables[live], 1e-12))
        arriving = np.minimum(customers[live] - seated, group)
        tables[live] += rng.binomial(arriving, chance)
        seated += group
        live = live[customers[live] > seated]
    return tables


def _share(once: int, twice: int) -> float:
    """Discount from how many counts are one and two."""
    return min(0.95, max(0.05, once / max(once + 2 * twice, 1)))


class Shard:
    """The part of all restaurants that serves one shard's words.

    ``totals`` are the homes' answers about its contexts, whose tables are sums over ``samples``; without
    them, every word has one table in each of its contexts.
    """

    def __init__(self, row: pd.Series, totals: pd.DataFrame | None = None, samples: int = 1):
        self.number = int(row["shard"])
        self.known = _rising(row["known"])
        self.word = np.repeat(np.arange(len(self.known)), _numbers(row["pairs"], "<u4"))
        self.contexts = _rising(row["contexts"])
        self.context = _numbers(row["context"], "<u4").astype(np.int64)
        self.count = _numbers(row["count"], "<u4").astype(np.int64)
        self.tables = np.minimum(self.count, 1)
        self.parent_tables = np.minimum(self.guests(), 1)
        if totals is not None:
            totals = totals.sort_values("home")
            self.customers, self.context_tables = (np.concatenate([_numbers(x) for x in totals[c]]) for c in ("customers", "tables"))
            self.context_tables = self.context_tables / samples
            self.tokens, self.vocabulary, tables, parent_tables, *few = (int(x) for x in totals["sums"].iloc[0])
            self.all_tables, self.all_parent_tables = tables / samples, parent_tables / samples
            self.discount, self.parent_discount = _share(*few[:2]), _share(*few[2:])

    def guests(self) -> np.ndarray:
        """Customers of each word in the parent restaurant: its tables in all contexts."""
        return np.bincount(self.word, self.tables, len(self.known))

    def parent(self) -> tuple[np.ndarray, float]:
        """Probability of each known word in the parent restaurant, and of any unknown one."""
        even = (STRENGTH + self.parent_discount * self.all_parent_tables) / (self.vocabulary + 1)
        whole = STRENGTH + self.all_tables
        return (self.guests() - self.parent_discount * self.parent_tables + even) / whole, even / whole

    def backoff(self) -> np.ndarray:
        """What each context leaves to the parent; all, where it was never trained."""
        return (STRENGTH + self.discount * self.context_tables) / (STRENGTH + self.customers)

    def own(self) -> np.ndarray:
        """What each pair adds to the backed-off probability."""
        return (self.count - self.discount * self.tables) / (STRENGTH + self.customers[self.context])

    def sweep(self, rng: np.random.Generator) -> None:
        fresh = (STRENGTH + self.discount * self.context_tables)[self.context] * self.parent()[0][self.word]
        self.tables = _seat(self.count, fresh, self.discount, rng)
        even = (STRENGTH + self.parent_discount * self.all_parent_tables) / (self.vocabulary + 1)
        self.parent_tables = _seat(self.guests().astype(np.int64), np.full(len(self.known), even), self.parent_discount, rng)

    def sample(self, rng: np.random.Generator, samples: int) -> None:
        """Leaves the tables summed over ``samples`` sweeps."""
        tables, parent_tables = np.zeros_like(self.tables), np.zeros_like(self.parent_tables, np.int64)
        for _ in range(samples):
            self.sweep(rng)
            tables += self.tables
            parent_tables += self.parent_tables
        self.tables, self.parent_tables = tables, parent_tables

    def sent(self, homes: int) -> Iterator[dict]:
        """A row for every home: the shard's part of the home's contexts, and of what all contexts share."""
        customers, tables = (np.bincount(self.context, x, len(self.contexts)).astype(np.int64) for x in (self.count, self.tables))
        contexts_of = np.bincount(self.word, minlength=len(self.known))
        sums = [self.count.sum(), len(self.known), self.tables.sum(), self.parent_tables.sum(), (self.count == 1).sum(), (self.count == 2).sum(),
                (contexts_of == 1).sum(), (contexts_of == 2).sum()]
        home = (self.contexts * np.uint64(homes)) >> np.uint64(CONTEXT_BITS)
        bounds = np.searchsorted(home, np.arange(homes + 1))
        for k in range(homes):
            here = slice(bounds[k], bounds[k + 1])
            yield {"shard": self.number, "home": k, "contexts": _id_bytes(self.contexts[here]), "customers": _number_bytes(customers[here]),
                   "tables": _number_bytes(tables[here]), "parent_tables": None, "sums": [int(x) for x in sums]}


def _sum_home(rows: pd.DataFrame) -> pd.DataFrame:
    """Adds up what the shards sent to a home and answers each about its own contexts."""
    contexts = [_ids(x) for x in rows["contexts"]]
    found, which = np.unique(np.concatenate(contexts), return_inverse=True)
    bounds = np.cumsum([len(x) for x in contexts])[:-1]
    out = {"shard": rows["shard"], "home": rows["home"]}
    for name in ("customers", "tables"):
        total = np.bincount(which, np.concatenate([_numbers(x) for x in rows[name]]), len(found)).astype(np.int64)
        out[name] = [_number_bytes(x) for x in np.split(total[which], bounds)]
    return pd.DataFrame(out | {"sums": [np.sum(np.stack(rows["sums"]), axis=0)] * len(rows)})


def _seated(counts: DataFrame, scratch: Scratch, homes: int) -> DataFrame:
    """After ``ROUNDS`` rounds over all shards: the averaged seating of each and the totals of its contexts."""

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                yield pd.DataFrame(list(Shard(row).sent(homes)))

    def seat(last: bool, number: int):
        def run(rows: pd.DataFrame) -> pd.DataFrame:
            shard = Shard(rows[rows["home"].isna()].iloc[0], rows[rows["home"].notna()])
            rng = np.random.default_rng((shard.number, number))
            for _ in range(SWEEPS):
                shard.sweep(rng)
            if not last:
                return pd.DataFrame(list(shard.sent(homes)))
            shard.sample(rng, SAMPLES)
            seating = {"shard": shard.number, "home": -1, "contexts": None, "customers": None, "tables": _number_bytes(shard.tables),
                       "parent_tables": _number_bytes(shard.parent_tables), "sums": None}
            return pd.DataFrame([*shard.sent(homes), seating]).astype({"home": "int32"})

        return run

    sent = counts.mapInPandas(first, _SEATED)
    for k in range(ROUNDS):
        totals = sent.groupBy("home").applyInPandas(_sum_home, _TOTALS)
        sent = (counts.unionByName(totals, allowMissingColumns=True).groupBy("shard")
                .applyInPandas(seat(k == ROUNDS - 1, k), _SEATED))
    sent = scratch.write(sent, "seated")
    totals = sent.where("home >= 0").groupBy("home").applyInPandas(_sum_home, _TOTALS)
    seating = sent.where("home < 0").select("shard", "home", "tables", "parent_tables")
    totals = scratch.write(totals.unionByName(seating, allowMissingColumns=True), "totals")
    scratch.drop("seated")
    return totals


def _score_shard(postings: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    """What a shard's words add to the known tokens and to both scores of each document, one row per chunk.

    Rows that list a chunk's documents pass through.
    """
    shard = Shard(model[model["home"].isna()].iloc[0], model[model["home"] >= 0], SAMPLES)
    seating = model[model["home"] < 0].iloc[0]
    shard.tables, shard.parent_tables = (_numbers(seating[c]) / SAMPLES for c in ("tables", "parent_tables"))
    (parent, unknown), backoff, own = shard.parent(), shard.backoff(), shard.own()
    seen = np.bincount(shard.word, shard.count, len(shard.known))
    keys = shard.word * len(shard.contexts) + shard.context
    space = shard.tokens + 0.5 * (shard.vocabulary + 1)
    columns = ["chunk", "docs", "known", "sums", "doc_ids", "held_out", "sizes", "train_tokens"]
    out, blank = [], dict.fromkeys(columns)
    for row in postings.itertuples(index=False):
        if row.words is None:
            out.append(blank | {"chunk": row.chunk, "doc_ids": row.doc_ids, "held_out": row.held_out, "sizes": row.sizes, "train_tokens": shard.tokens})
            continue
        hashes = _rising(row.words)
        at = np.minimum(np.searchsorted(shard.known, hashes), max(len(shard.known) - 1, 0))
        known = shard.known[at] == hashes if len(shard.known) else np.zeros(len(hashes), bool)
        count, base = np.zeros(len(hashes)), np.full(len(hashes), unknown)
        count[known], base[known] = seen[at[known]], parent[at[known]]

        word = np.repeat(np.arange(len(hashes)), _numbers(row.pairs, "<u4"))
        context = np.searchsorted(shard.contexts, _ids(row.contexts))
        chance = backoff[context] * base[word]
        if len(keys):
            key = at[word] * len(shard.contexts) + context
            place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            chance += np.where(known[word] & (keys[place] == key), own[place], 0.0)

        entry = np.repeat(np.arange(len(word)), _numbers(row.entries, "<u2"))
        doc, times = _numbers(row.docs, "<u2"), _numbers(row.times, "<u4")
        tokens, *sums = (np.bincount(doc, times * x[entry]) for x in (known[word], np.log10((count[word] + 0.5) / space), np.log10(chance)))
        here = np.unique(doc)
        out.append(blank | {"chunk": row.chunk, "docs": _number_bytes(here, "<u2"), "known": _number_bytes(tokens[here], "<u4"),
                            "sums": np.stack(sums)[:, here].tobytes()})
    return pd.DataFrame(out, columns=columns).astype({"train_tokens": "Int64"})


def _sum_chunk(found: pd.DataFrame) -> pd.DataFrame:
    """The documents of a chunk with what all shards add to them."""
    listed = found["docs"].isna()
    header = found[listed].iloc[0]
    total = np.zeros((3, len(header["sizes"])))
    for docs, known, sums in zip(*(found[c][~listed] for c in ("docs", "known", "sums"))):
        docs = _numbers(docs, "<u2")
        total[0, docs] += _numbers(known, "<u4")
        total[1:, docs] += np.frombuffer(sums).reshape(2, -1)
    return pd.DataFrame({"doc_id": pd.array(header["doc_ids"], "Int64"), "held_out": header["held_out"], "n_tokens": header["sizes"],
                         "n_known": total[0].round().astype(np.int64), "train_tokens": int(header["train_tokens"]),
                         "base_score": total[1], "score": total[2]})


def score_documents(docs: DataFrame, held_out_fold: int = 1, shard_bytes: int = SHARD_BYTES,
                    group_docs: int = GROUP_DOCS) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs`` (doc_id, text).

    The model learns from all documents outside the ``held_out`` fold. ``score`` is its log10 probability of the
    text, end included, and ``base_score`` that of single words with half a count added. NULL and empty texts
    hold only the end. Rows that repeat a doc_id are scored one by one. Other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "language_model")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       (fold(F.col("doc_id")) == held_out_fold).alias("held_out"))
    with short_lived_shuffles(docs.sparkSession):
        size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes"), F.count("*").alias("n")).first()
    shards, parts = max(1, -(-size["bytes"] // shard_bytes)), max(1, -(-size["n"] // group_docs))
    postings = docs.mapInArrow(_postings(shards, parts), _POSTINGS)
    counted = postings.where("words IS NOT NULL").select("shard", "part", "words", "pairs", "contexts", "trained")
    if parts > 1:
        counted = counted.groupBy("shard", "part").applyInPandas(_merge_part, _MERGED)
    with short_lived_shuffles(docs.sparkSession):  # the first postings are as large as those that are scored later
        counts = scratch.write(counted.groupBy("shard").applyInPandas(_merge_counts, _COUNTS), "counts")
        seated = _seated(counts, scratch, -(-shards // HOME_SHARDS))
    model = counts.unionByName(seated, allowMissingColumns=True)

    dealt = model.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = (postings.drop("trained").groupBy("shard", "part").cogroup(dealt.groupBy("shard", "part"))
             .applyInPandas(lambda p, m: _score_shard(p, m),
                            "chunk long, docs binary, known binary, sums binary, doc_ids array<long>, held_out array<boolean>, sizes array<int>, train_tokens long"))
    return found.groupBy("chunk").applyInPandas(_sum_chunk, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                                "base_score double, score double")
