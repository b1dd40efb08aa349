"""Source divergence and its packed term counts against plain Python on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridflow.llm.source_audit import source_divergence
from gridflow.llm.term_counts import radix_order

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "lang string, source string, text string, n int, term string, value int"


def plain_audit(rows, min_documents=3, top=200):
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = [t.translate(LOWER) for t in TERM.findall(text)]
        groups[lang, source].update(terms)
        documents[lang].update(set(terms))
    found = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        mine = {s: shares(c) for (l, s), c in groups.items() if l == lang}
        usual = shares(sum((c for (l, _), c in groups.items() if l == lang), Counter()))
        f = lambda p, q: (p - q) ** 2 // q
        for source, p in mine.items():
            pairs = [(s, sum(f(p[t], q[t]) for t in kept)) for s, q in mine.items() if s != source]
            terms = [(t, f(p[t], usual[t])) for t in kept if groups[lang, source][t] and p[t] > usual[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                found |= {(lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(items[:limit])}
    return found


@pytest.mark.parametrize("seed, top", [(1, 200), (2, 5)])
def test_audit_equals_plain_counts(spark, seed, top):
    rng = random.Random(seed)
    vocabulary = ["a", "Wind", "wind", "eightlet", "ninelette", "sixteen" * 2 + "xy", "sixteen" * 2 + "xyz", "é", "Éa", "straße",
                  "long" * 9, "long" * 9 + "a", "w" * 5000, "日本", "d0t", "x_y"] + [f"{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(200)]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["web", "web", "web", "book", None]),
             rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for _ in range(300)]
    rows += [("en", "blank", None), ("en", "blank", " 12 "), ("fr", "x", "once only"), ("fr", "y", None), ("en", "web", "wind " * 20_000), rows[0], rows[0]]
    frame = spark.createDataFrame([(*r, 1, "clash", 2) for r in rows], SCHEMA)
    found = source_divergence(frame, top_terms=top).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_audit(rows, top=top)


def test_empty_table_has_no_sources(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_radix_order_is_stable():
    rng = np.random.default_rng(3)
    low, high = rng.integers(0, 5, 1000, dtype=np.uint16), rng.integers(0, 1 << 63, 40, dtype=np.uint64)[rng.integers(0, 40, 1000)]
    assert radix_order([low, high]).tolist() == np.lexsort((low, high)).tolist()
