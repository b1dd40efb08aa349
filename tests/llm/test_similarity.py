"""Similar documents, repeated lines and benchmark items against brute-force versions on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from gridflow.llm import ngram_join
from gridflow.llm.components import connected_components
from gridflow.llm.corpus import Scratch
from gridflow.llm.decontamination import clean_documents, contained_items
from gridflow.llm.line_dedup import without_repeated_lines
from gridflow.llm.lsh_forest import near_duplicates
from gridflow.llm.ngram_join import first_of_each_group, similar_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(docs, percent=80):
    sets = {i: shingle_set(t) for i, t in docs}
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {(i, len(sets[i]), root(i)) for i in ids}


def edited_copies(rng, n):
    """Made-up texts: originals, copies with a few changed words, and chains of such copies."""
    vocabulary = [f"w{k}" for k in range(300)]
    texts = []
    while len(texts) < n:
        if texts and rng.random() < 0.7:
            words = rng.choice(texts[-20:]).split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        else:
            words = rng.choices(vocabulary, k=rng.choice([3, 20, 60, 120]))
        texts.append(" ".join(words))
    return list(enumerate(texts))


def test_groups_of_long_documents_of_different_lengths(spark):
    """Made-up texts about the size limits of the hash ranges, with 10 to 25 of 100 shingles changed."""
    rng = random.Random(3)
    docs = []
    for size in (250, 262, 515, 1030, 2100):
        words = [f"w{rng.randrange(5000)}" for _ in range(size)]
        docs.append(" ".join(words))
        for share in (0.1, 0.2, 0.24, 0.25):
            docs.append(" ".join(words[:int(size * (1 - share))]))
            docs.append(" ".join(words[:int(size * (1 - share / 2))] + [f"x{k}" for k in range(int(size * share / 2))]))
    docs = list(enumerate(docs))
    found = similar_groups(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == brute_groups(docs)


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_brute_force(spark, seed):
    docs = edited_copies(random.Random(seed), 150)
    docs += [(900, None), (901, ""), (902, " \n "), (903, "One two"), (904, "one  TWO\t"), (905, "x " * 30_000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("component_id", F.lit("clash")).withColumn("grams", F.lit(1))
    assert {tuple(r) for r in similar_groups(frame).collect()} == brute_groups(docs)


def test_group_edge_cases(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_groups(empty).collect() == []
    rows = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (3, "A b c d e f")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in similar_groups(rows).collect())
    assert found == [(0, 1), (1, 1), (1, 1), (3, 1)]
    assert sorted(r.doc_id or 0 for r in first_of_each_group(rows).collect()) == [0, 1, 1]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, k) for k in range(200, 260)] + [(300, 300)]
    found = connected_components(Scratch(spark, "test"), spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found if r.node != r.component} == {(k, 100) for k in range(101, 161)} | {(k, 5) for k in range(200, 260)}


def brute_lines(docs, min_words):
    lines = {i: [(k, x, len(WORD.findall(x))) for k, x in enumerate(t.split("\n")) if WORD.findall(x)] for i, t in docs if t is not None}
    seen, cut = set(), {i: set() for i, _ in docs}
    for i in sorted(lines):
        for a in range(len(lines[i])):
            for b in range(a + 1, len(lines[i]) + 1):
                run = lines[i][a:b]
                if sum(x[2] for x in run) >= min_words:
                    key = tuple(x[1] for x in run)
                    if key in seen:
                        cut[i] |= {x[0] for x in run}
                    seen.add(key)
    return {(i, t if not cut[i] else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in cut[i]), len(cut[i])) for i, t in docs}


def test_line_runs_equal_brute_force(spark):
    rng = random.Random(5)
    choices = ["a b", "c", "d e f", "", "g h i j", "k", " ", "m n"]
    docs = [(i, "\n".join(rng.choice(choices) for _ in range(rng.randint(0, 9)))) for i in range(50)] + [(50, None), (51, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("line", F.lit("clash"))
    assert {tuple(r) for r in without_repeated_lines(frame, 6).collect()} == brute_lines(docs, 6)


def test_lines_of_no_documents(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_items_inside_documents_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"t{k}" for k in range(500)]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(3, 60)))) for k in range(30)] + [(40, None), (41, "")]
    docs = []
    for i in range(80):
        text = rng.choices(words, k=rng.choice([10, 100, 2000]))
        if i % 2:
            item = (rng.choice(items[:30])[1]).split()
            item = item[:len(item) - rng.randint(0, len(item) // 3)]
            at = rng.randrange(len(text))
            text[at:at] = item
        docs.append((i, " ".join(text).upper() if i % 3 else " ".join(text)))
    docs.append((99, None))
    expected = set()
    for i, text in docs:
        for k, item in items:
            grams = shingle_set(item)
            if len((item or "").split()) >= 5 and 100 * len(grams & shingle_set(text)) >= 80 * len(grams):
                expected.add((i, k, len(grams & shingle_set(text)), len(grams)))
    frames = spark.createDataFrame(docs, "doc_id long, text string").withColumn("gram", F.lit("clash")), spark.createDataFrame(items, "item_id long, text string")
    assert expected and {tuple(r) for r in contained_items(*frames).collect()} == expected
    assert {r.doc_id for r in clean_documents(*frames).collect()} == {i for i, _ in docs} - {x[0] for x in expected}
    assert contained_items(frames[0].limit(0), frames[1]).collect() == [] == contained_items(frames[0], frames[1].limit(0)).collect()


@pytest.mark.parametrize("seed", [5, 6])
def test_forest_groups_equal_brute_force(spark, seed):
    docs = edited_copies(random.Random(seed), 250)
    docs += [(900, None), (901, ""), (902, " \n "), (903, "One two"), (904, "one  TWO\t"), (905, "x " * 30_000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("component_id", F.lit("clash")).withColumn("tree", F.lit(1))
    assert {tuple(r) for r in near_duplicates(frame).collect()} == {(i, n, c, i == c) for i, n, c in brute_groups(docs, 85)}


def test_forest_joins_a_large_group_of_near_copies(spark):
    """Made-up copies, more than a region holds, each with an edit of its own, beside a text that is half alike."""
    words = [f"w{k}" for k in range(200)]
    docs = [(i, " ".join([*words[:i % 190], f"edit{i}", *words[i % 190 + 1:]])) for i in range(1, 400)]
    docs.append((400, " ".join(words[:100] + [f"v{k}" for k in range(100)])))
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {(r["doc_id"], r["component_id"]) for r in found.collect()} == {(i, 400 if i == 400 else 1) for i, _ in docs}


def test_forest_of_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in found) == [(0, 1, False), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_second_join_alone_finds_every_link(spark, monkeypatch):
    """Without the pairs around hubs, all links between different texts must come from the join between groups."""
    none = spark.createDataFrame([], "a long, b long")
    monkeypatch.setattr(ngram_join, "_pairs_with_hubs", lambda scratch, shared: none)
    docs = edited_copies(random.Random(9), 150)
    found = similar_groups(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == brute_groups(docs)
