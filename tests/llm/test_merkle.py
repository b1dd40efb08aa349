"""Hash trees against a plain recursive version on small made-up tables."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from gridflow.llm.merkle import build_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, size int, digest string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root of a list of digests, and each node's siblings up to it."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, node in enumerate(at):
            run = nodes[node // 16 * 16:node // 16 * 16 + 16]
            ways[i].append((run, node % 16))
            at[i] = node // 16
        nodes = [sha("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], ways


def plain_proofs(rows, changed):
    trees = {}
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        members = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees[source] = (members, *climb([leaf_of(r) for r in members]))
    root, tops = climb([t[1] for t in trees.values()])
    found = []
    for (members, subroot, ways), top in zip(trees.values(), tops):
        for row, way in zip(members, ways):
            digest, siblings = leaf_of(changed(row)), []
            for run, slot in way + top:
                siblings += run[:slot] + run[slot + 1:]
                digest = sha("".join([*run[:slot], digest, *run[slot + 1:]]))
            found.append((row[0], leaf_of(row), subroot, root, sha("".join(siblings)), digest, digest == root))
    return found


def changed(row):
    """A copy whose text lost its capitals, for every third document."""
    lower = row[4] is not None and row[0] is not None and row[0] % 3 == 0
    return (*row[:4], row[4].lower()) if lower else row


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_equal_a_plain_tree(spark, levels):
    rng = random.Random(levels)
    rows = [(i, rng.choice(["a", "a", "a", "b", "é", None, f"s{i % 40}"]), rng.choice(["en", None]), rng.choice([None, 5]),
             rng.choice(["Some Text é", "plain", "", None, "x" * 50_000])) for i in range(700)]
    rows += [(7, "a", "en", 3, "Twice"), (7, "a", "en", 3, "Twice"), (None, "b", None, None, None)]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA)
    lowered = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = [tuple(r) for r in build_manifest(docs, {"text": lowered}, levels).proofs().collect()]
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(found, key=key) == sorted(plain_proofs(rows, changed), key=key)


def test_single_document_is_its_own_root(spark):
    manifest = build_manifest(spark.createDataFrame([(1, "a", "en", 2, "Hi", 0, "")], SCHEMA))
    (row,) = manifest.proofs().collect()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] and row["verified"]
    assert row["proof_sha256"] == sha("")
    assert [tuple(r) for r in manifest.source_roots().collect()] == [("a", row["root"])]


def test_empty_table_has_no_proofs(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA)).proofs().collect() == []
