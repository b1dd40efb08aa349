"""A hash tree over a document table, with which any received copy of a document can be checked.

Each document is a leaf. The leaves of a source form a tree in ascending doc_id order, and the roots of
all sources form another one, so a source can be published by itself. Every ``FANOUT`` consecutive nodes
have a parent, the SHA-256 of their digests.

A parent keeps a copy of its hash state from before each child. To check a document, folding resumes the
state before its slot and adds only the replacement and the children to its right, level by level.

The tree is built in blocks of ``FANOUT ** levels`` consecutive nodes, one block to a task's call, so no task
sees a whole source. A state can't leave its process: for the few parents above a block, the siblings on
the left and right travel with it, and their states are built once for all its documents.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.llm.corpus import Scratch
from gridflow.llm.ranking import numbered

FANOUT = 16
BLOCK_LEVELS = 3
#: What a leaf covers, in this order.
FIELDS = {"doc_id": "long", "source": "string", "lang": "string", "n_chars": "long", "text": "string"}

_HEX = 64
_PATH = "grp string, pos long, key string, digest string, subroot string, lefts array<binary>, rights array<binary>"
_PROOF = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def record_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class Parent:
    """A node above up to ``FANOUT`` children, with the hash states from before each of them."""

    def __init__(self, children: list[bytes]):
        self.children = b"".join(children)
        self.states = []
        state = hashlib.sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def sides(self, slot: int) -> tuple[bytes, bytes]:
        """The digests left and right of a child."""
        return self.children[:_HEX * slot], self.children[_HEX * (slot + 1):]

    def fold(self, slot: int, replacement: bytes) -> bytes:
        """This node's digest with another child in ``slot``."""
        return _resume(self.states[slot], replacement, self.sides(slot)[1])


def _resume(state, replacement: bytes, right: bytes) -> bytes:
    state = state.copy()
    state.update(replacement)
    state.update(right)
    return state.hexdigest().encode()


def _parents(digests: list[bytes], size: int, levels: int) -> tuple[list[list[Parent]], bytes]:
    """The parents over one block, level by level, and the digest of its top node.

    A block of a larger group climbs ``levels`` levels; a whole group climbs until one node is left.
    """
    found = []
    while len(found) < levels if size > FANOUT ** levels else len(digests) > 1:
        found.append([Parent(digests[k:k + FANOUT]) for k in range(0, len(digests), FANOUT)])
        digests = [parent.digest for parent in found[-1]]
    return found, digests[0]


def _sides_up(parents: list[list[Parent]], node: int) -> tuple[list[bytes], list[bytes]]:
    """The siblings left and right of a block's node and of its ancestors in the block."""
    lefts, rights = [], []
    for level in parents:
        left, right = level[node // FANOUT].sides(node % FANOUT)
        lefts.append(left)
        rights.append(right)
        node //= FANOUT
    return lefts, rights


def _block(rows: pa.Table, levels: int, column: str = "digest"):
    rows = rows.sort_by("pos")
    digests = [d.encode() for d in rows.column(column).to_pylist()]
    return rows, digests, *_parents(digests, rows.column("size")[0].as_py(), levels)


def _climb(levels: int):
    """One row per block of nodes: the node that stands for it in the next stage."""
    width = FANOUT ** levels

    def run(rows: pa.Table) -> pa.Table:
        rows, _, _, top = _block(rows, levels)
        return pa.table({"grp": rows.column("grp")[:1], "pos": [rows.column("pos")[0].as_py() // width],
                         "size": [-(-rows.column("size")[0].as_py() // width)], "digest": [top.decode()],
                         "key": pa.array([None], pa.string())})

    return run


def _descend(levels: int):
    """Each node of a block with all siblings on its way to the root."""

    def run(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, _, parents, _ = _block(rows, levels)
        lefts, rights = above.column("lefts")[0].as_py(), above.column("rights")[0].as_py()
        sides = [_sides_up(parents, i) for i in range(len(rows))]
        return pa.table({
            **{c: rows.column(c) for c in ("grp", "pos", "key", "digest")},
            "subroot": pa.array(above.column("subroot").to_pylist() * len(rows), pa.string()),
            "lefts": pa.array([left + lefts for left, _ in sides], pa.list_(pa.binary())),
            "rights": pa.array([right + rights for _, right in sides], pa.list_(pa.binary())),
        })

    return run


def _prove(levels: int, root: str):
    """Each document of a block: its siblings up to the root, and the root that its received copy leads to."""

    def run(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, leaves, parents, _ = _block(rows, levels, "leaf")
        lefts, rights = above.column("lefts")[0].as_py(), above.column("rights")[0].as_py()
        upper = [(hashlib.sha256(left), right) for left, right in zip(lefts, rights)]
        upper_siblings = b"".join(left + right for left, right in zip(lefts, rights))

        @cache
        def siblings(level: int, node: int) -> bytes:
            if level == len(parents):
                return upper_siblings
            return b"".join(parents[level][node // FANOUT].sides(node % FANOUT)) + siblings(level + 1, node // FANOUT)

        @cache
        def fold(level: int, node: int, digest: bytes) -> bytes:
            if level < len(parents):
                return fold(level + 1, node // FANOUT, parents[level][node // FANOUT].fold(node % FANOUT, digest))
            for state, right in upper:
                digest = _resume(state, digest, right)
            return digest

        received = [d.encode() for d in rows.column("received").to_pylist()]
        folded = [fold(0, i, digest).decode() for i, digest in enumerate(received)]
        # siblings(0, i) itself is not kept: a block holds thousands of documents
        proofs = [hashlib.sha256(siblings.__wrapped__(0, i)).hexdigest() for i in range(len(leaves))]
        return pa.table({
            "doc_id": rows.column("doc_id"), "leaf": rows.column("leaf"),
            "subroot": above.column("subroot").to_pylist() * len(rows), "root": [root] * len(rows),
            "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded],
        })

    return run


@dataclass
class Manifest:
    """The trees of a document table: nodes by stage, ``levels`` levels apart, for documents and for sources."""

    documents: list[DataFrame]
    sources: list[DataFrame]
    root: str
    levels: int

    def source_roots(self) -> DataFrame:
        """(source, subroot) of every source; the source is NULL for documents without one."""
        return self.sources[0].select(F.when(F.col("key") != "", F.substr("key", F.lit(2))).alias("source"),
                                      F.col("digest").alias("subroot"))

    def _blocks(self, nodes: DataFrame):
        return nodes.groupBy("grp", F.floor(F.col("pos") / FANOUT ** self.levels).alias("block"))

    def _paths(self, stages: list[DataFrame], paths: DataFrame) -> DataFrame:
        for nodes in stages:
            paths = (self._blocks(nodes).cogroup(paths.groupBy("grp", "pos"))
                     .applyInArrow(_descend(self.levels), _PATH))
        return paths

    def proofs(self) -> DataFrame:
        """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) of every document.

        ``proof_sha256`` covers the siblings from the leaf to the root, left to right in each level.
        ``folded_root`` is the root that the received copy leads to; a copy is verified if that is ``root``.
        """
        top = self.sources[-1].select(
            "grp", "pos", "key", "digest", F.lit(None).cast("string").alias("subroot"),
            *(F.array().cast("array<binary>").alias(c) for c in ("lefts", "rights")))
        sources = self._paths(self.sources[-2::-1], top)
        roots = sources.select(F.col("key").alias("grp"), F.lit(0).cast("long").alias("pos"), F.lit(None).cast("string").alias("key"),
                               "digest", F.col("digest").alias("subroot"), "lefts", "rights")
        blocks = self._paths(self.documents[-2:0:-1], roots)
        return (self._blocks(self.documents[0]).cogroup(blocks.groupBy("grp", "pos"))
                .applyInArrow(_prove(self.levels, self.root), _PROOF))


def _stages(scratch: Scratch, nodes: DataFrame, levels: int, name: str) -> list[DataFrame]:
    """``nodes`` and the stages above it, until every group has one node; always at least one stage above."""
    size = nodes.agg(F.max("size")).first()[0] or 1
    stages = [nodes]
    while len(stages) == 1 or size > 1:
        below = stages[-1].withColumnRenamed("leaf", "digest").select("grp", "pos", "size", "digest")
        climbed = (below.groupBy("grp", F.floor(F.col("pos") / FANOUT ** levels))
                   .applyInArrow(_climb(levels), "grp string, pos long, size long, digest string, key string"))
        stages.append(scratch.write(climbed, f"{name}-{len(stages)}"))
        size = -(-size // FANOUT ** levels)
    return stages


def build_manifest(docs: DataFrame, received: dict[str, Column] | None = None, levels: int = BLOCK_LEVELS) -> Manifest:
    """The hash trees over all rows of ``docs`` (doc_id, source, lang, n_chars, text).

    ``received`` gives, for fields that may have changed since, the value that a received copy holds.

    A NULL field is hashed as such and differs from an empty one. Rows without a doc_id come first in their
    source; rows that repeat a doc_id are leaves of their own, ordered by digest. Documents without a source
    form a source of their own, ahead of the others. An empty table has the root ``""`` and no proofs.
    Other columns of ``docs`` are not read.
    """
    scratch = Scratch(docs.sparkSession, "merkle")
    stored = {name: F.col(name).cast(kind) for name, kind in FIELDS.items()}
    copies = stored | {name: value.cast(FIELDS[name]) for name, value in (received or {}).items()}
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), stored["source"]), F.lit("")).alias("grp"), stored["doc_id"].alias("doc_id"),
        record_digest(*stored.values()).alias("leaf"), record_digest(*copies.values()).alias("received"))
    documents = _stages(scratch, numbered(scratch, leaves, "grp", ["doc_id", "leaf"], "leaves"), levels, "documents")
    subroots = documents[-1].select(F.lit("").alias("grp"), F.col("grp").alias("key"), "digest")
    sources = _stages(scratch, numbered(scratch, subroots, "grp", ["key"], "subroots"), levels, "sources")
    top = sources[-1].first()
    return Manifest(documents, sources, top["digest"] if top else "", levels)
