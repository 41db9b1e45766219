"""A Merkle manifest of a dataset: one digest vouches for every record.

Records are leaves.  The leaves of each part (a language, a source) form a tree whose parents
hash up to eight consecutive children; the roots of all parts form one more tree.  A parent is
kept as the state of its hash before each child slot.  To check a record, its digest takes its
old slot: hashing resumes from the state kept for that slot and reads only the new digest and
the siblings to its right, level by level up to the root.

Spark cuts a tree into blocks of consecutive nodes, each the whole subtree of one upper node,
so a task never holds more than BLOCK nodes and the few levels above them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.staging import stage
from paymart.operators.identity import assign_identity

BRANCHES, LEVELS = 8, 3
BLOCK = BRANCHES**LEVELS
#: Parents above a node, lowest first: the slot that leads to the node, and all children.
PATH = "array<struct<slot:int,run:array<string>>>"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class Parent:
    """A node over up to eight children, with its hash state before each of them."""

    def __init__(self, run: list[str]):
        self.run, self.states, state = run, [], hashlib.sha256()
        for child in run:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def fold(self, slot: int, child: str) -> str:
        """This node's digest with another child in a slot."""
        state = self.states[slot].copy()
        state.update("".join([child, *self.run[slot + 1 :]]).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> str:
        return "".join(self.run[:slot] + self.run[slot + 1 :])


def subtree(nodes: list[str], total: int) -> tuple[list[list[Parent]], str]:
    """Levels of parents over one block, lowest first, and its top digest.

    A tree of ``total`` nodes that fits into a block ends as soon as one node remains; a block of
    a larger tree always rises LEVELS levels, so that the tops of all blocks stand side by side.
    """
    levels: list[list[Parent]] = []
    while len(nodes) > 1 if total <= BLOCK else len(levels) < LEVELS:
        levels.append([Parent(nodes[i : i + BRANCHES]) for i in range(0, len(nodes), BRANCHES)])
        nodes = [parent.digest for parent in levels[-1]]
    return levels, nodes[0]


def _path(levels: list[list[Parent]], at: int) -> list[tuple[int, Parent]]:
    return [(at // BRANCHES**k % BRANCHES, level[at // BRANCHES ** (k + 1)]) for k, level in enumerate(levels)]


def leaf_digest(fields: Sequence[str | Column]) -> Column:
    """SHA-256 of a record in hex: each field as its length in bytes, a colon and its value, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / BLOCK))


def _tops(nodes: DataFrame) -> DataFrame:
    """The next row of nodes (tree, at, total, digest): the top of each block of the given ones."""

    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        total = table["total"][0].as_py()
        found = subtree(table["digest"].to_pylist(), total)[1]
        return pa.table({"tree": table["tree"][:1], "at": table["block"][:1], "total": [-(-total // BLOCK)], "digest": [found]})

    return _blocks(nodes).groupBy("tree", "block").applyInArrow(top, "tree long, at long, total long, digest string")


def _paths(nodes: DataFrame) -> DataFrame:
    """(tree, at, above, top) of every node (tree, at, total, digest): the parents above it and the tree's root."""
    if not nodes.where("total > 1").limit(1).count():
        return nodes.select("tree", "at", F.array().cast(PATH).alias("above"), F.col("digest").alias("top"))

    def local(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        levels = subtree(table["digest"].to_pylist(), table["total"][0].as_py())[0]
        above = [[{"slot": s, "run": p.run} for s, p in _path(levels, i)] for i in range(len(table))]
        kind = pa.list_(pa.struct([("slot", pa.int32()), ("run", pa.list_(pa.string()))]))
        return table.select(["tree", "at", "block"]).append_column("near", pa.array(above, kind))

    near = _blocks(nodes).groupBy("tree", "block").applyInArrow(local, f"tree long, at long, block long, near {PATH}")
    upper = _paths(stage(_tops(nodes), "nodes")).withColumnRenamed("at", "block")
    return near.join(upper, ["tree", "block"]).select("tree", "at", F.concat("near", "above").alias("above"), "top")


def _placed(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leaves with their tree, place and tree size, and (tree, part) of every part in order."""
    numbered = assign_identity(leaves, "_pm_at", ["part", "key", "leaf"], id_type="long")
    parts = numbered.groupBy("part").agg(F.min("_pm_at").alias("first"), F.count(F.lit(1)).alias("total"))
    parts = stage(assign_identity(parts, "tree", ["part"], offset=-1, id_type="long"), "parts")
    joined = numbered.join(parts.withColumnRenamed("part", "_pm_part_name"), F.col("part").eqNullSafe(F.col("_pm_part_name")))
    return joined.select("tree", (F.col("_pm_at") - F.col("first")).alias("at"), "total", "key", "leaf", "received"), parts


def audit(
    docs: DataFrame,
    received: Mapping[str, str] | None = None,
    fields: Sequence[str] = FIELDS,
    part: str = "lang",
    key: str = "doc_id",
) -> DataFrame:
    """Check received records against the manifest of the original ones.

    ``received`` names, for fields that may have changed on the way, the column that holds the
    received value; all other fields count as unchanged.  Per record: key, leaf (its digest),
    subroot (of its part), root, proof_sha256 (digest of all siblings on its way to the root,
    lowest level first), folded_root (the root that the received record leads to) and verified.

    Parts are ordered by name, null first, and records by key, null first; records that repeat a
    key are ordered by their digest, and equal ones are leaves of their own.  Null and empty texts
    have different digests.  Texts are hashed whole, whatever their length.  An empty table gives
    no rows.  Other columns of ``docs`` play no part, whatever their names.
    """
    received = received or {}
    changed = [received.get(f, f) for f in fields]
    leaves = docs.select(
        F.col(part).cast("string").alias("part"), F.col(key).alias("key"), leaf_digest(fields).alias("leaf"), leaf_digest(changed).alias("received")
    )
    placed, parts = _placed(stage(leaves, "leaves"))
    placed = stage(placed, "placed")
    up = _paths(stage(_tops(placed.withColumnRenamed("leaf", "digest")), "nodes")).withColumnRenamed("top", "subroot")
    up = stage(up, "paths")
    roots = up.where("at = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(parts.count()).cast("long").alias("total"), F.col("subroot").alias("digest"))
    last = _paths(stage(roots, "nodes")).select(F.col("at").alias("tree"), F.col("above").alias("last"), F.col("top").alias("root"))
    ways = up.join(last, "tree").select("tree", F.col("at").alias("block"), F.concat("above", "last").alias("above"), "subroot", "root")

    kind = docs.schema[key].dataType.simpleString()
    columns = ["key", "leaf", "subroot", "root", "proof_sha256", "folded_root"]

    def fold(own: pa.Table, way: pa.Table) -> pa.Table:
        own = own.sort_by("at")
        levels = subtree(own["leaf"].to_pylist(), own["total"][0].as_py())[0]
        above = [(step["slot"], Parent(step["run"])) for step in way["above"][0].as_py()]
        rest = "".join(parent.siblings(slot) for slot, parent in above).encode()
        proofs, roots = [], []
        for at, digest in enumerate(own["received"].to_pylist()):
            path = _path(levels, at)
            proofs.append(hashlib.sha256("".join(p.siblings(s) for s, p in path).encode() + rest).hexdigest())
            for slot, parent in (*path, *above):
                digest = parent.fold(slot, digest)
            roots.append(digest)
        same = [pa.array(way[c].to_pylist() * len(own), pa.string()) for c in ("subroot", "root")]
        return pa.table([own["key"], own["leaf"], *same, pa.array(proofs, pa.string()), pa.array(roots, pa.string())], names=columns)

    types = ", ".join([f"key {kind}", *(f"{c} string" for c in columns[1:])])
    folded = _blocks(placed).groupBy("tree", "block").cogroup(ways.groupBy("tree", "block")).applyInArrow(fold, types)
    return folded.withColumnRenamed("key", key).withColumn("verified", F.col("folded_root") == F.col("root"))
