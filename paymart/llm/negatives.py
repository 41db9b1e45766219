"""Hard negatives from a multiway tree of split points.

Scores are inner products of scaled integer vectors.  One more coordinate gives all vectors the
same length, so a score stands for a distance and a range of scores for a ring around a query.
The tree deals vectors out to the nearest of up to WAYS split points, level by level.  Each split
point keeps the range of its distances to every sibling's subtree; where a range and a query's
ring don't meet, the whole subtree is passed over.  Leaves are compared in full, so results are
exact.

The tree is fitted on a bounded sample, but holds every row.  Leaves are stored in blocks as a
table.  Queries are taken QUERIES at a time: each such set is sent to all tasks, which go once
through the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.staging import stage
from paymart.llm.vectors import dimensions, matrix, packed, unpacked

WAYS, LEAF, MAX_LEVELS = 16, 512, 3
#: Vectors that the split points are chosen from, at most about.
SAMPLE = 20_000
BLOCK, ROWS_PER_TASK, QUERIES, QUERIES_AT_ONCE = 1024, 10_000, 10_000, 1024
#: Scores lie between -LIMIT and LIMIT: doubles hold them exactly, and a long a score with a place in a block.
LIMIT = 1 << 52
POINTS = "id long, label long, vec binary"
WANTED = "array<struct<tag:long,low:long,high:long>>"


def integer_vectors(rows: DataFrame, key: str, vector: str, label: str, anchors: Column, scale: float) -> DataFrame:
    """(id, label, vec, square, anchor) with vec = floor(scale * x) and its squared length; one row per key."""
    width, names = dimensions(rows, vector), ["id", "label", "vec", "square", "anchor"]

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, whole = matrix(batch.column(2), width)
            found = np.floor(found * scale)
            square = (found * found).sum(axis=1)
            whole &= square < LIMIT
            kept = pa.array(whole)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(kept), batch.column(1).filter(kept), packed(found[whole]), pa.array(square[whole]), batch.column(3).filter(kept)], names)

    known = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(F.col(key).cast("long"), F.col(label).cast("long"), vector, F.coalesce(anchors, F.lit(False)))
    found = known.mapInArrow(scaled, f"{POINTS}, square double, anchor boolean")
    return found.groupBy("id").agg(F.min(F.struct("label", "vec", "square", "anchor")).alias("row")).select("id", "row.*")


@dataclass
class Tree:
    """Split points by level, (groups, WAYS, coordinates), and each one's distances to its siblings' subtrees."""

    reach: float  # the squared length that the added coordinate gives every vector
    points: list[np.ndarray]
    low: list[np.ndarray] | None = None
    high: list[np.ndarray] | None = None

    def lifted(self, x: np.ndarray) -> np.ndarray:
        return np.c_[x, np.sqrt(np.maximum(self.reach - (x * x).sum(axis=1), 0))]


def _distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distances to split points; unused ones are infinitely far."""
    squares = (x * x).sum(axis=1)[:, None] + (points * points).sum(axis=1)[None] - 2 * x @ points.T
    return np.where(np.isnan(squares), np.inf, np.sqrt(np.maximum(squares, 0)))


def _split_points(x: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Up to WAYS vectors far from each other, out of three times as many drawn at random."""
    drawn = np.unique(x[random.permutation(len(x))[: 3 * WAYS]], axis=0)
    chosen = drawn[:1]
    while len(chosen) < min(WAYS, len(drawn)):
        chosen = np.concatenate([chosen, drawn[_distances(drawn, chosen).min(axis=1).argmax()][None]])
    return np.concatenate([chosen, np.full((WAYS - len(chosen), x.shape[1]), np.nan)])


def fit_tree(sample: np.ndarray, reach: float, rows: int) -> Tree:
    tree, random = Tree(reach, []), np.random.default_rng(11)
    x, group = tree.lifted(sample), np.zeros(len(sample), np.int64)
    for level in range(MAX_LEVELS):
        points = np.full((WAYS**level, WAYS, x.shape[1]), np.nan)
        for g in np.unique(group):
            points[g] = _split_points(x[group == g], random)
        empty = np.isnan(points[:, 0, 0])  # no sampled vector came here, but others may
        points[empty, 0] = 0
        tree.points.append(points)
        group = _descend(tree, x, level, group)[0]
        if WAYS ** (level + 1) * LEAF >= rows:
            break
    return tree


def _descend(tree: Tree, x: np.ndarray, level: int, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group each vector goes to next, and its distances to all split points of its own group."""
    found = np.empty((len(x), WAYS))
    for g in np.unique(group):
        own = group == g
        found[own] = _distances(x[own], tree.points[level][g])
    return group * WAYS + found.argmin(axis=1), found


def _leaf_blocks(tree: Tree, points: DataFrame, rows: int) -> DataFrame:
    """All vectors in blocks of one leaf each, with their distance ranges to the split points on the way."""
    levels = len(tree.points)
    shared = points.sparkSession.sparkContext.broadcast(tree)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            if not len(batch):
                continue
            x = own.lifted(unpacked(batch.column(2), np.float64))
            group, far = np.zeros(len(x), np.int64), []
            for level in range(levels):
                group, found = _descend(own, x, level, group)
                far.append(found)
            near = far[-1].min(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(near), *batch.columns, packed(np.concatenate(far, axis=1))], ["leaf", "near", "id", "label", "vec", "far"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = batch.column(0).to_numpy()
            cuts = np.r_[0, np.flatnonzero(leaf[1:] != leaf[:-1]) + 1, len(leaf)]
            for a, b in ((k, min(k + BLOCK, high)) for low, high in zip(cuts[:-1], cuts[1:]) for k in range(low, high, BLOCK)):
                part = pa.Table.from_batches([batch.slice(a, b - a)]).sort_by("id")
                far = unpacked(part["far"], np.float64)
                columns = [part["id"].to_numpy(), part["label"].to_numpy(), unpacked(part["vec"], np.float64), far.min(axis=0), far.max(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array([int(leaf[a])]), *(pa.array([c.tobytes()], pa.binary()) for c in columns)], ["leaf", "ids", "labels", "vecs", "low", "high"])

    order = ["leaf", "near", "id"]
    dealt = points.mapInArrow(assign, f"leaf long, near double, {POINTS}, far binary").repartitionByRange(rows // ROWS_PER_TASK + 1, *order).sortWithinPartitions(*order)
    return dealt.select("leaf", "id", "label", "vec", "far").mapInArrow(gather, "leaf long, ids binary, labels binary, vecs binary, low binary, high binary")


def _add_ranges(tree: Tree, blocks: DataFrame) -> None:
    """Give every split point its distance ranges; one row per leaf, of which the tree has few, reaches the driver."""

    def merge(table: pa.Table) -> pa.Table:
        low, high = unpacked(table["low"], np.float64).min(axis=0), unpacked(table["high"], np.float64).max(axis=0)
        return pa.table({"leaf": table["leaf"][:1], "low": packed(low[None]), "high": packed(high[None])})

    found = blocks.select("leaf", "low", "high").groupBy("leaf").applyInArrow(merge, "leaf long, low binary, high binary").toArrow()
    levels, leaf = len(tree.points), found["leaf"].to_numpy()
    low, high = (unpacked(found[c], np.float64).reshape(len(leaf), levels, WAYS) for c in ("low", "high"))
    tree.low, tree.high = [], []
    for level in range(levels):
        subtree = leaf // WAYS ** (levels - 1 - level)
        tree.low.append(np.full((WAYS ** (level + 1), WAYS), np.inf))
        tree.high.append(np.full((WAYS ** (level + 1), WAYS), -np.inf))
        np.minimum.at(tree.low[level], subtree, low[:, level])
        np.maximum.at(tree.high[level], subtree, high[:, level])


def build_index(points: DataFrame) -> tuple[Tree, DataFrame]:
    """The tree over all (id, label, vec, square) rows, and the table of its leaf blocks."""
    rows, reach = points.agg(F.count(F.lit(1)), F.max("square")).first()
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= (1 << 30) * min(1.0, SAMPLE / max(1, rows))
    tree = fit_tree(unpacked(points.where(drawn).select("vec").toArrow()["vec"], np.float64), reach or 0.0, rows)
    blocks = stage(_leaf_blocks(tree, points.select("id", "label", "vec"), rows), "leaves")
    _add_ranges(tree, blocks)
    return tree, blocks


class Search:
    """Finds the ``keep`` best rows in every wanted score range of some queries, block after block."""

    def __init__(self, tree: Tree, queries: pa.Table, keep: int, same_label: bool):
        self.tree, self.keep, self.same_label = tree, keep, same_label
        self.ids, self.labels = (queries[c].to_numpy() for c in ("id", "label"))
        self.vecs = unpacked(queries["vec"], np.float64)
        wanted = queries["wanted"].to_pylist()
        shape = len(wanted), max(map(len, wanted))
        self.tags, self.low, self.high = np.zeros(shape, np.int64), np.full(shape, LIMIT), np.full(shape, -LIMIT)
        for i, ranges in enumerate(wanted):
            for j, one in enumerate(ranges):
                self.tags[i, j], self.low[i, j], self.high[i, j] = one["tag"], one["low"], one["high"]
        self.scores, self.found = np.full((*shape, keep), -LIMIT), np.zeros((*shape, keep), np.int64)
        self.lifted = np.c_[self.vecs, np.zeros(len(self.vecs))]
        self.squares = (self.vecs * self.vecs).sum(axis=1) + tree.reach
        self.path: list[tuple[int, np.ndarray, np.ndarray]] = []

    def _open(self, who: np.ndarray, far: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which queries have a ring that the given distance ranges from split points meet.

        A ring starts where the highest score wanted lies and ends at the lowest one, or at the
        worst find of a range that already has all its finds.
        """
        used = np.isfinite(low)
        far, low, high = far[:, used], low[used], high[used]
        least = np.maximum(low - far, far - high).max(axis=1, initial=0)
        most = (far + high).min(axis=1, initial=np.inf)
        floor, top = np.maximum(self.low[who], self.scores[who, :, -1]), self.high[who]
        live = floor <= top
        lowest, highest = np.where(live, floor, LIMIT).min(axis=1), np.where(live, top, -LIMIT).max(axis=1)
        slack = 1e-6 * (1 + self.squares[who])  # distances are rounded, scores are not
        return live.any(axis=1) & (least * least <= self.squares[who] - 2.0 * lowest + slack) & (most * most >= self.squares[who] - 2.0 * highest - slack)

    def visit(self, leaf: int, ids: np.ndarray, labels: np.ndarray, vecs: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Search one block unless the ranges on the way to its leaf rule it out."""
        who, levels = np.arange(len(self.ids)), len(self.tree.points)
        for level in range(levels):
            node = leaf // WAYS ** (levels - 1 - level)
            if len(self.path) <= level or self.path[level][0] != node // WAYS:
                self.path[level:] = [(node // WAYS, who, _distances(self.lifted[who], self.tree.points[level][node // WAYS]))]
            _, who, far = self.path[level]
            met = self._open(who, far, self.tree.low[level][node], self.tree.high[level][node])
            who, far = who[met], far[met]
            if not len(who):
                return
        who = who[self._open(who, far, low[-WAYS:], high[-WAYS:])]
        for k in range(0, len(who), QUERIES_AT_ONCE):
            self._compare(who[k : k + QUERIES_AT_ONCE], ids, labels, vecs)

    def _compare(self, who: np.ndarray, ids: np.ndarray, labels: np.ndarray, vecs: np.ndarray) -> None:
        places = BLOCK - 1 - np.arange(len(ids))  # of equal scores, the smaller id ranks higher
        ranked = np.rint(self.vecs[who] @ vecs.T).astype(np.int64) * BLOCK + places
        allowed = ((self.labels[who, None] == labels) == self.same_label) & (self.ids[who, None] != ids)
        ranked[~allowed] = -LIMIT * BLOCK
        ranked.sort(axis=1)
        for j in range(self.low.shape[1]):
            ends = (ranked < (self.high[who, j, None] + 1) * BLOCK).sum(axis=1)
            at = ends[:, None] - 1 - np.arange(self.keep)
            best = np.take_along_axis(ranked, np.maximum(at, 0), axis=1)
            scores = best // BLOCK
            good = (at >= 0) & (scores >= self.low[who, j, None]) & (scores > -LIMIT)
            scores = np.concatenate([self.scores[who, j], np.where(good, scores, -LIMIT)], axis=1)
            found = np.concatenate([self.found[who, j], ids[np.minimum(BLOCK - 1 - best % BLOCK, len(ids) - 1)]], axis=1)
            order = np.lexsort((found, -scores), axis=1)[:, : self.keep]
            self.scores[who, j], self.found[who, j] = np.take_along_axis(scores, order, axis=1), np.take_along_axis(found, order, axis=1)

    def results(self) -> pa.RecordBatch:
        i, j, k = np.nonzero(self.scores > -LIMIT)
        columns = self.ids[i], self.tags[i, j], self.found[i, j, k], self.scores[i, j, k]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "tag", "found", "score"])


def _searcher(tree: Broadcast, queries: Broadcast, keep: int, same_label: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Search(tree.value, queries.value, keep, same_label)
        for batch in batches:
            for row in range(len(batch)):
                ids, labels, vecs, low, high = (np.frombuffer(batch.column(c)[row].as_buffer(), t) for c, t in enumerate(("i8", "i8", "f8", "f8", "f8"), 1))
                own.visit(batch.column(0)[row].as_py(), ids, labels, vecs.reshape(len(ids), -1), low, high)
        yield own.results()

    return search


def search_ranges(tree: Tree, blocks: DataFrame, queries: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """(id, tag, rank, found, score): for queries (id, label, vec, wanted), the ``keep`` best rows of each wanted range.

    Rows share the query's label or, without ``same_label``, have another one.  Higher scores
    come first, then smaller ids.
    """
    context = blocks.sparkSession.sparkContext
    sets, shared, found = queries.count() // QUERIES + 1, context.broadcast(tree), []
    for k in range(sets):
        own = queries.where(F.pmod(F.xxhash64("id", F.lit("set")), F.lit(sets)) == k).select("id", "label", "vec", "wanted").toArrow()
        if len(own):
            search = _searcher(shared, context.broadcast(own), keep, same_label)
            best = Window.partitionBy("id", "tag").orderBy(F.desc("score"), "found")
            rows = blocks.mapInArrow(search, "id long, tag long, found long, score long").withColumn("rank", F.row_number().over(best))
            found.append(stage(rows.where(F.col("rank") <= keep), "found"))
    empty = blocks.sparkSession.createDataFrame([], "id long, tag long, found long, score long, rank int")
    return reduce(DataFrame.unionByName, found, empty)


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: float = 256,
) -> DataFrame:
    """Rows of other labels that score almost as high as an anchor's own positives.

    Scores are inner products of floor(scale * x).  An anchor's positives are the best other rows of
    its label; for each, the best rows of other labels are returned whose score lies within
    ``percent`` of the positive's: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.  Ties go to the smaller key.  An anchor without positives,
    or a positive without such rows, gives no rows.

    Rows with a null key, label or vector, with a null or non-finite component, or too long for
    exact scores (2**26 after scaling) take no part.  Shorter vectors count as filled up with
    zeros.  Of rows that repeat a key, the one of the smallest label and vector counts.
    """
    points = stage(integer_vectors(rows, key, vector, label, anchors, scale), "points")
    tree, blocks = build_index(points)
    queries = stage(points.where("anchor").select("id", "label", "vec"), "anchors")
    everything = F.array(F.struct(F.lit(0).alias("tag"), F.lit(1 - LIMIT).alias("low"), F.lit(LIMIT - 1).alias("high"))).cast(WANTED)
    liked = search_ranges(tree, blocks, queries.withColumn("wanted", everything), positives, same_label=True)

    # no score lies between two shares of a negative one; div rounds towards zero
    ranges = liked.where("score >= 0").select(
        "id", F.struct(F.col("found").alias("tag"), F.expr(f"({percent[0]} * score + 99) div 100").alias("low"), F.expr(f"({percent[1]} * score) div 100").alias("high")).alias("range")
    )
    wanted = ranges.groupBy("id").agg(F.collect_list("range").cast(WANTED).alias("wanted"))
    found = search_ranges(tree, blocks, stage(queries.join(wanted, "id"), "queries"), negatives, same_label=False)
    scores = liked.select("id", F.col("found").alias("tag"), F.col("score").alias("positive_score"))
    return found.join(scores, ["id", "tag"]).select(
        F.col("id").alias("anchor_id"), F.col("tag").alias("positive_id"), "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
