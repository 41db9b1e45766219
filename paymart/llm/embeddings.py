"""Near-duplicate vectors by sorted projection passes.

In each pass a vector gets a few random hashes: which of many random directions it leans to
most, and to which side.  Vectors are ordered by their hashes, first one first, so that similar
ones come to stand close together, and every vector is compared with its neighbours in a bounded
window.  Each pass draws new directions, and the links that all passes verify are joined to
components.

A large group of copies overflows any window.  Windows still chain its members together; the
links of each member are then counted exactly within its component.  Members are dealt into
rings around the centre of a large component.  Rings so close to the centre that no two of
their members can be too far apart need no comparison, rings too far apart hold no links, and
only what is left is compared, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.neardup import connected_components
from paymart.llm.staging import stage
from paymart.llm.vectors import bounds, dimensions, matrix, packed, unpacked, whole_groups

#: Passes, and how many run in one job: each holds a copy of all vectors in its shuffle.
PASSES, PASSES_PER_JOB = 12, 3
#: Hashes per pass, the directions each chooses from, and the neighbours a vector meets at least.
HASHES, DIRECTIONS, WINDOW = 4, 64, 256
ROWS_PER_TASK = 100_000
#: Most members that are compared with each other at once, and rings up to the greatest angle of a link.
TILE, RINGS = 2048, 32
#: Members of a large component, at most about, that place its centre.
CENTRE_SAMPLE = 1000


def unit_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, unit) of every whole, non-zero vector, scaled to length 1 in doubles; one row per key."""
    width = dimensions(rows, vector)

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, _ = matrix(batch.column(1), width)
            found /= np.maximum(np.abs(found).max(axis=1, initial=0), 1e-300)[:, None]
            length = np.sqrt((found * found).sum(axis=1))
            good = length > 0
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)), packed(found[good] / length[good, None])], ["id", "unit"])

    kept = rows.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), vector)
    return kept.mapInArrow(scale, "id long, unit binary").groupBy("id").agg(F.min("unit").alias("unit"))


def _hashed(units: DataFrame, first: int, last: int) -> DataFrame:
    """Each vector once per pass, with the pass and its concatenated hashes."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: list[list[np.ndarray]] = []
        for batch in batches:
            x = unpacked(batch.column(1), np.float64)
            if len(x) and not turns:
                turns = [list(np.random.default_rng(p).standard_normal((HASHES, x.shape[1], DIRECTIONS))) for p in range(first, last)]
            for p, turn in enumerate(turns, first):
                code = np.zeros(len(x), np.int64)
                for directions in turn:
                    lean = x @ directions
                    most = np.abs(lean).argmax(axis=1)
                    code = code * 2 * DIRECTIONS + 2 * most + (lean[np.arange(len(x)), most] > 0)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), p, "i4")), pa.array(code), *batch.columns], ["pass", "code", "id", "unit"])

    return units.select("id", "unit").mapInArrow(hashes, "pass int, code long, id long, unit binary")


def components(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row in its component."""
    near = near | np.eye(len(near), dtype=bool)
    labels = np.arange(len(near))
    while True:
        lower = np.where(near, labels[None], len(near)).min(axis=1)
        if (lower == labels).all():
            return labels
        labels = lower


def _links(ids: np.ndarray, x: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold together what is similar among the given vectors."""
    near = x @ x.T >= cosine
    if near.sum() <= len(x):
        return ids[:0], ids[:0]
    first = components(near)
    return np.maximum(ids, ids[first]), np.minimum(ids, ids[first])


def _compare_windows(cosine: float):
    """Compare sorted vectors block by block, each block with itself and the one before.

    The first and last block of a partition come out too (``edge`` 1 and 0 at the border they
    touch), so that neighbours on both sides of a border can be compared afterwards.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        names = ["a", "b", "border", "edge", "unit"]

        def edge(ids: np.ndarray, x: np.ndarray, border: int, side: int) -> pa.RecordBatch:
            n = len(ids)
            return pa.RecordBatch.from_arrays([pa.array(ids), pa.nulls(n, pa.int64()), pa.array(np.full(n, border, "i4")), pa.array(np.full(n, side, "i4")), packed(x)], names)

        old_ids, old = np.zeros(0, np.int64), None
        for batch in batches:
            all_ids, rows = batch.column(0).to_numpy(), unpacked(batch.column(1), np.float64)
            for k in range(0, len(rows), WINDOW):
                ids, x = all_ids[k : k + WINDOW], rows[k : k + WINDOW]
                if old is None:
                    yield edge(ids, x, part, 1)
                both_ids, both = np.r_[old_ids, ids], x if old is None else np.concatenate([old, x])
                a, b = _links(both_ids, both, cosine)
                n = int((a != b).sum())
                if n:
                    yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b]), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
                old_ids, old = both_ids[-WINDOW:], both[-WINDOW:]
        if old is not None:
            yield edge(old_ids, old, part + 1, 0)

    return compare


def window_links(units: DataFrame, cosine: float, first: int = 0, last: int = PASSES) -> DataFrame:
    """Verified links (a, b), a > b, between neighbours in the orders of some passes."""
    tasks = units.count() * (last - first) // ROWS_PER_TASK + 1
    order = ["pass", "code", "id"]
    ordered = _hashed(units, first, last).repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    found = stage(ordered.select("id", "unit").mapInArrow(_compare_windows(cosine), "a long, b long, border int, edge int, unit binary"), "windows")

    def meet(table: pa.Table) -> pa.Table:
        a, b = _links(table["a"].to_numpy(), unpacked(table["unit"], np.float64), cosine)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    borders = found.where("border is not null").groupBy("border").applyInArrow(meet, "a long, b long")
    return found.where("b is not null").select("a", "b").unionByName(borders)


def _count_tiles(cosine: float):
    """Count each member's links to the other side of its tile pair; a tile alone meets itself."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "pair"):
            ids, side, x = table["id"].to_numpy(), table["side"].to_numpy(), unpacked(table["unit"], np.float64)
            found = np.zeros(len(ids), np.int64)
            at = bounds(table["pair"].to_numpy())
            for low, high in zip(at[:-1], at[1:]):
                left, right = (low + np.flatnonzero(side[low:high] == s) for s in (0, 1))
                if len(right):
                    near = x[left] @ x[right].T >= cosine
                    found[left], found[right] = near.sum(axis=1), near.sum(axis=0)
                else:
                    near = x[left] @ x[left].T >= cosine
                    np.fill_diagonal(near, False)
                    found[left] = near.sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found)], ["id", "n_links"])

    return count


def _ringed(members: DataFrame, cosine: float) -> DataFrame:
    """Members (root, id, unit, n) of large components with the ring around the centre they lie in.

    Any point would do as the centre; the mean of some members keeps the rings few.
    """

    def middle(table: pa.Table) -> pa.Table:
        return pa.table({"root": table["root"][:1], "centre": packed(unpacked(table["unit"], np.float64).mean(axis=0, keepdims=True))})

    chosen = members.where((F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / CENTRE_SAMPLE)) == 0) | (F.col("id") == F.col("root")))
    centres = chosen.select("root", "unit").groupBy("root").applyInArrow(middle, "root long, centre binary")

    def ring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = math.acos(cosine) / RINGS
        for batch in batches:
            x, centre = (unpacked(batch.column(c), np.float64) for c in ("unit", "centre"))
            lean = (x * centre).sum(axis=1) / np.maximum(np.sqrt((centre * centre).sum(axis=1)), 1e-300)
            rings = np.floor(np.arccos(np.clip(lean, -1, 1)) / step).astype("i4")
            yield pa.RecordBatch.from_arrays([*batch.select(["root", "id", "unit"]).columns, pa.array(rings)], ["root", "id", "unit", "ring"])

    return members.join(centres, "root").select("root", "id", "unit", "centre").mapInArrow(ring, "root long, id long, unit binary, ring int")


def count_links(members: DataFrame, cosine: float) -> DataFrame:
    """(id, n_links): how many members of its component each of (root, id, unit) is linked with."""
    sizes = members.groupBy("root").agg(F.count(F.lit(1)).alias("n"))
    sized = stage(members.join(sizes, "root"), "members")
    small = sized.where(F.col("n") <= TILE).select(F.xxhash64("root").alias("pair"), F.lit(0).alias("side"), "id", "unit")
    large = stage(_ringed(sized.where(F.col("n") > TILE), cosine), "rings")
    rings = stage(large.groupBy("root", "ring").agg(F.count(F.lit(1)).alias("n")), "ring_sizes")

    one, two = rings.alias("one"), rings.alias("two")
    met = one.join(two, F.col("one.root") == F.col("two.root")).select(
        F.col("one.root").alias("root"), F.col("one.ring").alias("ring"), F.col("two.ring").alias("other"), F.col("one.n").alias("n"), F.col("two.n").alias("others")
    )
    # one ring is left as a margin for rounding on either side
    sure = F.col("ring") + F.col("other") + 2 < RINGS
    apart = F.abs(F.col("ring") - F.col("other")) > RINGS + 2
    certain = met.where(sure).groupBy("root", "ring").agg(F.sum(F.col("others") - (F.col("ring") == F.col("other")).cast("int")).alias("n_links"))
    counted = large.join(certain, ["root", "ring"]).select("id", "n_links")

    tiles = lambda n: F.sequence(F.lit(0), F.ceil(F.col(n) / TILE).cast("int") - 1)
    open_pairs = met.where(~sure & ~apart & (F.col("ring") <= F.col("other")))
    open_pairs = open_pairs.withColumn("tile", F.explode(tiles("n"))).withColumn("other_tile", F.explode(tiles("others")))
    open_pairs = open_pairs.where("ring < other or tile <= other_tile").withColumn("pair", F.xxhash64("root", "ring", "tile", "other", "other_tile"))
    left = open_pairs.select("root", "ring", "tile", "pair", F.lit(0).alias("side"))
    right = open_pairs.where("ring < other or tile < other_tile").select("root", F.col("other").alias("ring"), F.col("other_tile").alias("tile"), "pair", F.lit(1).alias("side"))
    tiled = large.join(rings, ["root", "ring"]).withColumn("tile", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / TILE)).cast("int"))
    unsure = tiled.join(left.unionByName(right), ["root", "ring", "tile"]).select("pair", "side", "id", "unit")

    pairs = small.unionByName(unsure).repartition("pair").sortWithinPartitions("pair")
    compared = pairs.mapInArrow(_count_tiles(cosine), "id long, n_links long")
    return compared.unionByName(counted).groupBy("id").agg(F.sum("n_links").alias("n_links"))


def near_duplicate_vectors(rows: DataFrame, cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per row: its key, n_links, component_id and kept.

    Two vectors are linked if their cosine, in doubles, is ``cosine`` or more; n_links counts the
    others a vector is linked with, component_id is the smallest key reachable over links, and
    the vector that bears it is kept.  Vectors that are null or zero or hold a null or
    non-finite component are linked with nothing.  Shorter vectors count as filled up with zeros.
    Rows that repeat a key count as one vector (the first by its bytes) and share its result.
    Rows without a key are linked with nothing and kept, with a null component_id.  An empty
    table gives an empty result.

    Links that no pass finds are missed: at the threshold itself about 1 in 1,000 among 50,000
    vectors and 1 in 200 among a million, and far fewer for closer vectors.
    """
    units = stage(unit_vectors(rows, key, vector), "units")
    links = [stage(window_links(units, cosine, p, min(p + PASSES_PER_JOB, PASSES)).distinct(), "links") for p in range(0, PASSES, PASSES_PER_JOB)]
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    roots = stage(connected_components(found), "roots")
    everyone = roots.unionByName(roots.select(F.col("root").alias("id"), "root").distinct())
    counts = count_links(everyone.join(units, "id"), cosine)
    result = everyone.join(counts, "id").select(F.col("id").alias("_pm_id"), "root", "n_links")
    ids = rows.select(F.col(key).cast("long").alias(key))
    return ids.join(result, ids[key] == result["_pm_id"], "left").select(
        key,
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("root", F.col(key)).alias("component_id"),
        F.coalesce(F.col("root") == F.col(key), F.lit(True)).alias("kept"),
    )
