"""Near-duplicate documents by chosen-path set similarity.

A document is its set of distinct word shingles.  Documents with equal sets form one class.
Classes go down several independent trees: a node sends each class to children named by the
smallest token of its set under a hash that the node selects, so that similar sets mostly
stay together.  Nodes that are small enough compare all their full sets exactly; larger ones
branch again.  Links are joined to connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.staging import stage

TREES = 10
#: Minwise hashes per document: two for the first step of each tree, the rest for deeper ones.
HASHES = 3 * TREES
#: A node is small if its classes times their shingles, and its classes, stay below these; two classes always are.
NODE_WORK, NODE_CLASSES = 1_000_000_000, 3_000
#: Branches per node, the most levels, and the share of a node that one child may hold if branching is to go on.
BRANCHES, MAX_DEPTH, SPLIT = 2, 12, 0.5
CHUNK = 1 << 20

_random = np.random.default_rng(20)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[[9, 10, 11, 12, 13, 32]] = 0
_STEP, _FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
_MULTIPLIERS = _random.integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(max(n, 1), _STEP))


def hashed_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words of a run of texts, and where each text begins and ends in them.

    A-Z count as a-z and null as empty.  Texts are taken a mebibyte at a time.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK)) - 1)
        bounds = offsets[first : last + 1] - offsets[first]
        letters = _BYTE[data[offsets[first] : offsets[last]]]
        n, word = len(letters), letters != 0
        opens = word.copy()
        opens[1:] &= ~word[:-1]
        inner = bounds[:-1][(bounds[:-1] < n) & (bounds[:-1] > 0)]
        opens[inner] = word[inner]
        starts = np.flatnonzero(opens)
        words = np.zeros(0, np.uint64)
        if len(starts):
            place = np.arange(n) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, n]))
            words = _mixed(np.add.reduceat(letters * _powers(int(place.max()) + 1)[place], starts))
        yield words, np.searchsorted(starts, bounds)
        first = last


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than ``size`` has its whole sequence as its one shingle; one
    without words has none.
    """
    for words, at in hashed_words(texts):
        grams = reduce(lambda x, k: _mixed(x[:-1] * _FIRST + words[k:] * _SECOND) if len(x) > 1 else x[:0], range(1, size), words)
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= size:
                yield np.unique(grams[a : b - size + 1])
            elif b > a:
                yield reduce(lambda x, y: _mixed(x * _SECOND + y * _FIRST), words[a:b, None], np.array([b - a], np.uint64))
            else:
                yield words[:0]


def sketch_documents(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """(id, n_shingles, set_a, set_b, mins): set size, a 128-bit digest of the set, minwise hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks, mins = [], [], []
            for s in shingle_sets(batch.column(1), shingle):
                sizes.append(len(s))
                marks.append((_mixed(s ^ _FIRST).sum(dtype=np.uint64), _mixed(s ^ _SECOND).sum(dtype=np.uint64)))
                mins.append([(s * m).min() for m in _MULTIPLIERS] if len(s) else [0] * HASHES)
            a, b = np.array(marks, np.uint64).reshape(-1, 2).T.copy().view(np.int64)
            flat = np.array(mins, np.uint64).reshape(-1).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype="i4") * HASHES), pa.array(flat))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(a), pa.array(b), lists], ["id", "n_shingles", "set_a", "set_b", "mins"])

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(sketch, "id long, n_shingles long, set_a long, set_b long, mins array<long>")


def _child(node: Column, branch: int) -> Column:
    """The child a class goes to: the node selects a hash, the class brings its smallest token."""
    chosen = (F.pmod(F.xxhash64(node, F.lit(branch)), F.lit(HASHES)) + 1).cast("int")
    return F.xxhash64(node, chosen, F.element_at("mins", chosen))


def small_nodes(classes: DataFrame) -> DataFrame:
    """(node, id) of all nodes with at least two classes that are small enough to compare.

    Different trees often find the same company; one node of each set of members is kept.  Copies
    of one text hardly part, however often their node branches.  A node that leaves most of its
    members to one child is therefore dealt into blocks instead, and every two blocks are
    compared, so no link is lost and nodes don't multiply.
    """
    roots = F.array(*[F.xxhash64(F.lit(t), F.element_at("mins", 2 * t + 1), F.element_at("mins", 2 * t + 2)) for t in range(TREES)])
    level = classes.select("id", "n_shingles", F.explode(roots).alias("node"))
    found = []
    for depth in range(MAX_DEPTH + 1):
        sizes = level.groupBy("node").agg(
            F.count(F.lit(1)).alias("_n"), F.sum("n_shingles").alias("_weight"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("_members")
        ).where("_n > 1")
        small = (F.col("_n") == 2) | (F.col("_n") * F.col("_weight") <= NODE_WORK) & (F.col("_n") <= NODE_CLASSES)
        sizes = stage(sizes.withColumn("_small", small).groupBy("_n", "_members", "_small").agg(F.min(F.struct("node", "_weight")).alias("one")), "nodes")
        found.append(level.join(sizes.where("_small").select("one.node"), "node").select("node", "id"))
        large = sizes.where("not _small").select("one.node", "_n", "one._weight")
        if large.isEmpty():
            break
        children = F.array_distinct(F.array(*[_child(F.col("node"), b) for b in range(BRANCHES)]))
        branched = level.join(large.select("node"), "node").join(classes.select("id", "mins"), "id")
        branched = stage(branched.select("id", "n_shingles", F.col("node").alias("parent"), F.explode(children).alias("node")), "level")
        shares = branched.groupBy("parent", "node").agg(F.count(F.lit(1)).alias("_share")).groupBy("parent").agg(F.max("_share").alias("_share"))
        whole = large.join(shares, F.col("node") == F.col("parent")).where((F.col("_share") > SPLIT * F.col("_n")) | F.lit(depth == MAX_DEPTH))
        whole = stage(whole.select("node", "_n", "_weight"), "whole")
        found.append(_block_pairs(level.join(whole, "node")))
        level = branched.join(whole.select(F.col("node").alias("parent")), "parent", "left_anti").select("id", "n_shingles", "node").distinct()
    return reduce(DataFrame.unionByName, found)


def _block_pairs(members: DataFrame) -> DataFrame:
    """Every two blocks of a node as a node of their own, each within the limits of a small one."""
    parts = F.greatest(F.sqrt(F.col("_n") * F.col("_weight") / NODE_WORK), F.col("_n") / NODE_CLASSES)
    blocks = F.greatest(F.ceil(parts * 2), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda o: F.xxhash64("node", F.least(o, F.col("_own")), F.greatest(o, F.col("_own"))))
    return members.withColumn("_blocks", blocks).withColumn("_own", own).select(F.explode(pairs).alias("node"), "id")


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one in its component of pairs with 100 |A and B| >= percent |A or B|."""
    n = len(sets)
    size = np.array([len(s) for s in sets], np.int64)
    if n == 2:
        shared = np.intersect1d(*sets, assume_unique=True).size
        return np.array([0, 0 if 100 * shared >= percent * (size.sum() - shared) else 1])
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(n), size)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    column = np.cumsum(np.r_[0, tokens[1:] != tokens[:-1]])
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    shared = np.zeros((n, n), np.float32)
    step = max(256, (1 << 24) // n)
    for low in range(0, int(column.max(initial=-1)) + 1, step):
        part = slice(*np.searchsorted(column, (low, low + step)))
        table = np.zeros((n, step), np.float32)
        table[owner[part], column[part] - low] = 1
        shared += table @ table.T
    shared = np.rint(shared).astype(np.int64)
    near = 100 * shared >= percent * (size[:, None] + size[None] - shared)
    np.fill_diagonal(near, True)
    labels = np.arange(n)
    while True:
        lower = np.where(near, labels[None], n).min(axis=1)
        if (lower == labels).all():
            return labels
        labels = lower


def find_links(docs: DataFrame, nodes: DataFrame, key: str, text: str, shingle: int, percent: int) -> DataFrame:
    """Links (a, b), a > b, that connect what is similar within each node; full sets decide."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0):
                ids, texts = members.values.field(0).to_numpy(), members.values.field(1)
                first = linked(list(shingle_sets(texts, shingle)), percent)
                a, b = np.maximum(ids, ids[first]), np.minimum(ids, ids[first])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"]).filter(pa.array(a != b))

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    members = nodes.join(texts, "id").groupBy("node").agg(F.collect_list(F.struct("id", "text")).alias("members"))
    return members.select("members").mapInArrow(compare, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, root) of every linked id; the root is the smallest id reachable.

    Alternates two steps until nothing changes: hang all larger neighbours of an id on its
    smallest neighbour, then all smaller ones.  Path lengths fall quickly, and an id with very
    many links is handled by grouped minima and joins, never in one group.
    """
    edges, before = stage(links.distinct(), "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        upper = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = upper.groupBy("a").agg(F.min("b").alias("m"))
        lower = upper.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stage(lower.union(least).distinct(), "links")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id (its key), n_shingles, component_id and kept.

    Documents whose shingle sets overlap by ``percent`` or more are linked; component_id is
    the smallest key reachable over links, and the document that bears it is kept.  Texts
    without words are linked with nothing.  Rows that repeat a key count as one document.
    Rows without a key take the component of an equal text that has one, else null, and are
    kept in the latter case.  An empty table gives an empty result.
    """
    sketches = stage(sketch_documents(docs, key, text, shingle), "sketches")
    worded = sketches.where("n_shingles > 0")
    classes = stage(
        worded.groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("class_id"), F.first("mins").alias("mins")), "classes"
    )
    nodes = small_nodes(classes.where("class_id is not null").select(F.col("class_id").alias("id"), "n_shingles", "mins"))
    same_key = worded.join(classes.select("set_a", "set_b", "class_id"), ["set_a", "set_b"])
    links = find_links(docs, nodes, key, text, shingle, percent)
    roots = connected_components(links).withColumnRenamed("id", "class_id")
    joined = same_key.select("id", "n_shingles", "class_id").join(roots, "class_id", "left")
    found = joined.select("id", "n_shingles", F.coalesce("root", "class_id").alias("component_id"))
    rest = sketches.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.unionByName(rest).select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Rows are told apart by a number of their own, so repeated and missing ids do no harm.
    """
    rows = stage(docs.withColumn("_pm_row", F.monotonically_increasing_id()), "rows")
    kept = near_duplicates(rows, key="_pm_row").where("kept").select(F.col("doc_id").alias("_pm_row"))
    return rows.join(kept, "_pm_row").select(*docs.columns)
