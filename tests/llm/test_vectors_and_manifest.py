"""Vector operators against brute force, and the dataset manifest against a plain recomputation."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from paymart.llm import embeddings, manifest, negatives

VECTORS = "vec_id long, embedding array<float>, label int, n_links string"


def rows_of(vectors, labels):
    return [(i, [float(x) for x in v], int(label), "x") for i, (v, label) in enumerate(zip(vectors, labels))]


#: Made-up rows that no vector operator can use, one of them without a key.
ODD = [(9001, None, 1, None), (9002, [0.0] * 16, 1, None), (9003, [float("nan")] * 16, 1, None), (9004, [None] * 16, 2, None), (9006, [], 2, None), (None, [1.0] * 16, 1, None)]


@pytest.fixture(scope="module")
def clustered():
    """Made-up vectors: one wide cluster whose far sides are not linked, one of equal copies, and loose ones."""
    rng = np.random.default_rng(3)
    wide = rng.standard_normal(16) + 0.27 * rng.standard_normal((400, 16))
    copies = np.repeat(rng.standard_normal((1, 16)), 120, axis=0)
    return np.concatenate([wide, copies, rng.standard_normal((300, 16))]).astype(np.float32)


def brute_links(x, cosine):
    x = x.astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= cosine
    labels = np.arange(len(x))
    while True:
        lower = np.where(near, labels[None], len(x)).min(axis=1)
        if (lower == labels).all():
            return near.sum(axis=1) - 1, labels
        labels = lower


@pytest.mark.parametrize("tile", [2048, 50])  # the small one sends both clusters through rings and tile pairs
def test_near_duplicate_vectors_match_brute_force(spark, monkeypatch, clustered, tile):
    monkeypatch.setattr(embeddings, "TILE", tile)
    table = spark.createDataFrame([*rows_of(clustered, [0] * len(clustered)), *ODD, (3, [float(x) for x in clustered[3]], 0, None)], VECTORS)
    links, labels = brute_links(clustered, 0.95)
    assert len(np.unique(links[:400])) > 50  # the wide cluster has members that are not linked
    found = embeddings.near_duplicate_vectors(table).collect()
    assert len(found) == len(clustered) + len(ODD) + 1
    for r in found:
        want = (links[r.vec_id], labels[r.vec_id]) if r.vec_id is not None and r.vec_id < 9000 else (0, r.vec_id)
        assert (r.n_links, r.component_id, r.kept) == (*want, want[1] == r.vec_id)


def brute_negatives(x, labels, anchors):
    x, found = np.floor(256 * x.astype(float)), set()
    for a in anchors:
        s = (x @ x[a]).astype(int)
        order = np.lexsort((np.arange(len(x)), -s))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            fit = [j for j in order if labels[j] != labels[a] and 30 * s[p] <= 100 * s[j] <= 90 * s[p]]
            found |= {(a, p, k, j, s[p], s[j]) for k, j in enumerate(fit[:10], 1)}
    return found


def test_hard_negatives_match_brute_force(spark, clustered):
    labels = np.arange(len(clustered)) % 3
    labels[5] = 7  # an anchor without positives
    table = spark.createDataFrame([*rows_of(clustered, labels), *ODD], VECTORS)
    found = negatives.hard_negatives(table, anchors=F.col("vec_id") % 5 == 0)
    assert {tuple(r) for r in found.collect()} == brute_negatives(clustered, labels, range(0, len(clustered), 5))


def test_split_points_rule_out_far_subtrees():
    """Two far groups: no query of one group opens the other group's subtree."""
    rng = np.random.default_rng(5)
    near, far = rng.integers(90, 110, (200, 4)).astype(float), rng.integers(-110, -90, (200, 4)).astype(float)
    x = np.concatenate([near, far])
    tree = negatives.fit_tree(x, float((x * x).sum(axis=1).max()), 100)
    leaf, distances = negatives._descend(tree, tree.lifted(x), 0, np.zeros(len(x), int))
    squares = (near[:1] ** 2).sum(axis=1) + tree.reach
    least = []
    for node in np.unique(leaf[200:]):
        low, high = distances[leaf == node].min(axis=0), distances[leaf == node].max(axis=0)
        to = negatives._distances(np.c_[near[:1], 0], tree.points[0][0])[0]
        used = np.isfinite(to)
        least.append(np.maximum(low - to, to - high)[used].max())
    assert min(least) ** 2 > squares[0] - 2 * 4 * 90 * 90  # farther than the lowest score within the own group


def test_vectors_of_an_empty_table(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert embeddings.near_duplicate_vectors(empty).count() == 0
    assert negatives.hard_negatives(empty, anchors=F.lit(True)).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def leaf(record):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in record))


def test_manifest_tells_changed_records(spark):
    """Made-up records in parts of several sizes (one node, one block, more than a block), some changed on the way."""
    sizes = {None: 1, "": 3, "de": 8, "en": 1100, "Ünï": 513}
    rows = [(i, None if i % 7 == 0 else "s", lang, i % 5 or None, f"Text Ä {i % 300}" if i % 11 else None) for lang, n in sizes.items() for i in range(n)]
    rows += [rows[20], (None, "s", "de", 1, ""), (None, "s", "de", 1, None)]
    table = spark.createDataFrame([(*r, "x", r[4] and r[4].lower() if r[0] and r[0] % 3 == 0 else r[4]) for r in rows], "doc_id long, source string, lang string, n_chars int, text string, leaf string, got string")
    parts = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf((r[0], r[1], r[2], r[3], r[4])))) for lang in sizes}
    order = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: [leaf(r) for r in parts[lang]] for lang in order}
    subroots = [root_of(leaves[lang]) for lang in order]
    found = manifest.audit(table, {"text": "got"}).collect()
    assert len(found) == len(rows)
    for r in found:
        lang = next(lang for lang in order if r.leaf in leaves[lang])
        assert (r.subroot, r.root) == (subroots[order.index(lang)], root_of(subroots))
        changed = r.doc_id is not None and r.doc_id > 0 and r.doc_id % 3 == 0 and r.doc_id % 11 != 0
        assert r.verified == (not changed) == (r.folded_root == r.root)
    one = next(r for r in found if r.doc_id == 300 and r.leaf in leaves["en"])
    record = rows[[i for i, r in enumerate(rows) if r[0] == 300 and r[2] == "en"][0]]
    nodes = [leaf((*record[:4], record[4].lower())) if x == one.leaf else x for x in leaves["en"]]
    assert one.folded_root == root_of([root_of(nodes) if lang == "en" else s for lang, s in zip(order, subroots)])


def test_manifest_of_an_empty_table(spark):
    assert manifest.audit(spark.createDataFrame([], "doc_id long, source string, lang string, n_chars int, text string")).count() == 0
