"""Benchmark decontamination by latent semantic retrieval.

Benchmark items are cut into passages and weighted by TF-IDF, with document frequencies
counted over the whole corpus.  One randomised singular value decomposition of all passages,
whose products run as Spark jobs, gives every word a short latent vector.  Every window of
every document is projected with these vectors, and windows close to a passage by cosine are
candidates.  A candidate counts as a leak if most of the passage's words come in the same
order and its most telling words, which stand for the answer, are there too; that allows for
reworded passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.neardup import hashed_words
from paymart.llm.staging import stage

#: Words of a passage at most; windows advance by a step and span three, so one holds any passage whole.
PASSAGE, STEP, SPAN = 32, 16, 3
#: Dimensions of the latent space, and further ones that the random projection starts with.
RANK, SPARE = 128, 16
#: Benchmark items searched for in one pass over the corpus, which bounds what is broadcast.
ITEMS_PER_PASS = 20_000
#: A candidate's least cosine, and how much of the passage's latent vector its window must reach.
COSINE, REACHED = 0.45, 0.4
#: Least shares of a passage's words in order, and of its telling words.
ORDERED, TELLING = 0.6, 0.25
#: Rarest words of a passage that stand for its answer.
TELLING_WORDS = 4
#: Items of fewer words, such as "yes", are leaks only in documents that are as short.
LEAST_WORDS = 8
#: Cosines of windows and passages worked out at a time.
COSINES = 1 << 22


@dataclass
class Passages:
    """Passages to search for: their items, words, latent vectors and those of the vocabulary."""

    items: list[int]
    words: list[np.ndarray]
    telling: np.ndarray
    vocabulary: np.ndarray
    terms: np.ndarray
    latent: np.ndarray
    length: np.ndarray


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(term, documents): in how many documents each word of a sorted vocabulary occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for words, at in hashed_words(batch.column(0)):
                place = _places(vocabulary, words)
                known = np.flatnonzero(place < len(vocabulary))
                owner = np.searchsorted(at, known, side="right") - 1
                total += np.bincount(np.unique(owner * len(vocabulary) + place[known]) % len(vocabulary), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total)], ["term", "documents"])

    return docs.select("text").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))


def _places(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Each word's place in the vocabulary; its length stands for unknown words."""
    place = np.searchsorted(vocabulary, words)
    known = vocabulary[np.minimum(place, len(vocabulary) - 1)] == words
    return np.where(known, place, len(vocabulary))


def _product(entries: DataFrame, matrix: np.ndarray, row: str, column: str, rows: int) -> np.ndarray:
    """The sparse table (row, column, weight) times a matrix with one line per column."""
    shared = entries.sparkSession.sparkContext.broadcast(matrix.astype("f4"))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, column_at, weight = (c.to_numpy() for c in batch.columns)
            at, first = np.unique(at, return_index=True)
            sums = np.add.reduceat(weight[:, None].astype("f4") * shared.value[column_at], first) if len(at) else weight
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (at, sums)], ["at", "sums"])

    total = np.zeros((rows, matrix.shape[1]), "f4")
    ordered = entries.select(row, column, "weight").repartition(row).sortWithinPartitions(row)
    for part in ordered.mapInArrow(multiply, "at binary, sums binary").collect():
        total[np.frombuffer(part.at, np.int64)] += np.frombuffer(part.sums, "f4").reshape(-1, matrix.shape[1])
    return total


def decompose(entries: DataFrame, passages: int, terms: int, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (terms by rank at most) and singular values of a sparse table (passage, term, weight).

    Passages are projected on random directions, once more after a power iteration; the small
    table that is left is decomposed on the driver.
    """
    sample = np.random.default_rng(5).standard_normal((terms, min(terms, rank + SPARE)))
    basis = np.linalg.qr(_product(entries, sample, "passage", "term", passages))[0]
    again = _product(entries, basis, "term", "passage", terms)
    basis = np.linalg.qr(_product(entries, again, "passage", "term", passages))[0]
    small = _product(entries, basis, "term", "passage", terms)
    squares, turn = np.linalg.eigh(small.T.astype("f8") @ small)
    kept = np.flatnonzero(squares > 1e-6 * squares[-1])[-rank:]
    values = np.sqrt(squares[kept])
    return small @ (turn[:, kept] / values).astype("f4"), values


def passage_space(docs: DataFrame, benchmark: DataFrame) -> Passages | None:
    """The latent space of all passages of a benchmark; None if it has no words."""
    items = benchmark.where("text is not null and item_id is not null").select("item_id", "text").distinct().toPandas()
    words = [w[a:b] for w, at in hashed_words(pa.array(items["text"], pa.string())) for a, b in zip(at[:-1], at[1:])]
    parts = [(int(i), part) for i, w in zip(items["item_id"], words) if len(w) for part in np.array_split(w, -(-len(w) // PASSAGE))]
    if not parts:
        return None
    vocabulary = np.unique(np.concatenate([w for _, w in parts]))
    often = np.ones(len(vocabulary))
    for term, documents in document_frequencies(docs, vocabulary).collect():
        often[term] = max(1, documents)
    idf = np.log(1 + docs.count() / often)
    held = [np.unique(np.searchsorted(vocabulary, w), return_counts=True) for _, w in parts]
    term, times = (np.concatenate(x) for x in zip(*held))
    passage = np.repeat(np.arange(len(parts)), [len(places) for places, _ in held])
    table = pa.table({"passage": passage, "term": term, "weight": times * idf[term]})
    entries = stage(docs.sparkSession.createDataFrame(table), "passages")
    # Directions count alike, or the words that a whole language shares would make all its texts close.
    vectors, values = decompose(entries, len(parts), len(vocabulary), RANK)
    vectors = (vectors / values * idf[:, None]).astype("f4")
    latent = np.stack([n @ vectors[places] for places, n in held])
    length = np.maximum(np.linalg.norm(latent, axis=1), 1e-9).astype("f4")
    latent /= length[:, None]
    telling = np.full((len(parts), TELLING_WORDS), -1)
    for own, (places, _) in zip(telling, held):
        rarest = places[np.argsort(-idf[places], kind="stable")[:TELLING_WORDS]]
        own[: len(rarest)] = rarest
    return Passages([i for i, _ in parts], [w for _, w in parts], telling, vocabulary, vectors, latent.astype("f4"), length)


def ordered_share(passage: np.ndarray, window: np.ndarray) -> float:
    """Longest common subsequence of words, as a share of the passage; bits hold one row of the table."""
    places: dict[int, int] = {}
    for k, word in enumerate(passage.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = row = (1 << len(passage)) - 1
    for word in window.tolist():
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return (len(passage) - row.bit_count()) / len(passage)


def _step_vectors(step: np.ndarray, place: np.ndarray, steps: int, terms: np.ndarray) -> np.ndarray:
    """The summed term vectors of each step, for words in ascending order of steps.

    The first words of all steps are added, then the second ones and so on; steps with most
    words come first, so those still to be added to are always at the front.
    """
    filled, first, count = np.unique(step, return_index=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    first, count = first[order], -count[order]
    total = terms[place[first]]
    for k in range(1, STEP):
        longer = int(np.searchsorted(count, -k))
        total[:longer] += terms[place[first[:longer] + k]]
    vectors = np.zeros((steps, terms.shape[1]), "f4")
    vectors[filled[order]] = total
    return vectors


def _close(windows: np.ndarray, latent: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(window, passage) of all pairs close by cosine whose window reaches far enough along the passage's vector."""
    least = COSINE * np.linalg.norm(windows, axis=1, keepdims=True)
    size = max(1, COSINES // len(latent))
    found = [
        np.nonzero(windows[k : k + size] @ latent.T >= np.maximum(least[k : k + size], REACHED * length))
        for k in range(0, len(windows), size)
    ]
    return np.concatenate([w + k * size for k, (w, _) in enumerate(found)]), np.concatenate([p for _, p in found])


def _search(words: np.ndarray, at: np.ndarray, passages: Passages) -> Iterator[tuple[int, int, int, float]]:
    """(text, item, first word of the window, ordered share) of each leak in a run of texts.

    Text k has the words from at[k] to at[k + 1]; windows never reach into the next text.
    """
    place = _places(passages.vocabulary, words)
    known = np.flatnonzero(place < len(passages.vocabulary))
    if not len(known):
        return
    place = place[known]
    steps = -(-np.diff(at) // STEP)
    begins = np.r_[0, np.cumsum(steps)]
    text_of = np.repeat(np.arange(len(steps)), steps)
    owner = np.searchsorted(at, known, side="right") - 1
    step = begins[owner] + (known - at[owner]) // STEP
    single = _step_vectors(step, place, len(text_of), passages.terms)
    windows = single.copy()
    for k in range(1, SPAN):
        windows[:-k] += single[k:] * (text_of[k:] == text_of[:-k])[:, None]
    window, passage = _close(windows, passages.latent, passages.length)
    short = np.array([len(w) < LEAST_WORDS for w in passages.words])[passage]
    fits = ~short | (np.diff(at)[text_of[window]] < LEAST_WORDS)
    window, passage = window[fits], passage[fits]

    # Telling words of a passage that its window holds; short lists are filled up with -1.
    here, size = np.sort(step * len(passages.vocabulary) + place), len(passages.vocabulary)
    telling = passages.telling[passage]
    held = np.zeros(telling.shape, bool)
    for k in range(SPAN):
        near = np.minimum(window + k, len(text_of) - 1)
        sought = near[:, None] * size + telling
        found = here[np.minimum(np.searchsorted(here, sought), len(here) - 1)] == sought
        held |= found & (telling >= 0) & (text_of[near] == text_of[window])[:, None]
    enough = held.sum(axis=1) >= TELLING * (telling >= 0).sum(axis=1)
    for w, p in zip(window[enough].tolist(), passage[enough].tolist()):
        text = int(text_of[w])
        first = int(w - begins[text]) * STEP
        share = ordered_share(passages.words[p], words[at[text] + first : min(at[text] + first + SPAN * STEP, at[text + 1])])
        if share >= ORDERED:
            yield text, passages.items[p], first, share


def _leaks(texts: pa.Array, passages: Passages) -> Iterator[tuple[int, int, int, float]]:
    """(row, item, first word, ordered share) of all leaks in a batch of texts."""
    row = 0
    for words, at in hashed_words(texts):
        for text, *leak in _search(words, at, passages):
            yield (row + text, *leak)
        row += len(at) - 1


def _searched_passages(docs: DataFrame, benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark's passages, as one broadcast for each pass over the corpus."""
    passes = -(-benchmark.count() // ITEMS_PER_PASS)
    for k in range(passes):
        found = passage_space(docs, benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k))
        if found is not None:
            yield docs.sparkSession.sparkContext.broadcast(found)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, item_id, first_word, share): benchmark items found in documents, best place of each.

    Null and empty texts hold no leaks; null or empty items and items without an id are not
    searched for, and items of fewer than LEAST_WORDS words only in documents as short as that.
    A benchmark larger than ITEMS_PER_PASS is searched for in several passes.
    """
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, item_id long, first_word long, share double"
    found = docs.sparkSession.createDataFrame([], schema)
    for shared in _searched_passages(docs, benchmark):

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = list(_leaks(batch.column(1), shared.value))
                rows, items, first, share = zip(*leaks) if leaks else ((), (), (), ())
                columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()), pa.array(first, pa.int64()), pa.array(share, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, [key, "item_id", "first_word", "share"])

        found = found.unionByName(docs.select(key, "text").mapInArrow(search, schema))
    best = F.max_by(F.struct("first_word", "share"), F.struct("share", -F.col("first_word")))
    return found.groupBy(key, "item_id").agg(best.alias("_best")).select(key, "item_id", "_best.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    text, kept = docs.columns.index("text"), docs
    for shared in _searched_passages(docs, benchmark):

        def sift(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[leak[0] for leak in _leaks(batch.column(text), shared.value)]] = False
                yield batch.filter(pa.array(clean))

        kept = kept.mapInArrow(sift, docs.schema)
    return kept
