"""Toxicity scores from two class-conditional Kneser-Ney letter models.

One model is trained on words of toxic documents and one on words of ordinary ones; both rest
on a third one over both classes, so rare spellings are smoothed alike.  A word's
log ratio is its log-likelihood under the toxic model less that under the ordinary one.  Toxic
texts are taken to draw a small share of their words from the toxic model, so a text's ratio
sums over all its words and is normalised for its length; many mild words tell as much as one
insult.  The strongest words are weighed beside it, since a few insults make a long text toxic,
and a logistic curve turns both into a score.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest letter sequence, what each kind of it gives up, and how many observations the shared model stands for.
ORDER, DISCOUNT, PRIOR = 5, 0.75, 100
#: Documents that place the curve: a quarter of the labelled ones, but about this many at most.
MAX_CURVE = 5_000
#: Share of a toxic text's words taken to come from the toxic model, and how many words count as its strongest.
TOXIC_SHARE, STRONGEST = 0.1, 4
MEASURES = ("strongest", "whole", "length")
CACHED_WORDS = 500_000
LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class LetterModel:
    """Log ratios of toxic to ordinary likelihood by letter sequence, the backoff's share, and the curve."""

    ratio: dict[str, float]
    backoff: dict[str, float]
    weights: tuple[float, ...] = (0.0,) * len(MEASURES)
    offset: float = -math.inf
    cache: dict[str, tuple[float, float]] = field(default_factory=dict, repr=False)

    def word(self, word: str) -> float:
        """Log ratio of one word: positive if it is likelier in toxic text."""
        marked, total = f"^{word}$", 0.0
        for end in range(2, len(marked) + 1):
            start = max(0, end - ORDER)
            while (known := self.ratio.get(marked[start:end])) is None and start < end - 1:
                total += self.backoff.get(marked[start : end - 1], 0.0)
                start += 1
            total += known or 0.0
        return total

    def measures(self, text: str | None) -> tuple[float, float, float] | None:
        """MEASURES of a text's distinct words; None without words."""
        words, cache = set(LETTERS.findall((text or "").lower())), self.cache
        if not words:
            return None
        if len(cache) > CACHED_WORDS:
            cache.clear()
        for word in words:
            if word not in cache:
                ratio = self.word(word)
                cache[word] = ratio / math.sqrt(len(word) + 1), math.log1p(TOXIC_SHARE * math.expm1(min(ratio, 50.0)))
        strengths, shares = zip(*map(cache.__getitem__, words))
        return min(sum(sorted(strengths)[-STRONGEST:]), 20.0), math.fsum(shares) / math.sqrt(len(words)), math.log1p(len(words))

    def evidence(self, text: str | None) -> float:
        """Log odds that a text is toxic; those of a text without words are minus infinity."""
        found = self.measures(text)
        return -math.inf if found is None else self.offset + sum(w * x for w, x in zip(self.weights, found))


def sequence_counts(training: DataFrame) -> DataFrame:
    """(gram, toxic, ordinary): in how many documents' words each letter sequence ends, by class."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    per_word = (
        training.select("toxic", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
        .withColumn("word", F.concat(F.lit("^"), "word", F.lit("$")))
    )
    ends = F.sequence(F.lit(2), F.char_length("word"))
    grams = F.flatten(
        F.transform(ends, lambda e: F.transform(F.sequence(F.lit(1), F.least(e, F.lit(ORDER))), lambda n: F.substr("word", e - n + 1, n)))
    )
    return per_word.select(F.explode(grams).alias("gram"), "toxic", "ordinary").groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def fit_letters(counts: dict[str, tuple[int, int]]) -> LetterModel:
    """Interpolated Kneser-Ney probabilities of both classes, kept as log ratios.

    A sequence of full length, or one that begins a word, counts the documents it was seen in; a
    shorter one counts the letters it was seen after.  A third model over both classes takes
    part at every length: what discounting takes from a class, and PRIOR more observations,
    follow it.  So an expression that few toxic documents hold moves its ratio a little, and
    one that many hold a lot.
    """
    before: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for gram, (toxic, ordinary) in counts.items():
        for k, n in enumerate((toxic, ordinary, 1)):
            before[gram[1:]][k] += n > 0
    use = {g: (t, o, t + o) if len(g) == ORDER or g[0] == "^" else tuple(before[g]) for g, (t, o) in counts.items()}
    seen, kinds = (defaultdict(lambda: [0, 0, 0]) for _ in range(2))
    for gram, found in use.items():
        for k, n in enumerate(found):
            seen[gram[:-1]][k] += n
            kinds[gram[:-1]][k] += n > 0
    shared, ratio = {"": 1 / max(1, sum(len(g) == 1 for g in use))}, {}
    for gram in sorted(use, key=len):
        found, total, kind = use[gram], seen[gram[:-1]], kinds[gram[:-1]]
        lower = shared.get(gram[1:], shared[""])
        shared[gram] = (max(found[2] - DISCOUNT, 0) + DISCOUNT * kind[2] * lower) / total[2]
        toxic, ordinary = ((max(found[k] - DISCOUNT, 0) + (DISCOUNT * kind[k] + PRIOR) * shared[gram]) / (total[k] + PRIOR) for k in (0, 1))
        ratio[gram] = math.log(toxic / ordinary)
    left = {h: [(DISCOUNT * kinds[h][k] + PRIOR) / (seen[h][k] + PRIOR) for k in (0, 1)] for h in seen if h}
    return LetterModel(ratio, {h: math.log(t / o) for h, (t, o) in left.items() if t != o})


def fit_curve(model: LetterModel, measures: np.ndarray, toxic: np.ndarray) -> None:
    """Fit the logistic curve by Newton's method; a small penalty keeps separable data finite."""
    if not len(toxic) or toxic.min() == toxic.max():
        model.offset = math.inf if len(toxic) and toxic.max() else -math.inf
        return
    x = np.c_[measures, np.ones(len(toxic))]
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-2] * measures.shape[1] + [1e-4])

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, x @ w).sum() - toxic @ x @ w + w @ penalty @ w / 2)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (toxic - p) - penalty @ w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:  # Newton's step can overshoot
            step /= 2
        w += step
    *weights, offset = w.tolist()
    model.weights, model.offset = tuple(weights), offset


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> LetterModel:
    """Learn from the documents (doc_id, text) that have a label (doc_id, toxic).

    Rows with a null text or label are passed over.  A bounded sample places the curve; all other
    documents train the letter models.  Without documents of both classes, every score is 0 (1
    for texts with words if all are toxic).
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    share = min(0.25, MAX_CURVE / max(1, known.count()))
    curve = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(1_000_000)) < 1_000_000 * share
    texts = docs.where("text is not null").select("doc_id", "text")
    # Labels grow with the documents, so texts are sorted to meet them, whether few or many.
    training = texts.join(known.where(~curve).hint("merge"), "doc_id")
    model = fit_letters({g: (t, o) for g, t, o in sequence_counts(training).toLocalIterator()})
    rows = measures_of(texts.where(curve).join(known.where(curve), "doc_id"), model).toPandas()
    fit_curve(model, rows[list(MEASURES)].to_numpy(float), rows["toxic"].to_numpy(float))
    return model


def measures_of(docs: DataFrame, model: LetterModel) -> DataFrame:
    """(toxic, MEASURES) of every document that has words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            pairs = zip(batch.column(0).to_pylist(), map(own.measures, batch.column(1).to_pylist()))
            columns = list(zip(*((toxic, *found) for toxic, found in pairs if found))) or [()] * (1 + len(MEASURES))
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.float64()) for c in columns[1:])], ["toxic", *MEASURES])

    return docs.select("toxic", "text").mapInArrow(measure, ", ".join(["toxic int", *(f"{m} double" for m in MEASURES)]))


def evidence_of(docs: DataFrame, model: LetterModel) -> DataFrame:
    """Add ``evidence`` (double) in place of the last column, the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            found = [own.evidence(t) for t in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.float64())], [*batch.schema.names[:-1], "evidence"])

    kept = [f for f in docs.schema.fields[:-1]]
    return docs.mapInArrow(judge, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "evidence double"]))


def score_texts(docs: DataFrame, model: LetterModel, key: str = "doc_id") -> DataFrame:
    """(key, score, predicted) of every document; null texts and those without words score 0."""
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("evidence")))
    return evidence_of(docs.select(key, "text"), model).select(key, score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(key: str = "doc_id") -> Column:
    """A fixed fifth of all documents, never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_from_labels(docs: DataFrame, labels: DataFrame) -> LetterModel:
    """Learn from all labelled documents outside the held-out fifth."""
    return fit_toxicity(docs, labels.where(~held_out()))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (0 or 1) of every document."""
    scored = score_texts(docs, fit_from_labels(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def without_toxic(docs: DataFrame, model: LetterModel) -> DataFrame:
    """The documents that are not predicted to be toxic, with all their columns."""
    shared, text = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            yield batch.filter(pa.array([own.evidence(t) < 0 for t in batch.column(text).to_pylist()], pa.bool_()))

    return docs.mapInArrow(sift, docs.schema)
