"""Language identification with a byte convolutional network, trained in numpy.

Text is lower-cased and cut into windows of a fixed number of bytes.  Filters of several
widths slide over a window's byte vectors, each keeps its highest response, and a softmax over
these gives the languages' probabilities.  A document's language is the one with the highest
mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.toxicity import held_out

WINDOW, WIDTHS, FILTERS, DEPTH = 128, (2, 3, 4), 12, 8
#: Documents to learn from at most, and windows taken from each, spread over its text.
MAX_TRAINING, WINDOWS_EACH = 3_000, 6
STEPS, BATCH, RATE = 700, 128, 0.01
UNDETERMINED = "und"


def has_letter(text: str) -> bool:
    """Whether a text has a letter of any script; digits, fractions and raised numbers are none."""
    return any(map(str.isalpha, text))


def windows_of(text: str) -> np.ndarray:
    """All of a text as rows of WINDOW bytes; the last one is filled up with blanks."""
    raw = text.lower().encode("utf-8", "surrogatepass")
    raw += b" " * (-len(raw) % WINDOW)
    return np.frombuffer(raw, np.uint8).reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    languages: list[str]
    vectors: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray

    def tables(self) -> list[np.ndarray]:
        """For each filter width, what every byte adds to the filters at every place (place, byte, filter)."""
        return [np.einsum("bd,jdf->jbf", self.vectors, f).astype("f4") for f in self.filters]

    def responses(self, windows: np.ndarray, tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of each filter per window, and where it is."""
        best, at = [], []
        for table in tables:
            width = len(table)
            total = table[0][windows[:, : WINDOW - width + 1]]
            for j in range(1, width):
                total += table[j][windows[:, j : WINDOW - width + 1 + j]]
            best.append(total.max(axis=1))
            at.append(total.argmax(axis=1) if self.training else best[-1])
        return np.concatenate(best, axis=1) + self.bias, np.concatenate(at, axis=1)

    training = False

    def probabilities(self, windows: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        return _softmax(self._top(self.responses(windows, tables)[0]) @ self.out)

    @staticmethod
    def _top(pooled: np.ndarray) -> np.ndarray:
        return np.c_[np.maximum(pooled, 0), np.ones(len(pooled))]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str]) -> ByteNetwork:
    """Fit the network with Adam; only the places of highest response bear a gradient."""
    rng = np.random.default_rng(3)
    n = FILTERS * len(WIDTHS)
    net = ByteNetwork(
        languages, rng.normal(0, 0.5, (256, DEPTH)), [rng.normal(0, 0.3, (w, DEPTH, FILTERS)) for w in WIDTHS],
        np.zeros(n), rng.normal(0, 0.1, (n + 1, len(languages))),
    )
    net.training = True
    weights = [net.vectors, *net.filters, net.bias, net.out]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    share = np.bincount(labels, minlength=len(languages))[labels]
    chance = (1 / share) / (1 / share).sum()
    for step in range(1, STEPS + 1):
        chosen = rng.choice(len(labels), BATCH, p=chance)
        x = windows[chosen]
        pooled, at = net.responses(x, net.tables())
        top = net._top(pooled)
        error = _softmax(top @ net.out)
        error[np.arange(BATCH), labels[chosen]] -= 1
        error /= BATCH
        back = (error @ net.out[:-1].T) * (pooled > 0)
        slopes = [np.zeros_like(net.vectors), *[np.zeros_like(f) for f in net.filters], back.sum(axis=0), top.T @ error]
        for k, f in enumerate(net.filters):
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            for j in range(len(f)):
                seen = x[np.arange(BATCH)[:, None], at[:, own] + j]
                slopes[1 + k][j] = np.einsum("bf,bfd->df", back[:, own], net.vectors[seen])
                np.add.at(slopes[0], seen, back[:, own, None] * f[j].T[None])
        for w, g, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    net.training = False
    return net


def fit_languages(docs: DataFrame) -> ByteNetwork | None:
    """Learn from the text and lang of at most MAX_TRAINING documents; None if there are none.

    Every language gives up to an equal share of them, so rare languages are learned too.
    """
    known = docs.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    counts = known.groupBy("lang").count().collect()
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in counts for x in (lang, min(1.0, MAX_TRAINING / len(counts) / n))])
    part = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000))
    kept = known.where(part < 1_000_000 * shares[F.col("lang")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, rows = [], []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if has_letter(text):
                    all_of = windows_of(text)
                    for k in sorted({int(k) for k in np.linspace(0, len(all_of) - 1, WINDOWS_EACH)}):
                        langs.append(lang)
                        rows.append(all_of[k].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(rows, pa.binary())], ["lang", "bytes"])

    sample = sorted((r.lang, bytes(r.bytes)) for r in kept.select("lang", "text").mapInArrow(cut, "lang string, bytes binary").collect())
    if not sample:
        return None
    languages = sorted({lang for lang, _ in sample})
    labels = np.array([languages.index(lang) for lang, _ in sample])
    return train(np.frombuffer(b"".join(b for _, b in sample), np.uint8).reshape(-1, WINDOW), labels, languages)


def identify(docs: DataFrame, network: ByteNetwork | None, key: str = "doc_id") -> DataFrame:
    """(key, lang_pred, score) of every document, from all windows of its text.

    Texts that are null or have no letter, and all texts if nothing was learned, are
    undetermined with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        tables = net.tables() if net else []
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(1).to_pylist():
                if not net or not text or not has_letter(text):
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                rows, total = windows_of(text), np.zeros(len(net.languages))
                for k in range(0, len(rows), 64):
                    total += net.probabilities(rows[k : k + 64], tables).sum(axis=0)
                langs.append(net.languages[int(total.argmax())])
                scores.append(float(min(1.0, total.max() / len(rows))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], [key, "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(judge, f"`{key}` {kind}, lang_pred string, score double")


def language_report(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score; the held-out fifth is never learned from."""
    found = identify(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
