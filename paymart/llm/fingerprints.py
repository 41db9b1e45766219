"""Document fingerprints that stay close when a text is edited.

The digest hashes byte triplets into buckets and keeps, for every bucket, the quartile its
count falls in, together with the text's length on a logarithmic scale.  The bytes of a
triplet lie a few letters apart, so that counts follow the wording more than the language,
and each distinct triplet counts once, so that repeated lines do not drown the rest.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

BUCKETS = 512
#: Distances of a triplet's second and third byte from its first.
GAPS = (5, 11)
#: Mean quartile distance of unrelated digests: from here on, two texts count as wholly different.
UNRELATED = 1.25
LENGTH_STEPS, LENGTH_WEIGHT = 8, 0.01


def digest(text: str) -> str:
    """Four hex digits of length, then two bits per bucket as hex; the empty text is all zeros.

    The text wraps around at its end, so that the shortest texts have triplets too.
    """
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    n = len(raw)
    if not n:
        return "0" * (4 + BUCKETS // 2)
    ring = np.resize(raw, n + GAPS[1]).astype(np.uint32)
    triplets = np.unique(ring[:n] | ring[GAPS[0] : GAPS[0] + n] << 8 | ring[GAPS[1] :] << 16)
    hashed = triplets * np.uint32(0x9E3779B1)
    hashed = (hashed ^ hashed >> np.uint32(15)) * np.uint32(0x85EBCA77)
    counts = np.bincount((hashed ^ hashed >> np.uint32(13)) % np.uint32(BUCKETS), minlength=BUCKETS)
    ordered = np.sort(counts)
    quartiles = ordered[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = np.searchsorted(quartiles, counts).astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] << 6 | codes[:, 1] << 4 | codes[:, 2] << 2 | codes[:, 3]
    return f"{1 + round(math.log2(n) * LENGTH_STEPS):04x}" + packed.tobytes().hex()


def _codes(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), -1)
    bits = raw[:, 2:]
    codes = np.stack([bits >> 6, bits >> 4 & 3, bits >> 2 & 3, bits & 3], axis=2)
    return raw[:, 0].astype(int) << 8 | raw[:, 1], codes.reshape(len(digests), -1).astype(np.int8)


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The digest of each text; null counts as empty."""
    return texts.fillna("").map(digest)


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """How alike two digests are: 1 for equal ones, 0 for unrelated texts."""
    if not len(left):
        return pd.Series([], dtype=float)
    (n, a), (m, b) = _codes(left), _codes(right)
    apart = np.abs(a - b).mean(axis=1) / UNRELATED + np.minimum(np.abs(n - m), 4 * LENGTH_STEPS) * LENGTH_WEIGHT
    return pd.Series(1 - np.minimum(apart, 1))


def edit_report(texts: DataFrame) -> DataFrame:
    """Fingerprints of documents and of their edited texts, and how alike they are.

    ``texts`` has doc_id, text, edited_text and next_text (an unrelated document); null texts
    count as empty.
    """
    marked = texts.select(
        "doc_id",
        F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")).cast("binary"), 256).alias("edited_sha256"),
        fingerprint("text").alias("fingerprint"),
        fingerprint("edited_text").alias("edited_fingerprint"),
        fingerprint("next_text").alias("_next"),
    )
    return marked.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "_next").alias("near_next"),
    )
