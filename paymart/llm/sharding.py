"""Sharding by rendezvous hashing of stable record keys over weighted shards.

Every shard scores every key with a hash of (key, shard) and the best score wins.  A new
shard can only win keys for itself, so growing from n to n + 1 shards moves about 1/(n + 1)
of the records and none between the old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.staging import bucket_count, running_total, stage

_TWO_53 = float(2**53)


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0-based, int) that wins ``key``; a shard's share follows its weight.

    The score is ``-weight / ln(u)`` with u uniform in (0, 1) from a hash of key and shard.
    """
    if not weights or any(w <= 0 for w in weights):
        raise ValueError("every shard needs a positive weight")

    def scored(shard: int, weight: float) -> Column:
        # The top 53 bits of the hash fit a double exactly; the half keeps u off 0 and 1.
        u = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + F.lit(0.5)) / F.lit(_TWO_53)
        return F.struct((F.lit(-float(weight)) / F.log(u)).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[scored(i, w) for i, w in enumerate(weights)]))["shard"]


def stable_key(key: str, *fallback: str) -> Column:
    """A key's own hash; rows without a key are spread by a hash of ``fallback`` columns."""
    return F.when(F.col(key).isNotNull(), F.xxhash64(F.col(key))).otherwise(F.xxhash64(*[F.col(c) for c in fallback], F.lit(1)))


def shard_documents(
    docs: DataFrame, weights: Sequence[float], key: str = "doc_id", fallback: Sequence[str] = ("text",)
) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long: gapless from 0 within each shard).

    The shard depends on the key and the weights alone.  Rows that repeat a key share its
    shard and get slots of their own.  Rows without a key are placed by the ``fallback``
    columns, so they do not pile up.  An empty table stays empty.  Columns already named
    ``shard`` or ``slot`` are replaced; all others are kept.
    """
    kept = docs.drop("shard", "slot")
    keyed = kept.withColumn("_pm_key", stable_key(key, *fallback))
    placed = stage(keyed.withColumn("shard", rendezvous_shard(F.col("_pm_key"), weights)), "sharded")
    buckets = bucket_count(placed.count() // len(weights))
    numbered = running_total(
        placed, F.lit(1), "slot", F.pmod(F.col("_pm_key"), F.lit(buckets)), [F.col("_pm_key")], ["shard"]
    )
    return numbered.select(*kept.columns, "shard", F.col("slot").cast("long"))


def shard_report(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Where each document goes: size, checksum, shard, slot, and its shard with one more shard."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).cast("long").alias("text_crc32"),
    )
    placed = shard_documents(rows, [1.0] * shards, fallback=("text_crc32", "size"))
    grown = rendezvous_shard(stable_key("doc_id", "text_crc32", "size"), [1.0] * (shards + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))
