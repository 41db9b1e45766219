"""Landing days posted as batches that are applied whole or refused whole."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.sources.extracts import VERSIONED_ID, Extracts
from paymart.sources.store import MartStore

REFUSED = "Refused_batch_ids"


def posted_table(extract: str) -> str:
    return f"Posted_{extract}"


def post_landing_batches(store: MartStore, ex: Extracts) -> DataFrame:
    """Post every landing day of the three versioned extracts in date order; returns the log.

    A day that repeats an id is refused.  Otherwise a row is inserted, replaces an older version,
    or is skipped.  An id occurs once in each accepted day, so what its row does depends only on
    the newest version among earlier accepted days: a running maximum per id settles all days in
    one job, however many there are.  The outcome is stored in one table per extract, and the ids
    that refused days repeat in ``Refused_batch_ids``.
    """
    logs, refused = [], []
    for name, key in VERSIONED_ID.items():
        rows = ex[name]
        ids = rows.groupBy("BronzeCreatedDate", F.col(key).alias("source_id")).agg(F.count(F.lit(1)).alias("occurrences"))
        days = ids.groupBy(F.col("BronzeCreatedDate").alias("day")).agg(
            F.sum("occurrences").alias("row_count"), F.count_if(F.col("occurrences") > 1).alias("repeated_ids")
        )
        same_day = rows["BronzeCreatedDate"].eqNullSafe(F.col("day"))
        accepted = rows.join(days.where("repeated_ids = 0").select("day"), same_day, "left_semi")
        earlier = Window.partitionBy(key).orderBy("BronzeCreatedDate").rowsBetween(Window.unboundedPreceding, -1)
        before = F.max("SourceModifiedDate").over(earlier)
        effect = F.when(before.isNull(), "inserted").when(F.col("SourceModifiedDate") > before, "replaced").otherwise("skipped")
        effects = accepted.select(F.col("BronzeCreatedDate").alias("_day"), effect.alias("effect")).groupBy("_day").agg(
            *[F.count_if(F.col("effect") == e).alias(e) for e in ("inserted", "replaced", "skipped")]
        )
        logs.append(
            days.join(effects, F.col("day").eqNullSafe(F.col("_day")), "left").select(
                F.lit(name).alias("source_table"), F.col("day").alias("BronzeCreatedDate"), "row_count", "repeated_ids",
                (F.col("repeated_ids") > 0).alias("refused"),
                *[F.coalesce(e, F.lit(0)).cast("bigint").alias(e) for e in ("inserted", "replaced", "skipped")],
            )
        )
        refused.append(ids.where("occurrences > 1").select(F.lit(name).alias("source_table"), "BronzeCreatedDate", "source_id", "occurrences"))
        # of equal versions the first to land was stored, and later ones were skipped
        newest = Window.partitionBy(key).orderBy(F.desc_nulls_last("SourceModifiedDate"), "BronzeCreatedDate")
        stored = accepted.withColumn("_pm_rn", F.row_number().over(newest)).where("_pm_rn = 1").drop("_pm_rn")
        store.write(posted_table(name), stored, id_ranges=key)
    store.write(REFUSED, reduce(DataFrame.unionByName, refused))
    return reduce(DataFrame.unionByName, logs)
