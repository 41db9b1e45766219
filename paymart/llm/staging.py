"""Shared helpers: tables staged in the cluster's shared folder and distributed running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.session import scratch_path

#: A word is a run of anything but blank, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BUCKET = 2_000
MAX_BUCKETS = 100_000


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a frame to the shared scratch folder and read it back.

    The written table cuts the lineage, so a lost executor costs a re-read, and it fixes
    values that a second evaluation might give differently (row ids, sampled ranges).
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucket_count(rows: int) -> int:
    """Buckets that keep a window over one bucket small, whatever the number of rows."""
    return max(1, min(MAX_BUCKETS, rows // ROWS_PER_BUCKET + 1))


def running_total(
    df: DataFrame,
    value: Column,
    out: str,
    bucket: Column,
    order: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all earlier rows, per ``within`` group.

    Rows are ordered by ``bucket``, then by ``order``.  Only sums per bucket are ordered in
    one task; rows meet within their own bucket, so a group may hold most of the table.
    ``within`` columns must not be null.  ``df`` is read twice, so pass a staged frame.
    """
    rows = df.withColumn("_pm_bucket", bucket).withColumn("_pm_value", value)
    keys = [*within, "_pm_bucket"]
    earlier = Window.partitionBy(*within).orderBy("_pm_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*keys)
        .agg(F.sum("_pm_value").alias("_pm_sum"))
        .select(*keys, F.coalesce(F.sum("_pm_sum").over(earlier), F.lit(0)).alias("_pm_before"))
    )
    above = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(starts, keys)
        .withColumn(out, F.col("_pm_before") + F.coalesce(F.sum("_pm_value").over(above), F.lit(0)))
        .drop("_pm_bucket", "_pm_value", "_pm_before")
    )
