"""Identity numbering: consecutive surrogate ids without a single-partition window.

A global ``row_number()`` would pull every row into one task.  Instead rows are
range-partitioned and sorted on the natural order, each row records its partition and
position, the staged rows are checkpointed (range bounds are sampled, so the layout must be
fixed before it is counted), and each partition's first id is the stored maximum plus the
row counts of all earlier partitions.  Only one small row per partition is aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def assign_identity(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str | Column],
    offset: int = 0,
    id_type: str = "int",
) -> DataFrame:
    """Number the rows ``offset + 1 .. offset + N`` in ``order_by`` order, with no gaps."""
    order = _order(order_by)
    staged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pm_part", F.spark_partition_id())
        .withColumn("_pm_mono", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    per_part = staged.groupBy("_pm_part").agg(
        F.count(F.lit(1)).alias("_pm_n"), F.min("_pm_mono").alias("_pm_first")
    )
    # One row per partition: ordering them in a single task is bounded by the partition count.
    before = Window.orderBy("_pm_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select(
        "_pm_part",
        "_pm_first",
        F.coalesce(F.sum("_pm_n").over(before), F.lit(0)).alias("_pm_before"),
    )
    numbered = staged.join(F.broadcast(starts), "_pm_part").withColumn(
        id_col,
        (F.lit(offset) + F.col("_pm_before") + (F.col("_pm_mono") - F.col("_pm_first")) + 1).cast(id_type),
    )
    return numbered.drop("_pm_part", "_pm_mono", "_pm_first", "_pm_before")


def stored_max(df: DataFrame, id_col: str) -> int:
    """The greatest stored id (0 for an empty table); one scalar reaches the driver."""
    row = df.agg(F.max(id_col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0
