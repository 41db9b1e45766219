"""Current and distinct versions of versioned source records.

A source record arrives as several rows: one per version (ordered by ``SourceModifiedDate``)
plus exact replays.  Rows equal in (id, SourceModifiedDate) are equal, so any of them may
stand for the version.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.operators.identity import assign_identity

VERSION_COL = "SourceModifiedDate"
#: Number of a row's block of neighbouring ids, and the ids in one block.
BLOCK, IDS_PER_BLOCK = "_pm_block", 100_000


def with_block(df: DataFrame, key: str) -> DataFrame:
    """Add the block of ids that ``key`` falls into.

    Rows dealt out by blocks keep all versions of an id together, as rows dealt out by id do, and can
    also be stored by ranges of ids where they are.
    """
    return df.withColumn(BLOCK, F.floor(F.col(key) / IDS_PER_BLOCK))


def current_versions(df: DataFrame, key: str | Sequence[str], order: str = VERSION_COL) -> DataFrame:
    """Keep the row with the greatest ``order`` value per key.

    ``row_number() == 1`` lets Spark insert a partial group limit before the shuffle, so
    replays and superseded versions are dropped map-side and only one row per key and input
    partition crosses the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last())
    return df.withColumn("_pm_rn", F.row_number().over(w)).where(F.col("_pm_rn") == 1).drop("_pm_rn")


def distinct_versions(df: DataFrame, key: str, order: str = VERSION_COL) -> DataFrame:
    """One row per (key, order) pair: replays collapsed, every version kept."""
    return df.dropDuplicates([key, order])


def with_neighbours(
    df: DataFrame,
    key: str,
    order: str = VERSION_COL,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    has_previous: str | None = None,
    has_following: str | None = None,
) -> DataFrame:
    """Add values of the preceding and following row of the same key in ``order`` order.

    ``previous`` and ``following`` map an output name to the column to take from that row
    (null when there is none); ``has_previous`` / ``has_following`` name flags telling whether
    such a row exists.  ``order`` must be unique within a key (distinct versions).

    ``lag``/``lead`` over a window partitioned by the key would send all versions of a key to
    one task, however many there are.  Here each row gets its global position in (key, order)
    order from :func:`assign_identity`, which range-partitions on both columns so one key's
    versions spread over many partitions; a row then meets its neighbours through an
    equi-join on position +/- 1, a unique key that no hot id can skew.
    """
    previous, following = dict(previous or {}), dict(following or {})
    pos = assign_identity(df, "_pm_pos", [key, order], id_type="bigint")
    out = pos
    cols = list(df.columns)
    extra: list[Column] = []
    for shift, taken, flag, tag in ((1, previous, has_previous, "p"), (-1, following, has_following, "f")):
        if not taken and flag is None:
            continue
        side = pos.select(
            (F.col("_pm_pos") + F.lit(shift)).alias("_pm_pos"),
            F.lit(True).alias(f"_pm_{tag}_hit"),
            F.col(key).alias(f"_pm_{tag}_key"),
            *[F.col(src).alias(f"_pm_{tag}_{name}") for name, src in taken.items()],
        )
        out = out.join(side, "_pm_pos", "left")
        # the neighbour exists and holds the same key (null keys form one group, as in a window)
        same = F.coalesce(F.col(f"_pm_{tag}_hit"), F.lit(False)) & F.col(key).eqNullSafe(F.col(f"_pm_{tag}_key"))
        extra += [F.when(same, F.col(f"_pm_{tag}_{name}")).alias(name) for name in taken]
        if flag is not None:
            extra.append(same.alias(flag))
    return out.select(*cols, *extra)
