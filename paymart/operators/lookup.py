"""Lookups against dimensions: the week containing a date and surrogate-key resolution.

No lookup forces a broadcast: Spark broadcasts a dimension whose size in bytes is below
``spark.sql.autoBroadcastJoinThreshold`` and shuffles a larger one, where adaptive execution
splits the partitions of frequent keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class OverlapError(ValueError):
    """Two calendar weeks contain the same day."""


class DuplicateKeyError(ValueError):
    """A dimension holds the same natural key twice."""


def calendar_days(
    weeks: DataFrame,
    week_id: str,
    from_date: str,
    to_date: str,
    check_overlap: bool = True,
) -> DataFrame:
    """One row per (day, week id) covered by a week, bounds inclusive.

    A range predicate (``from <= d <= to``) would plan a nested-loop join; expanding the
    calendar to its days turns the lookup into an equi-join.  The day table grows with the
    calendar's span, not with the facts.  Overlapping weeks raise instead of choosing one.
    """
    days = weeks.where(F.col(from_date).isNotNull() & F.col(to_date).isNotNull()).select(
        F.explode(F.sequence(F.col(from_date), F.col(to_date))).alias("_pm_day"),
        F.col(week_id).alias("_pm_week"),
    )
    if check_overlap:
        clash = days.groupBy("_pm_day").agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(1).collect()
        if clash:
            raise OverlapError(f"two calendar weeks contain {clash[0]['_pm_day']}")
    return days


def week_lookup(
    df: DataFrame,
    date_col: str | Column,
    days: DataFrame,
    out_col: str,
    out_type: str = "int",
) -> DataFrame:
    """Add ``out_col``: the id of the week containing ``date_col``, null when none does."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    tagged = df.withColumn("_pm_lookup_day", d)
    joined = tagged.join(days, F.col("_pm_lookup_day") == F.col("_pm_day"), "left")
    return joined.withColumn(out_col, F.col("_pm_week").cast(out_type)).drop(
        "_pm_lookup_day", "_pm_day", "_pm_week"
    )


def check_unique_key(dim: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise when a natural key (nulls equal) is held by two rows of ``dim``."""
    dup = dim.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{what}: natural key {dict(dup[0].asDict())} matches two rows")


def resolve_keys(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str | Column, str]],
    take: Sequence[tuple[str, str]],
    what: str,
    check: bool = True,
) -> DataFrame:
    """Left-join ``df`` to ``dim`` on (fact expression, dimension column) pairs.

    ``take`` lists (dimension column, output name).  A missing match gives nulls; a
    dimension natural key held twice raises.
    """
    dim_keys = [k for _, k in on]
    if check:
        check_unique_key(dim.where(" AND ".join(f"`{k}` IS NOT NULL" for k in dim_keys)), dim_keys, what)
    alias = f"_pm_{what}"
    right = dim.select(
        *[F.col(k).alias(f"{alias}_k{i}") for i, k in enumerate(dim_keys)],
        *[F.col(src).alias(f"{alias}_{dst}") for src, dst in take],
    )
    cond = None
    for i, (left, _) in enumerate(on):
        lc = F.col(left) if isinstance(left, str) else left
        term = lc == F.col(f"{alias}_k{i}")
        cond = term if cond is None else cond & term
    out = df.join(right, cond, "left")
    for _, dst in take:
        out = out.withColumn(dst, F.col(f"{alias}_{dst}"))
    return out.drop(*[f"{alias}_k{i}" for i in range(len(dim_keys))], *[f"{alias}_{dst}" for _, dst in take])
