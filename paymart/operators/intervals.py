"""Joins of points in time with the spans that hold them, and of spans that overlap.

``start <= t and t < end`` alone plans a nested-loop join.  Here every span is filed under one or
two cells of a time grid as coarse as the span is long, and every point under its cell of each
grid that some span uses, so spans and points meet in an equi-join.  The grids double from one
to the next; a span of any length takes two cells at most, and a busy key is spread over its
cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _hour(c: str) -> Column:
    """Hours since 1970 of a zone-less timestamp, read from its own fields."""
    return F.datediff(F.col(c).cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(c)


def _cell(hour: str, grid: str) -> str:
    return f"shiftright({hour}, {grid})"


def points_in_spans(
    spans: DataFrame, points: DataFrame, on: Sequence[tuple[str, str]], start: str, end: str, at: str
) -> DataFrame:
    """Join spans with the points they hold: equal keys and ``start <= at < end``.

    ``on`` pairs a column of ``spans`` with one of ``points``; the frames share no column name.
    Rows with a null key or time, and spans that don't end after they start, meet nothing.  Each
    pair appears once.
    """
    first, last = _hour(start), _hour(end)
    filed = spans.where(F.col(start) < F.col(end)).withColumn("_pm_first", first).withColumn("_pm_last", last)
    # 2 ** grid exceeds the span's hours, so it touches one cell or two neighbours
    filed = filed.withColumn("_pm_grid", F.length(F.bin(F.col("_pm_last") - F.col("_pm_first"))))
    # every doubling of the length has one grid: a few dozen at most
    grids = [r[0] for r in filed.select("_pm_grid").distinct().collect()]
    cells = F.expr(f"sequence({_cell('_pm_first', '_pm_grid')}, {_cell('_pm_last', '_pm_grid')})")
    filed = filed.withColumn("_pm_cell", F.explode(cells)).drop("_pm_first", "_pm_last")
    dated = points.where(F.col(at).isNotNull()).withColumn("_pm_hour", _hour(at))
    dated = dated.withColumn("_pm_at_grid", F.explode(F.array(*[F.lit(g) for g in grids]).cast("array<int>")))
    dated = dated.withColumn("_pm_at_cell", F.expr(_cell("_pm_hour", "_pm_at_grid"))).drop("_pm_hour")
    same = (F.col("_pm_grid") == F.col("_pm_at_grid")) & (F.col("_pm_cell") == F.col("_pm_at_cell"))
    for left, right in on:
        same = same & (filed[left] == dated[right])
    held = (F.col(start) <= F.col(at)) & (F.col(at) < F.col(end))
    return filed.join(dated, same & held).drop("_pm_grid", "_pm_cell", "_pm_at_grid", "_pm_at_cell")


def overlapping_spans(
    left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]], left_span: tuple[str, str], right_span: tuple[str, str]
) -> DataFrame:
    """Join spans of two frames that overlap; spans that only touch don't.  Each pair appears once."""
    right = right.where(F.col(right_span[0]) < F.col(right_span[1]))
    left = left.where(F.col(left_span[0]) < F.col(left_span[1]))
    columns = [*left.columns, *right.columns]
    into_left = points_in_spans(left, right, on, *left_span, right_span[0])
    into_right = points_in_spans(right, left, [(b, a) for a, b in on], *right_span, left_span[0])
    # spans that start together have met already
    return into_left.select(columns).unionByName(into_right.where(F.col(left_span[0]) > F.col(right_span[0])).select(columns))
