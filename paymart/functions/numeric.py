"""Numeric expressions that follow the declared column types of the mart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
TINYINT_MIN = 0
TINYINT_MAX = 255


def outside(c: Column | str, lo: int, hi: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (c < F.lit(lo)) | (c > F.lit(hi))


def exact_sum(c: Column | str, precision: int = 28, scale: int = 2) -> Column:
    """Sum as decimal(precision, scale), 0 when nothing was summed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast(f"decimal({precision},{scale})")


def nullable_sum(c: Column | str, precision: int = 28, scale: int = 2) -> Column:
    """Sum as decimal(precision, scale), null when every value was null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast(f"decimal({precision},{scale})")


def not_true(c: Column | str) -> Column:
    """A nullable flag read as false when null: keeps rows whose flag is not true."""
    c = F.col(c) if isinstance(c, str) else c
    return ~F.coalesce(c, F.lit(False))


def is_true(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(False))
