"""Date and time expressions on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_date(c: Column | str) -> Column:
    """The date part of a zone-less timestamp; the time is dropped, never rounded."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("date")


def next_day(c: Column | str) -> Column:
    """One calendar day later; weekends and year ends are not skipped."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_add(c, 1)


def seconds_of_day(c: Column | str) -> Column:
    """Seconds since midnight of a timestamp's time of day, rounded half up; 86400 becomes 0.

    Hour, minute and the fractional second are read as fields of the local date-time, so
    the session time zone plays no part.
    """
    c = F.col(c) if isinstance(c, str) else c
    exact = (
        F.hour(c).cast("decimal(12,6)") * 3600
        + F.minute(c).cast("decimal(12,6)") * 60
        + F.expr("1").cast("decimal(12,6)") * F.extract(F.lit("SECOND"), c)
    )
    return (F.floor(exact + F.lit(0.5).cast("decimal(12,6)")).cast("int") % F.lit(86400))


def month_start(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c, "month")
