"""Clocked and paid shifts: overlapping pay at two facilities, unpaid time, and pay worked out from clock times."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.numeric import not_true
from paymart.operators.intervals import overlapping_spans, points_in_spans
from paymart.operators.lookup import calendar_days, week_lookup
from paymart.operators.versions import current_versions
from paymart.sources.extracts import Extracts


def double_booked_clinicians(ex: Extracts) -> DataFrame:
    """Pairs of paid lines of one clinician at two facilities whose shifts overlap."""
    cards = current_versions(ex["timecards"], "TimecardID").where("ClinicianID is not null and FacilityID is not null")
    lines = current_versions(ex["payroll_details"], "PayrollDetailsID").where(
        not_true("IsDeleted") & (F.col("ShiftStartDateTime") < F.col("ShiftEndDateTime"))
    )
    shifts = lines.join(cards, lines["TimeCardID"] == cards["TimecardID"]).select(
        F.col("PayrollDetailsID").alias("line"), "ClinicianID", "FacilityID",
        F.col("ShiftStartDateTime").alias("start"), F.col("ShiftEndDateTime").alias("end"),
    )
    later = shifts.select(*[F.col(c).alias(f"later_{c}") for c in shifts.columns])
    met = points_in_spans(shifts, later, [("ClinicianID", "later_ClinicianID")], "start", "end", "later_start").where(
        "FacilityID <> later_FacilityID and (start < later_start or line < later_line)"
    )
    lower = F.col("line") < F.col("later_line")
    return met.select(
        F.least("line", "later_line").alias("first_line"),
        F.greatest("line", "later_line").alias("second_line"),
        "ClinicianID",
        F.when(lower, F.col("FacilityID")).otherwise(F.col("later_FacilityID")).alias("first_facility"),
        F.when(lower, F.col("later_FacilityID")).otherwise(F.col("FacilityID")).alias("second_facility"),
        F.col("later_start").alias("overlap_start"),
        F.least("end", "later_end").alias("overlap_end"),
    )


def clocked_shifts(ex: Extracts) -> DataFrame:
    """Shifts of a timecard that were worked: not void, not a test, and ending after they start."""
    return ex["payroll_shifts"].where(
        not_true("IsVoid") & not_true("TestFlag") & F.col("TimeCardID").isNotNull() & (F.col("ClockIn") < F.col("ClockOut"))
    )


def unpaid_clocked_time(ex: Extracts, least_minutes: int = 15) -> DataFrame:
    """Unbroken stretches of clocked shifts that no payroll line of the timecard covers."""
    shifts = clocked_shifts(ex).select("ShiftLineID", "TimeCardID", "ClockIn", "ClockOut")
    lines = current_versions(ex["payroll_details"], "PayrollDetailsID").where(
        not_true("IsDeleted") & not_true("ExcludeFromPayBill") & not_true("TestFlag")
    )
    paid = lines.select(F.col("TimeCardID").alias("card"), F.col("ShiftStartDateTime").alias("paid_from"), F.col("ShiftEndDateTime").alias("paid_to"))
    covers = overlapping_spans(shifts, paid.distinct(), [("TimeCardID", "card")], ("ClockIn", "ClockOut"), ("paid_from", "paid_to"))
    # the end of the shift stands as one more cover, so that the time before it counts as a gap too
    ends = shifts.withColumn("paid_from", F.col("ClockOut")).withColumn("paid_to", F.col("ClockOut"))
    order = Window.partitionBy("ShiftLineID").orderBy("paid_from", "paid_to").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("ClockIn", F.max("paid_to").over(order))
    gaps = covers.drop("card").unionByName(ends).withColumn("unpaid_from", covered)
    long_enough = F.col("unpaid_from") + F.make_dt_interval(mins=F.lit(least_minutes)) <= F.col("paid_from")
    return gaps.where(long_enough).select("ShiftLineID", "TimeCardID", "unpaid_from", F.col("paid_from").alias("unpaid_to"))


@dataclass(frozen=True)
class OvertimeRule:
    """Weekly hours paid at the plain rate, and the factor for hours beyond them."""

    weekly_hours: Decimal = Decimal(40)
    factor: Decimal = Decimal("1.5")


def _hours(start: Column, end: Column) -> Column:
    seconds = F.extract(F.lit("SECOND"), end - start) + 60 * F.extract(F.lit("MINUTE"), end - start)
    return (seconds / 3600 + F.extract(F.lit("HOUR"), end - start) + 24 * F.extract(F.lit("DAY"), end - start)).cast("decimal(19,6)")


def pay_from_clocked_shifts(ex: Extracts, rule: OvertimeRule = OvertimeRule()) -> DataFrame:
    """Regular and overtime hours and pay of every clocked shift, by the caller's rule.

    Hours run up per timecard and calendar week in clock order (then by id), lunch taken off; the
    shift that crosses the limit is split there.  A shift belongs to the week of its first day,
    those outside the calendar make up one week of their own.  Without a rate the amount is null.
    """
    weeks = ex["payroll_work_week_dates"].select("Id", F.col("FromDateTime").cast("date").alias("first"), F.col("ToDateTime").cast("date").alias("last"))
    worked = F.greatest(_hours(F.col("ClockIn"), F.col("ClockOut")) - F.coalesce("LunchMinutes", F.lit(0)) / 60, F.lit(0)).cast("decimal(19,6)")
    shifts = clocked_shifts(ex).withColumn("hours", worked)
    shifts = week_lookup(shifts, F.col("ClockIn").cast("date"), calendar_days(weeks, "Id", "first", "last"), "PayrollWorkWeeksDatesID", "bigint")
    earlier = Window.partitionBy("TimeCardID", "PayrollWorkWeeksDatesID").orderBy("ClockIn", "ShiftLineID").rowsBetween(Window.unboundedPreceding, -1)
    left = F.greatest(F.lit(rule.weekly_hours) - F.coalesce(F.sum("hours").over(earlier), F.lit(0)), F.lit(0))
    shifts = shifts.withColumn("regular_hours", F.least("hours", left).cast("decimal(19,6)"))
    shifts = shifts.withColumn("overtime_hours", (F.col("hours") - F.col("regular_hours")).cast("decimal(19,6)"))
    paid = F.col("regular_hours") + F.col("overtime_hours") * F.lit(rule.factor)
    return shifts.select(
        "ShiftLineID", "TimeCardID", "PayrollWorkWeeksDatesID", "regular_hours", "overtime_hours",
        F.round(paid * F.col("Rate"), 2).cast("decimal(19,2)").alias("amount"),
    )
