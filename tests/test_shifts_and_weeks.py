"""Reports on shifts, weeks and landing days over rows made up here."""

import datetime as dt
from decimal import Decimal

from helpers import extract_row, write_extracts

from paymart.operators.intervals import points_in_spans
from paymart.plans import posting, shifts
from paymart.sources.extracts import Extracts
from paymart.sources.store import MartStore

DAY, TIME = dt.date, dt.datetime
V1, V2 = TIME(2024, 1, 1), TIME(2024, 2, 1)


def card(number, version=V1, landed=DAY(2024, 1, 9), **values):
    return extract_row("timecards", TimecardID=number, BronzeCreatedDate=landed, SourceModifiedDate=version, **values)


def line(number, start=None, end=None, version=V1, landed=DAY(2024, 1, 9), **values):
    return extract_row("payroll_details", PayrollDetailsID=number, ShiftStartDateTime=start, ShiftEndDateTime=end, SourceModifiedDate=version, BronzeCreatedDate=landed, **values)


def extracts(spark, tmp_path, **tables):
    return Extracts(spark, write_extracts(spark, str(tmp_path / "in"), tables))


def test_points_meet_spans_of_any_length_once(spark):
    start = TIME(1969, 12, 31, 22, 30)
    lengths = [1, 59, 60, 61, 600, 1440, 100_000, 9_000_000]
    spans = [(i % 2, i, start + dt.timedelta(minutes=7 * i), start + dt.timedelta(minutes=7 * i + n)) for i, n in enumerate(lengths)]
    points = [(i % 2, i, start + dt.timedelta(minutes=m)) for i, m in enumerate([-1, 0, 7, 8, 30, 66, 67, 2000, 99_999, 8_000_000, 9_999_999])]
    a = spark.createDataFrame([*spans, (0, 99, start, start), (None, 98, start, None)], "k int, span int, s timestamp_ntz, e timestamp_ntz")
    b = spark.createDataFrame([*points, (0, 99, None)], "p int, point int, t timestamp_ntz")
    found = sorted((r.span, r.point) for r in points_in_spans(a, b, [("k", "p")], "s", "e", "t").collect())
    assert found == sorted((s[1], p[1]) for s in spans for p in points if s[0] == p[0] and s[2] <= p[2] < s[3])


def test_double_booking_needs_overlap_at_two_facilities(spark, tmp_path):
    cards = [card(1, ClinicianID=7, FacilityID=1), card(2, ClinicianID=7, FacilityID=2), card(3, ClinicianID=8, FacilityID=3), card(4, ClinicianID=7)]
    night = TIME(2023, 12, 31, 19), TIME(2024, 1, 1, 7, 30)
    lines = [line(10, *night, TimeCardID=1), line(9, TIME(2024, 1, 1, 7), TIME(2024, 1, 1, 9), TimeCardID=2), line(11, TIME(2024, 1, 1, 9), TIME(2024, 1, 1, 10), TimeCardID=1),
             line(12, *night, TimeCardID=2), line(13, *night, TimeCardID=3), line(14, *night, TimeCardID=4), line(15, *night, TimeCardID=2, IsDeleted=True), line(16, night[1], night[0], TimeCardID=2)]
    found = shifts.double_booked_clinicians(extracts(spark, tmp_path, timecards=cards, payroll_details=lines)).collect()
    assert sorted(map(tuple, found)) == [(9, 10, 7, 2, 1, TIME(2024, 1, 1, 7), night[1]), (10, 12, 7, 1, 2, *night)]


def test_unpaid_time_is_what_no_line_covers(spark, tmp_path):
    at = lambda h, m=0: TIME(2024, 1, 2, h, m)
    clocked = [extract_row("payroll_shifts", ShiftLineID=i, TimeCardID=1, ClockIn=a, ClockOut=b, IsVoid=void) for i, a, b, void in [(1, at(7), at(15), None), (2, at(16), at(16, 14), None), (3, at(16), at(16, 15), False), (4, at(1), at(9), True)]]
    lines = [line(1, at(6), at(8), TimeCardID=1), line(2, at(7, 30), at(7, 45), TimeCardID=1), line(3, at(8, 14), at(10), TimeCardID=1), line(4, at(11), at(12), TimeCardID=1), line(5, at(7), at(15), TimeCardID=2), line(6, at(12), at(15), TimeCardID=1, TestFlag=True)]
    found = shifts.unpaid_clocked_time(extracts(spark, tmp_path, payroll_shifts=clocked, payroll_details=lines)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, at(10), at(11)), (1, 1, at(12), at(15)), (3, 1, at(16), at(16, 15))]


def test_the_shift_that_crosses_the_limit_is_split(spark, tmp_path):
    week = (1, 2024, 1, TIME(2024, 1, 1), TIME(2024, 1, 7, 23, 59), False)
    rows = [(i, 5, TIME(2024, 1, i, 8), TIME(2024, 1, i, 20, 30), 30, Decimal(10), None, None) for i in range(1, 5)]
    rows += [(8, 5, TIME(2024, 1, 8, 8), TIME(2024, 1, 8, 9), None, None, None, None)]
    found = {r.ShiftLineID: tuple(r)[2:] for r in shifts.pay_from_clocked_shifts(extracts(spark, tmp_path, payroll_shifts=rows, payroll_work_week_dates=[week])).collect()}
    full = (1, Decimal(12), Decimal(0), Decimal(120))
    assert found == {1: full, 2: full, 3: full, 4: (1, Decimal(4), Decimal(8), Decimal(160)), 8: (None, Decimal(1), Decimal(0), None)}


WEEKS = [(i, 2024, i, TIME(2024, 1, 1) + dt.timedelta(7 * i), TIME(2024, 1, 7, 23, 59) + dt.timedelta(7 * i), False) for i in range(6)]


def test_a_day_that_repeats_an_id_is_refused_whole(spark, tmp_path):
    day = lambda n: DAY(2024, 1, n)
    rows = [(1, V1, 1), (2, V2, 1), (1, V2, 2), (1, V2, 2), (3, V1, 2), (1, V2, 3), (2, V1, 3), (3, V1, 4)]
    store = MartStore(spark, str(tmp_path / "mart"))
    log = posting.post_landing_batches(store, extracts(spark, tmp_path, timecards=[card(i, v, day(d)) for i, v, d in rows])).collect()
    assert sorted(tuple(r)[1:] for r in log) == [(day(1), 2, 0, False, 2, 0, 0), (day(2), 3, 1, True, 0, 0, 0), (day(3), 2, 0, False, 0, 1, 1), (day(4), 1, 0, False, 1, 0, 0)]
    stored = {r.TimecardID: (r.SourceModifiedDate, r.BronzeCreatedDate) for r in store.read("Posted_timecards").collect()}
    assert stored == {1: (V2, day(3)), 2: (V2, day(1)), 3: (V1, day(4))}
    assert [tuple(r) for r in store.read(posting.REFUSED).collect()] == [("timecards", day(2), 1, 2)]
