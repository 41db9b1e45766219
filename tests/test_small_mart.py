"""Loads, repairs and removals on a mart small enough to state every expected row by hand."""

import datetime as dt
import shutil
from decimal import Decimal

import pytest
from helpers import NOW, extract_row, write_extracts

from paymart import jobs
from paymart.plans import facts
from paymart.plans import mart as M
from paymart.plans.comparison import compare_marts
from paymart.plans.dimensions import refresh_comments, rehash_comments
from paymart.plans.incremental import incremental_payroll_details
from paymart.plans.members import add_missing_dimension_rows
from paymart.plans.mart_reports import comment_dictionary_audit
from paymart.plans.retention import purge_old_timecards
from paymart.sources import store as stored
from paymart.sources.extracts import Extracts
from paymart.sources.store import MartStore

DAY, TIME = dt.date, dt.datetime
V1, V2 = TIME(2024, 1, 10), TIME(2024, 1, 11)
LATER = TIME(2024, 8, 1)


def card(number, ends, version=V1, **values):
    return extract_row("timecards", TimecardID=number, BrandID=1, WorkWeekStartDate=ends - dt.timedelta(6), WorkWeekEndDate=ends, StatusID=3, BronzeCreatedDate=DAY(2024, 1, 9), SourceModifiedDate=version, **values)


def line(number, version=V1, **values):
    return extract_row("payroll_details", PayrollDetailsID=number, BronzeCreatedDate=DAY(2024, 1, 9), SourceModifiedDate=version, **{"StatusTypeID": 1, "StatusID": 3, **values})


def payment(number, **values):
    return extract_row("other_payments", OtherPaymentID=number, BronzeCreatedDate=DAY(2024, 1, 9), SourceModifiedDate=V1, StatusTypeID=2, StatusID=7, **values)


# all rows are made up for these tests
TABLES = {
    "timecard_statuses": [(3, "Open", True), (4, "Void", False)],
    "expense_statuses": [(7, "Paid")],
    "payroll_work_week_dates": [
        (10, 2024, 1, TIME(2024, 1, 1), TIME(2024, 1, 7, 23, 59, 59), False),
        (11, 2024, 2, TIME(2024, 1, 8), TIME(2024, 1, 14, 23, 59, 59), True),
    ],
    "line_item_types": [
        extract_row("line_item_types", PayBillLineTypeDescription="Regular", LineItemTypeID=1),
        extract_row("line_item_types", PayBillLineTypeDescription="Bonus", PaymentTypeID=5),
    ],
    "timecards": [card(100, DAY(2024, 1, 7)), card(100, DAY(2024, 1, 14), V2), card(101, DAY(2021, 1, 3))],
    "payroll_details": [
        line(1, TimeCardID=100, LineItemTypeID=1, Quantity=Decimal("8.0050"), Amount=Decimal("-2.3450"), Comments="ok", PayBillRecordTypeID=1,
             ShiftStartDateTime=TIME(2024, 1, 2, 7, 0, 0, 400000), ShiftEndDateTime=TIME(2024, 1, 2, 23, 59, 59, 600000), ProcessedDate=TIME(2024, 1, 8, 9)),
        line(2, TimeCardID=None, LineItemTypeID=99, StatusID=55, Comments=" "),
        line(3, TimeCardID=100, PayBillRecordTypeID=-1),
        line(4, TimeCardID=101, Amount=Decimal(5), Comments="old note"),
        line(4, V2, TimeCardID=101, Amount=Decimal(6), Comments="old note"),
        line(5, TimeCardID=555, AdjustedTimeCardID=556, Comments="x" * 889),
    ],
    "other_payments": [
        payment(1, TimeCardID=100, PaymentTypeID=5, Amount=Decimal("1.2350"), IsPaySide=True, IsBillSide=True, Comments="ok"),
        payment(2, TimeCardID=101, IsPaySide=False, IsBillSide=True),
        payment(3, TimeCardID=100),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_extracts(spark, str(tmp_path_factory.mktemp("in")), TABLES)


@pytest.fixture(scope="module")
def loaded(spark, folder, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("loaded") / "mart")
    M.refresh_mart_tables(MartStore(spark, root), Extracts(spark, folder), NOW)
    return root


@pytest.fixture()
def store(spark, loaded, tmp_path):
    """A copy of the refreshed mart for each test to change."""
    return MartStore(spark, shutil.copytree(loaded, str(tmp_path / "mart")))


def by_key(store, table, key, *columns):
    return {r[key]: tuple(r[c] for c in columns) for r in store.read(table).collect()}


def test_fact_loads_give_the_expected_rows(spark, folder, store):
    # ids follow (domain, source id): status 1 is timecard status 3, status 2 expense status 7
    assert by_key(store, "Timecards", "TimecardID", "WorkWeekEndDate", "PayrollWorkWeekDatesID", "PayBillStatusID") == {
        100: (DAY(2024, 1, 14), 11, 1), 101: (DAY(2021, 1, 3), None, 1),
    }
    comments = {r.Comments: r.PayBillCommentID for r in store.read("Comments").collect()}
    assert set(comments) == {"ok", "old note"}
    types = {r.PayBillLineTypeDescription: r.PayBillLineTypeID for r in store.read("LineItemTypes").collect()}
    columns = ("PayBillTypeID", "TimeCardID", "PayBillLineTypeID", "PayBillStatusID", "PayBillCommentID", "Quantity", "Amount", "ShiftDateStartTime", "ShiftDateEndTime")
    assert by_key(store, "PayrollDetails", "PayrollDetailsID", *columns) == {
        1: (0, 100, types["Regular"], 1, comments["ok"], Decimal("8.01"), Decimal("-2.35"), 7 * 3600, 0),
        2: (0, None, None, None, None, None, None, None, None),
        4: (0, 101, None, 1, comments["old note"], None, Decimal(6), None, None),
        5: (0, 555, None, 1, None, None, None, None, None),
    }
    bad = store.read_quarantine("PayrollDetails").collect()
    assert [(r.source_id, r.column_name, r.reason, r.value) for r in bad] == [(3, "PayBillRecordTypeID", "out_of_range", "-1")]
    columns = ("PayBillTypeID", "PayBillLineTypeID", "PayBillStatusID", "PayBillCommentID", "Amount")
    both = (types["Bonus"], 2, comments["ok"], Decimal("1.24"))
    assert by_key(store, "OtherPayments_Pay", "OtherPaymentID", *columns) == {1: (1, *both)}
    assert by_key(store, "OtherPayments_Bill", "OtherPaymentID", *columns) == {1: (2, *both), 2: (2, None, 2, None, None)}

    registry = by_key(store, "registry", "PayBillID", "PayBillTypeID", "PayrollSourceID")
    assert registry == dict(enumerate([(0, 1), (0, 2), (0, 4), (0, 5), (1, 1), (2, 1), (2, 2)], 1))
    assert by_key(store, "PayDetails", "PayBillID", "PullWeekID") == {1: (11,), **{i: (None,) for i in range(2, 8)}}

    before = {s.name: store.location(s.name) for s in M.S.MART_TABLES}
    results = M.refresh_mart_tables(store, Extracts(spark, folder), LATER)
    assert before == {s.name: store.location(s.name) for s in M.S.MART_TABLES} and not any(r.written for r in results.values())
    M.truncate_reload_payroll_details(spark, folder, store.root, LATER)
    assert set(by_key(store, "PayrollDetails", "PayrollDetailsID", "ETL_CreatedDate").values()) == {(LATER,)}


def test_large_dictionary_gives_lines_the_same_comments(spark, folder, store, monkeypatch):
    wanted = by_key(store, "PayrollDetails", "PayrollDetailsID", "PayBillCommentID")
    monkeypatch.setattr(facts, "SMALL_DICTIONARY", 1)
    M.truncate_reload_payroll_details(spark, folder, store.root, LATER)
    assert by_key(store, "PayrollDetails", "PayrollDetailsID", "PayBillCommentID") == wanted and wanted[1] != (None,)
    incremental_payroll_details(spark, folder, str(store.root) + "-by-day", NOW)
    assert by_key(MartStore(spark, str(store.root) + "-by-day"), "PayrollDetails", "PayrollDetailsID", "PayBillCommentID") == wanted


def test_first_loads_move_rows_once_and_keep_the_current_side(spark, tmp_path, monkeypatch):
    # made-up payments and lines: payment 1 has moved to the bill side, payment 300000 has left it
    both = [(1, V1, True, False), (1, V2, False, True), (300000, V1, True, True), (300000, V2, True, False)]
    names = ("OtherPaymentID", "SourceModifiedDate", "IsPaySide", "IsBillSide")
    moved = [extract_row("other_payments", **dict(zip(names, row, strict=True)), StatusTypeID=2, StatusID=7, Amount=Decimal(n)) for n, row in enumerate(both)]
    lines = [line(n, v, TimeCardID=100, Amount=Decimal(n + v.day)) for n in (1, 2, 150000, 300000) for v in (V2, V1)]
    folder = write_extracts(spark, str(tmp_path / "in"), {**TABLES, "other_payments": moved, "payroll_details": lines})
    plans, ordered = [], stored._clustered

    def noted(df, keys, *more):
        out = ordered(df, keys, *more)
        if "PayBillTypeID" in df.columns and "TimeCardID" in df.columns:
            plans.append(out._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(stored, "_clustered", noted)
    store = MartStore(spark, str(tmp_path / "mart"))
    M.refresh_mart_tables(store, Extracts(spark, folder), NOW)
    assert by_key(store, "OtherPayments_Pay", "OtherPaymentID", "Amount") == {300000: (Decimal(3),)}
    assert by_key(store, "OtherPayments_Bill", "OtherPaymentID", "Amount") == {1: (Decimal(1),)}
    assert by_key(store, "PayrollDetails", "PayrollDetailsID", "Amount") == {n: (Decimal(n + 11),) for n in (1, 2, 150000, 300000)}
    filled = [plan.split("InMemoryRelation")[0] for plan in plans if "InMemoryRelation" in plan]
    assert len(filled) == 3 and not any("Exchange" in plan for plan in filled)


def test_purged_timecards_stay_away(spark, folder, store):
    found = {r.table_name: (r.removed, r.kept) for r in purge_old_timecards(store, DAY(2022, 1, 1)).collect()}
    after = {"PayDetails": 5, "registry": 5, "Comments": 1, "PayrollDetails": 3, "OtherPayments_Pay": 1, "OtherPayments_Bill": 1, "Timecards": 1}
    removed = {"PayDetails": 2, "registry": 2, "Comments": 1, "PayrollDetails": 1, "OtherPayments_Pay": 0, "OtherPayments_Bill": 1, "Timecards": 1}
    assert found == {t: (removed[t], n) for t, n in after.items()}
    assert not any(r.removed for r in purge_old_timecards(store, DAY(2022, 1, 1)).collect())
    M.refresh_mart_tables(store, Extracts(spark, folder), LATER)
    assert {t: store.row_count(t) for t in after} == after


def test_missing_members_are_added_once_and_filled_later(spark, folder, store, tmp_path):
    ex = Extracts(spark, folder)
    added = add_missing_dimension_rows(store, ex, LATER).collect()
    assert sorted(tuple(r) for r in added if r.table_name == "Timecards") == [("Timecards", n, None, None, None, LATER, LATER) for n in (555, 556)]
    assert [tuple(r) for r in added if r.table_name == "RecordTypes"] == [("RecordTypes", -1, False, False, False, None, None)]
    assert add_missing_dimension_rows(store, ex, LATER).count() == 0
    more = write_extracts(spark, str(tmp_path / "more"), {**TABLES, "timecards": [card(555, DAY(2024, 1, 7))]})
    M.refresh_mart_tables(store, Extracts(spark, more), LATER, ["Timecards"])
    cards = by_key(store, "Timecards", "TimecardID", "WorkWeekEndDate", "PayrollWorkWeekDatesID")
    assert cards[555] == (DAY(2024, 1, 7), 10) and cards[556] == (None, None) and len(cards) == 4


def test_marts_are_compared_by_what_ids_name(spark, folder, store, tmp_path):
    """The other mart has one more status before all others, so every status id differs, and one other amount."""
    lines = [line(1, V2, TimeCardID=100, LineItemTypeID=1, Amount=Decimal(9), Comments="ok"), *TABLES["payroll_details"][1:4]]
    other = write_extracts(spark, str(tmp_path / "in"), {**TABLES, "timecard_statuses": [(1, "New", True), *TABLES["timecard_statuses"]], "payroll_details": lines})
    right = MartStore(spark, str(tmp_path / "right"))
    M.refresh_mart_tables(right, Extracts(spark, other), NOW)
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in compare_marts(store, right).collect()}
    assert found["PayrollDetails", "Amount"] == (1, 0, 3, 2) and found["PayrollDetails", "PayBillStatusID"] == (1, 0, 3, 0)
    assert found["PayrollDetails", "PayBillCommentID"] == (1, 0, 3, 0) and found["Timecards", "PayBillStatusID"] == (0, 0, 2, 0)
    assert not any(r.only_left or r.only_right or r.different for r in compare_marts(store, store).collect())


def test_compared_lines_stay_out_of_the_comment_dictionary(spark, folder, store):
    """With a dictionary too large to broadcast, whole lines would be dealt out by comment and again by id."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        compared = compare_marts(store, store)
        plan = compared._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(PayrollDetailsID" in plan or "hashpartitioning(_a" in plan
        assert "hashpartitioning(PayBillCommentID" not in plan
        assert not any(r.only_left or r.only_right or r.different for r in compared.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_rehashed_comments_keep_their_ids_and_lines(spark, folder, store):
    before = by_key(store, "Comments", "PayBillCommentID", "Comments")
    rehash_comments(store)
    rehash_comments(store)
    import hashlib

    digests = {r.Comments: bytes(r.Hashed_Comments) for r in store.read("Comments").collect()}
    assert digests == {t: hashlib.sha256(t.encode("utf-16-le")).digest() for t in ("ok", "old note")}
    fresh = MartStore(spark, store.root)
    assert refresh_comments(fresh, Extracts(spark, folder)).written == 0
    results = M.refresh_mart_tables(fresh, Extracts(spark, folder), LATER)
    assert not any(r.written for r in results.values())
    assert by_key(fresh, "Comments", "PayBillCommentID", "Comments") == before and comment_dictionary_audit(fresh).count() == 0


def test_nova_pay_flag_follows_joined_periods(spark, tmp_path):
    from paymart.plans.facilities import enrolled_periods

    periods = [(1, 1, DAY(2024, 1, 1), DAY(2024, 1, 31)), (2, 1, DAY(2024, 1, 10), DAY(2024, 1, 12)), (3, 1, DAY(2024, 2, 1), DAY(2024, 2, 9)), (4, 1, DAY(2024, 3, 1), None), (5, 1, DAY(2024, 4, 1), DAY(2024, 4, 2)),
               (6, 2, DAY(2024, 5, 2), DAY(2024, 5, 1)), (7, None, DAY(2024, 1, 1), None), (8, 3, DAY(2024, 1, 1), DAY(2024, 2, 29))]
    facilities = [extract_row("facilities", FacilityID=i, FacilityName=f"F{i}") for i in (1, 2, 3)]
    folder = write_extracts(spark, str(tmp_path / "in"), {"nova_pay_enrollments": periods, "facilities": facilities})
    joined = enrolled_periods(Extracts(spark, folder)["nova_pay_enrollments"]).collect()
    assert sorted(map(tuple, joined), key=str) == sorted([(1, DAY(2024, 1, 1), DAY(2024, 2, 9)), (1, DAY(2024, 3, 1), None), (3, DAY(2024, 1, 1), DAY(2024, 2, 29))], key=str)
    for day, enrolled in [(DAY(2024, 2, 9), {1, 3}), (DAY(2024, 2, 29), {3}), (DAY(2030, 1, 1), {1})]:
        found = jobs.populate_nova_pay_flag(spark, folder, str(tmp_path / "mart"), day).collect()
        assert {r.FacilityID for r in found if r.IsNovaPay} == enrolled and {r.FacilityID for r in found if r.IsNovaPay is False} == {1, 2, 3} - enrolled
