"""First loads and refreshes on small extracts built here (with odd rows)."""

import datetime as dt

from helpers import NOW, sorted_rows, write_extracts
from paymart.plans import dimensions as D
from paymart.plans import mart as M
from paymart.sources.extracts import Extracts
from paymart.sources.store import MartStore

T = dt.datetime
DAY = dt.date


def _payroll_row(pid, comment, smd=T(2024, 1, 1), amount=None):
    return (pid, 5, 1, None, None, None, 1, None, None, None, DAY(2024, 1, 3), None, None, None, None, None,
            amount, 1, 1, None, None, comment, None, None, None, DAY(2024, 1, 4), smd)


def test_statuses_first_load_keeps_duplicates_and_filters_active(spark, scratch):
    ex_dir = write_extracts(spark, f"{scratch}/ex", {
        "timecard_statuses": [(1, "Open", True), (2, "Closed", False), (3, "Odd", None), (4, None, True)],
        "expense_statuses": [(1, "Paid"), (1, "Paid"), (2, " Draft")],
        "invoice_statuses": [(1, "Paid"), (2, "PAID")],
        "reverse_invoice_statuses": [(0, "Zero")],
    })
    store = MartStore(spark, f"{scratch}/mart")
    res = D.first_load_statuses(store, Extracts(spark, ex_dir))
    assert res.loaded and not res.failed
    rows = sorted_rows(store.read("Statuses"), "PayBillStatusTypeID", "PayBillSourceStatusID", "StatusName")
    assert rows == sorted_rows(spark.createDataFrame([
        (1, 1, "Open"), (1, 4, None), (2, 1, "Paid"), (2, 1, "Paid"), (2, 2, " Draft"), (3, 1, "Paid"),
        (3, 2, "PAID"), (4, 0, "Zero"), (5, 0, "Unapproved"), (5, 1, "Approved"), (5, 2, "No Status"),
    ], "a int, b int, c string"))
    ids = sorted(r.PayBillStatusID for r in store.read("Statuses").collect())
    assert ids == list(range(1, 12))
    # a second first load changes nothing
    D.first_load_statuses(store, Extracts(spark, ex_dir))
    assert store.read("Statuses").count() == 11


def test_statuses_from_empty_sources_and_rejected_long_name(spark, scratch):
    ex_dir = write_extracts(spark, f"{scratch}/ex", {})
    store = MartStore(spark, f"{scratch}/mart")
    D.first_load_statuses(store, Extracts(spark, ex_dir))
    assert store.read("Statuses").count() == 3
    bad_dir = write_extracts(spark, f"{scratch}/bad", {"expense_statuses": [(1, "x" * 51)]})
    store2 = MartStore(spark, f"{scratch}/mart2")
    res = D.first_load_statuses(store2, Extracts(spark, bad_dir))
    assert res.failed and store2.read("Statuses").count() == 0


def test_refresh_statuses_keeps_ids_and_appends(spark, scratch):
    ex1 = write_extracts(spark, f"{scratch}/ex1", {"invoice_statuses": [(1, "Paid")]})
    ex2 = write_extracts(spark, f"{scratch}/ex2", {"invoice_statuses": [(1, "Settled"), (9, "New")]})
    store = MartStore(spark, f"{scratch}/mart")
    D.refresh_statuses(store, Extracts(spark, ex1))
    before = {(r.PayBillStatusTypeID, r.PayBillSourceStatusID): r.PayBillStatusID for r in store.read("Statuses").collect()}
    D.refresh_statuses(store, Extracts(spark, ex2))
    after = {(r.PayBillStatusTypeID, r.PayBillSourceStatusID): r for r in store.read("Statuses").collect()}
    assert all(after[k].PayBillStatusID == v for k, v in before.items())
    assert after[(3, 1)].StatusName == "Settled"
    assert after[(3, 9)].PayBillStatusID == max(before.values()) + 1


def test_comment_dictionary_blanks_variants_and_length(spark, scratch):
    # made-up note texts for the test
    rows = [_payroll_row(i, c) for i, c in enumerate(
        [None, "", "   ", "\t", "ok", "OK", "ok ", "ok", "x" * 888], start=1)]
    other = [(100, None, 1, None, None, None, 1, None, None, None, None, None, True, False, 2, 1, None, None,
              "ok", None, None, None, DAY(2024, 1, 4), T(2024, 1, 1))]
    ex_dir = write_extracts(spark, f"{scratch}/ex", {"payroll_details": rows, "other_payments": other})
    store = MartStore(spark, f"{scratch}/mart")
    res = D.first_load_comments(store, Extracts(spark, ex_dir))
    assert res.loaded
    texts = sorted(r.Comments for r in store.read("Comments").collect())
    assert texts == sorted(["\t", "ok", "OK", "ok ", "x" * 888])
    assert all(len(r.Hashed_Comments) == 32 for r in store.read("Comments").collect())
    too_long = write_extracts(spark, f"{scratch}/ex2", {"payroll_details": [_payroll_row(1, "y" * 889), _payroll_row(2, "fine")]})
    store2 = MartStore(spark, f"{scratch}/mart2")
    assert D.first_load_comments(store2, Extracts(spark, too_long)).failed
    assert store2.read("Comments").count() == 0
    D.refresh_comments(store2, Extracts(spark, too_long))
    assert [r.Comments for r in store2.read("Comments").collect()] == ["fine"]
    assert store2.read_quarantine("Comments").count() == 1


def test_work_weeks_dates_and_rejection(spark, scratch):
    weeks = [
        (1, 2024, 9, T(2024, 2, 22), T(2024, 2, 28, 23, 59, 59, 997000), True),
        (2, 2023, 52, T(2023, 12, 25), T(2023, 12, 31, 23, 59, 59, 997000), False),
    ]
    ex_dir = write_extracts(spark, f"{scratch}/ex", {"payroll_work_week_dates": weeks})
    store = MartStore(spark, f"{scratch}/mart")
    D.first_load_work_weeks(store, Extracts(spark, ex_dir))
    got = {r.PayrollWorkWeeksDatesID: r for r in store.read("WorkWeeks").collect()}
    assert got[1].WorkWeekToDate == DAY(2024, 2, 28) and got[1].PayrollProcessingDate == DAY(2024, 2, 29)
    assert got[2].PayrollProcessingDate == DAY(2024, 1, 1)
    dup = write_extracts(spark, f"{scratch}/dup", {"payroll_work_week_dates": weeks + [weeks[0]]})
    store2 = MartStore(spark, f"{scratch}/mart2")
    assert D.first_load_work_weeks(store2, Extracts(spark, dup)).failed
    assert store2.read("WorkWeeks").count() == 0
    D.refresh_work_weeks(store2, Extracts(spark, dup))
    assert [r.PayrollWorkWeeksDatesID for r in store2.read("WorkWeeks").collect()] == [2]


def test_create_and_nova_pay_are_idempotent(spark, scratch):
    store = MartStore(spark, f"{scratch}/mart")
    assert len(M.create_mart_tables(store)) == 13
    assert M.create_mart_tables(store) == []
    cols = M.mart_columns(store).collect()
    assert len(cols) == 140
    assert {(r.column_name, r.nullable) for r in cols if r.table_name == "PayDetails"} == {
        ("PayBillID", False), ("PullWeekID", True), ("ETL_CreatedDate", False), ("ETL_ModifiedDate", False)
    }
    fac = spark.createDataFrame([(1, "A")], "FacilityID long, FacilityName string")
    store.write("Facilities", fac)
    M.add_nova_pay_column(store)
    M.add_nova_pay_column(store)
    assert [c.lower() for c in store.read("Facilities").columns].count("isnovapay") == 1
    M.drop_mart_tables(store)
    assert store.table_names() == ["Facilities", "PayDetails"]
    M.drop_mart_tables(store)
    assert store.table_names() == ["Facilities", "PayDetails"]


def test_existing_table_is_left_untouched(spark, scratch):
    store = MartStore(spark, f"{scratch}/mart")
    store.write("Types", spark.createDataFrame([(9, "other")], "x int, y string"))
    M.create_mart_tables(store)
    assert store.read("Types").columns == ["x", "y"]
    assert D.seed_transaction_kinds(store, NOW).row_count == 1


def test_uncommitted_version_is_ignored(spark, scratch):
    store = MartStore(spark, f"{scratch}/mart")
    store.write("T", spark.createDataFrame([(1,)], "a int"))
    # a half-written version: files without the commit marker
    spark.createDataFrame([(2,)], "a int").write.parquet(f"{scratch}/mart/T/v000002")
    import os

    os.remove(f"{scratch}/mart/T/v000002/_SUCCESS")
    assert [r.a for r in store.read("T").collect()] == [1]
    store.write("T", spark.createDataFrame([(3,)], "a int"))
    assert [r.a for r in store.read("T").collect()] == [3]


