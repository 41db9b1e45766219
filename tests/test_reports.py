"""Mart reports checked against plain-Python versions computed from the stored tables."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paymart.plans import mart as M
from paymart.plans import mart_reports as R
from paymart.sources.extracts import Extracts, read_extract
from paymart.sources.store import MartStore

NOW = dt.datetime(2024, 7, 1, 6, 0, 0)
FACTS = (("PayrollDetails", 0, "PayrollDetailsID"), ("OtherPayments_Pay", 1, "OtherPaymentID"),
         ("OtherPayments_Bill", 2, "OtherPaymentID"))


@pytest.fixture(scope="module")
def refreshed(spark, data_dir, tmp_path_factory):
    folder = os.path.join(data_dir, "sf0.001")
    store = MartStore(spark, str(tmp_path_factory.mktemp("mart")))
    M.refresh_mart(spark, folder, store.root, NOW)
    return store, folder


def _multimap(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out


def _pull_week_of(store):
    pd = _multimap(store.read("PayDetails").collect(), lambda r: r.PayBillID)
    out = defaultdict(list)
    for r in store.read("registry").collect():
        weeks = [p.PullWeekID for p in pd.get(r.PayBillID, [])] or [None]
        out[(r.PayBillTypeID, r.PayrollSourceID)].extend(weeks)
    return out


def _live_lines(store):
    for name, kind, key in FACTS:
        for r in store.read(name).collect():
            if r.IsDeleted or r.TestFlag:
                continue
            yield name, kind, r[key], r


def test_state_weekly_totals_match_brute_force(spark, refreshed):
    store, folder = refreshed
    facilities = read_extract(spark, folder, "facilities")
    week_of = _pull_week_of(store)
    cards = _multimap(store.read("Timecards").collect(), lambda r: r.TimecardID)
    facs = _multimap(facilities.collect(), lambda r: r.FacilityID)
    acc = defaultdict(lambda: [set(), 0, Decimal(0), 0, Decimal(0)])
    for name, kind, sid, r in _live_lines(store):
        for week in week_of.get((kind, sid), [None]):
            card_rows = cards.get(r.TimeCardID, []) if r.TimeCardID is not None else []
            for card in card_rows or [None]:
                fid = card.FacilityID if card is not None else None
                fac_rows = facs.get(fid, []) if fid is not None else []
                for fac in fac_rows or [None]:
                    a = acc[(week, fac.StateCode if fac else None)]
                    if fac is not None:
                        a[0].add(fac.FacilityID)
                    if name == "OtherPayments_Bill":
                        a[3] += 1
                        a[4] += r.Amount or 0
                    else:
                        a[1] += 1
                        a[2] += r.Amount or 0
    want = {k: (len(v[0]), v[1], v[2].quantize(Decimal("0.01")), v[3], v[4].quantize(Decimal("0.01")))
            for k, v in acc.items()}
    got = {(r.PullWeekID, r.StateCode): (r.facility_count, r.pay_lines, r.pay_amount, r.bill_lines, r.bill_amount)
           for r in R.state_weekly_pay_bill_totals(store, facilities).collect()}
    assert got == want
    assert len(want) > 1


def test_weekly_totals_match_brute_force(refreshed):
    store, _ = refreshed
    week_of = _pull_week_of(store)
    acc = defaultdict(lambda: [0, None])
    for _name, kind, sid, r in _live_lines(store):
        for week in week_of.get((kind, sid), [None]):
            a = acc[(week, kind)]
            a[0] += 1
            if r.Amount is not None:
                a[1] = (a[1] or Decimal(0)) + r.Amount
    want = {k: (n, s.quantize(Decimal("0.01")) if s is not None else None) for k, (n, s) in acc.items()}
    got = {(r.PullWeekID, r.PayBillTypeID): (r.line_count, r.amount) for r in R.weekly_pay_bill_totals(store).collect()}
    assert got == want


def test_status_pair_with_two_names_fails_the_refresh_and_changes_nothing(spark, data_dir, tmp_path):
    from paymart.plans.dimensions import ConflictingSourceRows

    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    names = read_extract(spark, folder, "expense_statuses").groupBy("ExpenseStatusId").agg(
        F.countDistinct("Name").alias("n")
    )
    if names.where("n > 1").isEmpty():
        pytest.skip("no expense status id carries two names here")
    store = MartStore(spark, str(tmp_path / "mart"))
    M.refresh_mart(spark, folder, store.root, NOW, steps=["Types"])
    with pytest.raises(ConflictingSourceRows):
        M.refresh_mart(spark, folder, store.root, NOW, steps=["Statuses"])
    assert store.read("Statuses").count() == 0
    assert "Statuses" not in store.steps_done(store.open_run(M.run_name(NOW, Extracts(spark, folder))))


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("name", sorted(R.mart_report_sql()))
def test_report_matches_reference_sql(spark, refreshed, name):
    import duckdb

    store, folder = refreshed
    facilities = read_extract(spark, folder, "facilities")
    reports = {
        "facility_weekly_amounts": lambda: R.facility_weekly_amounts(store, facilities),
        "timecard_line_summary": lambda: R.timecard_line_summary(store),
        "clinician_weekly_hours": lambda: R.clinician_weekly_hours(store),
        "intercompany_weekly_amounts": lambda: R.intercompany_weekly_amounts(store),
        "comment_usage_counts": lambda: R.comment_usage_counts(store),
        "status_distribution": lambda: R.status_distribution(store),
        "registry_reconciliation": lambda: R.registry_reconciliation(store),
    }
    con = duckdb.connect()
    for spec in M.S.MART_TABLES:
        con.execute(f"CREATE VIEW {spec.name} AS SELECT * FROM read_parquet('{store.location(spec.name)}/**/*.parquet', hive_partitioning=false)")
    con.execute(f"CREATE VIEW facilities AS SELECT * FROM read_parquet('{folder}/facilities.parquet')")
    got = reports[name]()
    want = con.execute(R.mart_report_sql()[name]).fetchall()
    assert [c[0] for c in con.description] == got.columns
    assert _bag(got.collect()) == _bag(want)
    assert len(want) > 0
