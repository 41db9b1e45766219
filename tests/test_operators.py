import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from paymart.operators.contracts import accepted, conform, quarantined, tag_violations
from paymart.operators.graph import shortest_ancestors
from paymart.operators.identity import assign_identity
from paymart.operators.lookup import OverlapError, calendar_days, week_lookup
from paymart.operators.upsert import keyed_upsert
from paymart.operators.versions import current_versions
from paymart.plans import specs as S
from paymart.session import ts_literal


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_identity_is_gapless_and_ordered_for_any_partitioning(spark, parts):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(parts)
    out = assign_identity(df, "id", ["k"], offset=7).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(8, 1008))
    assert all(r.id == r.k + 8 for r in out)


def test_identity_of_empty_input(spark):
    df = spark.createDataFrame([], "k int")
    assert assign_identity(df, "id", ["k"]).count() == 0


def test_current_versions_collapses_replays_and_keeps_latest(spark):
    t = dt.datetime
    rows = [(1, t(2024, 1, 1), "a"), (1, t(2024, 1, 2), "b"), (1, t(2024, 1, 2), "b"), (2, t(2024, 1, 1), "c")]
    df = spark.createDataFrame(rows, "id long, SourceModifiedDate timestamp_ntz, v string")
    assert sorted(tuple(r) for r in current_versions(df, "id").select("id", "v").collect()) == [(1, "b"), (2, "c")]


def test_tinyint_range_and_rounding(spark):
    rows = [(1, 0, decimal.Decimal("2.3450")), (2, 200, decimal.Decimal("-2.3450")), (3, 255, None), (4, 256, None), (5, -1, None)]
    df = spark.createDataFrame(rows, "PayrollDetailsID long, PayBillRecordTypeID int, Amount decimal(19,4)")
    tagged = tag_violations(df, S.PAYROLL_DETAILS)
    bad = quarantined(tagged, "PayrollDetails", "PayrollDetailsID").collect()
    assert sorted((r.source_id, r.column_name, r.reason, r.value) for r in bad) == [
        (4, "PayBillRecordTypeID", "out_of_range", "256"),
        (5, "PayBillRecordTypeID", "out_of_range", "-1"),
    ]
    good = conform(accepted(tagged), S.PAYROLL_DETAILS).orderBy("PayrollDetailsID").collect()
    assert [r.Amount for r in good] == [decimal.Decimal("2.35"), decimal.Decimal("-2.35"), None]
    assert good[1].PayBillRecordTypeID == 200


def test_int_range_length_and_not_null(spark):
    rows = [(None, "x" * 451, 2**31), (7, "x" * 450, 5)]
    df = spark.createDataFrame(rows, "PayrollDetailsID long, ProcessedByUserID string, TimeCardID long")
    bad = quarantined(tag_violations(df, S.PAYROLL_DETAILS), "PayrollDetails", "PayrollDetailsID").collect()
    assert sorted((r.column_name, r.reason) for r in bad) == [
        ("PayrollDetailsID", "not_null"), ("ProcessedByUserID", "too_long"), ("TimeCardID", "out_of_range"),
    ]


def test_upsert_stamps(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    target = spark.createDataFrame(
        [(1, "a", t1, t1), (2, "b", t1, t1), (3, None, t1, t1)],
        "k int, v string, ETL_CreatedDate timestamp_ntz, ETL_ModifiedDate timestamp_ntz",
    )
    batch = spark.createDataFrame([(1, "a"), (2, "B"), (3, None), (4, "d")], "k int, v string")
    out = {r.k: r for r in keyed_upsert(target, batch, ["k"], ["v"], ts_literal(t2)).collect()}
    assert (out[1].ETL_CreatedDate, out[1].ETL_ModifiedDate, out[1]._pm_change) == (t1, t1, "unchanged")
    assert (out[2].v, out[2].ETL_CreatedDate, out[2].ETL_ModifiedDate, out[2]._pm_change) == ("B", t1, t2, "updated")
    assert out[3]._pm_change == "unchanged"
    assert (out[4].ETL_CreatedDate, out[4].ETL_ModifiedDate, out[4]._pm_change) == (t2, t2, "inserted")


def test_week_lookup_bounds_gap_and_overlap(spark):
    d = dt.date
    weeks = spark.createDataFrame([(1, d(2024, 1, 1), d(2024, 1, 7)), (3, d(2024, 1, 15), d(2024, 1, 21))], "id int, f date, t date")
    days = calendar_days(weeks, "id", "f", "t")
    facts = spark.createDataFrame([(d(2024, 1, 1),), (d(2024, 1, 7),), (d(2024, 1, 10),), (None,)], "day date")
    out = sorted((r.day, r.w) for r in week_lookup(facts, "day", days, "w").collect() if r.day)
    assert out == [(d(2024, 1, 1), 1), (d(2024, 1, 7), 1), (d(2024, 1, 10), None)]
    overlapping = spark.createDataFrame([(1, d(2024, 1, 1), d(2024, 1, 7)), (2, d(2024, 1, 7), d(2024, 1, 13))], "id int, f date, t date")
    with pytest.raises(OverlapError):
        calendar_days(overlapping, "id", "f", "t")


def test_shortest_ancestors_with_chain_and_cycle(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (1, 3), (4, 5), (5, 4), (1, 2)], "src long, dst long")
    out = sorted(tuple(r) for r in shortest_ancestors(edges).collect())
    assert out == [(1, 2, 1), (1, 3, 1), (2, 3, 1), (4, 4, 2), (4, 5, 1), (5, 4, 1), (5, 5, 2)]


@pytest.mark.parametrize("parts", [1, 7])
def test_neighbours_equal_lag_and_lead_with_a_hot_key(spark, parts):
    from pyspark.sql import Window

    from paymart.operators.versions import with_neighbours

    # key 1 holds most rows; a null key forms its own group; key 3 has a single row
    rows = [(1, v, v * 10) for v in range(300)] + [(None, 1, 5), (None, 2, None), (2, 5, 1), (2, 9, 2), (3, 4, 7)]
    df = spark.createDataFrame(rows, "k int, v int, x int").repartition(parts)
    got = with_neighbours(df, "k", "v", previous={"px": "x"}, following={"nv": "v"},
                          has_previous="hp", has_following="hf").select("k", "v", "x", "px", "nv", "hp", "hf")
    w = Window.partitionBy("k").orderBy("v")
    want = df.select(
        "k", "v", "x", F.lag("x").over(w).alias("px"), F.lead("v").over(w).alias("nv"),
        (F.row_number().over(w) > 1).alias("hp"), F.lead("v").over(w).isNotNull().alias("hf"),
    )
    key = lambda t: tuple((x is None, str(x)) for x in t)
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted((tuple(r) for r in want.collect()), key=key)
