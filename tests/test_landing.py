"""New files between loads, part files of other layouts, and rows that loads refuse."""

import datetime as dt
import os
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from helpers import NOW, write_extracts

from paymart.operators.contracts import with_defaults
from paymart.operators.upsert import keyed_upsert
from paymart.operators.versions import current_versions, distinct_versions
from paymart.plans import mart as M
from paymart.plans import specs as S
from paymart.plans.facts import map_payroll
from paymart.plans.incremental import incremental_payroll_details
from paymart.plans.mart_reports import reference_audit
from paymart.plans.merge import changes_table, replaced_rows, store_changes
from paymart.sources.extracts import EXTRACT_SCHEMAS, Extracts, ExtractSchemaError, read_extract
from paymart.sources.store import MartStore

PAYROLL_STEPS = ("Statuses", "Comments", "LineItemTypes", "PayrollDetails")


def payroll_line(spark, number, comment, landed=dt.date(2024, 1, 5)):
    """One invented payroll line with a comment; every other column is null."""
    values = {"PayrollDetailsID": number, "Comments": comment, "BronzeCreatedDate": landed,
              "SourceModifiedDate": dt.datetime(2024, 1, 5)}
    schema = EXTRACT_SCHEMAS["payroll_details"]
    return spark.createDataFrame([tuple(values.get(f.name) for f in schema.fields)], schema).coalesce(1)


def texts_by_line(store):
    comments = store.read("Comments").select("PayBillCommentID", "Comments")
    lines = store.read("PayrollDetails").select("PayrollDetailsID", "PayBillCommentID")
    return {r.PayrollDetailsID: r.Comments for r in lines.join(comments, "PayBillCommentID", "left").collect()}


@pytest.mark.parametrize("first", [True, False])
@pytest.mark.parametrize("change", ["missing", "extra", "retyped"])
def test_one_part_file_of_another_layout_is_refused(spark, tmp_path, change, first):
    right = spark.createDataFrame([(1, "Open")], EXTRACT_SCHEMAS["invoice_statuses"]).coalesce(1)
    wrong = {
        "missing": right.select("ID"),
        "extra": right.withColumn("Note", F.lit("x")),
        "retyped": right.withColumn("ID", F.col("ID").cast("string")),
    }[change]
    path = f"{tmp_path}/invoice_statuses.parquet"
    for part in (wrong, right, right) if first else (right, right, wrong):
        part.write.mode("append").parquet(path)
    with pytest.raises(ExtractSchemaError):
        read_extract(spark, str(tmp_path), "invoice_statuses")


def test_audit_reports_lines_whose_comment_was_refused(spark, tmp_path):
    folder = write_extracts(spark, str(tmp_path / "in"), {})
    for number, comment in [(1, "x" * 889), (2, "fine"), (3, " "), (4, None)]:
        payroll_line(spark, number, comment).write.mode("append").parquet(f"{folder}/payroll_details.parquet")
    store = MartStore(spark, str(tmp_path / "mart"))
    M.create_mart_tables(store)
    report = M.refresh_mart(spark, folder, store.root, NOW, PAYROLL_STEPS)
    assert report.where("table_name = 'Comments'").first().quarantined == 1
    found = reference_audit(store, Extracts(spark, folder)).where("reference = 'PayBillCommentID'").collect()
    assert [tuple(r) for r in found] == [("PayrollDetails", "PayBillCommentID", "null", 1)]


def test_a_row_that_breaks_two_rules_is_one_rejected_row(spark, tmp_path):
    folder = str(tmp_path / "in")
    # a week without number and year
    week = (1, None, None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 7), None)
    write_extracts(spark, folder, {"payroll_work_week_dates": [week]})
    store = MartStore(spark, str(tmp_path / "mart"))
    M.refresh_mart(spark, folder, store.root, NOW, steps=["WorkWeeks"])
    assert store.read_quarantine("WorkWeeks").count() > 1
    assert store.rejected_rows("WorkWeeks") == 1


def test_a_batch_with_a_repeated_key_fails_the_upsert(spark):
    stored = spark.createDataFrame([(1, "a")], "k int, v string")
    batch = spark.createDataFrame([(2, "b"), (2, "c")], "k int, v string")
    with pytest.raises(PySparkException, match="holds a key twice"):
        keyed_upsert(stored, batch, ["k"], ["v"], F.lit(None), created=None, modified=None).collect()


def test_defaults_fill_omitted_columns_and_leave_nulls(spark):
    now = F.lit("2024-07-01").cast("date")
    omitted = spark.createDataFrame([(1, "Payroll")], "PayBillRecordTypeID int, PayBillRecordType string")
    row = with_defaults(omitted, S.RECORD_TYPES, now).first()
    assert (row.IsPay, row.IsBill, row.IsIntercompany) == (False, False, False)
    assert with_defaults(omitted.withColumn("IsPay", F.lit(None).cast("boolean")), S.RECORD_TYPES, now).first().IsPay is None


def files_of(store, table):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, found in os.walk(store.location(table)) for f in found if f.endswith(".parquet")}


def test_appends_write_only_new_rows(spark, tmp_path):
    store = MartStore(spark, str(tmp_path / "mart"))
    store.write("T", spark.range(2))
    before = files_of(store, "T")
    store.write("T", spark.range(2, 3), append=True)
    after = files_of(store, "T")
    assert before.items() < after.items() and store.row_count("T") == 3
    assert sorted(r.id for r in MartStore(spark, store.root).read("T").collect()) == [0, 1, 2]
    store.drop("T")
    assert not store.exists("T")


def keyed(spark, rows):
    return spark.createDataFrame(rows, "id int, v string, _pm_change string")


def test_changes_rewrite_only_their_id_ranges(spark, tmp_path):
    store = MartStore(spark, str(tmp_path / "mart"), ids_per_range=100)
    schema = spark.createDataFrame([], "id int, v string").schema
    store.write("T", keyed(spark, [(i, "old", "inserted") for i in range(1000)]), schema=schema, cluster_by=["v"], id_ranges="id")
    before = files_of(store, "T")
    assert store_changes(store, "T", keyed(spark, []), "id", schema) == ({}, 0)
    assert files_of(store, "T") == before
    changes = keyed(spark, [(205, "new", "updated"), (1001, "new", "inserted")])
    other = MartStore(spark, store.root)  # another width for new tables doesn't matter to a stored one
    assert store_changes(other, "T", changes, "id", schema, ["v"]) == ({"inserted": 1, "updated": 1}, 101)
    changed = {f for f in before if before[f] != files_of(store, "T").get(f)}
    assert changed and all("=2/" in f for f in changed)
    rows = {r.id: r.v for r in MartStore(spark, store.root).read("T").collect()}
    assert rows == {**{i: "old" for i in range(1000)}, 205: "new", 1001: "new"}


def test_changes_of_every_range_replace_the_table_at_once(spark, tmp_path):
    store = MartStore(spark, str(tmp_path / "mart"), ids_per_range=10)
    schema = spark.createDataFrame([], "id int, v string").schema
    store.write("T", keyed(spark, [(i, "old", "inserted") for i in range(-10, 20)]), schema=schema, id_ranges="id")
    changes = keyed(spark, [(-3, "new", "updated"), (5, "new", "updated"), (15, "new", "updated"), (25, "new", "inserted")])
    assert store_changes(store, "T", changes, "id", schema, ["v"]) == ({"inserted": 1, "updated": 3}, 31)
    assert not os.path.exists(f"{store.root}/_pending_T")
    rows = {r.id: r.v for r in MartStore(spark, store.root).read("T").collect()}
    assert rows == {**{i: "old" for i in range(-10, 20)}, -3: "new", 5: "new", 15: "new", 25: "new"}
    assert store_changes(store, "T", keyed(spark, [(5, "newer", "updated")]), "id", schema, ["v"]) == ({"updated": 1}, 10)


def test_stored_rows_meet_a_batch_by_digest(spark):
    """A null, an empty text and values that move to the next column all count as changes."""
    names = [f"c{i}" for i in range(8)]
    schema = "k int, " + ", ".join(f"{n} string" for n in names)
    same, rest = ("a", None, "", "1:b", "-", "x", "y", "z"), ("x", "y", "z", "u", "v", "w")
    stored = spark.createDataFrame([(1, *same), (2, None, "", *rest), (3, "ab", "c", *rest), (4, *same)], schema)
    batch = spark.createDataFrame([(1, *same), (2, "", None, *rest), (3, "a", "bc", *rest), (5, *same)], schema)
    found = keyed_upsert(stored, batch, ["k"], names, F.lit(None), created=None, modified=None, only_changes=True)
    assert {r.k: (r._pm_change, r.c0, r.c1) for r in found.collect()} == {2: ("updated", "", None), 3: ("updated", "a", "bc"), 5: ("inserted", "a", None)}
    assert "_t_c0" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_a_replacement_stopped_half_way_is_finished_by_the_next_load(spark, tmp_path, monkeypatch):
    store = MartStore(spark, str(tmp_path / "mart"), ids_per_range=10)
    schema = spark.createDataFrame([], "id int, v string").schema
    store.write("T", keyed(spark, [(i, "old", "") for i in range(30)]), schema=schema, id_ranges="id")
    monkeypatch.setattr(store, "finish_replacement", lambda *a: None)
    store_changes(store, "T", keyed(spark, [(5, "new", "updated")]), "id", schema)
    lost = os.path.join(store.location("T"), "ids_by_10=0")
    os.rename(lost, str(tmp_path / "gone"))  # as if the range had been deleted, but not yet put back
    after = MartStore(spark, store.root)
    after.finish_replacement("T")
    after.finish_replacement("T")
    assert {r.id: r.v for r in after.read("T").collect()} == {**{i: "old" for i in range(30)}, 5: "new"}


def test_files_are_sorted_and_cover_separate_key_ranges(spark, tmp_path):
    store = MartStore(spark, str(tmp_path / "mart"))
    rows = spark.range(20_000).select(F.xxhash64("id").alias("k"), "id").repartition(7)
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps small partitions apart
    try:
        store.write("T", rows, cluster_by=["k"], id_ranges="id")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    files = [pq.read_table(f, partitioning=None)["k"].to_pylist() for f in files_of(store, "T")]
    assert len(files) > 3 and all(keys == sorted(keys) for keys in files)
    spans = sorted((keys[0], keys[-1]) for keys in files)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_a_late_file_of_a_loaded_day_is_loaded(spark, tmp_path):
    folder, mart = write_extracts(spark, str(tmp_path / "in"), {}), str(tmp_path / "mart")
    lines = f"{folder}/payroll_details.parquet"
    for number, landed in [(1, dt.date(2024, 1, 5)), (2, dt.date(2024, 1, 6)), (3, dt.date(2024, 1, 5)), (4, None)]:
        payroll_line(spark, number, f"note {number}", landed).write.mode("append").parquet(lines)
        incremental_payroll_details(spark, folder, mart, NOW)
        assert texts_by_line(MartStore(spark, mart)) == {n: f"note {n}" for n in range(1, number + 1)}


def test_far_spread_ids_make_few_ranges(spark, tmp_path):
    store = MartStore(spark, str(tmp_path / "mart"), ids_per_range=10)
    store.write("T", spark.range(-5000, 400_000, 500), id_ranges="id")
    folders = [f for f in os.listdir(store.location("T")) if f.startswith("ids_by_")]
    assert 100 < len(folders) <= 200
    assert store.read("T").count() == store.row_count("T") == 810
    assert store.read_ranges("T", [spark.range(1).select(store.id_range("T", "id")).first()[0]]).where("id = 0").count() == 1


def test_an_empty_table_takes_its_first_changes_directly(spark, tmp_path):
    store = MartStore(spark, str(tmp_path / "mart"))
    rows = keyed(spark, [(1, "a", "inserted"), (2, "b", "inserted")])
    schema = rows.drop("_pm_change").schema
    store.create_if_absent("T", schema)
    assert store_changes(store, "T", rows, "id", schema) == ({"inserted": 2}, 2)
    assert not store.exists(changes_table("T")) and sorted(map(tuple, store.read("T").collect())) == [(1, "a"), (2, "b")]


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_replaced_rows_are_dealt_out_once(spark):
    held = spark.createDataFrame([(1, "old"), (2, "old"), (150_000, None)], "id int, v string")
    rows = replaced_rows(held, spark.createDataFrame([(2, "new"), (3, "new")], "id int, v string"), "id")
    assert shuffles(rows) == 1
    assert sorted(map(tuple, rows.collect())) == [(1, "old"), (2, "new"), (3, "new"), (150_000, None)]


def test_a_landed_batch_is_dealt_out_once(spark):
    batch = payroll_line(spark, 1, "note", dt.date(2024, 1, 5))
    types = spark.createDataFrame([], "PayBillLineTypeID int, LineItemTypeID bigint, PaymentTypeID bigint")
    statuses = spark.createDataFrame([], "PayBillStatusID int, PayBillStatusTypeID int, PayBillSourceStatusID bigint")
    comments = spark.createDataFrame([(7, sha256(b"note").digest())], "PayBillCommentID int, Hashed_Comments binary")
    mapped = map_payroll(batch, types, statuses, F.broadcast(comments), ("SourceModifiedDate",), dealt_by="PayrollDetailsID")
    newest = current_versions(distinct_versions(mapped, "PayrollDetailsID"), "PayrollDetailsID")
    assert [(r.PayrollDetailsID, r.PayBillCommentID) for r in newest.collect()] == [(1, 7)]
    by_id = [x for x in newest._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].split("\n") if "Exchange hashpartitioning(PayrollDetailsID" in x]
    assert len(by_id) == 1
