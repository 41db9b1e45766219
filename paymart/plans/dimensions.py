"""Seeds and dimension loads: transaction kinds, record types, status domains, statuses,
the work-week calendar, the comment dictionary and line-item types.

First loads (``first_load_*``) run only into an empty table and reject the whole load on any
contract violation.  Refreshes (``refresh_*``) upsert or append, keep stored surrogate ids and
set rows that break the contract aside in the table's quarantine.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.functions.clock import next_day, to_date
from paymart.functions.text import ENCODING, digest_encoding, is_kept_text, sha256_digest
from paymart.operators.contracts import (
    VIOLATIONS,
    ContractViolation,
    accepted,
    conform,
    quarantined,
    reject_if_any,
    tag_violations,
    with_defaults,
)
from paymart.operators.identity import assign_identity, stored_max
from paymart.operators.upsert import CHANGE, INSERTED, UNCHANGED, UPDATED, keyed_upsert
from paymart.plans import specs as S
from paymart.plans.merge import change_metrics, observed_changes
from paymart.plans.retention import retained_texts
from paymart.session import ts_literal
from paymart.sources.extracts import Extracts
from paymart.sources.store import MartStore


@dataclass
class LoadResult:
    """What one load did to its table."""

    table: str
    row_count: int = 0
    quarantined: int = 0
    failed: bool = False
    loaded: bool = False
    message: str = ""
    changes: dict = field(default_factory=dict)
    written: int = 0


# ---------------------------------------------------------------------------------- seeds
def transaction_kind_rows(spark: SparkSession, now: _dt.datetime) -> DataFrame:
    rows = spark.createDataFrame(S.TRANSACTION_KINDS, "PayBillTypeID smallint, PayBillType string")
    return with_defaults(rows, S.TYPES, ts_literal(now))


def record_type_rows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        S.RECORD_TYPE_ROWS,
        "PayBillRecordTypeID int, PayBillRecordType string, PayBillRecordTypeClass string, "
        "IsPay boolean, IsBill boolean, IsIntercompany boolean",
    )


def status_type_rows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(S.STATUS_TYPE_ROWS, "PayBillStatusTypeID int, StatusType string")


def load_if_empty(store: MartStore, spec: S.TableSpec, rows: DataFrame) -> LoadResult:
    """Create the table if absent and load ``rows`` only while it holds no row.

    The whole load is rejected (table left as it was) when any row breaks the contract or a
    key repeats.
    """
    store.create_if_absent(spec.name, spec.schema)
    if store.row_count(spec.name):
        return LoadResult(spec.name, store.row_count(spec.name))
    tagged = tag_violations(rows, spec)
    try:
        reject_if_any(tagged, spec.name)
        if spec.key:
            dup = rows.groupBy(*spec.key).count().where("count > 1").limit(1).collect()
            if dup:
                raise ContractViolation(f"load of {spec.name} rejected: key {dup[0].asDict()} repeats")
    except ContractViolation as exc:
        return LoadResult(spec.name, 0, failed=True, message=str(exc))
    store.write(spec.name, conform(rows, spec), schema=spec.schema, cluster_by=spec.cluster_by)
    return LoadResult(spec.name, store.row_count(spec.name), loaded=True)


def seed_transaction_kinds(store: MartStore, now: _dt.datetime) -> LoadResult:
    return load_if_empty(store, S.TYPES, transaction_kind_rows(store.spark, now))


def seed_record_types(store: MartStore) -> LoadResult:
    return load_if_empty(store, S.RECORD_TYPES, record_type_rows(store.spark))


def seed_status_types(store: MartStore) -> LoadResult:
    return load_if_empty(store, S.STATUS_TYPES, status_type_rows(store.spark))


# ------------------------------------------------------------------------------- statuses
def active_timecard_statuses(timecard_statuses: DataFrame) -> DataFrame:
    """Timecard statuses whose Active flag is true; false and null are dropped."""
    return timecard_statuses.where(F.col("Active") == F.lit(True)).select("ID", "StatusName")


def status_source_rows(ex: Extracts) -> DataFrame:
    """The four source status lists and the manual statuses, tagged with their domain."""
    spark = ex.spark
    tc = active_timecard_statuses(ex["timecard_statuses"]).select(
        F.col("ID").alias("PayBillSourceStatusID"),
        F.lit(S.DOMAIN_TIMECARD).alias("PayBillStatusTypeID"),
        F.col("StatusName"),
    )
    exp = ex["expense_statuses"].select(
        F.col("ExpenseStatusId").alias("PayBillSourceStatusID"),
        F.lit(S.DOMAIN_EXPENSE).alias("PayBillStatusTypeID"),
        F.col("Name").alias("StatusName"),
    )
    inv = ex["invoice_statuses"].select(
        F.col("ID").alias("PayBillSourceStatusID"),
        F.lit(S.DOMAIN_INVOICE).alias("PayBillStatusTypeID"),
        F.col("Name").alias("StatusName"),
    )
    rev = ex["reverse_invoice_statuses"].select(
        F.col("ID").alias("PayBillSourceStatusID"),
        F.lit(S.DOMAIN_REVERSE_INVOICE).alias("PayBillStatusTypeID"),
        F.col("Name").alias("StatusName"),
    )
    manual = spark.createDataFrame(
        [(sid, S.DOMAIN_MANUAL, name) for sid, name in S.MANUAL_STATUS_ROWS],
        "PayBillSourceStatusID bigint, PayBillStatusTypeID int, StatusName string",
    )
    out = tc.unionByName(exp).unionByName(inv).unionByName(rev).unionByName(manual)
    return out.withColumn("PayBillStatusTypeID", F.col("PayBillStatusTypeID").cast("int"))


STATUS_ORDER = ("PayBillStatusTypeID", "PayBillSourceStatusID", "StatusName")


def first_load_statuses(store: MartStore, ex: Extracts) -> LoadResult:
    """Pool the status lists, number the rows 1..N, load only into an empty table."""
    spec = S.STATUSES
    store.create_if_absent(spec.name, spec.schema)
    if store.row_count(spec.name):
        return LoadResult(spec.name, store.row_count(spec.name))
    rows = status_source_rows(ex)
    try:
        reject_if_any(tag_violations(rows, spec), spec.name)
    except ContractViolation as exc:
        return LoadResult(spec.name, 0, failed=True, message=str(exc))
    numbered = assign_identity(conform(rows, spec), "PayBillStatusID", STATUS_ORDER)
    store.write(spec.name, numbered, schema=spec.schema)
    return LoadResult(spec.name, store.row_count(spec.name), loaded=True)


class ConflictingSourceRows(ValueError):
    """One natural key carries two different rows in the source."""


def _fail_on_conflicts(rows: DataFrame, keys: list[str], what: str) -> None:
    clash = rows.groupBy(*keys).count().where("count > 1").limit(1).collect()
    if clash:
        raise ConflictingSourceRows(f"{what}: key {clash[0].asDict()} carries two different rows")


def _number_new(merged: DataFrame, id_col: str, order: tuple[str, ...], offset: int) -> DataFrame:
    """Give inserted rows ids after ``offset``; stored rows keep theirs."""
    new = merged.where(F.col(CHANGE) == INSERTED)
    old = merged.where(F.col(CHANGE) != INSERTED)
    numbered = assign_identity(new.drop(id_col), id_col, order, offset=offset)
    return old.unionByName(numbered.select(*old.columns))


def refresh_statuses(store: MartStore, ex: Extracts) -> LoadResult:
    """Upsert the pooled statuses on (domain, source id); stored ids never move."""
    spec = S.STATUSES
    store.create_if_absent(spec.name, spec.schema)
    rows = status_source_rows(ex).distinct()
    tagged = tag_violations(rows, spec)
    bad = quarantined(tagged, spec.name, "PayBillSourceStatusID")
    good = conform(accepted(tagged), spec)
    keys = ["PayBillStatusTypeID", "PayBillSourceStatusID"]
    _fail_on_conflicts(good, keys, spec.name)
    target = store.read(spec.name)
    merged = keyed_upsert(
        target, good, keys, ["StatusName"], now=F.lit(None), created=None, modified=None,
        keep_cols=["PayBillStatusID"],
    )
    out = _number_new(merged, "PayBillStatusID", STATUS_ORDER, stored_max(target, "PayBillStatusID"))
    return _write_with_quarantine(store, spec, out, bad)


def _write_with_quarantine(
    store: MartStore, spec: S.TableSpec, rows: DataFrame, bad: DataFrame, append: bool = False
) -> LoadResult:
    """Store the outcome of a load; a table that would stay the same isn't written."""
    store.write_quarantine(spec.name, bad)
    merged = CHANGE in rows.columns
    changed = not (rows.where(F.col(CHANGE).isin(INSERTED, UPDATED)) if merged else rows).isEmpty()
    before = store.row_count(spec.name)
    if changed:
        # appended rows take the stored declaration, which may say more than the table's contract
        store.write(
            spec.name, rows, schema=store.read(spec.name).schema if append else spec.schema, cluster_by=spec.cluster_by, append=append,
            metrics=change_metrics() if merged else None,
        )
    after = store.row_count(spec.name)
    changes = {INSERTED: after - before} if not merged else observed_changes(store, spec.name) if changed else {UNCHANGED: rows.where(F.col(CHANGE) == UNCHANGED).count()}
    return LoadResult(
        spec.name, after, quarantined=store.rejected_rows(spec.name), loaded=True, changes=changes,
        written=(after - before if append else after) if changed else 0,
    )


# ----------------------------------------------------------------------------- work weeks
def work_week_rows(calendar: DataFrame) -> DataFrame:
    """Map source weeks to WorkWeeks rows: dates cast (time dropped) and processing date added."""
    to_d = to_date("ToDateTime")
    from_d = to_date("FromDateTime")
    return calendar.select(
        F.col("Id").alias("PayrollWorkWeeksDatesID"),
        F.col("Year").alias("WorkWeekYear"),
        F.col("WorkWeekNumber"),
        from_d.alias("WorkWeekFromDate"),
        to_d.alias("WorkWeekToDate"),
        from_d.alias("PayrollWorkWeekFromDate"),
        to_d.alias("PayrollWorkWeekToDate"),
        next_day(to_d).alias("PayrollProcessingDate"),
        F.col("IsBiWeeklyRegular"),
    )


def unseen_weeks(calendar: DataFrame, stored: DataFrame) -> DataFrame:
    """Source weeks whose Id is not stored yet; null ids and repeats are kept."""
    known = stored.select(F.col("PayrollWorkWeeksDatesID").alias("_pm_known"))
    return calendar.join(known, calendar["Id"] == known["_pm_known"], "left_anti")


def first_load_work_weeks(store: MartStore, ex: Extracts) -> LoadResult:
    spec = S.WORK_WEEKS
    store.create_if_absent(spec.name, spec.schema)
    if store.row_count(spec.name):
        return LoadResult(spec.name, store.row_count(spec.name))
    current = store.read(spec.name)
    rows = work_week_rows(unseen_weeks(ex["payroll_work_week_dates"], current))
    return load_if_empty(store, spec, rows)


def refresh_work_weeks(store: MartStore, ex: Extracts) -> LoadResult:
    """Append unseen weeks; null columns and repeated ids go to quarantine."""
    spec = S.WORK_WEEKS
    store.create_if_absent(spec.name, spec.schema)
    stored = store.read(spec.name)
    rows = work_week_rows(unseen_weeks(ex["payroll_work_week_dates"], stored))
    counted = rows.withColumn(
        "_pm_n", F.count(F.lit(1)).over(Window.partitionBy("PayrollWorkWeeksDatesID"))
    )
    tagged = tag_violations(counted, spec)
    tagged = tagged.withColumn(
        VIOLATIONS,
        F.when(
            F.col("_pm_n") > 1,
            F.concat(
                F.col(VIOLATIONS),
                F.array(
                    F.struct(
                        F.lit("PayrollWorkWeeksDatesID").alias("column_name"),
                        F.lit("duplicate_key").alias("reason"),
                        F.col("PayrollWorkWeeksDatesID").cast("string").alias("value"),
                    )
                ),
            ),
        ).otherwise(F.col(VIOLATIONS)),
    ).drop("_pm_n")
    bad = quarantined(tagged, spec.name, "PayrollWorkWeeksDatesID")
    good = conform(accepted(tagged), spec)
    return _write_with_quarantine(store, spec, good.select(*spec.names), bad, append=True)


# ------------------------------------------------------------------------------- comments
def pooled_comments(ex: Extracts) -> DataFrame:
    """Every kept comment of both fact extracts, all versions and repeats, with its row."""
    pay = ex["payroll_details"].where(is_kept_text("Comments")).select(
        F.lit("payroll_details").alias("source_table"),
        F.col("PayrollDetailsID").alias("source_id"),
        "SourceModifiedDate",
        "Comments",
    )
    other = ex["other_payments"].where(is_kept_text("Comments")).select(
        F.lit("other_payments").alias("source_table"),
        F.col("OtherPaymentID").alias("source_id"),
        "SourceModifiedDate",
        "Comments",
    )
    return pay.unionByName(other)


def comment_texts(ex: Extracts, encoding: str = "UTF-8") -> DataFrame:
    """Distinct kept texts (exact comparison) with their SHA-256 digest.

    Texts are made distinct before hashing, so each is hashed once; the partial aggregate
    collapses frequent boilerplate phrases before the shuffle.
    """
    texts = pooled_comments(ex).select("Comments").distinct()
    return texts.withColumn("Hashed_Comments", sha256_digest("Comments", encoding))


def unseen_comment_texts(texts: DataFrame, stored: DataFrame) -> DataFrame:
    known = stored.select(F.col("Hashed_Comments").alias("_pm_known"))
    return texts.join(known, texts["Hashed_Comments"] == known["_pm_known"], "left_anti")


def first_load_comments(store: MartStore, ex: Extracts) -> LoadResult:
    spec = S.COMMENTS
    store.create_if_absent(spec.name, spec.schema)
    if store.row_count(spec.name):
        return LoadResult(spec.name, store.row_count(spec.name))
    current = store.read(spec.name)
    rows = unseen_comment_texts(comment_texts(ex), current)
    # A rejected load leaves the table empty and its reasons in the quarantine.
    try:
        reject_if_any(tag_violations(rows, spec), spec.name)
    except ContractViolation as exc:
        store.write_quarantine(spec.name, quarantined(tag_violations(rows, spec), spec.name, F.lit(None)))
        return LoadResult(spec.name, 0, failed=True, message=str(exc))
    numbered = assign_identity(rows, "PayBillCommentID", ["Hashed_Comments"])
    store.write(spec.name, numbered.select(*spec.names), schema=spec.schema)
    return LoadResult(spec.name, store.row_count(spec.name), loaded=True)


def refresh_comments(store: MartStore, ex: Extracts) -> LoadResult:
    """Append texts whose digest is not stored; texts over 888 characters are quarantined."""
    store.create_if_absent(S.COMMENTS.name, S.COMMENTS.schema)
    texts = comment_texts(ex, digest_encoding(store.read(S.COMMENTS.name)))
    return append_comments(store, retained_texts(store, ex, texts))


def append_comments(store: MartStore, texts: DataFrame, keep_quarantine: bool = False) -> LoadResult:
    """Append the unseen ones of distinct (Comments, Hashed_Comments) rows, hashed as the stored ones are.

    With ``keep_quarantine`` texts set aside by earlier loads stay in the quarantine.
    """
    spec = S.COMMENTS
    store.create_if_absent(spec.name, spec.schema)
    stored = store.read(spec.name)
    tagged = tag_violations(unseen_comment_texts(texts, stored), spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = quarantined(tagged, spec.name, F.lit(None))
        earlier = store.read_quarantine(spec.name) if keep_quarantine else None
        good = accepted(tagged)
        if not good.isEmpty():
            good = assign_identity(
                good, "PayBillCommentID", ["Hashed_Comments"], offset=stored_max(stored, "PayBillCommentID")
            )
        else:
            good = stored.limit(0)
        return _write_with_quarantine(
            store, spec, good.select(*spec.names), bad if earlier is None else earlier.unionByName(bad).distinct(), append=True
        )
    finally:
        tagged.unpersist()


def rehash_comments(store: MartStore, encoding: str = "UTF-16LE") -> None:
    """Move the stored dictionary to digests over another text encoding; ids and texts stay.

    The table is replaced whole, and its own field metadata name the encoding, so no reader sees
    two encodings and later loads follow the one they find.  Repeating it changes nothing.
    """
    stored = store.read(S.COMMENTS.name)
    if digest_encoding(stored) == encoding:
        return
    fields = [T.StructField(f.name, f.dataType, f.nullable, {**f.metadata, ENCODING: encoding} if f.name == "Hashed_Comments" else f.metadata) for f in stored.schema.fields]
    store.write(S.COMMENTS.name, stored.withColumn("Hashed_Comments", sha256_digest("Comments", encoding)), schema=T.StructType(fields))


# ------------------------------------------------------------------------- line-item types
LINE_TYPE_KEY = ["LineItemTypeID", "PaymentTypeID"]
LINE_TYPE_ATTRS = [c for c in S.LINE_ITEM_TYPES.names if c != "PayBillLineTypeID"]


def refresh_line_item_types(store: MartStore, ex: Extracts) -> LoadResult:
    """Upsert line-item and payment types on (LineItemTypeID, PaymentTypeID), nulls equal."""
    spec = S.LINE_ITEM_TYPES
    store.create_if_absent(spec.name, spec.schema)
    rows = ex["line_item_types"].select(*LINE_TYPE_ATTRS).distinct()
    tagged = tag_violations(rows, spec)
    bad = quarantined(tagged, spec.name, F.coalesce(F.col("LineItemTypeID"), F.col("PaymentTypeID")))
    good = conform(accepted(tagged), spec)
    _fail_on_conflicts(good, LINE_TYPE_KEY, spec.name)
    target = store.read(spec.name)
    data_cols = [c for c in LINE_TYPE_ATTRS if c not in LINE_TYPE_KEY]
    merged = keyed_upsert(
        target, good, LINE_TYPE_KEY, data_cols, now=F.lit(None), created=None, modified=None,
        keep_cols=["PayBillLineTypeID"],
    )
    out = _number_new(
        merged, "PayBillLineTypeID", ("LineItemTypeID", "PaymentTypeID", "PayBillLineTypeDescription"),
        stored_max(target, "PayBillLineTypeID"),
    )
    return _write_with_quarantine(store, spec, out, bad)
