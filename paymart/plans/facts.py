"""Fact loads: timecards, payroll details and other payments (pay and bill side).

Each load keeps the current version of every source id, maps it to the target columns,
resolves surrogate keys (week, status, line type, comment), checks the table contract in one
pass, sets breaking rows aside in the quarantine and upserts the rest on the source id.
Amounts and flags pass through unchanged apart from the declared conversions.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.clock import seconds_of_day
from paymart.functions.text import digest_encoding, is_kept_text, sha256_digest
from paymart.operators.contracts import accepted, conform, quarantined, tag_violations, with_defaults
from paymart.operators.lookup import calendar_days, resolve_keys, week_lookup
from paymart.operators.upsert import INSERTED, UNCHANGED, UPDATED, keyed_upsert
from paymart.operators.versions import BLOCK, VERSION_COL, current_versions, with_block
from paymart.plans import specs as S
from paymart.plans.dimensions import LoadResult
from paymart.plans.merge import change_metrics, observed_changes, store_changes
from paymart.plans.retention import retained_facts, retained_timecards
from paymart.session import ts_literal
from paymart.sources.extracts import Extracts
from paymart.sources.store import MartStore

STAMPS = ("ETL_CreatedDate", "ETL_ModifiedDate")
#: Comments up to which the dictionary travels to the lines; beyond it, only ids and digests of lines do.
SMALL_DICTIONARY = 100_000


def mart_calendar_days(store: MartStore) -> DataFrame:
    """Day -> WorkWeeks id for the stored calendar (overlapping weeks raise)."""
    weeks = store.read(S.WORK_WEEKS.name)
    return calendar_days(weeks, "PayrollWorkWeeksDatesID", "WorkWeekFromDate", "WorkWeekToDate")


def comment_key(text: str | Column, row_id: str, encoding: str = "UTF-8") -> Column:
    """Join key into the comment dictionary.

    Kept texts use their digest.  Rows without a kept text (a third of the lines) never
    match, so instead of sending them all to the partition of the null key they get a short
    per-row key that no 32-byte digest can equal.
    """
    t = F.col(text) if isinstance(text, str) else text
    digest = F.when(is_kept_text(t), sha256_digest(t, encoding))
    salt = F.concat(F.lit("#").cast("binary"), F.col(row_id).cast("string").cast("binary"))
    return F.coalesce(digest, salt)


def resolve_comment_ids(
    df: DataFrame, comments: DataFrame, text: str, row_id: str, version: Sequence[str] = (), dealt_by: str | None = None
) -> DataFrame:
    """Add PayBillCommentID: the dictionary id whose digest matches the line's kept text.

    A dictionary too large to broadcast would have whole lines shuffled by digest and back again by
    id.  Then only (id, digest) pairs go to the dictionary, and its ids come back to lines that stay
    where they are.  ``row_id`` and the ``version`` columns tell the rows of ``df`` apart, but for
    copies.  With ``dealt_by``, one of these columns, the rows are dealt out by it and lose their text;
    rows that name their block of ids are dealt out by that.
    """
    dealt_by = dealt_by or (BLOCK if BLOCK in version else None)
    if comments.limit(SMALL_DICTIONARY + 1).count() > SMALL_DICTIONARY:
        line = [row_id, *version]
        digests = df.where(is_kept_text(text)).select(
            *[F.col(c).alias(f"_pm_line_{c}") for c in line], sha256_digest(text, digest_encoding(comments)).alias("_pm_digest")
        )
        found = digests.join(comments, F.col("_pm_digest") == F.col("Hashed_Comments")).drop("_pm_digest", "Hashed_Comments")
        if dealt_by:
            # a join would deal the lines out by all its columns, so the ids travel as rows beside them
            ids = found.select(*[F.col(f"_pm_line_{c}").alias(c) for c in line], F.col("PayBillCommentID").alias("_pm_found"))
            both = df.withColumn("_pm_kept", is_kept_text(text)).drop(text)
            both = both.withColumn("_pm_is_line", F.lit(True)).unionByName(ids, allowMissingColumns=True).repartition(dealt_by)
            found_id = F.max("_pm_found").over(Window.partitionBy(dealt_by, *[c for c in line if c != dealt_by]))
            both = both.withColumn("PayBillCommentID", F.when(F.col("_pm_kept"), found_id))
            return both.where("_pm_is_line").drop("_pm_found", "_pm_kept", "_pm_is_line")
        same = reduce(and_, [F.col(c) == F.col(f"_pm_line_{c}") for c in line])
        return df.join(found, same, "left").drop(*[f"_pm_line_{c}" for c in line])
    keyed = df.withColumn("_pm_ckey", comment_key(text, row_id, digest_encoding(comments)))
    found = resolve_keys(
        keyed, comments, [("_pm_ckey", "Hashed_Comments")], [("PayBillCommentID", "PayBillCommentID")],
        "comment", check=False,
    ).drop("_pm_ckey", *([text] if dealt_by else []))
    return found.repartition(dealt_by) if dealt_by else found


def resolve_status_ids(df: DataFrame, statuses: DataFrame, domain: str | Column, source_id: str) -> DataFrame:
    return resolve_keys(
        df, statuses,
        [(domain, "PayBillStatusTypeID"), (source_id, "PayBillSourceStatusID")],
        [("PayBillStatusID", "PayBillStatusID")], "status",
    )


# ----------------------------------------------------------------------------- timecards
def map_timecards(versions: DataFrame, days: DataFrame, statuses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map timecard extract rows to Timecards columns, with their payroll week and status."""
    rows = versions.select(
        *keep,
        "TimecardID", "BrandID", "FacilityID", "ClinicianID", "WorkWeekStartDate", "WorkWeekEndDate",
        "ContractID", "StatusID", "PayBillRecordTypeID", "MigrationFlag", "IsReportable",
    )
    rows = week_lookup(rows, "WorkWeekStartDate", days, "PayrollWorkWeekDatesID")
    rows = resolve_status_ids(rows, statuses, F.lit(S.DOMAIN_TIMECARD), "StatusID")
    return rows.drop("StatusID")


# ------------------------------------------------------------------------ payroll details
def map_payroll(
    versions: DataFrame, line_types: DataFrame, statuses: DataFrame, comments: DataFrame, keep: tuple[str, ...] = (),
    dealt_by: str | None = None,
) -> DataFrame:
    """Map payroll extract rows to PayrollDetails columns and resolve their surrogate keys.

    With ``dealt_by`` the mapped rows are dealt out by that column.
    """
    rows = versions.select(
        *keep,
        F.lit(S.KIND_PAYROLL).alias("PayBillTypeID"),
        "PayrollDetailsID", "TimeCardID", "LineItemTypeID", "UnitID", "ExcludeFromPayBill",
        "AdjustedTimeCardID", "PayBillRecordTypeID", "IsContraRevenue", "MigrationFlag", "IsEarlyPay",
        "ShiftDate", "BronzeCreatedDate",
        seconds_of_day("ShiftStartDateTime").alias("ShiftDateStartTime"),
        seconds_of_day("ShiftEndDateTime").alias("ShiftDateEndTime"),
        "Quantity", "Lunch", "Rate", "Amount", "StatusTypeID", "StatusID", "ProcessedDate",
        "ProcessedByUserID", "Comments", "IsDeleted", "IsReportable", "TestFlag",
    )
    lines = line_types.where(F.col("LineItemTypeID").isNotNull())
    rows = resolve_keys(
        rows, lines, [("LineItemTypeID", "LineItemTypeID")], [("PayBillLineTypeID", "PayBillLineTypeID")],
        "linetype",
    )
    rows = resolve_status_ids(rows, statuses, "StatusTypeID", "StatusID")
    rows = resolve_comment_ids(rows, comments, "Comments", "PayrollDetailsID", keep, dealt_by)
    return rows.drop("LineItemTypeID", "StatusTypeID", "StatusID", "Comments")


# ------------------------------------------------------------------------ other payments
SIDE_OF_KIND = {S.KIND_OTHER_PAY: "IsPaySide", S.KIND_OTHER_BILL: "IsBillSide"}


def map_other_payments(
    versions: DataFrame, kind: int, line_types: DataFrame, statuses: DataFrame, comments: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Map the payments of one side to its table's columns and resolve their surrogate keys.

    Rows that keep their side flag are all mapped, since a later version may have changed it.
    """
    side = SIDE_OF_KIND[kind]
    rows = (versions if side in keep else versions.where(F.col(side) == F.lit(True))).select(
        *keep,
        F.lit(kind).alias("PayBillTypeID"),
        "OtherPaymentID", "TimeCardID", "PaymentTypeID", "UnitID", "BillHold", "AdjustedTimeCardID",
        "PayBillRecordTypeID", "IsContraRevenue", "IsEarlyPay", "MigrationFlag", "ShiftDate",
        "BronzeCreatedDate", "Amount", "StatusTypeID", "StatusID", "ProcessedDate",
        "ProcessedByUserID", "Comments", "IsDeleted", "IsReportable", "TestFlag",
    )
    pay_types = line_types.where(F.col("PaymentTypeID").isNotNull())
    rows = resolve_keys(
        rows, pay_types, [("PaymentTypeID", "PaymentTypeID")], [("PayBillLineTypeID", "PayBillLineTypeID")],
        "paytype",
    )
    rows = resolve_status_ids(rows, statuses, "StatusTypeID", "StatusID")
    rows = resolve_comment_ids(rows, comments, "Comments", "OtherPaymentID", [c for c in keep if c != side])
    return rows.drop("PaymentTypeID", "StatusTypeID", "StatusID", "Comments")


# ------------------------------------------------------------------------------- loading
def load_fact(
    store: MartStore,
    spec: S.TableSpec,
    rows: DataFrame,
    key: str,
    now: _dt.datetime,
    track_changes: bool = False,
    replace: bool = False,
    landed: DataFrame | None = None,
) -> LoadResult:
    """Check, quarantine and upsert mapped rows into ``spec``'s table.

    Only the id ranges that hold changed rows are written.  ``replace`` empties the table first (a
    truncate-and-reload): validation and the quarantine run before the new contents replace the
    old ones whole.  ``landed`` holds the keys (column ``key``) of a load of some source records
    only; then earlier quarantined rows of all others stay, and only their ids are looked up.
    """
    store.create_if_absent(spec.name, spec.schema)
    store.finish_replacement(spec.name, spec.cluster_by)
    rows = with_defaults(rows, spec, ts_literal(now)).drop(*STAMPS)
    tagged = tag_violations(rows, spec, keys=(key,)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = quarantined(tagged, spec.name, key)
        earlier = store.read_quarantine(spec.name) if landed is not None else None
        if earlier is not None:
            others = earlier.join(landed, earlier["source_id"] == landed[key], "left_anti")
            bad = others.unionByName(bad)
        store.write_quarantine(spec.name, bad)
        # The key as read (accepted rows hold it non-null and in range) joins the stored table,
        # so the partitioning left by the current-version window is reused by the upsert.
        good = conform(accepted(tagged).withColumn("_pm_src_key", F.col(key)), spec)
        target = store.read(spec.name)
        data_cols = [c for c in spec.names if c not in (key, *STAMPS)]
        if replace or not store.row_count(spec.name):
            blocks = [c for c in good.columns if c == BLOCK]
            merged = keyed_upsert(
                target.limit(0), good, [key], data_cols, ts_literal(now), batch_join_cols=["_pm_src_key"], dealt_by=blocks
            )
            store.write(
                spec.name, merged, schema=spec.schema, cluster_by=spec.cluster_by, metrics=change_metrics(), id_ranges=key,
                in_place=bool(blocks),
            )
            changes, written = observed_changes(store, spec.name), store.row_count(spec.name)
        else:
            if landed is not None and store.id_range(spec.name, key) is not None:
                held = [r[0] for r in good.select(store.id_range(spec.name, key)).distinct().collect()]
                target = store.read_ranges(spec.name, held)
            found = keyed_upsert(
                target, good, [key], data_cols, ts_literal(now), batch_join_cols=["_pm_src_key"], only_changes=True
            )
            changes, written = store_changes(store, spec.name, found, key, spec.schema, spec.cluster_by)
            if track_changes:
                changes[UNCHANGED] = accepted(tagged).count() - changes.get(INSERTED, 0) - changes.get(UPDATED, 0)
        return LoadResult(
            spec.name, store.row_count(spec.name), quarantined=store.rejected_rows(spec.name),
            loaded=True, changes=changes, written=written,
        )
    finally:
        tagged.unpersist()


def takes_all(store: MartStore, spec: S.TableSpec, replace: bool = False) -> bool:
    """Whether a load fills its table anew.

    Then nothing stored has to be met by id: source rows are mapped where they are read and dealt out
    once, by blocks of ids, which serves the choice of the current version and the write alike.
    """
    return replace or not store.exists(spec.name) or not store.row_count(spec.name)


def _newest(rows: DataFrame, key: str) -> DataFrame:
    """The current version of mapped rows that are dealt out by blocks of ids."""
    return current_versions(rows, [BLOCK, key]).drop(VERSION_COL)


def _dims(store: MartStore) -> tuple[DataFrame, DataFrame, DataFrame]:
    for spec in (S.LINE_ITEM_TYPES, S.STATUSES, S.COMMENTS):
        store.create_if_absent(spec.name, spec.schema)
    line_types = store.read(S.LINE_ITEM_TYPES.name).select("PayBillLineTypeID", "LineItemTypeID", "PaymentTypeID")
    statuses = store.read(S.STATUSES.name).select(
        "PayBillStatusID", "PayBillStatusTypeID", "PayBillSourceStatusID"
    )
    comments = store.read(S.COMMENTS.name).select("PayBillCommentID", "Hashed_Comments")
    return line_types, statuses, comments


def refresh_timecards(store: MartStore, ex: Extracts, now: _dt.datetime, track_changes: bool = False) -> LoadResult:
    for spec in (S.WORK_WEEKS, S.STATUSES):
        store.create_if_absent(spec.name, spec.schema)
    statuses = store.read(S.STATUSES.name).select(
        "PayBillStatusID", "PayBillStatusTypeID", "PayBillSourceStatusID"
    )
    days = mart_calendar_days(store)
    if takes_all(store, S.TIMECARDS):
        mapped = map_timecards(with_block(ex["timecards"], "TimecardID"), days, statuses, (BLOCK, VERSION_COL))
        rows = retained_timecards(store, _newest(mapped.repartition(BLOCK), "TimecardID"))
    else:
        rows = map_timecards(retained_timecards(store, current_versions(ex["timecards"], "TimecardID")), days, statuses)
    return load_fact(store, S.TIMECARDS, rows, "TimecardID", now, track_changes=track_changes)


def refresh_payroll_details(
    store: MartStore, ex: Extracts, now: _dt.datetime, track_changes: bool = False, replace: bool = False
) -> LoadResult:
    lines, key = ex["payroll_details"], "PayrollDetailsID"
    if takes_all(store, S.PAYROLL_DETAILS, replace):
        rows = retained_facts(store, _newest(map_payroll(with_block(lines, key), *_dims(store), (BLOCK, VERSION_COL)), key))
    else:
        rows = map_payroll(retained_facts(store, current_versions(lines, key)), *_dims(store))
    return load_fact(
        store, S.PAYROLL_DETAILS, rows, "PayrollDetailsID", now, track_changes=track_changes, replace=replace
    )


def refresh_other_payments(
    store: MartStore, ex: Extracts, kind: int, now: _dt.datetime, track_changes: bool = False
) -> LoadResult:
    spec = S.OTHER_PAYMENTS_PAY if kind == S.KIND_OTHER_PAY else S.OTHER_PAYMENTS_BILL
    payments, key, side = ex["other_payments"], "OtherPaymentID", SIDE_OF_KIND[kind]
    named = [key, VERSION_COL, side]
    # versions of the other side only tell which one is current, so they travel without their values
    slim = payments.select(*named, *[F.when(F.col(side), F.col(c)).alias(c) for c in payments.columns if c not in named])
    if takes_all(store, spec):
        mapped = map_other_payments(with_block(slim, key), kind, *_dims(store), (BLOCK, VERSION_COL, side))
        rows = retained_facts(store, _newest(mapped, key).where(F.col(side)).drop(side))
    else:
        rows = map_other_payments(retained_facts(store, current_versions(slim, key)), kind, *_dims(store))
    return load_fact(store, spec, rows, "OtherPaymentID", now, track_changes=track_changes)
