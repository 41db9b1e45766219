"""Reports and lookups computed straight from the raw extracts.

These answer data-quality and audit questions before (or without) loading the mart: the
current version of each record, where comments and weeks would resolve, how late lines land,
which ids arrive more than once, and how each column is filled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.clock import month_start
from paymart.functions.numeric import not_true
from paymart.functions.text import char_length, comparable_user, is_kept_text, normal_form, sha256_digest
from paymart.operators.contracts import accepted, conform, tag_violations
from paymart.operators.graph import shortest_ancestors
from paymart.operators.identity import assign_identity
from paymart.operators.lookup import calendar_days, resolve_keys, week_lookup
from paymart.operators.versions import current_versions, distinct_versions, with_neighbours
from paymart.plans import specs as S
from paymart.plans.dimensions import (
    LINE_TYPE_ATTRS,
    LINE_TYPE_KEY,
    STATUS_ORDER,
    _fail_on_conflicts,
    active_timecard_statuses,
    comment_texts,
    pooled_comments,
    status_source_rows,
    work_week_rows,
)
from paymart.plans.facts import comment_key
from paymart.sources.extracts import EXTRACT_NAMES, EXTRACT_SCHEMAS, VERSIONED_ID, Extracts

FACT_EXTRACTS = (("payroll_details", "PayrollDetailsID"), ("other_payments", "OtherPaymentID"))


def current_payroll_versions(ex: Extracts) -> DataFrame:
    return current_versions(ex["payroll_details"], "PayrollDetailsID")


def current_timecard_versions(ex: Extracts) -> DataFrame:
    return current_versions(ex["timecards"], "TimecardID")


def current_other_payment_versions(ex: Extracts) -> DataFrame:
    return current_versions(ex["other_payments"], "OtherPaymentID")


def active_statuses(ex: Extracts) -> DataFrame:
    return active_timecard_statuses(ex["timecard_statuses"])


# --------------------------------------------------------------- dimensions from scratch
def status_dimension(ex: Extracts) -> DataFrame:
    """Statuses as a refresh builds them into an empty table: one row per (domain, id)."""
    rows = conform(accepted(tag_violations(status_source_rows(ex).distinct(), S.STATUSES)), S.STATUSES)
    _fail_on_conflicts(rows, ["PayBillStatusTypeID", "PayBillSourceStatusID"], S.STATUSES.name)
    return assign_identity(rows, "PayBillStatusID", STATUS_ORDER)


def line_type_dimension(ex: Extracts) -> DataFrame:
    """LineItemTypes as a refresh builds them into an empty table (quarantined rows absent)."""
    rows = ex["line_item_types"].select(*LINE_TYPE_ATTRS).distinct()
    good = conform(accepted(tag_violations(rows, S.LINE_ITEM_TYPES)), S.LINE_ITEM_TYPES)
    _fail_on_conflicts(good, LINE_TYPE_KEY, S.LINE_ITEM_TYPES.name)
    return assign_identity(good, "PayBillLineTypeID", ("LineItemTypeID", "PaymentTypeID", "PayBillLineTypeDescription"))


def comment_dictionary(ex: Extracts) -> DataFrame:
    """Comments as a refresh builds them into an empty table (texts over 888 left out)."""
    good = accepted(tag_violations(comment_texts(ex), S.COMMENTS))
    return assign_identity(good, "PayBillCommentID", ["Hashed_Comments"])


def extract_calendar_days(ex: Extracts) -> DataFrame:
    weeks = work_week_rows(ex["payroll_work_week_dates"])
    return calendar_days(weeks, "PayrollWorkWeeksDatesID", "WorkWeekFromDate", "WorkWeekToDate")


# ----------------------------------------------------------------------------- lookups
def shift_week_lookup(ex: Extracts) -> DataFrame:
    """Every current payroll line with the id of the week containing its shift date."""
    cur = current_payroll_versions(ex).select("PayrollDetailsID", "ShiftDate")
    return week_lookup(cur, "ShiftDate", extract_calendar_days(ex), "PayrollWorkWeeksDatesID")


def current_fact_lines(ex: Extracts) -> DataFrame:
    """(source_table, source_id, ...) of the current versions of both fact extracts."""
    parts = []
    for name, key in FACT_EXTRACTS:
        cur = current_versions(ex[name], key)
        type_col = "LineItemTypeID" if name == "payroll_details" else "PaymentTypeID"
        parts.append(
            cur.select(
                F.lit(name).alias("source_table"),
                F.col(key).alias("source_id"),
                F.col("TimeCardID"),
                F.col("ShiftDate"),
                F.col(type_col).alias("source_type_id"),
                F.col("StatusTypeID"),
                F.col("StatusID"),
                F.col("Comments"),
            )
        )
    return parts[0].unionByName(parts[1])


def dates_without_week(ex: Extracts) -> DataFrame:
    """Shift dates of current lines that no calendar week contains, with their line counts."""
    lines = current_fact_lines(ex).select("source_table", "ShiftDate")
    # Count per (table, date) first: a date is looked up once, not once per line.
    per_date = lines.groupBy("source_table", "ShiftDate").agg(F.count(F.lit(1)).alias("line_count"))
    looked = week_lookup(per_date, "ShiftDate", extract_calendar_days(ex), "_pm_week")
    return looked.where(F.col("_pm_week").isNull()).select(
        "source_table", "ShiftDate", F.col("line_count").cast("bigint")
    )


def resolve_status_report(ex: Extracts) -> DataFrame:
    lines = current_fact_lines(ex).select("source_table", "source_id", "StatusTypeID", "StatusID")
    dim = status_dimension(ex).select(
        "PayBillStatusID", "PayBillStatusTypeID", "PayBillSourceStatusID", "StatusName"
    )
    out = resolve_keys(
        lines, dim,
        [("StatusTypeID", "PayBillStatusTypeID"), ("StatusID", "PayBillSourceStatusID")],
        [("PayBillStatusID", "PayBillStatusID"), ("StatusName", "StatusName")], "status",
    )
    return out.select(
        "source_table", "source_id", "StatusTypeID", "StatusID",
        F.col("PayBillStatusID").cast("int"), "StatusName",
    )


def resolve_line_type_report(ex: Extracts) -> DataFrame:
    dim = line_type_dimension(ex)
    lines = current_fact_lines(ex).select("source_table", "source_id", "source_type_id")
    pay = lines.where(F.col("source_table") == "payroll_details")
    other = lines.where(F.col("source_table") == "other_payments")
    take = [("PayBillLineTypeID", "PayBillLineTypeID"), ("PayBillLineTypeDescription", "PayBillLineTypeDescription")]
    a = resolve_keys(pay, dim.where(F.col("LineItemTypeID").isNotNull()), [("source_type_id", "LineItemTypeID")], take, "lineitem")
    b = resolve_keys(other, dim.where(F.col("PaymentTypeID").isNotNull()), [("source_type_id", "PaymentTypeID")], take, "payment")
    return a.unionByName(b).select(
        "source_table", "source_id", "source_type_id",
        F.col("PayBillLineTypeID").cast("int"), "PayBillLineTypeDescription",
    )


def resolve_comment_report(ex: Extracts) -> DataFrame:
    dim = comment_dictionary(ex).select("PayBillCommentID", "Hashed_Comments")
    lines = current_fact_lines(ex).select("source_table", "source_id", "Comments")
    keyed = lines.withColumn("_pm_ckey", comment_key("Comments", "source_id"))
    out = resolve_keys(
        keyed, dim, [("_pm_ckey", "Hashed_Comments")], [("PayBillCommentID", "PayBillCommentID")],
        "comment", check=False,
    )
    return out.select(
        "source_table", "source_id",
        F.when(is_kept_text("Comments"), sha256_digest("Comments")).alias("Hashed_Comments"),
        F.col("PayBillCommentID").cast("int"),
    )


# --------------------------------------------------------------------------- comments
def comment_digests(ex: Extracts) -> DataFrame:
    """Distinct kept texts with digest, length in code points and occurrence count."""
    counted = pooled_comments(ex).groupBy("Comments").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.select(
        "Comments",
        sha256_digest("Comments").alias("Hashed_Comments"),
        char_length("Comments").cast("int").alias("char_length"),
        F.col("occurrences").cast("bigint"),
    )


def comment_near_duplicates(ex: Extracts) -> DataFrame:
    """Normal forms (NFKC, case-folded, white space collapsed) held by two or more texts."""
    counted = (
        pooled_comments(ex)
        .groupBy("Comments")
        .agg(F.count(F.lit(1)).alias("occ"))
        .where(char_length("Comments") <= 888)
    )
    normed = counted.withColumn("normalized", normal_form("Comments"))
    return (
        normed.groupBy("normalized")
        .agg(F.count(F.lit(1)).alias("variant_count"), F.sum("occ").alias("occurrences"))
        .where(F.col("variant_count") >= 2)
        .select("normalized", F.col("variant_count").cast("bigint"), F.col("occurrences").cast("bigint"))
    )


# ------------------------------------------------------------------- versions and landing
def late_landing_lines(ex: Extracts) -> DataFrame:
    """Per extract and shift month: lines, lines first landed over 30 days late, worst lag."""
    parts = []
    for name, key in FACT_EXTRACTS:
        per_id = ex[name].groupBy(key).agg(
            F.max_by("ShiftDate", "SourceModifiedDate").alias("shift"),
            F.min("BronzeCreatedDate").alias("first_landed"),
            (F.min("SourceModifiedDate") < F.max("SourceModifiedDate")).alias("later"),
        )
        parts.append(
            per_id.where(F.col("shift").isNotNull()).select(
                F.lit(name).alias("source_table"),
                month_start("shift").alias("shift_month"),
                F.datediff("first_landed", "shift").alias("lag"),
                "later",
            )
        )
    lines = parts[0].unionByName(parts[1])
    return lines.groupBy("source_table", "shift_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.sum(F.when(F.col("lag") > 30, 1).otherwise(0)).cast("bigint").alias("late_count"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.sum(F.when(F.col("later"), 1).otherwise(0)).cast("bigint").alias("later_versions"),
    )


def processor_workload(ex: Extracts) -> DataFrame:
    """Processed lines and amount per user (case and blanks ignored) and month."""
    parts = []
    for name, key in FACT_EXTRACTS:
        cur = current_versions(ex[name], key).where(F.col("ProcessedDate").isNotNull())
        parts.append(
            cur.select(
                comparable_user("ProcessedByUserID").alias("user_key"),
                month_start(F.col("ProcessedDate").cast("date")).alias("processed_month"),
                F.lit(1 if name == "payroll_details" else 0).alias("p"),
                F.lit(0 if name == "payroll_details" else 1).alias("o"),
                F.col("Amount"),
            )
        )
    lines = parts[0].unionByName(parts[1])
    return lines.groupBy("user_key", "processed_month").agg(
        F.sum("p").cast("bigint").alias("payroll_lines"),
        F.sum("o").cast("bigint").alias("other_lines"),
        F.round(F.coalesce(F.sum("Amount"), F.lit(0)), 2).cast("decimal(28,2)").alias("amount"),
    )


def source_version_report(ex: Extracts) -> DataFrame:
    """Ids that arrive in more than one row: versions, replays, landing span, amount changes."""
    parts = []
    for name, key in VERSIONED_ID.items():
        df = ex[name]
        amount_changed = F.lit(False)
        if "Amount" in df.columns:
            some_null = F.count("Amount").between(1, F.count(F.lit(1)) - 1)
            amount_changed = some_null | F.coalesce(F.min("Amount") < F.max("Amount"), F.lit(False))
        per_id = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("SourceModifiedDate").alias("version_count"),
            F.min("BronzeCreatedDate").alias("first_landed"),
            F.max("BronzeCreatedDate").alias("last_landed"),
            amount_changed.alias("amount_changed"),
        )
        parts.append(
            per_id.where(F.col("row_count") > 1).select(
                F.lit(name).alias("table_name"),
                F.col(key).alias("source_id"),
                F.col("row_count").cast("bigint"),
                F.col("version_count").cast("bigint"),
                (F.col("row_count") > F.col("version_count")).alias("replayed"),
                "first_landed",
                "last_landed",
                "amount_changed",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def timecard_status_history(ex: Extracts) -> DataFrame:
    """Type-2 history: one row per distinct timecard version with its validity period.

    A version is valid from its SourceModifiedDate until the next version's; neighbours come
    from :func:`with_neighbours`, so a timecard with very many versions is not one task.
    """
    versions = distinct_versions(ex["timecards"], "TimecardID")
    h = with_neighbours(
        versions, "TimecardID", "SourceModifiedDate",
        previous={"previous_status_id": "StatusID"},
        following={"valid_to": "SourceModifiedDate"},
        has_following="_pm_has_next",
    )
    return h.select(
        "TimecardID",
        F.col("SourceModifiedDate").alias("valid_from"),
        "valid_to",
        (~F.col("_pm_has_next")).alias("is_current"),
        "StatusID",
        "previous_status_id",
        "FacilityID",
        "PayBillRecordTypeID",
        "IsReportable",
    )


def payroll_amount_changes(ex: Extracts) -> DataFrame:
    """Versions whose amount or deletion flag differs from the preceding version's."""
    versions = distinct_versions(ex["payroll_details"], "PayrollDetailsID")
    staged = with_neighbours(
        versions.select("PayrollDetailsID", "SourceModifiedDate", "BronzeCreatedDate", "ShiftDate", "Amount", "IsDeleted"),
        "PayrollDetailsID", "SourceModifiedDate",
        previous={"old_amount": "Amount", "old_deleted": "IsDeleted"},
        has_previous="_pm_has_prev",
    )
    changed = F.col("_pm_has_prev") & (
        ~F.col("Amount").eqNullSafe(F.col("old_amount")) | ~F.col("IsDeleted").eqNullSafe(F.col("old_deleted"))
    )
    return staged.where(changed).select(
        "PayrollDetailsID",
        F.col("SourceModifiedDate").alias("changed_at"),
        F.col("BronzeCreatedDate").alias("landed"),
        "old_amount",
        F.col("Amount").alias("new_amount"),
        "old_deleted",
        F.col("IsDeleted").alias("new_deleted"),
        F.datediff("BronzeCreatedDate", "ShiftDate").cast("int").alias("days_after_shift"),
    )


def timecard_week_mismatches(ex: Extracts) -> DataFrame:
    """Timecards off the calendar, and current lines dated outside their timecard's week."""
    cards = current_timecard_versions(ex).select("TimecardID", "WorkWeekStartDate", "WorkWeekEndDate")
    weeks = work_week_rows(ex["payroll_work_week_dates"]).select(
        F.col("WorkWeekFromDate").alias("_f"), F.col("WorkWeekToDate").alias("_t")
    ).distinct()
    off = cards.join(
        weeks,
        (cards["WorkWeekStartDate"] == weeks["_f"]) & (cards["WorkWeekEndDate"] == weeks["_t"]),
        "left_anti",
    ).select(
        F.lit("timecards").alias("source_table"),
        F.col("TimecardID").alias("source_id"),
        F.col("TimecardID"),
        F.lit("not_calendar_week").alias("problem"),
    )
    lines = current_fact_lines(ex).where(F.col("ShiftDate").isNotNull() & F.col("TimeCardID").isNotNull())
    lines = lines.select("source_table", "source_id", F.col("TimeCardID").alias("_line_card"), "ShiftDate")
    weeks_of = cards.select(
        F.col("TimecardID").alias("_card"), F.col("WorkWeekStartDate").alias("_start"),
        F.col("WorkWeekEndDate").alias("_end"),
    )
    joined = lines.join(weeks_of, F.col("_line_card") == F.col("_card"), "inner")
    outside = joined.where((F.col("ShiftDate") < F.col("_start")) | (F.col("ShiftDate") > F.col("_end"))).select(
        "source_table", "source_id", F.col("_line_card").alias("TimecardID"),
        F.lit("outside_timecard_week").alias("problem"),
    )
    return off.unionByName(outside)


# ---------------------------------------------------------------------------- profiles
#: Columns that one aggregate of the profile counts distinct values of.
PROFILED_TOGETHER = 4


def extract_profile(ex: Extracts) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column of every extract.

    Counting distinct values keeps one row per value, as wide as all columns counted together, so
    a wide extract is profiled a few columns at a time.
    """
    parts = []
    for name in EXTRACT_NAMES:
        columns = [f.name for f in EXTRACT_SCHEMAS[name].fields]
        for first in range(0, len(columns), PROFILED_TOGETHER):
            parts.append(_profiled(ex[name], name, columns[first : first + PROFILED_TOGETHER]))
    return reduce(DataFrame.unionByName, parts)


def _profiled(df: DataFrame, name: str, cols: list[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
        aggs.append(F.countDistinct(F.col(c)).alias(f"_d{i}"))
    stack = ", ".join(f"'{c}', `_nn{i}`, `_d{i}`" for i, c in enumerate(cols))
    long = df.agg(*aggs).selectExpr(
        "_rows", f"stack({len(cols)}, {stack}) as (column_name, non_null, distinct_count)"
    )
    return long.select(
        F.lit(name).alias("table_name"),
        "column_name",
        F.col("_rows").cast("bigint").alias("row_count"),
        (F.col("_rows") - F.col("non_null")).cast("bigint").alias("null_count"),
        F.col("distinct_count").cast("bigint"),
    )


# ------------------------------------------------------------------------ approximations
def approx_clinicians_per_facility_month(ex: Extracts) -> DataFrame:
    """Current timecards per facility and month with an estimate of distinct clinicians."""
    cur = current_timecard_versions(ex)
    return cur.groupBy("FacilityID", month_start("WorkWeekStartDate").alias("work_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("timecards"),
        F.approx_count_distinct("ClinicianID", 0.01).cast("bigint").alias("approx_clinicians"),
    )


def approx_amount_quantiles(ex: Extracts) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per line item type."""
    cur = current_payroll_versions(ex).where(F.col("Amount").isNotNull())
    q = F.percentile_approx("Amount", [0.5, 0.9, 0.99], 10000)
    agg = cur.groupBy("LineItemTypeID").agg(F.count(F.lit(1)).alias("line_count"), q.alias("q"))
    return agg.select(
        "LineItemTypeID",
        F.col("line_count").cast("bigint"),
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


# ----------------------------------------------------------------------------- lineage
def adjustment_edges(ex: Extracts) -> DataFrame:
    parts = []
    for name, key in FACT_EXTRACTS:
        cur = current_versions(ex[name], key)
        parts.append(
            cur.where(
                not_true("IsDeleted")
                & F.col("TimeCardID").isNotNull()
                & F.col("AdjustedTimeCardID").isNotNull()
                & (F.col("TimeCardID") != F.col("AdjustedTimeCardID"))
            ).select(F.col("TimeCardID").alias("src"), F.col("AdjustedTimeCardID").alias("dst"))
        )
    return parts[0].unionByName(parts[1]).distinct()


def adjustment_lineage(ex: Extracts) -> DataFrame:
    """Every (timecard, ancestor it adjusts through a chain) with the fewest hops."""
    edges = adjustment_edges(ex)
    pairs = shortest_ancestors(edges)
    roots = edges.select(F.col("src").alias("_has_out")).distinct()
    out = pairs.join(roots, pairs["ancestor"] == roots["_has_out"], "left")
    return out.select(
        F.col("node").alias("TimecardID"),
        F.col("ancestor").alias("AncestorTimecardID"),
        F.col("hops").cast("int"),
        F.col("_has_out").isNull().alias("is_root"),
    )

