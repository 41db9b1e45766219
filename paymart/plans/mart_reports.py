"""Reports over a refreshed mart: pay and bill totals, facility and clinician hours, status
and comment usage, registry reconciliation and key and reference audits.

Fact rows are aggregated per timecard (or status, or comment) before they are joined to the
dimension that groups them, so a timecard that holds a tenth of all lines reaches the join
as a handful of pre-aggregated rows instead of a hot key.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.numeric import exact_sum, is_true, not_true, nullable_sum
from paymart.functions.text import digest_encoding, is_kept_text, sha256_digest
from paymart.operators.lookup import calendar_days, week_lookup
from paymart.operators.versions import current_versions
from paymart.plans import specs as S
from paymart.sources.extracts import Extracts
from paymart.sources.store import MartStore

FACT_NAMES = ("PayrollDetails", "OtherPayments_Pay", "OtherPayments_Bill")
KIND_OF_TABLE = {"PayrollDetails": S.KIND_PAYROLL, "OtherPayments_Pay": S.KIND_OTHER_PAY, "OtherPayments_Bill": S.KIND_OTHER_BILL}
KEY_OF_TABLE = {"PayrollDetails": "PayrollDetailsID", "OtherPayments_Pay": "OtherPaymentID", "OtherPayments_Bill": "OtherPaymentID"}


_SQL_DIR = Path(__file__).parent / "mart_sql"


def mart_report_sql() -> dict[str, str]:
    """Reference SQL (DuckDB dialect) for the reports plain SQL can state.

    Each file reads the stored mart tables, registered as views under their table names, and
    the raw ``facilities`` extract; tests compare the Spark report with it.
    """
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}


def _t(store: MartStore, name: str) -> DataFrame:
    spec = S.SPECS.get(name)
    if spec is not None:
        store.create_if_absent(spec.name, spec.schema)
    return store.read(name)


def all_facts(store: MartStore, cols: list[str]) -> DataFrame:
    """The three fact tables stacked with their table name and kind; missing columns null."""
    parts = []
    for name in FACT_NAMES:
        df = _t(store, name)
        sel = [F.lit(name).alias("table_name"), F.lit(KIND_OF_TABLE[name]).cast("smallint").alias("kind"),
               F.col(KEY_OF_TABLE[name]).cast("bigint").alias("source_id")]
        for c in cols:
            sel.append(F.col(c) if c in df.columns else F.lit(None).alias(c))
        parts.append(df.select(*sel))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def _mart_days(store: MartStore) -> DataFrame:
    weeks = _t(store, "WorkWeeks")
    return calendar_days(weeks, "PayrollWorkWeeksDatesID", "WorkWeekFromDate", "WorkWeekToDate")


def pull_weeks(store: MartStore) -> DataFrame:
    """(kind, source id) -> PullWeekID through the registry and PayDetails."""
    reg = _t(store, "registry")
    pd = _t(store, "PayDetails")
    j = reg.join(pd, reg["PayBillID"].cast("bigint") == pd["PayBillID"].cast("bigint"), "left")
    return j.select(
        reg["PayBillTypeID"].alias("_k"), reg["PayrollSourceID"].alias("_s"), pd["PullWeekID"]
    )


def weekly_pay_bill_totals(store: MartStore) -> DataFrame:
    facts = all_facts(store, ["Amount", "IsDeleted", "TestFlag", "IsContraRevenue"]).where(
        not_true("IsDeleted") & not_true("TestFlag")
    )
    weeks = pull_weeks(store)
    j = facts.join(weeks, (facts["kind"] == weeks["_k"]) & (facts["source_id"] == weeks["_s"]), "left")
    agg = j.groupBy("PullWeekID", F.col("kind").alias("PayBillTypeID")).agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        nullable_sum("Amount").alias("amount"),
        nullable_sum(F.when(is_true("IsContraRevenue"), F.col("Amount"))).alias("contra_amount"),
    )
    ww = _t(store, "WorkWeeks").select("PayrollWorkWeeksDatesID", "WorkWeekYear", "WorkWeekNumber")
    out = agg.join(ww, agg["PullWeekID"] == ww["PayrollWorkWeeksDatesID"], "left")
    return out.select(
        F.col("PullWeekID").cast("int"), F.col("PayBillTypeID").cast("smallint"), "WorkWeekYear",
        "WorkWeekNumber", "line_count", "amount", "contra_amount",
    )


def state_weekly_pay_bill_totals(store: MartStore, facilities: DataFrame) -> DataFrame:
    """Pay and bill totals per pull week and facility state, to compare regions week by week.

    Loaded lines of all three fact tables, deleted and test rows left out, take their pull week
    from the registry and their state from their timecard's facility.  Pay is payroll plus
    pay-side other payments; bill is the bill side.  Lines whose week, timecard, facility or
    state is unknown stay in the totals under a null week or state.
    """
    facts = all_facts(store, ["TimeCardID", "Amount", "IsDeleted", "TestFlag"]).where(
        not_true("IsDeleted") & not_true("TestFlag")
    )
    weeks = pull_weeks(store)
    j = facts.join(weeks, (facts["kind"] == weeks["_k"]) & (facts["source_id"] == weeks["_s"]), "left")
    bill = F.col("table_name") == "OtherPayments_Bill"
    pre = j.groupBy("TimeCardID", "PullWeekID").agg(
        F.sum(F.when(~bill, F.col("Amount"))).alias("_pay"),
        F.sum(F.when(bill, F.col("Amount"))).alias("_bill"),
        F.count(F.when(~bill, F.lit(1))).alias("_pay_n"),
        F.count(F.when(bill, F.lit(1))).alias("_bill_n"),
    )
    cards = _t(store, "Timecards").select(F.col("TimecardID").alias("_tc"), F.col("FacilityID"))
    j = pre.join(cards, pre["TimeCardID"] == cards["_tc"], "left")
    fac = facilities.select(F.col("FacilityID").alias("_fid"), "StateCode")
    j = j.join(fac, j["FacilityID"].cast("bigint") == fac["_fid"], "left")
    agg = j.groupBy("PullWeekID", "StateCode").agg(
        F.countDistinct("_fid").cast("bigint").alias("facility_count"),
        F.sum("_pay_n").cast("bigint").alias("pay_lines"),
        exact_sum("_pay").alias("pay_amount"),
        F.sum("_bill_n").cast("bigint").alias("bill_lines"),
        exact_sum("_bill").alias("bill_amount"),
    )
    ww = _t(store, "WorkWeeks").select("PayrollWorkWeeksDatesID", "WorkWeekYear", "WorkWeekNumber")
    out = agg.join(ww, agg["PullWeekID"] == ww["PayrollWorkWeeksDatesID"], "left")
    return out.select(
        F.col("PullWeekID").cast("int"), "WorkWeekYear", "WorkWeekNumber", "StateCode", "facility_count",
        "pay_lines", "pay_amount", "bill_lines", "bill_amount",
        (F.col("pay_amount") - F.col("bill_amount")).cast("decimal(29,2)").alias("margin_gap"),
    )


def _per_timecard(store: MartStore, deleted_only: bool, test_too: bool) -> DataFrame:
    """Fact rows pre-aggregated per (TimeCardID, table)."""
    facts = all_facts(store, ["TimeCardID", "Quantity", "Lunch", "Amount", "IsDeleted", "TestFlag", "ShiftDate", "ExcludeFromPayBill"])
    keep = not_true("IsDeleted")
    if test_too:
        keep = keep & not_true("TestFlag")
    return facts.where(keep) if deleted_only else facts


def facility_weekly_amounts(store: MartStore, facilities: DataFrame) -> DataFrame:
    facts = _per_timecard(store, True, True)
    facts = week_lookup(facts, "ShiftDate", _mart_days(store), "PayrollWorkWeeksDatesID")
    pre = facts.groupBy("TimeCardID", "PayrollWorkWeeksDatesID").agg(
        F.sum(F.when(F.col("table_name") == "PayrollDetails", F.col("Quantity"))).alias("h"),
        F.sum(F.when(F.col("table_name") != "OtherPayments_Bill", F.col("Amount"))).alias("p"),
        F.sum(F.when(F.col("table_name") == "OtherPayments_Bill", F.col("Amount"))).alias("b"),
        F.count(F.lit(1)).alias("n"),
    )
    cards = _t(store, "Timecards").select(F.col("TimecardID").alias("_tc"), F.col("FacilityID"))
    j = pre.join(cards, pre["TimeCardID"] == cards["_tc"], "left")
    agg = j.groupBy("FacilityID", "PayrollWorkWeeksDatesID").agg(
        exact_sum("h").alias("hours"), exact_sum("p").alias("pay_amount"),
        exact_sum("b").alias("bill_amount"), F.sum("n").cast("bigint").alias("line_count"),
    )
    fac = facilities.select(F.col("FacilityID").alias("_fid"), "FacilityName")
    out = agg.join(fac, agg["FacilityID"].cast("bigint") == fac["_fid"], "left")
    return out.select(
        F.col("FacilityID").cast("int"), F.col("PayrollWorkWeeksDatesID").cast("int"), "FacilityName",
        "hours", "pay_amount", "bill_amount", "line_count",
    )


def timecard_line_summary(store: MartStore) -> DataFrame:
    facts = _per_timecard(store, True, False)
    pay = F.col("table_name") == "PayrollDetails"
    agg = facts.groupBy("TimeCardID").agg(
        F.sum(pay.cast("int")).cast("bigint").alias("payroll_lines"),
        exact_sum(F.when(pay, F.col("Quantity"))).alias("hours"),
        exact_sum(F.when(pay, F.col("Lunch"))).alias("lunch"),
        exact_sum(F.when(pay, F.col("Amount"))).alias("payroll_amount"),
        exact_sum(F.when(F.col("table_name") == "OtherPayments_Pay", F.col("Amount"))).alias("other_pay_amount"),
        exact_sum(F.when(F.col("table_name") == "OtherPayments_Bill", F.col("Amount"))).alias("bill_amount"),
    )
    cards = _t(store, "Timecards").select(F.col("TimecardID").alias("_tc")).distinct()
    j = agg.join(cards, agg["TimeCardID"] == cards["_tc"], "left")
    return j.select(
        F.col("TimeCardID").cast("int"), "payroll_lines", "hours", "lunch", "payroll_amount",
        "other_pay_amount", "bill_amount", F.col("_tc").isNotNull().alias("known"),
    )


def clinician_weekly_hours(store: MartStore) -> DataFrame:
    pdt = _t(store, "PayrollDetails").where(not_true("IsDeleted") & not_true("ExcludeFromPayBill"))
    pre = pdt.groupBy("TimeCardID").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("h"), F.sum("Lunch").alias("l")
    )
    cards = _t(store, "Timecards").where(F.col("ClinicianID").isNotNull()).select(
        F.col("TimecardID").alias("_tc"), "ClinicianID", "PayrollWorkWeekDatesID"
    )
    j = pre.join(cards, pre["TimeCardID"] == cards["_tc"], "inner")
    return j.groupBy("ClinicianID", "PayrollWorkWeekDatesID").agg(
        F.count(F.lit(1)).cast("bigint").alias("timecards"),
        F.sum("lines").cast("bigint").alias("lines"),
        exact_sum("h").alias("hours"),
        exact_sum("l").alias("lunch"),
    ).select(F.col("ClinicianID").cast("int"), F.col("PayrollWorkWeekDatesID").cast("int"), "timecards", "lines", "hours", "lunch")


def intercompany_weekly_amounts(store: MartStore) -> DataFrame:
    facts = all_facts(store, ["TimeCardID", "Amount", "IsDeleted"]).where(not_true("IsDeleted"))
    pre = facts.groupBy("TimeCardID").agg(
        F.sum(F.when(F.col("table_name") != "OtherPayments_Bill", F.col("Amount"))).alias("p"),
        F.sum(F.when(F.col("table_name") == "OtherPayments_Bill", F.col("Amount"))).alias("b"),
    )
    cards = _t(store, "Timecards").select(
        F.col("TimecardID").alias("_tc"), "PayrollWorkWeekDatesID", "PayBillRecordTypeID"
    )
    j = pre.join(cards, pre["TimeCardID"] == cards["_tc"], "left")
    agg = j.groupBy("PayrollWorkWeekDatesID", "PayBillRecordTypeID").agg(
        exact_sum("p").alias("pay_amount"), exact_sum("b").alias("bill_amount")
    )
    rt = _t(store, "RecordTypes").select(F.col("PayBillRecordTypeID").alias("_rt"), "IsPay", "IsBill", "IsIntercompany")
    out = agg.join(rt, agg["PayBillRecordTypeID"] == rt["_rt"], "left")
    return out.select(
        F.col("PayrollWorkWeekDatesID").cast("int"), F.col("PayBillRecordTypeID").cast("smallint"),
        "IsPay", "IsBill", "IsIntercompany", "pay_amount", "bill_amount",
    )


def comment_usage_counts(store: MartStore) -> DataFrame:
    facts = all_facts(store, ["PayBillCommentID"]).where(F.col("PayBillCommentID").isNotNull())
    pre = facts.groupBy("PayBillCommentID").agg(
        F.sum((F.col("table_name") == "PayrollDetails").cast("int")).alias("a"),
        F.sum((F.col("table_name") == "OtherPayments_Pay").cast("int")).alias("b"),
        F.sum((F.col("table_name") == "OtherPayments_Bill").cast("int")).alias("c"),
    )
    dic = _t(store, "Comments").select(F.col("PayBillCommentID").alias("_id"), "Comments")
    j = dic.join(pre, dic["_id"] == pre["PayBillCommentID"], "left")
    return j.select(
        "Comments", _zero("a").alias("payroll_rows"), _zero("b").alias("pay_rows"),
        _zero("c").alias("bill_rows"), (_zero("a") + _zero("b") + _zero("c")).alias("total_rows"),
    )


def status_distribution(store: MartStore) -> DataFrame:
    facts = all_facts(store, ["PayBillStatusID", "Amount"])
    pre = facts.groupBy("table_name", "PayBillStatusID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Amount").alias("amt")
    )
    st = _t(store, "Statuses").select(
        F.col("PayBillStatusID").alias("_sid"), "PayBillStatusTypeID", "PayBillSourceStatusID", "StatusName"
    )
    j = pre.join(st, pre["PayBillStatusID"].cast("int") == st["_sid"], "left")
    return j.groupBy("table_name", "PayBillStatusTypeID", "PayBillSourceStatusID").agg(
        F.max("StatusName").alias("StatusName"),
        F.sum("n").cast("bigint").alias("line_count"),
        nullable_sum("amt").alias("amount"),
    )


def registry_reconciliation(store: MartStore) -> DataFrame:
    reg = _t(store, "registry").select(F.col("PayBillTypeID").cast("smallint").alias("k"), F.col("PayrollSourceID").alias("s"))
    facts = all_facts(store, []).select(F.col("kind").alias("k"), F.col("source_id").alias("s"))
    f = facts.withColumn("_f", F.lit(1))
    r = reg.withColumn("_r", F.lit(1))
    j = f.join(r, ["k", "s"], "full_outer")
    agg = j.groupBy("k").agg(
        F.sum(F.col("_r").isNotNull().cast("int")).alias("entries"),
        F.sum(F.col("_f").isNotNull().cast("int")).alias("facts"),
        F.sum((F.col("_f").isNotNull() & F.col("_r").isNull()).cast("int")).alias("unregistered"),
        F.sum((F.col("_r").isNotNull() & F.col("_f").isNull()).cast("int")).alias("orphaned"),
    )
    kinds = store.spark.createDataFrame([(k,) for k in (0, 1, 2)], "PayBillTypeID smallint")
    out = kinds.join(agg, kinds["PayBillTypeID"] == agg["k"], "left")
    return out.select(
        "PayBillTypeID", *[_zero(c).alias(c) for c in ("entries", "facts", "unregistered", "orphaned")]
    )


def mart_key_audit(store: MartStore) -> DataFrame:
    """Rows, null keys and key values held twice for every primary key and unique constraint.

    Null is a value like any other in a unique constraint; in a primary key it is a null key
    and no duplicate.
    """
    parts = []
    for spec in S.MART_TABLES:
        checks = []
        if spec.key:
            checks.append((f"{spec.name}.pk", list(spec.key), True))
        for cols in spec.unique:
            checks.append((f"{spec.name}.unique", list(cols), False))
        if not checks:
            continue
        df = _t(store, spec.name)
        for name, cols, is_pk in checks:
            null_any = F.lit(False)
            for c in cols:
                null_any = null_any | F.col(c).isNull()
            # One pass: count rows per key value (nulls group together), then total the
            # groups; a key with a null part is null in every row of its group.
            per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"), F.max(null_any).alias("_null"))
            parts.append(
                per_key.agg(
                    F.lit(name).alias("constraint_name"),
                    F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                    (F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)) if is_pk else F.lit(0))
                    .cast("bigint").alias("null_keys"),
                    F.count_if((F.col("_n") > 1) & ~(F.lit(is_pk) & F.col("_null"))).cast("bigint").alias("duplicate_keys"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def comment_dictionary_audit(store: MartStore) -> DataFrame:
    """One row per (comment id, problem): digest size or value, repeats, blank, over-long, null id."""
    dic = _t(store, "Comments")
    digest_n = F.count(F.lit(1)).over(Window.partitionBy("Hashed_Comments"))
    d = dic.withColumn("_rep", F.when(F.col("Hashed_Comments").isNotNull(), digest_n))
    problems = F.array(
        F.when(F.length("Hashed_Comments") != 32, F.lit("digest_size")),
        F.when(~F.coalesce(F.col("Hashed_Comments") == sha256_digest("Comments", digest_encoding(dic)), F.lit(False)), F.lit("digest_mismatch")),
        F.when(F.col("_rep") > 1, F.lit("digest_repeated")),
        F.when(~is_kept_text("Comments"), F.lit("blank")),
        F.when(F.char_length("Comments") > 888, F.lit("too_long")),
        F.when(F.col("PayBillCommentID").isNull(), F.lit("id_null")),
    )
    return d.select("PayBillCommentID", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")).distinct()


def lost_comments(fact: DataFrame, key: str, extract: DataFrame) -> DataFrame:
    """Lines without a comment id whose current source version has a comment."""
    commented = current_versions(extract, key).where(is_kept_text("Comments")).select(F.col(key).alias("_source"))
    bare = fact.where(F.col("PayBillCommentID").isNull())
    return bare.join(commented, bare[key].cast("bigint") == F.col("_source"), "left_semi")


def reference_audit(store: MartStore, ex: Extracts) -> DataFrame:
    """Null or dangling references of facts and timecards, counted per reference and problem.

    A null comment id is a problem only if the source line has a comment.
    """
    cards = _t(store, "Timecards").select(F.col("TimecardID").alias("_ref")).distinct()
    lines = _t(store, "LineItemTypes").select(F.col("PayBillLineTypeID").cast("bigint").alias("_ref"))
    stats = _t(store, "Statuses").select(F.col("PayBillStatusID").cast("bigint").alias("_ref"))
    comms = _t(store, "Comments").select(F.col("PayBillCommentID").cast("bigint").alias("_ref"))
    weeks = _t(store, "WorkWeeks").select(F.col("PayrollWorkWeeksDatesID").cast("bigint").alias("_ref"))
    fac = ex["facilities"].select(F.col("FacilityID").cast("bigint").alias("_ref"))
    days = _mart_days(store)

    def audit(df: DataFrame, table: str, ref: str, dim: DataFrame | None, count_nulls: bool = True) -> DataFrame:
        pre = df.groupBy(F.col(ref).cast("bigint").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        j = pre.join(dim, pre["_v"] == dim["_ref"], "left") if dim is not None else pre
        problem = F.when(F.col("_v").isNull(), F.lit("null" if count_nulls else None))
        if dim is not None:
            problem = problem.when(F.col("_ref").isNull(), F.lit("unmatched"))
        return j.select(F.lit(table).alias("table_name"), F.lit(ref).alias("reference"), problem.alias("problem"), "_n")

    parts = []
    for name in FACT_NAMES:
        df = _t(store, name)
        parts.append(audit(df, name, "TimeCardID", cards))
        parts.append(audit(df, name, "AdjustedTimeCardID", cards, count_nulls=False))
        parts.append(audit(df, name, "PayBillLineTypeID", lines))
        parts.append(audit(df, name, "PayBillStatusID", stats))
        parts.append(audit(df, name, "PayBillCommentID", comms, count_nulls=False))
        extract = ex["payroll_details" if name == S.PAYROLL_DETAILS.name else "other_payments"]
        lost = lost_comments(df, KEY_OF_TABLE[name], extract)
        parts.append(
            lost.agg(F.count(F.lit(1)).alias("_n")).where("_n > 0").select(
                F.lit(name).alias("table_name"), F.lit("PayBillCommentID").alias("reference"), F.lit("null").alias("problem"), "_n"
            )
        )
        looked = week_lookup(df.select("ShiftDate"), "ShiftDate", days, "_w")
        parts.append(
            looked.groupBy(
                F.when(F.col("ShiftDate").isNull(), "null").when(F.col("_w").isNull(), "unmatched").alias("problem")
            ).agg(F.count(F.lit(1)).alias("_n")).select(
                F.lit(name).alias("table_name"), F.lit("ShiftDate").alias("reference"), "problem", "_n"
            )
        )
    tc = _t(store, "Timecards")
    parts.append(audit(tc, "Timecards", "FacilityID", fac))
    parts.append(audit(tc, "Timecards", "PayrollWorkWeekDatesID", weeks))
    parts.append(audit(tc, "Timecards", "PayBillStatusID", stats))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("problem").isNotNull()).groupBy("table_name", "reference", "problem").agg(
        F.sum("_n").cast("bigint").alias("row_count")
    )


def export_facts_by_pull_week(store: MartStore, folder: str) -> DataFrame:
    """Write every fact row with its PayBillID and pull week into PullWeekID partitions.

    Only the partitions present in the new output are replaced (dynamic partition overwrite).
    Rows are rebalanced by week, which splits a large week over several tasks.
    """
    facts = all_facts(store, ["Amount"])
    reg = _t(store, "registry")
    pd = _t(store, "PayDetails")
    keyed = facts.join(
        reg, (facts["kind"] == reg["PayBillTypeID"]) & (facts["source_id"] == reg["PayrollSourceID"]), "left"
    ).join(pd.select(F.col("PayBillID").cast("bigint").alias("_pb"), "PullWeekID"), F.col("PayBillID") == F.col("_pb"), "left")
    rows = keyed.select(
        "PayBillID", F.col("kind").alias("PayBillTypeID"), "source_id", "Amount", F.col("PullWeekID").cast("int")
    )
    (
        rows.hint("rebalance", "PullWeekID")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("PullWeekID")
        .parquet(folder)
    )
    written = store.spark.read.parquet(folder)
    return written.groupBy(F.col("PullWeekID").cast("int").alias("PullWeekID"), F.col("PayBillTypeID").cast("smallint")).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"), nullable_sum("Amount").alias("amount")
    )

