"""Job entry points: each takes a Spark session and the folder of raw extracts.

Jobs that answer from the extracts alone read them directly.  Jobs that load or read the
mart run the refresh steps they depend on into a mart of their own under the session's
checkpoint folder (``spark.checkpoint.dir``) and return the resulting table or report read
back from it.  Pass ``mart`` to work on an existing mart location instead; pass ``now`` to
fix the load time (default: the wall clock, read once).
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paymart.functions.text import sha256_digest
from paymart.plans import dimensions as D
from paymart.plans import extract_reports as X
from paymart.plans import facilities as nova_pay
from paymart.plans import mart as M
from paymart.plans import mart_reports as R
from paymart.plans import posting, shifts, weeks
from paymart.session import load_clock, scratch_path
from paymart.sources.extracts import Extracts, extract_schema_report, read_extract
from paymart.sources.store import MartStore

log = logging.getLogger(__name__)

_REFRESHED: dict[tuple[str, str], str] = {}


def _store(spark: SparkSession, mart: str | None, label: str) -> MartStore:
    return MartStore(spark, mart or scratch_path(spark, label))


def _run(
    spark: SparkSession, extracts: str, steps: Sequence[str], mart: str | None, now, label: str
) -> MartStore:
    store = _store(spark, mart, label)
    M.refresh_mart_tables(store, Extracts(spark, extracts), load_clock(now), steps)
    return store


def refreshed_mart(spark: SparkSession, extracts: str, now: _dt.datetime | None = None) -> MartStore:
    """A mart refreshed once from ``extracts`` in this session, shared by read-only reports.

    It is refreshed anew after the extract files have changed.
    """
    key = (spark.sparkContext.applicationId, f"{extracts} {Extracts(spark, extracts).fingerprint()}")
    if key not in _REFRESHED:
        store = _run(spark, extracts, M.REFRESH_STEPS, None, now, "mart")
        _REFRESHED[key] = store.root
    return MartStore(spark, _REFRESHED[key])


def _steps_through(last: str) -> tuple[str, ...]:
    return M.REFRESH_STEPS[: M.REFRESH_STEPS.index(last) + 1]


# ---------------------------------------------------------------------- extract reports
def active_timecard_statuses(spark: SparkSession, extracts: str) -> DataFrame:
    return X.active_statuses(Extracts(spark, extracts))


def pooled_comments(spark: SparkSession, extracts: str) -> DataFrame:
    return D.pooled_comments(Extracts(spark, extracts))


def comment_digests(spark: SparkSession, extracts: str) -> DataFrame:
    return X.comment_digests(Extracts(spark, extracts))


def current_payroll_versions(spark: SparkSession, extracts: str) -> DataFrame:
    return X.current_payroll_versions(Extracts(spark, extracts))


def current_timecard_versions(spark: SparkSession, extracts: str) -> DataFrame:
    return X.current_timecard_versions(Extracts(spark, extracts))


def shift_week_lookup(spark: SparkSession, extracts: str) -> DataFrame:
    return X.shift_week_lookup(Extracts(spark, extracts))


def dates_without_week(spark: SparkSession, extracts: str) -> DataFrame:
    return X.dates_without_week(Extracts(spark, extracts))


def resolve_status_ids(spark: SparkSession, extracts: str) -> DataFrame:
    return X.resolve_status_report(Extracts(spark, extracts))


def resolve_line_type_ids(spark: SparkSession, extracts: str) -> DataFrame:
    return X.resolve_line_type_report(Extracts(spark, extracts))


def resolve_comment_ids(spark: SparkSession, extracts: str) -> DataFrame:
    return X.resolve_comment_report(Extracts(spark, extracts))


def late_landing_lines(spark: SparkSession, extracts: str) -> DataFrame:
    return X.late_landing_lines(Extracts(spark, extracts))


def processor_workload(spark: SparkSession, extracts: str) -> DataFrame:
    return X.processor_workload(Extracts(spark, extracts))


def source_version_report(spark: SparkSession, extracts: str) -> DataFrame:
    return X.source_version_report(Extracts(spark, extracts))


def timecard_status_history(spark: SparkSession, extracts: str) -> DataFrame:
    return X.timecard_status_history(Extracts(spark, extracts))


def timecard_week_mismatches(spark: SparkSession, extracts: str) -> DataFrame:
    return X.timecard_week_mismatches(Extracts(spark, extracts))


def payroll_amount_changes(spark: SparkSession, extracts: str) -> DataFrame:
    return X.payroll_amount_changes(Extracts(spark, extracts))


def extract_profile(spark: SparkSession, extracts: str) -> DataFrame:
    return X.extract_profile(Extracts(spark, extracts))


def read_extracts_with_schema(spark: SparkSession, extracts: str) -> DataFrame:
    return extract_schema_report(spark, extracts)


def approx_clinicians_per_facility_month(spark: SparkSession, extracts: str) -> DataFrame:
    return X.approx_clinicians_per_facility_month(Extracts(spark, extracts))


def approx_amount_quantiles(spark: SparkSession, extracts: str) -> DataFrame:
    return X.approx_amount_quantiles(Extracts(spark, extracts))


def comment_near_duplicates(spark: SparkSession, extracts: str) -> DataFrame:
    return X.comment_near_duplicates(Extracts(spark, extracts))


def adjustment_lineage(spark: SparkSession, extracts: str) -> DataFrame:
    return X.adjustment_lineage(Extracts(spark, extracts))


def double_booked_clinicians(spark: SparkSession, extracts: str) -> DataFrame:
    return shifts.double_booked_clinicians(Extracts(spark, extracts))


def unpaid_clocked_time(spark: SparkSession, extracts: str) -> DataFrame:
    return shifts.unpaid_clocked_time(Extracts(spark, extracts))


def pay_from_clocked_shifts(spark: SparkSession, extracts: str) -> DataFrame:
    return shifts.pay_from_clocked_shifts(Extracts(spark, extracts))


def closed_week_restatements(spark: SparkSession, extracts: str) -> DataFrame:
    return weeks.closed_week_restatements(Extracts(spark, extracts))


def contract_weeks_without_timecard(spark: SparkSession, extracts: str) -> DataFrame:
    return weeks.contract_weeks_without_timecard(Extracts(spark, extracts))


def post_landing_batches(spark: SparkSession, extracts: str, mart: str | None = None) -> DataFrame:
    return posting.post_landing_batches(_store(spark, mart, "posting"), Extracts(spark, extracts))


# ------------------------------------------------------------------------- first loads
def _first_load(spark, extracts, mart, now, name, load) -> DataFrame:
    store = _store(spark, mart, "first-load")
    result = load(store, Extracts(spark, extracts), load_clock(now))
    if result.failed:
        log.error("%s; the rows at fault are in its quarantine", result.message)
    return store.read(name)


def first_load_transaction_kinds(spark: SparkSession, extracts: str, mart: str | None = None, now=None) -> DataFrame:
    return _first_load(spark, extracts, mart, now, "Types", lambda st, ex, t: D.seed_transaction_kinds(st, t))


def first_load_record_types(spark: SparkSession, extracts: str, mart: str | None = None, now=None) -> DataFrame:
    return _first_load(spark, extracts, mart, now, "RecordTypes", lambda st, ex, t: D.seed_record_types(st))


def first_load_status_types(spark: SparkSession, extracts: str, mart: str | None = None, now=None) -> DataFrame:
    return _first_load(spark, extracts, mart, now, "StatusTypes", lambda st, ex, t: D.seed_status_types(st))


def first_load_statuses(spark: SparkSession, extracts: str, mart: str | None = None, now=None) -> DataFrame:
    return _first_load(spark, extracts, mart, now, "Statuses", lambda st, ex, t: D.first_load_statuses(st, ex))


def first_load_work_weeks(spark: SparkSession, extracts: str, mart: str | None = None, now=None) -> DataFrame:
    return _first_load(spark, extracts, mart, now, "WorkWeeks", lambda st, ex, t: D.first_load_work_weeks(st, ex))


def first_load_comments(spark: SparkSession, extracts: str, mart: str | None = None, now=None) -> DataFrame:
    return _first_load(spark, extracts, mart, now, "Comments", lambda st, ex, t: D.first_load_comments(st, ex))


def create_mart_tables(spark: SparkSession, extracts: str, mart: str | None = None) -> DataFrame:
    store = _store(spark, mart, "create")
    M.create_mart_tables(store)
    return M.mart_columns(store)


# ---------------------------------------------------------------------------- refreshes
def _refresh_table(spark, extracts, mart, now, last: str, prereqs: Sequence[str]) -> DataFrame:
    store = _run(spark, extracts, [*prereqs, last], mart, now, last.lower())
    return store.read(last)


def refresh_statuses(spark: SparkSession, extracts: str, mart: str | None = None, now=None) -> DataFrame:
    return _refresh_table(spark, extracts, mart, now, "Statuses", [])


def refresh_work_weeks(spark: SparkSession, extracts: str, mart: str | None = None, now=None) -> DataFrame:
    return _refresh_table(spark, extracts, mart, now, "WorkWeeks", [])


def refresh_comments(spark: SparkSession, extracts: str, mart: str | None = None, now=None) -> DataFrame:
    return _refresh_table(spark, extracts, mart, now, "Comments", [])


def refresh_line_item_types(spark: SparkSession, extracts: str, mart: str | None = None, now=None) -> DataFrame:
    return _refresh_table(spark, extracts, mart, now, "LineItemTypes", [])


def refresh_timecards(spark: SparkSession, extracts: str, mart: str | None = None, now=None) -> DataFrame:
    return _refresh_table(spark, extracts, mart, now, "Timecards", ["Statuses", "WorkWeeks"])


FACT_DIMENSIONS = ("Statuses", "Comments", "LineItemTypes")


def refresh_payroll_details(spark: SparkSession, extracts: str, mart: str | None = None, now=None) -> DataFrame:
    return _refresh_table(spark, extracts, mart, now, "PayrollDetails", FACT_DIMENSIONS)


def refresh_other_payments_pay(spark: SparkSession, extracts: str, mart: str | None = None, now=None) -> DataFrame:
    return _refresh_table(spark, extracts, mart, now, "OtherPayments_Pay", FACT_DIMENSIONS)


def refresh_other_payments_bill(spark: SparkSession, extracts: str, mart: str | None = None, now=None) -> DataFrame:
    return _refresh_table(spark, extracts, mart, now, "OtherPayments_Bill", FACT_DIMENSIONS)


FACT_STEPS = (*FACT_DIMENSIONS, "PayrollDetails", "OtherPayments_Pay", "OtherPayments_Bill")


def register_transactions(spark: SparkSession, extracts: str, mart: str | None = None, now=None) -> DataFrame:
    return _refresh_table(spark, extracts, mart, now, "registry", FACT_STEPS)


def refresh_pay_details(spark: SparkSession, extracts: str, mart: str | None = None, now=None) -> DataFrame:
    return _refresh_table(spark, extracts, mart, now, "PayDetails", ["WorkWeeks", *FACT_STEPS, "registry"])


def refresh_mart(spark: SparkSession, extracts: str, mart: str | None = None, now=None) -> DataFrame:
    return M.refresh_mart(spark, extracts, mart or scratch_path(spark, "refresh"), now)


def truncate_reload_payroll_details(spark: SparkSession, extracts: str, mart: str | None = None, now=None) -> DataFrame:
    store = _run(spark, extracts, [*FACT_DIMENSIONS, "PayrollDetails"], mart, now, "reload")
    return M.truncate_reload_payroll_details(spark, extracts, store.root, now)


def truncate_reload_registry(spark: SparkSession, extracts: str, mart: str | None = None, now=None) -> DataFrame:
    from paymart.plans.registry import truncate_reload_registry as reload_registry

    store = _run(spark, extracts, M.REFRESH_STEPS, mart, now, "reload-registry")
    reload_registry(store, load_clock(now))
    return store.read("registry")


def write_facts_clustered(spark: SparkSession, extracts: str, mart: str | None = None, now=None) -> DataFrame:
    store = _run(spark, extracts, [*FACT_STEPS], mart, now, "cluster")
    return M.write_facts_clustered(store)


def export_facts_by_pull_week(spark: SparkSession, extracts: str, folder: str | None = None) -> DataFrame:
    store = refreshed_mart(spark, extracts)
    return R.export_facts_by_pull_week(store, folder or scratch_path(spark, "export"))


def rehash_comment_dictionary(spark: SparkSession, extracts: str, mart: str | None = None) -> DataFrame:
    """The comment dictionary after its move to UTF-16 digests, with the digests it had before."""
    store = _run(spark, extracts, ["Comments"], mart, None, "rehash")
    D.rehash_comments(store)
    return store.read("Comments").withColumn("previous_hash", sha256_digest("Comments"))


def populate_nova_pay_flag(spark: SparkSession, extracts: str, mart: str | None = None, as_of: _dt.date | None = None) -> DataFrame:
    """Facilities with their NovaPay flag as of a day (default: today)."""
    store, ex = _store(spark, mart, "nova-pay"), Extracts(spark, extracts)
    if not store.exists("Facilities"):
        store.write("Facilities", ex["facilities"])
    return nova_pay.populate_nova_pay_flag(store, ex, as_of or load_clock(None).date())


# ------------------------------------------------------------------------- mart reports
def weekly_pay_bill_totals(spark: SparkSession, extracts: str) -> DataFrame:
    return R.weekly_pay_bill_totals(refreshed_mart(spark, extracts))


def facility_weekly_amounts(spark: SparkSession, extracts: str) -> DataFrame:
    return R.facility_weekly_amounts(refreshed_mart(spark, extracts), read_extract(spark, extracts, "facilities"))


def state_weekly_pay_bill_totals(spark: SparkSession, extracts: str) -> DataFrame:
    """Pay and bill totals per pull week and facility state."""
    return R.state_weekly_pay_bill_totals(
        refreshed_mart(spark, extracts), read_extract(spark, extracts, "facilities")
    )


def timecard_line_summary(spark: SparkSession, extracts: str) -> DataFrame:
    return R.timecard_line_summary(refreshed_mart(spark, extracts))


def comment_usage_counts(spark: SparkSession, extracts: str) -> DataFrame:
    return R.comment_usage_counts(refreshed_mart(spark, extracts))


def status_distribution(spark: SparkSession, extracts: str) -> DataFrame:
    return R.status_distribution(refreshed_mart(spark, extracts))


def registry_reconciliation(spark: SparkSession, extracts: str) -> DataFrame:
    return R.registry_reconciliation(refreshed_mart(spark, extracts))


def intercompany_weekly_amounts(spark: SparkSession, extracts: str) -> DataFrame:
    return R.intercompany_weekly_amounts(refreshed_mart(spark, extracts))


def clinician_weekly_hours(spark: SparkSession, extracts: str) -> DataFrame:
    return R.clinician_weekly_hours(refreshed_mart(spark, extracts))


def mart_key_audit(spark: SparkSession, extracts: str) -> DataFrame:
    return R.mart_key_audit(refreshed_mart(spark, extracts))


def comment_dictionary_audit(spark: SparkSession, extracts: str) -> DataFrame:
    store = _run(spark, extracts, ["Comments"], None, None, "comment-audit")
    return R.comment_dictionary_audit(store)


def reference_audit(spark: SparkSession, extracts: str) -> DataFrame:
    return R.reference_audit(refreshed_mart(spark, extracts), Extracts(spark, extracts))


def contract_violations(spark: SparkSession, extracts: str) -> DataFrame:
    from paymart.plans.violations import contract_violations as violations

    return violations(Extracts(spark, extracts))



# ------------------------------------------------------------------- incremental and streams
def incremental_payroll_details_by_landing_date(
    spark: SparkSession, extracts: str, mart: str | None = None, now=None
) -> DataFrame:
    from paymart.plans.incremental import incremental_payroll_details

    return incremental_payroll_details(spark, extracts, mart or scratch_path(spark, "incremental"), now)


def stream_payroll_details_upsert(spark: SparkSession, extracts: str, mart: str | None = None, now=None) -> DataFrame:
    from paymart.streaming.jobs import stream_payroll_details_upsert as run

    mart = mart or scratch_path(spark, "stream-payroll")
    return run(spark, extracts, mart, f"{mart}/_stream_checkpoint", now)


def stream_comment_dictionary(spark: SparkSession, extracts: str, mart: str | None = None) -> DataFrame:
    from paymart.streaming.jobs import stream_comment_dictionary as run

    mart = mart or scratch_path(spark, "stream-comments")
    return run(spark, extracts, mart, f"{mart}/_stream_checkpoint")


def stream_landing_monitor(spark: SparkSession, extracts: str, folder: str | None = None) -> DataFrame:
    from paymart.streaming.jobs import stream_landing_monitor as run

    folder = folder or scratch_path(spark, "landing-monitor")
    return run(spark, extracts, f"{folder}/state", f"{folder}/checkpoint")
