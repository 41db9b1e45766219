"""Physical plans of the heavy jobs: shuffles, broadcasts and scan pruning."""

import datetime as dt
import os
import re

import pytest

from paymart.operators.contracts import accepted, conform, tag_violations
from paymart.operators.upsert import keyed_upsert
from paymart.operators.versions import current_versions
from paymart.plans import extract_reports as X
from paymart.plans import mart as M
from paymart.plans import mart_reports as R
from paymart.plans import specs as S
from paymart.plans.facts import STAMPS, _dims, map_other_payments, map_payroll, map_timecards, mart_calendar_days
from paymart.plans.registry import processed_dates
from paymart.session import ts_literal
from paymart.sources.extracts import Extracts
from paymart.sources.store import MartStore

NOW = dt.datetime(2024, 7, 1, 6, 0, 0)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def mart(spark, data_dir, tmp_path_factory):
    folder = os.path.join(data_dir, "sf0.001")
    store = MartStore(spark, str(tmp_path_factory.mktemp("mart")))
    ex = Extracts(spark, folder)
    M.refresh_mart_tables(store, ex, NOW)
    return store, ex


def test_fact_upsert_shuffles_the_batch_once(spark, mart):
    from pyspark.sql import functions as F

    store, ex = mart
    spec = S.PAYROLL_DETAILS
    rows = map_payroll(current_versions(ex["payroll_details"], "PayrollDetailsID"), *_dims(store))
    tagged = tag_violations(rows, spec, keys=("PayrollDetailsID",))
    good = conform(accepted(tagged).withColumn("_pm_src_key", F.col("PayrollDetailsID")), spec)
    data_cols = [c for c in spec.names if c not in ("PayrollDetailsID", *STAMPS)]
    merged = keyed_upsert(
        store.read(spec.name), good, ["PayrollDetailsID"], data_cols, ts_literal(NOW), batch_join_cols=["_pm_src_key"]
    )
    plan = _plan(merged)
    # one hash shuffle for the current-version window, one for the stored table; none more
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    assert "SortMergeJoin" in plan and "FullOuter" in plan
    # the small dimensions are broadcast, as their sizes in bytes allow
    assert plan.count("BroadcastExchange") == 3


def test_report_scans_read_only_needed_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(X.late_landing_lines(Extracts(spark, folder)))
    schemas = re.findall(r"ReadSchema: struct<([^\n]*)>", plan)
    assert schemas
    for s in schemas:
        cols = set(re.findall(r"(\w+):", s))
        assert cols <= {"PayrollDetailsID", "OtherPaymentID", "ShiftDate", "SourceModifiedDate", "BronzeCreatedDate"}


def test_heavy_plans_have_no_nested_loops_python_or_single_partition(spark, mart):
    store, ex = mart
    facilities = ex["facilities"]
    dims = _dims(store)
    statuses = dims[1]
    jobs = {
        "map_timecards": map_timecards(current_versions(ex["timecards"], "TimecardID"), mart_calendar_days(store), statuses),
        "map_payroll": map_payroll(current_versions(ex["payroll_details"], "PayrollDetailsID"), *dims),
        "map_other_payments": map_other_payments(current_versions(ex["other_payments"], "OtherPaymentID"), S.KIND_OTHER_PAY, *dims),
        "processed_dates": processed_dates(store),
        "weekly_pay_bill_totals": R.weekly_pay_bill_totals(store),
        "state_weekly_pay_bill_totals": R.state_weekly_pay_bill_totals(store, facilities),
        "facility_weekly_amounts": R.facility_weekly_amounts(store, facilities),
        "timecard_line_summary": R.timecard_line_summary(store),
        "clinician_weekly_hours": R.clinician_weekly_hours(store),
        "late_landing_lines": X.late_landing_lines(ex),
        "processor_workload": X.processor_workload(ex),
        "source_version_report": X.source_version_report(ex),
    }
    for name, df in jobs.items():
        plan = _plan(df)
        for banned in ("NestedLoopJoin", "CartesianProduct", "EvalPython", "SinglePartition"):
            assert banned not in plan, f"{name}: {banned}"


def test_profile_counts_few_columns_together(spark, data_dir):
    plan = X.extract_profile(Extracts(spark, os.path.join(data_dir, "sf0.001")))._jdf.queryExecution().optimizedPlan().toString()
    widths = [made.count(",") + 1 for made in re.findall(r"Expand .*\], \[([^\]]*)\]", plan)]
    assert widths and max(widths) <= 2 * X.PROFILED_TOGETHER + 1
