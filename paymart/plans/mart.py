"""Whole-mart jobs: create, provision, drop, rebuild and refresh, plus table maintenance.

Every job takes the extract folder, the mart location and the load time ``now``.  The refresh
runs in dependency order (seeds, dimensions, facts, registry, pay details) and records each
finished step in the mart's journal, so a refresh stopped part-way restarts after the last
finished step and ends with the same tables as one uninterrupted run.  It resumes only with the
same load time and unchanged extract files; after new files have landed it starts over.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.plans import specs as S
from paymart.plans.dimensions import (
    LoadResult,
    first_load_comments,
    first_load_statuses,
    first_load_work_weeks,
    refresh_comments,
    refresh_line_item_types,
    refresh_statuses,
    refresh_work_weeks,
    seed_record_types,
    seed_status_types,
    seed_transaction_kinds,
)
from paymart.plans.facts import refresh_other_payments, refresh_payroll_details, refresh_timecards
from paymart.plans.registry import refresh_pay_details, register_transactions
from paymart.session import load_clock
from paymart.sources.extracts import Extracts
from paymart.sources.store import MartStore

NOVA_PAY = "IsNovaPay"


class MissingTableError(LookupError):
    """A job needs a mart table that does not exist."""


# ------------------------------------------------------------------------------ catalog
def create_mart_tables(store: MartStore) -> list[str]:
    """Create each absent mart table with its declared schema; return the names created."""
    return [spec.name for spec in S.MART_TABLES if store.create_if_absent(spec.name, spec.schema)]


def mart_columns(store: MartStore) -> DataFrame:
    """One row per column of the thirteen tables as stored: type, nullability and position."""
    rows = []
    for spec in S.MART_TABLES:
        if not store.exists(spec.name):
            continue
        for pos, (name, dtype, nullable) in enumerate(store.describe(spec.name), start=1):
            rows.append((spec.name, name, dtype, nullable, pos))
    schema = "table_name string, column_name string, data_type string, nullable boolean, position int"
    return store.spark.createDataFrame(rows, schema)


def add_nova_pay_column(store: MartStore) -> DataFrame:
    """Add the nullable IsNovaPay flag to Facilities once; existing values are kept."""
    if not store.exists(S.FACILITIES):
        raise MissingTableError(f"{S.FACILITIES} does not exist in {store.root}")
    facilities = store.read(S.FACILITIES)
    if NOVA_PAY.lower() not in {c.lower() for c in facilities.columns}:
        schema = T.StructType(
            [*facilities.schema.fields, T.StructField(NOVA_PAY, T.BooleanType(), True)]
        )
        store.write(S.FACILITIES, facilities.withColumn(NOVA_PAY, F.lit(None).cast("boolean")), schema=schema)
    return store.read(S.FACILITIES)


def drop_mart_tables(store: MartStore) -> list[str]:
    """Drop the twelve droppable tables where present (PayDetails and Facilities stay)."""
    return [spec.name for spec in S.MART_TABLES if spec.droppable and store.drop(spec.name)]


def table_names(store: MartStore) -> DataFrame:
    return store.spark.createDataFrame([(n,) for n in store.table_names()], "table_name string")


# ---------------------------------------------------------------------------- provision
def provision_mart(spark: SparkSession, extracts: str, mart: str, now: _dt.datetime | None = None) -> DataFrame:
    """Create the thirteen tables if absent, seed constants, first-load statuses, weeks and
    comments into empty tables, and add IsNovaPay to Facilities.

    Steps are independent: a rejected first load leaves its table empty and later steps
    still run.  A table that already has rows is never reloaded.
    """
    now = load_clock(now)
    store = MartStore(spark, mart)
    ex = Extracts(spark, extracts)
    results: dict[str, LoadResult] = {}
    steps: list[tuple[str, Callable[[], LoadResult | None]]] = [
        ("Types", lambda: seed_transaction_kinds(store, now)),
        ("RecordTypes", lambda: seed_record_types(store)),
        ("StatusTypes", lambda: seed_status_types(store)),
        ("Statuses", lambda: first_load_statuses(store, ex)),
        ("LineItemTypes", None),
        ("registry", None),
        ("WorkWeeks", lambda: first_load_work_weeks(store, ex)),
        ("Timecards", None),
        ("PayrollDetails", None),
        ("OtherPayments_Pay", None),
        ("OtherPayments_Bill", None),
        ("Comments", lambda: first_load_comments(store, ex)),
    ]
    for name, load in steps:
        spec = S.SPECS[name]
        store.create_if_absent(spec.name, spec.schema)
        if load is not None:
            results[name] = load()
    add_nova_pay_column(store)
    store.create_if_absent(S.PAY_DETAILS.name, S.PAY_DETAILS.schema)
    return provision_report(store, results)


def provision_report(store: MartStore, results: dict[str, LoadResult]) -> DataFrame:
    rows = []
    for name in [*[s.name for s in S.MART_TABLES], S.FACILITIES]:
        if not store.exists(name):
            continue
        failed = bool(results.get(name).failed) if name in results else False
        rows.append((name, store.row_count(name), len(store.read(name).columns), failed))
    schema = "table_name string, row_count bigint, column_count int, failed boolean"
    return store.spark.createDataFrame(rows, schema)


def rebuild_mart(spark: SparkSession, extracts: str, mart: str, now: _dt.datetime | None = None) -> DataFrame:
    """Drop the twelve droppable tables, then provision the mart again."""
    drop_mart_tables(MartStore(spark, mart))
    return provision_mart(spark, extracts, mart, now)


# ------------------------------------------------------------------------------ refresh
REFRESH_STEPS: tuple[str, ...] = (
    "Types",
    "RecordTypes",
    "StatusTypes",
    "Statuses",
    "WorkWeeks",
    "Comments",
    "LineItemTypes",
    "Timecards",
    "PayrollDetails",
    "OtherPayments_Pay",
    "OtherPayments_Bill",
    "registry",
    "PayDetails",
)


def _refresh_step(
    name: str, store: MartStore, ex: Extracts, now: _dt.datetime, track_changes: bool
) -> LoadResult:
    if name == "Types":
        return seed_transaction_kinds(store, now)
    if name == "RecordTypes":
        return seed_record_types(store)
    if name == "StatusTypes":
        return seed_status_types(store)
    if name == "Statuses":
        return refresh_statuses(store, ex)
    if name == "WorkWeeks":
        return refresh_work_weeks(store, ex)
    if name == "Comments":
        return refresh_comments(store, ex)
    if name == "LineItemTypes":
        return refresh_line_item_types(store, ex)
    if name == "Timecards":
        return refresh_timecards(store, ex, now, track_changes)
    if name == "PayrollDetails":
        return refresh_payroll_details(store, ex, now, track_changes)
    if name == "OtherPayments_Pay":
        return refresh_other_payments(store, ex, S.KIND_OTHER_PAY, now, track_changes)
    if name == "OtherPayments_Bill":
        return refresh_other_payments(store, ex, S.KIND_OTHER_BILL, now, track_changes)
    if name == "registry":
        return register_transactions(store)
    if name == "PayDetails":
        return refresh_pay_details(store, now, track_changes=track_changes)
    raise KeyError(name)


def run_name(now: _dt.datetime, ex: Extracts) -> str:
    return f"refresh-{now:%Y%m%dT%H%M%S}-{ex.fingerprint()}"


def refresh_mart_tables(
    store: MartStore,
    ex: Extracts,
    now: _dt.datetime,
    steps: Sequence[str] = REFRESH_STEPS,
    track_changes: bool = False,
) -> dict[str, LoadResult]:
    """Run the refresh steps in order, skipping those that a stopped run of it had finished."""
    run = store.open_run(run_name(now, ex))
    results: dict[str, LoadResult] = {}
    for name in steps:
        if store.step_done(run, name):
            continue
        results[name] = _refresh_step(name, store, ex, now, track_changes)
        store.mark_step(run, name)
    store.finish_run(run)
    return results


def refresh_report(store: MartStore) -> DataFrame:
    """One row per mart table: rows stored and rows its last load set aside."""
    rows = []
    for spec in S.MART_TABLES:
        if not store.exists(spec.name):
            continue
        rows.append((spec.name, store.row_count(spec.name), store.rejected_rows(spec.name)))
    return store.spark.createDataFrame(rows, "table_name string, row_count bigint, quarantined bigint")


def refresh_mart(
    spark: SparkSession,
    extracts: str,
    mart: str,
    now: _dt.datetime | None = None,
    steps: Sequence[str] = REFRESH_STEPS,
) -> DataFrame:
    """Refresh the whole mart from the raw extracts and report every table's row counts."""
    now = load_clock(now)
    store = MartStore(spark, mart)
    refresh_mart_tables(store, Extracts(spark, extracts), now, steps)
    return refresh_report(store)


# --------------------------------------------------------------------------- maintenance
FACT_TABLES = (S.PAYROLL_DETAILS, S.OTHER_PAYMENTS_PAY, S.OTHER_PAYMENTS_BILL)


def write_facts_clustered(store: MartStore) -> DataFrame:
    """Rewrite the three fact tables range-partitioned and sorted on their access keys."""
    rows = []
    for spec in FACT_TABLES:
        store.create_if_absent(spec.name, spec.schema)
        store.write(spec.name, store.read(spec.name), schema=spec.schema, cluster_by=spec.cluster_by, id_ranges=spec.key[0])
        rows.append((spec.name, store.row_count(spec.name), ",".join(spec.sort_keys)))
    return store.spark.createDataFrame(rows, "table_name string, row_count bigint, sort_keys string")


def truncate_reload_payroll_details(
    spark: SparkSession, extracts: str, mart: str, now: _dt.datetime | None = None
) -> DataFrame:
    """Validate the current payroll versions, then replace PayrollDetails whole."""
    now = load_clock(now)
    store = MartStore(spark, mart)
    refresh_payroll_details(store, Extracts(spark, extracts), now, replace=True)
    return store.read(S.PAYROLL_DETAILS.name)
