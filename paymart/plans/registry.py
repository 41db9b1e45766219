"""The transaction registry (one global PayBillID per kind and source id) and pay details
(the pull week of every registry entry)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.clock import to_date
from paymart.operators.contracts import ContractViolation
from paymart.operators.identity import assign_identity, stored_max
from paymart.operators.lookup import week_lookup
from paymart.operators.upsert import INSERTED
from paymart.operators.versions import BLOCK, with_block
from paymart.plans import specs as S
from paymart.plans.dimensions import LoadResult
from paymart.plans.facts import load_fact, mart_calendar_days
from paymart.sources.store import MartStore


def _fact(store: MartStore, kind: int) -> DataFrame:
    spec = S.SPECS[S.FACT_TABLE_OF_KIND[kind]]
    store.create_if_absent(spec.name, spec.schema)
    return store.read(spec.name)


def fact_pairs(store: MartStore) -> DataFrame:
    """Distinct (kind, source id) of the three loaded fact tables, whatever their stored kind."""
    parts = []
    for kind, key in S.FACT_KEY_OF_KIND.items():
        parts.append(
            _fact(store, kind).select(
                F.lit(kind).cast("smallint").alias("PayBillTypeID"),
                F.col(key).cast("bigint").alias("PayrollSourceID"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def check_pairs_unique(registry: DataFrame) -> None:
    dup = (
        registry.groupBy("PayBillTypeID", "PayrollSourceID").count().where("count > 1").limit(1).collect()
    )
    if dup:
        raise ContractViolation(f"registry pair {dup[0].asDict()} is stored twice")


def register_transactions(store: MartStore, renumber: bool = False) -> LoadResult:
    """Give every unseen (kind, source id) the next PayBillID; stored pairs keep theirs.

    With ``renumber`` the registry is rebuilt from the facts alone, numbered from 1.
    """
    spec = S.REGISTRY
    store.create_if_absent(spec.name, spec.schema)
    stored = store.read(spec.name)
    if renumber:
        stored = stored.limit(0)
    return append_pairs(store, fact_pairs(store), stored, renumber)


def append_pairs(store: MartStore, pairs: DataFrame, stored: DataFrame, renumber: bool = False) -> LoadResult:
    """Number the distinct ``pairs`` that ``stored`` lacks and append them, or replace the registry by them."""
    spec = S.REGISTRY
    before = 0 if renumber else store.row_count(spec.name)
    new = pairs.join(
        stored.select("PayBillTypeID", "PayrollSourceID"), ["PayBillTypeID", "PayrollSourceID"], "left_anti"
    )
    numbered = assign_identity(
        new, "PayBillID", ["PayBillTypeID", "PayrollSourceID"], offset=stored_max(stored, "PayBillID"),
        id_type="bigint",
    )
    # New pairs are distinct and unseen, so only the stored ones could repeat.
    check_pairs_unique(stored)
    if renumber or not numbered.isEmpty():
        store.write(spec.name, numbered.select(*spec.names), schema=spec.schema, append=not renumber)
    added = store.row_count(spec.name) - before
    return LoadResult(spec.name, store.row_count(spec.name), loaded=True, changes={INSERTED: added}, written=added)


def processed_dates(store: MartStore) -> DataFrame:
    """(kind, source id, processed date) of every loaded fact row."""
    parts = []
    for kind, key in S.FACT_KEY_OF_KIND.items():
        parts.append(
            _fact(store, kind).select(
                F.lit(kind).cast("smallint").alias("_pm_kind"),
                F.col(key).cast("bigint").alias("_pm_src"),
                "ProcessedDate",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def pull_weeks(store: MartStore, entries: DataFrame) -> DataFrame:
    """(PayBillID, PullWeekID) of registry entries with their fact's ProcessedDate."""
    days = mart_calendar_days(store)
    return week_lookup(entries, to_date("ProcessedDate"), days, "PullWeekID").select("PayBillID", "PullWeekID")


def refresh_pay_details(
    store: MartStore, now: _dt.datetime, replace: bool = False, track_changes: bool = False
) -> LoadResult:
    """One row per registry entry with the week containing its fact's processed date."""
    spec = S.PAY_DETAILS
    store.create_if_absent(spec.name, spec.schema)
    store.create_if_absent(S.REGISTRY.name, S.REGISTRY.schema)
    store.create_if_absent(S.WORK_WEEKS.name, S.WORK_WEEKS.schema)
    registry = store.read(S.REGISTRY.name)
    facts = processed_dates(store)
    joined = registry.join(
        facts,
        (registry["PayBillTypeID"] == facts["_pm_kind"]) & (registry["PayrollSourceID"] == facts["_pm_src"]),
        "left",
    )
    rows = pull_weeks(store, joined)
    if replace or not store.row_count(spec.name):
        rows = with_block(rows, "PayBillID").repartition(BLOCK)
    return load_fact(store, spec, rows, "PayBillID", now, track_changes=track_changes, replace=replace)


def truncate_reload_registry(store: MartStore, now: _dt.datetime) -> LoadResult:
    """Renumber the registry from 1 and rebuild PayDetails against the new ids."""
    result = register_transactions(store, renumber=True)
    refresh_pay_details(store, now, replace=True)
    return result
