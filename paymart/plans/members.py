"""Placeholder members for ids that source lines name but the mart lacks."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.numeric import INT_MAX, INT_MIN
from paymart.operators.contracts import conform, with_defaults
from paymart.operators.upsert import CHANGE, INSERTED
from paymart.operators.versions import current_versions
from paymart.plans import specs as S
from paymart.plans.merge import store_changes
from paymart.session import ts_literal
from paymart.sources.extracts import VERSIONED_ID, Extracts
from paymart.sources.store import MartStore

FLAGS = ("IsPay", "IsBill", "IsIntercompany", "ETL_CreatedDate", "ETL_ModifiedDate")


def add_missing_dimension_rows(store: MartStore, ex: Extracts, now: _dt.datetime) -> DataFrame:
    """Add a row for every timecard and record type that current source rows name and the mart lacks.

    Columns that are not supplied take their declared defaults, others are null.  A timecard that
    arrives later fills its row like any stored one.  Returns the added rows.
    """
    current = {name: current_versions(ex[name], key) for name, key in VERSIONED_ID.items()}
    cards = [current[t].select(F.col(c).alias("id")) for t in ("payroll_details", "other_payments") for c in ("TimeCardID", "AdjustedTimeCardID")]
    kinds = [rows.select(F.col("PayBillRecordTypeID").cast("bigint").alias("id")) for rows in current.values()]
    added = []
    for spec, named, supplied in (
        (S.TIMECARDS, cards, {}),
        (S.RECORD_TYPES, kinds, {"PayBillRecordType": "Unknown", "PayBillRecordTypeClass": "Inferred"}),
    ):
        key = "TimecardID" if spec is S.TIMECARDS else spec.key[0]
        stored = store.read(spec.name)
        ids = reduce(DataFrame.unionByName, named).where(F.col("id").between(INT_MIN, INT_MAX)).distinct()
        new = ids.join(stored, ids["id"] == stored[key], "left_anti").select(F.col("id").alias(key)).withColumns({c: F.lit(v) for c, v in supplied.items()})
        rows = with_defaults(new, spec, ts_literal(now))
        rows = conform(rows.withColumns({c.name: F.lit(None).cast(c.spark_type) for c in spec.columns if c.name not in rows.columns}), spec)
        rows = store.write(f"_added_{spec.name}", rows.withColumn(CHANGE, F.lit(INSERTED)))
        if spec is S.TIMECARDS:
            store_changes(store, spec.name, rows, key, spec.schema, spec.cluster_by)
        elif not rows.isEmpty():
            store.write(spec.name, rows.drop(CHANGE), schema=spec.schema, append=True)
        flags = [F.col(c) if c in rows.columns else F.lit(None).cast("boolean" if c.startswith("Is") else "timestamp_ntz").alias(c) for c in FLAGS]
        added.append(rows.select(F.lit(spec.name).alias("table_name"), F.col(key).cast("int").alias("member_id"), *flags))
    return added[0].unionByName(added[1])
