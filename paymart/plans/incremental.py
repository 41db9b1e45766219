"""Incremental PayrollDetails loads: batches of landed rows applied in any order.

A batch is any set of payroll extract rows (a range of landing dates, or one micro-batch of
a stream).  Every distinct version in it is mapped and checked; versions breaking the
contract go to the quarantine; among the accepted ones the newest version of each id is
applied only when it is newer than the version already stored.  Because "newer wins" does
not depend on the order batches arrive in, any split of the extract ends in the same table:
the newest accepted version of every id.  Applying a batch twice changes nothing, which
makes restarts safe.

The stored version of each id lives in a side table (``_versions_PayrollDetails``), since
the mart table itself does not keep the source's SourceModifiedDate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.operators.contracts import QUARANTINE_SCHEMA, accepted, conform, quarantined, tag_violations
from paymart.operators.upsert import keyed_upsert
from paymart.operators.versions import current_versions, distinct_versions
from paymart.plans import specs as S
from paymart.plans.facts import STAMPS, _dims, map_payroll
from paymart.plans.mart import refresh_mart_tables
from paymart.plans.merge import store_changes
from paymart.plans.retention import retained_facts
from paymart.session import load_clock, ts_literal
from paymart.sources.extracts import Extracts
from paymart.sources.store import MartStore

VERSIONS = "_versions_PayrollDetails"
VERSIONS_SCHEMA = T.StructType(
    [T.StructField("PayrollDetailsID", T.LongType()), T.StructField("SourceModifiedDate", T.TimestampNTZType())]
)
#: Rows of every landing date applied so far; a day that has grown since holds a late file.
LANDED = "_landed_PayrollDetails"
LANDED_SCHEMA = T.StructType([T.StructField("BronzeCreatedDate", T.DateType()), T.StructField("row_count", T.LongType())])


def apply_payroll_batch(store: MartStore, batch: DataFrame, now: _dt.datetime) -> int:
    """Apply one batch of raw payroll rows; returns the number of ids stored or replaced."""
    spec = S.PAYROLL_DETAILS
    spark = store.spark
    store.create_if_absent(spec.name, spec.schema)
    store.create_if_absent(VERSIONS, VERSIONS_SCHEMA)
    store.finish_replacement(spec.name, spec.cluster_by)
    store.finish_replacement(VERSIONS)
    line_types, statuses, comments = _dims(store)
    # Lines are mapped where they are read and dealt out once, by id, for all steps below.
    mapped = map_payroll(
        retained_facts(store, batch), line_types, statuses, comments, keep=("SourceModifiedDate",), dealt_by="PayrollDetailsID"
    )
    versions = distinct_versions(mapped, "PayrollDetailsID")
    tagged = tag_violations(versions, spec, keys=("PayrollDetailsID",)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = quarantined(tagged, spec.name, "PayrollDetailsID")
        old_bad = store.read_quarantine(spec.name)
        if old_bad is None:
            old_bad = spark.createDataFrame([], QUARANTINE_SCHEMA)
        store.write_quarantine(spec.name, old_bad.unionByName(bad).distinct())

        newest = current_versions(accepted(tagged), "PayrollDetailsID")
        stored = store.read(VERSIONS).select(
            F.col("PayrollDetailsID").alias("_sid"), F.col("SourceModifiedDate").alias("_ssmd")
        )
        newer = newest.join(stored, newest["PayrollDetailsID"] == stored["_sid"], "left").where(
            F.col("_ssmd").isNull() | (F.col("SourceModifiedDate") > F.col("_ssmd"))
        ).drop("_sid", "_ssmd").persist(StorageLevel.MEMORY_AND_DISK)
        applied = int(newer.count())
        if applied:
            # Both upserts join on the id as read (non-null for accepted rows), so the batch
            # keeps the partitioning of the version join instead of being shuffled again.
            good = conform(newer.withColumn("_pm_src_key", F.col("PayrollDetailsID")), spec)
            data_cols = [c for c in spec.names if c not in ("PayrollDetailsID", *STAMPS)]
            changes = keyed_upsert(
                store.read(spec.name), good, ["PayrollDetailsID"], data_cols, ts_literal(now),
                batch_join_cols=["_pm_src_key"], only_changes=True,
            )
            # PayrollDetails is committed before the version side table: a stop between the two
            # makes the rerun apply the batch again, which changes nothing.
            store_changes(store, spec.name, changes, "PayrollDetailsID", spec.schema, spec.cluster_by)
            new_versions = keyed_upsert(
                store.read(VERSIONS), newer.select("PayrollDetailsID", "SourceModifiedDate"),
                ["PayrollDetailsID"], ["SourceModifiedDate"], F.lit(None), created=None, modified=None,
                batch_join_cols=["PayrollDetailsID"], only_changes=True,
            )
            store_changes(store, VERSIONS, new_versions, "PayrollDetailsID", VERSIONS_SCHEMA)
        newer.unpersist()
        return applied
    finally:
        tagged.unpersist()


def landing_batches(dates: list[_dt.date], days_per_batch: int) -> list[tuple[_dt.date, _dt.date]]:
    """Split ascending landing dates into ranges of at most ``days_per_batch`` calendar days."""
    batches: list[tuple[_dt.date, _dt.date]] = []
    for d in dates:
        if batches and (d - batches[-1][0]).days < days_per_batch:
            batches[-1] = (batches[-1][0], d)
        else:
            batches.append((d, d))
    return batches


def incremental_payroll_details(
    spark: SparkSession,
    extracts: str,
    mart: str,
    now: _dt.datetime | None = None,
    days_per_batch: int = 366,
) -> DataFrame:
    """Load PayrollDetails batch by batch of landing date, resuming after the last one loaded.

    The rows of every landing date are recorded once its batch is applied.  A later run takes the
    dates that are new or have grown since: a file that lands late belongs to a day already loaded.
    The dimensions the lines resolve against are refreshed first.
    """
    now = load_clock(now)
    store = MartStore(spark, mart)
    ex = Extracts(spark, extracts)
    refresh_mart_tables(store, ex, now, ["Statuses", "Comments", "LineItemTypes"])
    payroll = ex["payroll_details"]
    store.create_if_absent(LANDED, LANDED_SCHEMA)
    store.create_if_absent(S.PAYROLL_DETAILS.name, S.PAYROLL_DETAILS.schema)
    # Distinct landing days are bounded by the calendar, not by the row count.
    done = {r.BronzeCreatedDate: r.row_count for r in store.read(LANDED).collect()}
    landed = {r.BronzeCreatedDate: r["count"] for r in payroll.groupBy("BronzeCreatedDate").count().collect()}
    grown = {day for day, n in landed.items() if done.get(day) != n}
    if None in grown:
        apply_payroll_batch(store, payroll.where("BronzeCreatedDate is null"), now)
    for first, last in landing_batches(sorted(grown - {None}), days_per_batch):
        days = [day for day in grown if day is not None and first <= day <= last]
        apply_payroll_batch(store, payroll.where(F.col("BronzeCreatedDate").isin(days)), now)
        done |= {day: landed[day] for day in days}
        store.write(LANDED, spark.createDataFrame(list(done.items()), LANDED_SCHEMA))
    if None in grown:
        store.write(LANDED, spark.createDataFrame(list({**done, None: landed[None]}.items()), LANDED_SCHEMA))
    return store.read(S.PAYROLL_DETAILS.name)
