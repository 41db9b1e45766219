"""Retention: remove old timecards with all that hangs on them, and keep later loads from bringing them back."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.text import is_kept_text
from paymart.operators.versions import current_versions
from paymart.plans import specs as S
from paymart.sources.extracts import Extracts
from paymart.sources.store import MartStore

#: The first day still kept, the timecards removed so far, and the texts of removed comments.
KEEP_FROM, PURGED_CARDS, PURGED_COMMENTS = "_keep_from", "_purged_Timecards", "_purged_Comments"


def retained_timecards(store: MartStore, cards: DataFrame) -> DataFrame:
    """Source timecards that are not past the mart's retention date; all without one."""
    if not store.exists(KEEP_FROM):
        return cards
    first = store.read(KEEP_FROM).agg(F.max("keep_from")).first()[0]
    return cards.where(F.coalesce(F.col("WorkWeekEndDate") >= F.lit(first), F.lit(True)))


def retained_facts(store: MartStore, facts: DataFrame) -> DataFrame:
    """Source lines whose timecard has not been removed for its age."""
    if not store.exists(PURGED_CARDS):
        return facts
    gone = store.read(PURGED_CARDS)
    return facts.join(gone, facts["TimeCardID"] == gone["_purged_id"], "left_anti")


def retained_texts(store: MartStore, ex: Extracts, texts: DataFrame) -> DataFrame:
    """Comment texts without removed ones, unless the current version of a retained line has them."""
    if not store.exists(PURGED_COMMENTS):
        return texts
    gone = store.read(PURGED_COMMENTS).select("Comments")
    current = [retained_facts(store, current_versions(ex[t], key)).where(is_kept_text("Comments")).select("Comments") for t, key in (("payroll_details", "PayrollDetailsID"), ("other_payments", "OtherPaymentID"))]
    again = gone.join(reduce(DataFrame.unionByName, current), "Comments", "left_semi")
    return texts.join(gone.join(again, "Comments", "left_anti"), "Comments", "left_anti")


def purge_old_timecards(store: MartStore, keep_from: _dt.date) -> DataFrame:
    """Remove timecards whose week ended before ``keep_from``, their lines, and what only those lines used.

    Returns removed and kept rows per table.  The date and the removed ids are recorded first, and
    timecards go last: a purge that is stopped can be repeated, and repeating a finished one removes
    nothing.
    """
    store.write(KEEP_FROM, store.spark.createDataFrame([(keep_from,)], "keep_from date"), append=True)
    cards = store.read(S.TIMECARDS.name)
    old = cards.where(F.col("WorkWeekEndDate") < F.lit(keep_from)).select(F.col("TimecardID").alias("_purged_id"))
    known = store.read(PURGED_CARDS) if store.exists(PURGED_CARDS) else old.limit(0)
    store.write(PURGED_CARDS, known.unionByName(old).distinct())
    old = store.read(PURGED_CARDS)

    removed, kept = [], []
    for kind, table in S.FACT_TABLE_OF_KIND.items():
        facts = store.read(table).withColumn("_kind", F.lit(kind).cast("smallint"))
        rows = facts.select("_kind", F.col(S.FACT_KEY_OF_KIND[kind]).cast("bigint").alias("_id"), "TimeCardID", "PayBillCommentID")
        removed.append(rows.join(old, F.col("TimeCardID") == F.col("_purged_id"), "left_semi"))
        kept.append(rows.join(old, F.col("TimeCardID") == F.col("_purged_id"), "left_anti").select("PayBillCommentID"))
    gone = store.write("_purged_facts", reduce(DataFrame.unionByName, removed))
    entries = store.read(S.REGISTRY.name)
    gone_entries = entries.join(gone, (entries["PayBillTypeID"] == gone["_kind"]) & (entries["PayrollSourceID"] == gone["_id"]), "left_semi")
    gone_entries = store.write("_purged_entries", gone_entries.select("PayBillID"))
    unused = gone.where("PayBillCommentID is not null").select("PayBillCommentID").distinct().join(reduce(DataFrame.unionByName, kept), "PayBillCommentID", "left_anti")
    comments = store.read(S.COMMENTS.name)
    if not unused.isEmpty():
        store.write(PURGED_COMMENTS, comments.join(unused, "PayBillCommentID", "left_semi").select("Comments"), append=True)
    unused = store.write("_unused_comments", unused)

    report = [
        _remove(store, S.PAY_DETAILS, gone_entries, "PayBillID"),
        _remove(store, S.REGISTRY, gone_entries, "PayBillID"),
        _remove(store, S.COMMENTS, unused, "PayBillCommentID"),
    ]
    for kind, table in S.FACT_TABLE_OF_KIND.items():
        key = S.FACT_KEY_OF_KIND[kind]
        report.append(_remove(store, S.SPECS[table], gone.where(F.col("_kind") == kind).select(F.col("_id").alias(key)), key))
    report.append(_remove(store, S.TIMECARDS, old.select(F.col("_purged_id").alias("TimecardID")), "TimecardID"))
    return store.spark.createDataFrame(report, "table_name string, removed bigint, kept bigint")


def _remove(store: MartStore, spec: S.TableSpec, keys: DataFrame, key: str) -> tuple[str, int, int]:
    """Rewrite a table without some keys; one that holds none of them stays as it is."""
    stored = store.read(spec.name)
    before = store.row_count(spec.name)
    if stored.join(keys, key, "left_semi").isEmpty():
        return spec.name, 0, before
    ranges = key if store.id_range(spec.name, key) is not None else None
    store.write(spec.name, stored.join(keys, key, "left_anti").select(*stored.columns), schema=stored.schema, cluster_by=spec.cluster_by, id_ranges=ranges)
    return spec.name, before - store.row_count(spec.name), store.row_count(spec.name)
