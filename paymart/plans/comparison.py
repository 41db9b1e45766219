"""Compare the fact tables and timecards of two marts, whatever surrogate ids each handed out."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.plans import specs as S
from paymart.plans.facts import STAMPS
from paymart.sources.store import MartStore

COMPARED = {"Timecards": "TimecardID", "PayrollDetails": "PayrollDetailsID", "OtherPayments_Pay": "OtherPaymentID", "OtherPayments_Bill": "OtherPaymentID"}
#: What each surrogate id names: its table and the natural key there.
NAMED = {
    "PayBillStatusID": ("Statuses", ("PayBillStatusTypeID", "PayBillSourceStatusID")),
    "PayBillLineTypeID": ("LineItemTypes", ("LineItemTypeID", "PaymentTypeID")),
    "PayBillCommentID": ("Comments", ("Comments",)),
}


def _joined(left: MartStore, right: MartStore, table: str, columns: Sequence[str], how: str) -> DataFrame:
    """Rows of both marts side by side: keys ``_a`` and ``_b``, values ``a`` and ``b``."""
    sides = [
        store.read(table).select(F.col(COMPARED[table]).alias(f"_{side}"), F.struct(*columns).alias(side))
        for store, side in ((left, "a"), (right, "b"))
    ]
    return sides[0].join(sides[1], F.col("_a") == F.col("_b"), how)


def _names(store: MartStore, side: str) -> DataFrame:
    """What each surrogate id of a mart names."""
    parts = []
    for column, (dimension, natural) in NAMED.items():
        name = F.to_json(F.struct(*natural), {"ignoreNullFields": "false"})
        parts.append(store.read(dimension).select(F.lit(column).alias("column_name"), F.col(column).cast("bigint").alias(side), F.sha2(name, 256).alias(f"{side}_name")))
    return reduce(DataFrame.unionByName, parts)


def _renamed(left: MartStore, right: MartStore) -> DataFrame:
    """Per table and id column, how many rows of both marts hold ids that name different things.

    Equal pairs of ids are counted first and looked up once, so no line travels to a dictionary.
    An id that names nothing in its mart differs from a null one and keeps its value.
    """
    parts = []
    for table in COMPARED:
        columns = [c for c in S.SPECS[table].names if c in NAMED]
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), *[F.col(f"{s}.{c}").cast("bigint").alias(s) for s in "ab"]) for c in columns])
        found = _joined(left, right, table, columns, "inner").select(F.lit(table).alias("table_name"), F.inline(pairs))
        parts.append(found.groupBy("table_name", "column_name", "a", "b").agg(F.count(F.lit(1)).alias("n")))
    named = reduce(DataFrame.unionByName, parts)
    for store, side in ((left, "a"), (right, "b")):
        named = named.join(_names(store, side), ["column_name", side], "left")
    same = F.col("a_name").eqNullSafe(F.col("b_name")) & (F.col("a_name").isNotNull() | F.col("a").eqNullSafe(F.col("b")))
    return named.where(~same).groupBy("table_name", "column_name").agg(F.sum("n").alias("renamed"))


def compare_marts(left: MartStore, right: MartStore) -> DataFrame:
    """Per column: rows found in one mart only, rows in both, and rows whose values differ.

    Neither mart is changed.  Null equals null.
    """
    parts = []
    for table, key in COMPARED.items():
        columns = [c for c in S.SPECS[table].names if c not in (key, *STAMPS)]
        values = [c for c in columns if c not in NAMED]
        both = F.col("_a").isNotNull() & F.col("_b").isNotNull()
        differs = {c: both & ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) if c in values else F.lit(False) for c in columns}
        counted = _joined(left, right, table, values, "full_outer").agg(
            F.count_if(F.col("_b").isNull()).alias("only_left"), F.count_if(F.col("_a").isNull()).alias("only_right"), F.count_if(both).alias("matched"),
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.count_if(differs[c]).alias("different")) for c in columns]).alias("columns"),
        )
        parts.append(counted.select(F.lit(table).alias("table_name"), "only_left", "only_right", "matched", F.inline("columns")))
    report = reduce(DataFrame.unionByName, parts).join(_renamed(left, right), ["table_name", "column_name"], "left")
    different = F.col("different") + F.coalesce("renamed", F.lit(0))
    return report.select("table_name", "column_name", "only_left", "only_right", "matched", different.alias("different"))
