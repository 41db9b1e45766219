"""The IsNovaPay flag of facilities, from the periods in which they are enrolled."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.plans import specs as S
from paymart.plans.mart import NOVA_PAY, add_nova_pay_column
from paymart.sources.extracts import Extracts
from paymart.sources.store import MartStore

FAR = "9999-12-31"


def enrolled_periods(enrollments: DataFrame) -> DataFrame:
    """(FacilityID, enrolled_from, enrolled_to): enrolments that overlap or follow on joined to one period.

    Both days are included; a period without an end stays open (null).  Enrolments that end before
    they start, or name no facility, count for nothing.
    """
    last = F.coalesce("EnrolledTo", F.lit(FAR).cast("date"))
    valid = enrollments.select("FacilityID", F.col("EnrolledFrom").alias("first"), last.alias("last")).where("FacilityID is not null and first <= last")
    order = Window.partitionBy("FacilityID").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    # nothing follows an open period, and its end has no next day
    opens = F.coalesce((before < FAR) & (F.datediff("first", before) > 1), before.isNull())
    runs = valid.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = runs.groupBy("FacilityID", "run").agg(F.min("first").alias("enrolled_from"), F.max("last").alias("last"))
    return joined.select("FacilityID", "enrolled_from", F.when(F.col("last") < FAR, F.col("last")).alias("enrolled_to"))


def populate_nova_pay_flag(store: MartStore, ex: Extracts, as_of: _dt.date) -> DataFrame:
    """Set IsNovaPay on every facility: true if it is enrolled on ``as_of``, else false."""
    facilities = add_nova_pay_column(store)
    periods = enrolled_periods(ex["nova_pay_enrollments"])
    day = F.lit(as_of)
    enrolled = periods.where((F.col("enrolled_from") <= day) & (F.col("enrolled_to").isNull() | (F.col("enrolled_to") >= day)))
    ids = enrolled.select(F.col("FacilityID").alias("_id")).distinct()
    flagged = facilities.join(ids, facilities["FacilityID"] == ids["_id"], "left").withColumn("_new", F.col("_id").isNotNull())
    if not flagged.where(~F.col("_new").eqNullSafe(F.col(NOVA_PAY))).isEmpty():
        store.write(S.FACILITIES, flagged.withColumn(NOVA_PAY, F.col("_new")).select(*facilities.columns), schema=facilities.schema)
    return store.read(S.FACILITIES)
