"""Contract violations of the current extract versions, listed before anything is written.

The current version of every timecard, payroll line and other payment (pay or bill side) is
mapped to its target table's columns and checked against the declared contract in one pass
per extract.  The loads refuse exactly these rows (they go to the quarantine).  Surrogate ids
resolved from dimensions are not part of this report, since they are looked up at load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.operators.contracts import quarantined, tag_violations
from paymart.operators.versions import current_versions
from paymart.plans import specs as S
from paymart.sources.extracts import Extracts

TIMECARD_COLUMNS = [
    "TimecardID", "BrandID", "FacilityID", "ClinicianID", "WorkWeekStartDate", "WorkWeekEndDate",
    "ContractID", "PayBillRecordTypeID", "MigrationFlag", "IsReportable",
]
PAYROLL_COLUMNS = [
    "PayrollDetailsID", "TimeCardID", "UnitID", "ExcludeFromPayBill", "AdjustedTimeCardID",
    "PayBillRecordTypeID", "IsContraRevenue", "MigrationFlag", "IsEarlyPay", "ShiftDate",
    "BronzeCreatedDate", "Quantity", "Lunch", "Rate", "Amount", "ProcessedDate",
    "ProcessedByUserID", "IsDeleted", "IsReportable", "TestFlag",
]
OTHER_COLUMNS = [
    "OtherPaymentID", "TimeCardID", "UnitID", "BillHold", "AdjustedTimeCardID",
    "PayBillRecordTypeID", "IsContraRevenue", "IsEarlyPay", "MigrationFlag", "ShiftDate",
    "BronzeCreatedDate", "Amount", "ProcessedDate", "ProcessedByUserID", "IsDeleted",
    "IsReportable", "TestFlag",
]


def contract_violations(ex: Extracts) -> DataFrame:
    """One row per (target table, source id, column, rule broken) with the offending value."""
    tc = current_versions(ex["timecards"], "TimecardID").select(*TIMECARD_COLUMNS)
    pdt = current_versions(ex["payroll_details"], "PayrollDetailsID").select(*PAYROLL_COLUMNS)
    op = (
        current_versions(ex["other_payments"], "OtherPaymentID")
        .where((F.col("IsPaySide") == F.lit(True)) | (F.col("IsBillSide") == F.lit(True)))
        .select(*OTHER_COLUMNS)
    )
    parts = [
        quarantined(tag_violations(tc, S.TIMECARDS, keys=["TimecardID"]), "Timecards", "TimecardID"),
        quarantined(tag_violations(pdt, S.PAYROLL_DETAILS), "PayrollDetails", "PayrollDetailsID"),
        quarantined(tag_violations(op, S.OTHER_PAYMENTS_PAY), "OtherPayments", "OtherPaymentID"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).drop("rule_no")
