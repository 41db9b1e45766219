"""Declared contracts of the thirteen mart tables and their seed rows.

A column is declared with its SQL type; the Spark type and the checks follow from it:

* ``TINYINT``        -> smallint, values 0..255
* ``INT``/``BIGINT`` -> int/bigint, values inside the 32/64-bit range
* ``BIT``            -> boolean (nullable, three states)
* ``DECIMAL(p,s)``   -> decimal(p,s), rounded half away from zero, at most p-s integer digits
* ``VARCHAR(n)`` and ``NVARCHAR(n)`` -> string of at most n characters
* ``BINARY(n)``      -> binary of exactly n bytes
* ``DATE``           -> date
* ``TIME(0)``        -> int, seconds since midnight
* ``DATETIME``/``DATETIME2(0)`` -> timestamp_ntz
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

from paymart.sources.store import declared_schema


@dataclass(frozen=True)
class Col:
    name: str
    declared: str
    required: bool = False
    key: bool = False
    identity: bool = False
    default: object = None  # a literal, or "now" for the load clock

    @property
    def spark_type(self) -> T.DataType:
        return spark_type(self.declared)

    @property
    def nullable(self) -> bool:
        return not (self.required or self.key)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    sort_keys: tuple[str, ...] = ()
    spread_by: tuple[str, ...] = ()  # spreads rows that are equal in all sort keys over files
    droppable: bool = True

    @property
    def key(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.columns if c.key)

    @property
    def cluster_by(self) -> tuple[str, ...]:
        return (*self.sort_keys, *self.spread_by)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def schema(self) -> T.StructType:
        return declared_schema(
            (c.name, c.spark_type, not c.nullable, c.declared) for c in self.columns
        )


_DEC = re.compile(r"DECIMAL\((\d+),(\d+)\)")
_LEN = re.compile(r"N?VARCHAR\((\d+)\)|BINARY\((\d+)\)")


def spark_type(declared: str) -> T.DataType:
    d = declared.upper()
    if d == "TINYINT":
        return T.ShortType()
    if d == "INT":
        return T.IntegerType()
    if d == "BIGINT":
        return T.LongType()
    if d == "BIT":
        return T.BooleanType()
    if d == "DATE":
        return T.DateType()
    if d == "TIME(0)":
        return T.IntegerType()
    if d in ("DATETIME", "DATETIME2(0)"):
        return T.TimestampNTZType()
    m = _DEC.fullmatch(d)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    if d.startswith(("VARCHAR", "NVARCHAR")):
        return T.StringType()
    if d.startswith("BINARY"):
        return T.BinaryType()
    raise ValueError(f"unknown declared type {declared}")


def max_length(declared: str) -> int | None:
    m = _LEN.fullmatch(declared.upper())
    if not m:
        return None
    return int(m.group(1) or m.group(2))


def decimal_shape(declared: str) -> tuple[int, int] | None:
    m = _DEC.fullmatch(declared.upper())
    return (int(m.group(1)), int(m.group(2))) if m else None


def _fact_payment_columns(kind: int) -> tuple[Col, ...]:
    return (
        Col("PayBillTypeID", "TINYINT", default=kind),
        Col("OtherPaymentID", "INT", key=True),
        Col("TimeCardID", "INT"),
        Col("PayBillLineTypeID", "TINYINT"),
        Col("UnitID", "INT"),
        Col("BillHold", "BIT"),
        Col("AdjustedTimeCardID", "INT"),
        Col("PayBillRecordTypeID", "TINYINT"),
        Col("IsContraRevenue", "BIT"),
        Col("IsEarlyPay", "BIT"),
        Col("MigrationFlag", "BIT"),
        Col("ShiftDate", "DATE"),
        Col("BronzeCreatedDate", "DATE"),
        Col("Amount", "DECIMAL(18,2)"),
        Col("PayBillStatusID", "TINYINT"),
        Col("ProcessedDate", "DATETIME"),
        Col("ProcessedByUserID", "NVARCHAR(450)"),
        Col("PayBillCommentID", "INT"),
        Col("IsDeleted", "BIT"),
        Col("IsReportable", "BIT"),
        Col("TestFlag", "BIT"),
        Col("ETL_CreatedDate", "DATETIME2(0)", default="now"),
        Col("ETL_ModifiedDate", "DATETIME2(0)", default="now"),
    )


TYPES = TableSpec(
    "Types",
    (
        Col("PayBillTypeID", "TINYINT", key=True),
        Col("PayBillType", "VARCHAR(50)"),
        Col("ETL_CreatedDate", "DATE", required=True, default="now"),
    ),
)

RECORD_TYPES = TableSpec(
    "RecordTypes",
    (
        Col("PayBillRecordTypeID", "INT", key=True),
        Col("PayBillRecordType", "VARCHAR(100)", required=True),
        Col("PayBillRecordTypeClass", "VARCHAR(50)", required=True),
        Col("IsPay", "BIT", required=True, default=False),
        Col("IsBill", "BIT", required=True, default=False),
        Col("IsIntercompany", "BIT", required=True, default=False),
    ),
)

STATUS_TYPES = TableSpec(
    "StatusTypes",
    (
        Col("PayBillStatusTypeID", "INT", key=True),
        Col("StatusType", "VARCHAR(20)"),
    ),
)

STATUSES = TableSpec(
    "Statuses",
    (
        Col("PayBillStatusID", "INT", key=True, identity=True),
        Col("PayBillSourceStatusID", "INT", required=True),
        Col("PayBillStatusTypeID", "INT", required=True),
        Col("StatusName", "VARCHAR(50)"),
    ),
)

LINE_ITEM_TYPES = TableSpec(
    "LineItemTypes",
    (
        Col("PayBillLineTypeID", "INT", key=True, identity=True),
        Col("PayBillLineTypeDescription", "VARCHAR(100)", required=True),
        Col("LineItemTypeID", "INT"),
        Col("IsLineItemType", "BIT"),
        Col("PaymentTypeID", "INT"),
        Col("BillCategory", "VARCHAR(50)"),
        Col("PayCategory", "VARCHAR(50)"),
        Col("DayforceXrefCode", "VARCHAR(20)"),
        Col("DayforceLocumsXrefCode", "VARCHAR(20)"),
        Col("PaymentTypeSortOrder", "INT"),
        Col("PaymentTypeIsTaxable", "BIT"),
        Col("PaymentTypeIsBillable", "BIT"),
        Col("PaymentTypeIsPayable", "BIT"),
        Col("ContractSubTypeId", "INT"),
        Col("ContractSubType", "VARCHAR(50)"),
        Col("ContractSubTypeCode", "VARCHAR(20)"),
        Col("ExternalPaymentTypeNameId", "INT"),
        Col("ExternalPaymentTypeName", "VARCHAR(50)"),
    ),
)

REGISTRY = TableSpec(
    "registry",
    (
        Col("PayBillID", "BIGINT", key=True, identity=True),
        Col("PayBillTypeID", "TINYINT", required=True),
        Col("PayrollSourceID", "BIGINT", required=True),
    ),
    unique=(("PayBillTypeID", "PayrollSourceID"),),
)

WORK_WEEKS = TableSpec(
    "WorkWeeks",
    (
        Col("PayrollWorkWeeksDatesID", "INT", key=True),
        Col("WorkWeekYear", "INT", required=True),
        Col("WorkWeekNumber", "INT", required=True),
        Col("WorkWeekFromDate", "DATE", required=True),
        Col("WorkWeekToDate", "DATE", required=True),
        Col("PayrollWorkWeekFromDate", "DATE", required=True),
        Col("PayrollWorkWeekToDate", "DATE", required=True),
        Col("PayrollProcessingDate", "DATE", required=True),
        Col("IsBiWeeklyRegular", "BIT", required=True),
    ),
    sort_keys=("WorkWeekFromDate", "WorkWeekToDate"),
)

TIMECARDS = TableSpec(
    "Timecards",
    (
        Col("TimecardID", "INT"),
        Col("BrandID", "INT"),
        Col("FacilityID", "INT"),
        Col("ClinicianID", "INT"),
        Col("WorkWeekStartDate", "DATE"),
        Col("WorkWeekEndDate", "DATE"),
        Col("PayrollWorkWeekDatesID", "INT"),
        Col("ContractID", "INT"),
        Col("PayBillStatusID", "INT"),
        Col("PayBillRecordTypeID", "TINYINT"),
        Col("MigrationFlag", "BIT"),
        Col("IsReportable", "BIT"),
        Col("ETL_CreatedDate", "DATETIME", default="now"),
        Col("ETL_ModifiedDate", "DATETIME", default="now"),
    ),
)

PAYROLL_DETAILS = TableSpec(
    "PayrollDetails",
    (
        Col("PayBillTypeID", "TINYINT", default=0),
        Col("PayrollDetailsID", "INT", key=True),
        Col("TimeCardID", "INT"),
        Col("PayBillLineTypeID", "INT"),
        Col("UnitID", "INT"),
        Col("ExcludeFromPayBill", "BIT"),
        Col("AdjustedTimeCardID", "INT"),
        Col("PayBillRecordTypeID", "TINYINT"),
        Col("IsContraRevenue", "BIT"),
        Col("MigrationFlag", "BIT"),
        Col("IsEarlyPay", "BIT"),
        Col("ShiftDate", "DATE"),
        Col("BronzeCreatedDate", "DATE"),
        Col("ShiftDateStartTime", "TIME(0)"),
        Col("ShiftDateEndTime", "TIME(0)"),
        Col("Quantity", "DECIMAL(18,2)"),
        Col("Lunch", "DECIMAL(18,2)"),
        Col("Rate", "DECIMAL(18,2)"),
        Col("Amount", "DECIMAL(18,2)"),
        Col("PayBillStatusID", "TINYINT"),
        Col("ProcessedDate", "DATETIME"),
        Col("ProcessedByUserID", "NVARCHAR(450)"),
        Col("PayBillCommentID", "INT"),
        Col("IsDeleted", "BIT"),
        Col("IsReportable", "BIT"),
        Col("TestFlag", "BIT"),
        Col("ETL_CreatedDate", "DATETIME2(0)", default="now"),
        Col("ETL_ModifiedDate", "DATETIME2(0)", default="now"),
    ),
    sort_keys=("TimeCardID", "PayBillRecordTypeID", "ProcessedDate"),
    spread_by=("PayrollDetailsID",),
)

OTHER_PAYMENTS_PAY = TableSpec(
    "OtherPayments_Pay",
    _fact_payment_columns(1),
    sort_keys=("OtherPaymentID", "PayBillRecordTypeID", "ProcessedDate"),
)

OTHER_PAYMENTS_BILL = TableSpec(
    "OtherPayments_Bill",
    _fact_payment_columns(2),
    sort_keys=("OtherPaymentID", "PayBillRecordTypeID", "ProcessedDate"),
)

COMMENTS = TableSpec(
    "Comments",
    (
        Col("PayBillCommentID", "INT", key=True, identity=True),
        Col("Comments", "VARCHAR(888)"),
        Col("Hashed_Comments", "BINARY(32)"),
    ),
    unique=(("Hashed_Comments",),),
)

PAY_DETAILS = TableSpec(
    "PayDetails",
    (
        Col("PayBillID", "INT", key=True),
        Col("PullWeekID", "INT"),
        Col("ETL_CreatedDate", "DATETIME2(0)", required=True, default="now"),
        Col("ETL_ModifiedDate", "DATETIME2(0)", required=True, default="now"),
    ),
    sort_keys=("PullWeekID",),
    spread_by=("PayBillID",),
    droppable=False,
)

# The thirteen tables in the order the provisioning script declares them.
MART_TABLES: tuple[TableSpec, ...] = (
    TYPES,
    RECORD_TYPES,
    STATUS_TYPES,
    STATUSES,
    LINE_ITEM_TYPES,
    REGISTRY,
    WORK_WEEKS,
    TIMECARDS,
    PAYROLL_DETAILS,
    OTHER_PAYMENTS_PAY,
    OTHER_PAYMENTS_BILL,
    COMMENTS,
    PAY_DETAILS,
)

SPECS = {s.name: s for s in MART_TABLES}

FACILITIES = "Facilities"

# Transaction kinds: (PayBillTypeID, PayBillType).
TRANSACTION_KINDS = [
    (0, "PayrollDetails"),
    (1, "OtherPayments Pay Side"),
    (2, "OtherPayments Bill Side"),
]

# Record types: (id, name, class, IsPay, IsBill, IsIntercompany).
RECORD_TYPE_ROWS = [
    (1, "Payroll", "TransactionType", True, False, False),
    (2, "Reverse Invoice", "TransactionType", True, False, False),
    (3, "Invoice", "TransactionType", False, True, False),
    (4, "Aya Payroll", "TimecardType", True, False, True),
    (5, "Lotus Billing", "TimecardType", False, True, True),
    (6, "Non-Intercompany", "TimecardType", True, True, False),
]

# Status domains: (PayBillStatusTypeID, StatusType).
STATUS_TYPE_ROWS = [
    (1, "TimeCard"),
    (2, "Expenses"),
    (3, "Invoice"),
    (4, "Reverse Invoice"),
    (5, "Manual"),
]

# Manual statuses of domain 5: (source status id, name).
MANUAL_STATUS_ROWS = [
    (0, "Unapproved"),
    (1, "Approved"),
    (2, "No Status"),
]

# Status domain numbers of the four source status lists.
DOMAIN_TIMECARD = 1
DOMAIN_EXPENSE = 2
DOMAIN_INVOICE = 3
DOMAIN_REVERSE_INVOICE = 4
DOMAIN_MANUAL = 5

# Transaction kinds used as PayBillTypeID in the facts and the registry.
KIND_PAYROLL = 0
KIND_OTHER_PAY = 1
KIND_OTHER_BILL = 2

FACT_TABLE_OF_KIND = {
    KIND_PAYROLL: "PayrollDetails",
    KIND_OTHER_PAY: "OtherPayments_Pay",
    KIND_OTHER_BILL: "OtherPayments_Bill",
}

FACT_KEY_OF_KIND = {
    KIND_PAYROLL: "PayrollDetailsID",
    KIND_OTHER_PAY: "OtherPaymentID",
    KIND_OTHER_BILL: "OtherPaymentID",
}
