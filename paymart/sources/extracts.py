"""Raw extracts: declared schemas, strict reads and a schema report.

The extracts are bronze copies of the source systems: versions, replays, nulls and sentinels
are kept.  Each is one Parquet dataset named after the table.  Reads always apply the
declared schema (nothing is inferred from the data), and a dataset with any part file whose
schema differs from the declaration is refused before any load touches it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(19,4)": T.DecimalType(19, 4),
}


def _schema(spec: str) -> T.StructType:
    """Build a StructType from 'name type, ...' text (all columns nullable)."""
    fields = []
    for part in spec.split(", "):
        name, dtype = part.strip().split(" ")
        fields.append(T.StructField(name, _TYPES[dtype], True))
    return T.StructType(fields)


# Declared column names and types of the raw extracts.
EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "timecard_statuses": _schema("ID bigint, StatusName string, Active boolean"),
    "expense_statuses": _schema("ExpenseStatusId bigint, Name string"),
    "invoice_statuses": _schema("ID bigint, Name string"),
    "reverse_invoice_statuses": _schema("ID bigint, Name string"),
    "payroll_work_week_dates": _schema(
        "Id bigint, Year int, WorkWeekNumber int, FromDateTime timestamp_ntz, "
        "ToDateTime timestamp_ntz, IsBiWeeklyRegular boolean"
    ),
    "line_item_types": _schema(
        "PayBillLineTypeDescription string, LineItemTypeID bigint, IsLineItemType boolean, "
        "PaymentTypeID bigint, BillCategory string, PayCategory string, DayforceXrefCode string, "
        "DayforceLocumsXrefCode string, PaymentTypeSortOrder int, PaymentTypeIsTaxable boolean, "
        "PaymentTypeIsBillable boolean, PaymentTypeIsPayable boolean, ContractSubTypeId int, "
        "ContractSubType string, ContractSubTypeCode string, ExternalPaymentTypeNameId int, "
        "ExternalPaymentTypeName string"
    ),
    "facilities": _schema(
        "FacilityID bigint, FacilityName string, StateCode string, BrandID int, "
        "IsActive boolean, ETL_CreatedDate timestamp_ntz"
    ),
    "timecards": _schema(
        "TimecardID bigint, BrandID int, FacilityID bigint, ClinicianID bigint, "
        "WorkWeekStartDate date, WorkWeekEndDate date, ContractID bigint, StatusID bigint, "
        "PayBillRecordTypeID int, MigrationFlag boolean, IsReportable boolean, "
        "BronzeCreatedDate date, SourceModifiedDate timestamp_ntz"
    ),
    "payroll_details": _schema(
        "PayrollDetailsID bigint, TimeCardID bigint, LineItemTypeID bigint, UnitID bigint, "
        "ExcludeFromPayBill boolean, AdjustedTimeCardID bigint, PayBillRecordTypeID int, "
        "IsContraRevenue boolean, MigrationFlag boolean, IsEarlyPay boolean, ShiftDate date, "
        "ShiftStartDateTime timestamp_ntz, ShiftEndDateTime timestamp_ntz, "
        "Quantity decimal(19,4), Lunch decimal(19,4), Rate decimal(19,4), Amount decimal(19,4), "
        "StatusTypeID int, StatusID bigint, ProcessedDate timestamp_ntz, "
        "ProcessedByUserID string, Comments string, IsDeleted boolean, IsReportable boolean, "
        "TestFlag boolean, BronzeCreatedDate date, SourceModifiedDate timestamp_ntz"
    ),
    "other_payments": _schema(
        "OtherPaymentID bigint, TimeCardID bigint, PaymentTypeID bigint, UnitID bigint, "
        "BillHold boolean, AdjustedTimeCardID bigint, PayBillRecordTypeID int, "
        "IsContraRevenue boolean, IsEarlyPay boolean, MigrationFlag boolean, ShiftDate date, "
        "Amount decimal(19,4), IsPaySide boolean, IsBillSide boolean, StatusTypeID int, "
        "StatusID bigint, ProcessedDate timestamp_ntz, ProcessedByUserID string, "
        "Comments string, IsDeleted boolean, IsReportable boolean, TestFlag boolean, "
        "BronzeCreatedDate date, SourceModifiedDate timestamp_ntz"
    ),
}

#: Extracts that feed the mart tables.
EXTRACT_NAMES = tuple(EXTRACT_SCHEMAS)

# Further tables of the payroll system, read by single jobs.
EXTRACT_SCHEMAS |= {
    "payroll_shifts": _schema(
        "ShiftLineID bigint, TimeCardID bigint, ClockIn timestamp_ntz, ClockOut timestamp_ntz, "
        "LunchMinutes int, Rate decimal(19,4), IsVoid boolean, TestFlag boolean"
    ),
    "nova_pay_enrollments": _schema("EnrollmentID bigint, FacilityID bigint, EnrolledFrom date, EnrolledTo date"),
}

# Source id column of each versioned extract.
VERSIONED_ID = {
    "timecards": "TimecardID",
    "payroll_details": "PayrollDetailsID",
    "other_payments": "OtherPaymentID",
}


class ExtractSchemaError(ValueError):
    """A raw extract whose columns or types differ from its declaration."""


def extract_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def schema_matches(actual: T.StructType, declared: T.StructType) -> bool:
    """True when every declared column is present with its type and no other column exists.

    Column names compare without regard to case; nullability is not part of the contract.
    """
    want = {f.name.lower(): f.dataType for f in declared.fields}
    have = {}
    for f in actual.fields:
        key = f.name.lower()
        if key in have:
            return False
        have[key] = f.dataType
    return want == have


def _layout(file: str) -> str:
    """The columns and types in a Parquet file's footer.

    In a store that only Spark can open, the file's own name stands for them.
    """
    try:
        store, path = FileSystem.from_uri(re.sub("^file:/+", "file:///", file))
    except (pa.ArrowException, OSError):
        return file
    return pq.read_schema(path, filesystem=store).to_string(show_field_metadata=False, show_schema_metadata=False)


def file_schemas(spark: SparkSession, folder: str, name: str) -> list[T.StructType]:
    """The different schemas in the footers of the extract's part files (no data is scanned).

    Tasks read the footers; Spark then opens one file of each layout they found.
    """
    whole = spark.read.parquet(extract_path(folder, name))
    files = whole.inputFiles()
    if len(files) < 2:
        return [whole.schema]

    def layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_layout(file) for file in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["file", "layout"])

    listed = spark.createDataFrame([(file,) for file in files], "file string")
    examples = listed.mapInArrow(layouts, "file string, layout string").groupBy("layout").agg(F.min("file").alias("file"))
    return [spark.read.parquet(unquote(row.file)).schema for row in examples.orderBy("file").collect()]


def read_extract(spark: SparkSession, folder: str, name: str, check: bool = True) -> DataFrame:
    """Read one extract with its declared schema, refusing it when its files disagree."""
    declared = EXTRACT_SCHEMAS[name]
    if check:
        for actual in file_schemas(spark, folder, name):
            if not schema_matches(actual, declared):
                raise ExtractSchemaError(
                    f"extract {name} has a file with schema {actual.simpleString()}, "
                    f"declared {declared.simpleString()}"
                )
    return spark.read.schema(declared).parquet(extract_path(folder, name))


class Extracts:
    """The folder of raw extracts, read lazily and checked once per table.

    With ``landed_by`` the versioned extracts (timecards, payroll details, other payments)
    show only rows whose BronzeCreatedDate is on or before that date: the state of the
    sources as a load on that day saw them.
    """

    def __init__(self, spark: SparkSession, folder: str, check: bool = True, landed_by=None):
        self.spark = spark
        self.folder = folder
        self.check = check
        self.landed_by = landed_by
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = read_extract(self.spark, self.folder, name, self.check)
            if self.landed_by is not None and name in VERSIONED_ID:
                df = df.where(F.col("BronzeCreatedDate") <= F.lit(str(self.landed_by)).cast("date"))
            self._cache[name] = df
        return self._cache[name]

    def fingerprint(self) -> str:
        """A short text that changes when files of the extracts are added, removed or replaced."""
        context = self.spark.sparkContext
        seen = [str(self.landed_by)]
        for name in EXTRACT_NAMES:
            path = context._jvm.org.apache.hadoop.fs.Path(extract_path(self.folder, name))
            store = path.getFileSystem(context._jsc.hadoopConfiguration())
            if store.exists(path):
                held, changed = store.getContentSummary(path), store.getFileStatus(path).getModificationTime()
                seen.append(f"{name} {held.getLength()} {held.getFileCount()} {changed}")
        return hashlib.sha256("\n".join(seen).encode()).hexdigest()[:12]


def extract_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per extract: row_count, column_count and schema_ok.

    A table whose schema is not ok is counted from its own files and must not be loaded.
    """
    parts = []
    for name in EXTRACT_NAMES:
        found = file_schemas(spark, folder, name)
        ok = all(schema_matches(actual, EXTRACT_SCHEMAS[name]) for actual in found)
        df = spark.read.parquet(extract_path(folder, name))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint"),
                F.lit(len(found[0].fields)).cast("int").alias("column_count"),
                F.lit(ok).alias("schema_ok"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
