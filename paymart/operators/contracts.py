"""Table contracts as DataFrame checks.

The mart's declarations (types, ranges, lengths, required columns, keys) are enforced here,
in one pass over the rows: each row gets the list of rules it breaks, rows with none are
converted to the declared types, and the others are set aside with their reasons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.functions.numeric import INT_MAX, INT_MIN, TINYINT_MAX, TINYINT_MIN, outside
from paymart.plans.specs import TableSpec, decimal_shape, max_length

VIOLATIONS = "_pm_violations"

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("target_table", T.StringType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("rule_no", T.IntegerType()),
    ]
)


class ContractViolation(ValueError):
    """A whole load rejected because some row breaks the table contract."""


def _violation(name: str, reason: str, cond: Column, value: Column | None) -> Column:
    val = F.lit(None).cast("string") if value is None else value.cast("string")
    return F.when(
        cond,
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(reason).alias("reason"),
            val.alias("value"),
        ),
    )


def rule_checks(spec: TableSpec, columns: Sequence[str], keys: Sequence[str] = ()) -> list[Column]:
    """One nullable violation struct per rule of every spec column present in ``columns``."""
    present = set(columns)
    keyset = set(spec.key) | set(keys)
    checks: list[Column] = []
    for col in spec.columns:
        if col.name not in present:
            continue
        c = F.col(col.name)
        d = col.declared.upper()
        if col.name in keyset or col.required:
            checks.append(_violation(col.name, "not_null", c.isNull(), None))
        if d == "TINYINT":
            checks.append(_violation(col.name, "out_of_range", outside(c, TINYINT_MIN, TINYINT_MAX), c))
        elif d == "INT":
            checks.append(_violation(col.name, "out_of_range", outside(c, INT_MIN, INT_MAX), c))
        elif decimal_shape(d):
            p, s = decimal_shape(d)
            limit = F.lit(10 ** (p - s)).cast(f"decimal({p - s + 1},0)")
            checks.append(_violation(col.name, "overflow", F.abs(F.round(c, s)) >= limit, c))
        elif d.startswith("BINARY"):
            n = max_length(d)
            checks.append(_violation(col.name, "bad_length", F.length(c) != F.lit(n), F.hex(c)))
        elif max_length(d) is not None:
            n = max_length(d)
            checks.append(_violation(col.name, "too_long", F.char_length(c) > F.lit(n), c))
    return checks


def tag_violations(df: DataFrame, spec: TableSpec, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``_pm_violations``: an array of (column_name, reason, value), empty when clean."""
    checks = rule_checks(spec, df.columns, keys)
    if not checks:
        return df.withColumn(VIOLATIONS, F.array().cast("array<struct<column_name:string,reason:string,value:string>>"))
    return df.withColumn(VIOLATIONS, F.filter(F.array(*checks), lambda v: v.isNotNull()))


def accepted(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.size(VIOLATIONS) == 0).drop(VIOLATIONS)


def quarantined(tagged: DataFrame, table: str, source_id: str | Column) -> DataFrame:
    """Explode the violations of rejected rows into the quarantine layout.

    ``rule_no`` numbers the rules that one row breaks from 1, so the rows with 1 count the
    rejected rows.
    """
    sid = F.col(source_id) if isinstance(source_id, str) else source_id
    return (
        tagged.where(F.size(VIOLATIONS) > 0)
        .select(sid.cast("bigint").alias("source_id"), F.posexplode(VIOLATIONS).alias("n", "v"))
        .select(
            F.lit(table).alias("target_table"),
            "source_id",
            F.col("v.column_name").alias("column_name"),
            F.col("v.reason").alias("reason"),
            F.col("v.value").alias("value"),
            (F.col("n") + 1).alias("rule_no"),
        )
    )


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert spec columns to their declared types: decimals rounded half away from zero.

    ``try_cast`` keeps rows that are about to be quarantined from failing the whole job
    under ANSI mode; accepted rows are inside every range, so nothing is lost for them.
    """
    out = []
    for col in spec.columns:
        if col.name not in df.columns:
            continue
        c = F.col(col.name)
        shape = decimal_shape(col.declared)
        if shape:
            c = F.round(c, shape[1])
        out.append(c.try_cast(col.spark_type).alias(col.name))
    extra = [F.col(c) for c in df.columns if c not in set(spec.names)]
    return df.select(*out, *extra)


def reject_if_any(tagged: DataFrame, table: str) -> None:
    """Raise when any row breaks the contract: a whole-load rejection."""
    bad = tagged.where(F.size(VIOLATIONS) > 0).select(VIOLATIONS).limit(1).collect()
    if bad:
        v = bad[0][VIOLATIONS][0]
        raise ContractViolation(
            f"load of {table} rejected: column {v['column_name']} breaks rule {v['reason']} "
            f"(value {v['value']!r})"
        )


def with_defaults(df: DataFrame, spec: TableSpec, now: Column) -> DataFrame:
    """Add the columns that ``df`` omits and that declare a default; explicit nulls stay null."""
    omitted = [c for c in spec.columns if c.default is not None and c.name not in df.columns]
    return df.withColumns({c.name: now if c.default == "now" else F.lit(c.default) for c in omitted})
