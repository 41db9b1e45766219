"""Keyed upsert of a new batch into a stored table, with load stamps.

Stored keys absent from the batch stay as they are; new keys are inserted with both stamps
set to the load time; a stored key whose data columns changed (compared null-safely) takes
the new values, keeps its created stamp and moves its modified stamp; an unchanged key keeps
its row, stamps included.  So an upsert with unchanged input changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHANGE = "_pm_change"
INSERTED, UPDATED, UNCHANGED, KEPT = "inserted", "updated", "unchanged", "kept"
CHANGE_KINDS = (INSERTED, UPDATED, UNCHANGED, KEPT)
#: Columns from which on stored values are compared by one digest: it is shorter than so many of them.
MANY_COLUMNS = 8


def values_digest(columns: Sequence[str], types: T.StructType) -> Column:
    """SHA-256 over the values of some columns, each converted to its type in ``types``; equal for equal values."""
    texts = [F.col(c).cast(types[c].dataType).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def keyed_upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    data_cols: Sequence[str],
    now: Column,
    created: str | None = "ETL_CreatedDate",
    modified: str | None = "ETL_ModifiedDate",
    keep_cols: Sequence[str] = (),
    batch_join_cols: Sequence[str] | None = None,
    only_changes: bool = False,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``keys``; adds ``_pm_change`` per output row.

    ``keep_cols`` are target columns that stored rows keep (surrogate ids); for new keys they
    come from the batch.  Keys are compared null-safely.  A key that the batch holds twice fails
    the job that reads the result.

    ``batch_join_cols`` names batch columns holding the same keys as they were before a type
    conversion (non-null, one per key).  The join then compares them with plain equality to the
    target keys cast to their type, so a batch that is already hash-partitioned on those
    columns (as the current-version window leaves it) joins without being shuffled again.

    With ``only_changes`` the result holds inserted and updated rows alone.  Their values come from the
    batch, so stored rows with many columns are shuffled with a digest of their values instead.
    ``dealt_by`` names batch columns that follow from the key and by which the batch is already partitioned.
    """
    compared = list(data_cols)
    if only_changes and len(compared) >= MANY_COLUMNS:
        digest, compared = values_digest(data_cols, target.schema), ["_pm_digest"]
        target, batch = target.withColumn("_pm_digest", digest), batch.withColumn("_pm_digest", digest)
    t = target.select(
        *[F.col(k).alias(f"_t_{k}") for k in keys],
        *[F.col(c).alias(f"_t_{c}") for c in [*compared, *keep_cols]],
        *([F.col(created).alias("_t_created")] if created else []),
        *([F.col(modified).alias("_t_modified")] if modified else []),
        F.lit(True).alias("_t_present"),
    )
    joined_on = [F.col(k) for k in batch_join_cols or keys]
    repeat = F.row_number().over(Window.partitionBy(*dealt_by, *joined_on).orderBy(*joined_on))
    b = batch.select(
        *[F.col(k).alias(f"_b_{k}") for k in keys],
        *[F.col(c).alias(f"_b_{c}") for c in dict.fromkeys([*data_cols, *compared])],
        *[F.col(c).alias(f"_b_{c}") for c in keep_cols if c in batch.columns],
        *[F.col(c).alias(f"_bj_{i}") for i, c in enumerate(batch_join_cols or ())],
        F.when(repeat == 1, F.lit(True)).otherwise(F.raise_error("the batch of an upsert holds a key twice")).alias("_b_present"),
    )
    cond = None
    for i, k in enumerate(keys):
        if batch_join_cols:
            raw_type = batch.schema[batch_join_cols[i]].dataType
            term = F.col(f"_t_{k}").cast(raw_type) == F.col(f"_bj_{i}")
        else:
            term = F.col(f"_t_{k}").eqNullSafe(F.col(f"_b_{k}"))
        cond = term if cond is None else cond & term
    j = t.join(b, cond, "right_outer" if only_changes else "full_outer")
    in_t = F.coalesce(F.col("_t_present"), F.lit(False))
    in_b = F.coalesce(F.col("_b_present"), F.lit(False))
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"_t_{c}").eqNullSafe(F.col(f"_b_{c}"))
    change = (
        F.when(in_t & in_b & same, F.lit(UNCHANGED))
        .when(in_t & in_b, F.lit(UPDATED))
        .when(in_b, F.lit(INSERTED))
        .otherwise(F.lit(KEPT))
    )
    out = [F.when(in_b, F.col(f"_b_{k}")).otherwise(F.col(f"_t_{k}")).alias(k) for k in keys]
    if only_changes:
        out += [F.col(f"_b_{c}").alias(c) for c in data_cols]
    else:
        out += [F.when(in_b, F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in data_cols]
    for c in keep_cols:
        new_val = F.col(f"_b_{c}") if c in batch.columns else F.lit(None)
        out.append(F.when(in_t, F.col(f"_t_{c}")).otherwise(new_val).alias(c))
    if created:
        out.append(F.when(in_t, F.col("_t_created")).otherwise(now).alias(created))
    if modified:
        out.append(
            F.when(in_t & in_b & ~same, now).when(in_t, F.col("_t_modified")).otherwise(now).alias(modified)
        )
    out.append(change.alias(CHANGE))
    merged = j.select(*out)
    return merged.where(F.col(CHANGE).isin(INSERTED, UPDATED)) if only_changes else merged
