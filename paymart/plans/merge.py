"""Store the changes of a keyed table, rewriting only the id ranges that hold them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.operators.upsert import CHANGE, CHANGE_KINDS
from paymart.operators.versions import BLOCK, with_block
from paymart.sources.store import MartStore


def change_metrics() -> dict:
    """Per-kind counts of an upsert's change column, observed while its result is written."""
    return {kind: F.count_if(F.col(CHANGE) == F.lit(kind)) for kind in CHANGE_KINDS}


def observed_changes(store: MartStore, table: str) -> dict:
    return {k: int(v) for k, v in store.last_metrics(table).items() if k in CHANGE_KINDS and v}


def changes_table(table: str) -> str:
    return f"_changes_{table}"


def store_changes(
    store: MartStore, table: str, changes: DataFrame, key: str, schema: T.StructType, cluster_by: Sequence[str] = ()
) -> tuple[dict, int]:
    """Write inserted and updated rows; returns their counts by kind and the rows physically written.

    The changes are stored first, since they derive from the very table they go to.  Only ranges
    of ids that hold a change are then written again, with the unchanged rows beside it; without
    changes nothing is.  If every range holds one, the table is replaced whole, which needs no copy
    stored aside.  A stopped call can be repeated.  An empty table takes the changes directly.
    """
    if not store.row_count(table):
        store.write(table, changes, schema=schema, cluster_by=cluster_by, metrics=change_metrics(), id_ranges=key)
        return observed_changes(store, table), store.row_count(table)
    name = changes_table(table)
    staged = store.write(name, changes, metrics=change_metrics())
    counts = observed_changes(store, name)
    if not counts:
        return counts, 0
    rows = staged.select(*schema.names)
    place = store.id_range(table, key)
    if place is None:
        whole = store.read(table).join(staged.select(key), key, "left_anti").unionByName(rows)
        store.write(table, whole, schema=schema, cluster_by=cluster_by, id_ranges=key)
        return counts, store.row_count(table)
    # as many ranges at most as the span of ids holds
    touched = [r[0] for r in staged.select(place).distinct().collect()]
    merged = replaced_rows(store.read_ranges(table, touched), rows, key)
    if store.covered_by(table, touched):
        store.write(table, merged, schema=schema, cluster_by=cluster_by, id_ranges=key, in_place=True, keep_ranges=True)
        return counts, store.row_count(table)
    return counts, store.replace_ranges(table, merged, key, schema, cluster_by)


def replaced_rows(stored: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """``changed`` and the ``stored`` rows of all other keys, dealt out once by blocks of ids.

    A join would deal them out by single ids, and storing them by ranges of ids would do so again.
    """
    both = stored.withColumn("_pm_new", F.lit(False)).unionByName(changed.withColumn("_pm_new", F.lit(True)))
    both = with_block(both, key).repartition(BLOCK)
    replaced = F.max("_pm_new").over(Window.partitionBy(BLOCK, key))
    return both.withColumn("_pm_replaced", replaced).where(F.col("_pm_new") == F.col("_pm_replaced")).select(*stored.columns)
