"""Whole-mart properties on the smallest test folder."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from paymart.plans import mart as M
from paymart.plans import mart_reports as R
from paymart.sources.extracts import Extracts
from paymart.sources.store import MartStore

NOW = dt.datetime(2024, 7, 1, 6, 0, 0)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


class StoppingStore(MartStore):
    def mark_step(self, run, step):
        if step == "OtherPayments_Pay":
            raise InterruptedError(step)
        super().mark_step(run, step)


def _snapshot(store):
    out = {}
    for spec in M.S.MART_TABLES:
        df = store.read(spec.name)
        rows = [tuple(r) for r in df.select(*sorted(df.columns)).collect()]
        out[spec.name] = sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))
    return out


def test_refresh_is_repeatable_and_resumable(spark, folder, tmp_path):
    full = MartStore(spark, str(tmp_path / "full"))
    M.refresh_mart(spark, folder, full.root, NOW)
    first = _snapshot(full)
    # a second refresh with the same input and a later clock changes nothing, stamps included
    M.refresh_mart(spark, folder, full.root, dt.datetime(2024, 7, 2))
    assert _snapshot(full) == first

    # a refresh that stops after storing a table, but before noting it, resumes from there
    stopped = StoppingStore(spark, str(tmp_path / "stopped"))
    ex = Extracts(spark, folder)
    with pytest.raises(InterruptedError):
        M.refresh_mart_tables(stopped, ex, NOW)
    cut = M.REFRESH_STEPS.index("OtherPayments_Pay")
    resumed = M.refresh_mart_tables(MartStore(spark, stopped.root), ex, NOW)
    assert tuple(resumed) == M.REFRESH_STEPS[cut:]
    assert _snapshot(MartStore(spark, stopped.root)) == first
    # a finished run does not keep the next one from loading
    assert tuple(M.refresh_mart_tables(MartStore(spark, stopped.root), ex, NOW, ["Types", "WorkWeeks"])) == ("Types", "WorkWeeks")

    rec = {r.PayBillTypeID: r for r in R.registry_reconciliation(full).collect()}
    assert all(rec[k].unregistered == 0 and rec[k].orphaned == 0 for k in (0, 1, 2))
    audit = R.mart_key_audit(full).collect()
    assert all(r.null_keys == 0 and r.duplicate_keys == 0 for r in audit)
    assert R.comment_dictionary_audit(full).count() == 0

    pd = full.read("PayrollDetails")
    assert pd.where(F.col("ETL_CreatedDate") != F.lit("2024-07-01 06:00:00").cast("timestamp_ntz")).count() == 0
    assert pd.where(F.col("PayBillTypeID") != 0).count() == 0


def test_provision_twice_changes_nothing(spark, folder, tmp_path):
    store = MartStore(spark, str(tmp_path / "mart"))
    store.write("Facilities", spark.read.parquet(f"{folder}/facilities.parquet"))
    first = {r.table_name: tuple(r) for r in M.provision_mart(spark, folder, store.root, NOW).collect()}
    second = {r.table_name: tuple(r) for r in M.provision_mart(spark, folder, store.root, NOW).collect()}
    assert first == second
    assert first["Types"][1:] == (3, 3, False)
    assert first["Facilities"][2] == len(spark.read.parquet(f"{folder}/facilities.parquet").columns) + 1


def test_key_audit_counts_null_and_repeated_keys(spark, tmp_path):
    store = MartStore(spark, str(tmp_path / "mart"))
    M.create_mart_tables(store)
    types = M.S.TYPES
    # key 1 twice, key 2 once, a null key twice
    rows = [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")]
    df = spark.createDataFrame(rows, "PayBillTypeID smallint, PayBillType string").withColumn(
        "ETL_CreatedDate", F.lit("2024-07-01").cast("date")
    )
    store.write(types.name, df, schema=types.schema)
    registry = M.S.REGISTRY
    reg = spark.createDataFrame(
        [(1, 0, 10), (2, 0, 10), (3, 1, 10), (4, 1, 11)], "PayBillID long, PayBillTypeID smallint, PayrollSourceID long"
    )
    store.write(registry.name, reg.select(*registry.names), schema=registry.schema)
    got = {r.constraint_name: (r.row_count, r.null_keys, r.duplicate_keys) for r in R.mart_key_audit(store).collect()}
    assert got["Types.pk"] == (5, 2, 1)
    assert got["registry.pk"] == (4, 0, 0)
    assert got["registry.unique"] == (4, 0, 1)
    assert got["Statuses.pk"] == (0, 0, 0)


def test_refresh_does_not_depend_on_partition_count(spark, folder, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    snaps = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            store = MartStore(spark, str(tmp_path / f"p{n}"))
            M.refresh_mart(spark, folder, store.root, NOW)
            snaps.append(_snapshot(store))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert snaps[0] == snaps[1]
