"""Jobs compared with the reference SQL kept beside them, over the smallest test folder and
over a copy of it with odd rows (nulls, repeated rows, repeated keys)."""

import decimal
import os

import duckdb
import pytest

from paymart import jobs
from paymart.plans.dimensions import ConflictingSourceRows
from paymart.plans.oracles import oracle_queries

TABLES = [
    "timecard_statuses", "expense_statuses", "invoice_statuses", "reverse_invoice_statuses",
    "payroll_work_week_dates", "line_item_types", "facilities", "timecards", "payroll_details",
    "other_payments", "payroll_shifts",
]

SQL = oracle_queries()

# Jobs over a dimension whose natural key carries two different rows must fail instead.
FAIL_ON_CONFLICT = {
    "resolve_status_ids", "resolve_line_type_ids", "refresh_statuses", "refresh_line_item_types",
    "register_transactions", "truncate_reload_registry",
}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _connect(folder):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.fixture(scope="module")
def con(folder):
    return _connect(folder)


def _compare(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    rel = con.execute(SQL[name])
    assert [d[0] for d in rel.description] == df.columns
    want = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)
    assert got == want


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, folder, con, name):
    _compare(spark, folder, con, name)


@pytest.fixture(scope="module")
def odd_folder(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.fixture(scope="module")
def odd_con(odd_folder):
    return _connect(odd_folder)


@pytest.mark.parametrize("name", sorted(set(SQL) - FAIL_ON_CONFLICT))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_folder, odd_con, name):
    _compare(spark, odd_folder, odd_con, name)


@pytest.mark.parametrize("name", sorted(FAIL_ON_CONFLICT))
def test_job_fails_on_conflicting_source_rows(spark, odd_folder, name):
    with pytest.raises(ConflictingSourceRows):
        getattr(jobs, name)(spark, odd_folder).collect()
