"""Build small extract folders from rows written in a test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from paymart.sources.extracts import EXTRACT_SCHEMAS

NOW = dt.datetime(2024, 7, 1, 6, 0, 0)


def write_extracts(spark: SparkSession, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table (rows in declared column order) as <folder>/<name>.parquet.

    Tables not given are written empty, so every extract exists.
    """
    for name, schema in EXTRACT_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def extract_row(table: str, **values) -> tuple:
    """One row of an extract from some of its columns; the others are null."""
    names = EXTRACT_SCHEMAS[table].names
    assert set(values) <= set(names)
    return tuple(values.get(n) for n in names)


def sorted_rows(df, *cols):
    rows = df.select(*cols).collect() if cols else df.collect()
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))
