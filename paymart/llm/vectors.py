"""Vectors in Arrow batches: read as matrices, checked, and streamed group by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimensions(rows: DataFrame, vector: str) -> int:
    """The length of the longest vector; 0 without vectors."""
    return max(0, rows.agg(F.max(F.size(vector))).first()[0] or 0)


def matrix(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A matrix of doubles with one row per vector, and which vectors are whole.

    Shorter vectors are filled up with zeros.  A vector that is null or holds a null or
    non-finite component is not whole; its row is all zeros.
    """
    known = vectors.is_valid().to_numpy(zero_copy_only=False)
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    found = np.zeros((len(vectors), width))
    found[np.arange(width) < lengths[:, None]] = values
    whole = known & np.isfinite(found).all(axis=1)
    found[~whole] = 0
    return found, whole


def packed(values: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    rows = np.ascontiguousarray(values)
    width = rows.shape[1] * rows.dtype.itemsize
    ends = np.arange(len(rows) + 1, dtype=np.int64) * width
    return pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)]).cast(pa.binary())


def unpacked(column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """The matrix of a column of equally long binary values."""
    if not len(column):
        return np.zeros((0, 0), dtype)
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Join batches sorted by ``key`` into tables that never cut a group of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if (keys != keys[-1]).any() else 0
        if last or held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def bounds(keys: np.ndarray) -> np.ndarray:
    """Where the groups of a sorted key begin, and where the last one ends."""
    return np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
