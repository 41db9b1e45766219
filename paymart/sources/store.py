"""The mart store: one folder per table, replaced whole or by ranges of ids.

Plain Parquet has no transactions, so a table here is a folder of numbered versions::

    <mart>/<Table>/v000001/part-*.parquet + _SUCCESS
    <mart>/<Table>/v000002/ids_by_1000000=20/part-*.parquet + _SUCCESS
    <mart>/<Table>/v000003/_DROPPED

Spark's file committer writes ``_SUCCESS`` only after every task's files are in place, so the
current state of a table is its highest version that carries ``_SUCCESS`` (data) or ``_DROPPED``
(a drop).  A job killed half-way leaves an uncommitted folder that readers ignore and the next
write steps over: replacing a whole table is atomic.  Versions are never deleted by the library.
Declared nullability and SQL types travel in the Parquet field metadata, because Parquet itself
stores every column as nullable.

New rows join the current version through Spark's own append.  Large keyed tables are
partitioned by ranges of their ids, and Spark's dynamic partition overwrite replaces only the
ranges that hold changed rows.  Their new contents are first stored aside, so a replacement that
is stopped half-way is finished by the next load of the table.

A small journal (``<mart>/_journal/<run>/<step>``) records which steps of a refresh finished,
so a stopped refresh restarts after its last completed step.  A run that finished all its steps
is closed, and the next one of the same name starts afresh.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{6,})$")
#: The partition column of a table stored by ranges of ids; its name holds their width.
_RANGES = re.compile(r"^ids_by_(\d+)$")
#: Ids in one range of a newly written table.
IDS_PER_RANGE = 1_000_000
#: Ranges of a newly written table at most: each is a folder to list, and wider ranges hold larger tables.
MAX_RANGES = 200
META_TYPE = "paymart.declared"
META_REQUIRED = "paymart.required"
FINISHED = "_finished"
#: Codec of stored files; it takes about a fifth less room than Spark's default.
COMPRESSION = "zstd"


class MartStore:
    """Versioned Parquet tables under one root folder (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str, ids_per_range: int = IDS_PER_RANGE):
        self.spark = spark
        self.ids_per_range = ids_per_range
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        # Committed versions never change, so their schema and row count are kept once known:
        # later reads skip Parquet footer inference and counts need no extra job.
        self._schemas: dict[str, T.StructType] = {}
        self._rows: dict[str, int] = {}
        self._metrics: dict[str, dict] = {}

    # ------------------------------------------------------------------ file helpers
    def _p(self, *parts: str):
        return self._Path("/".join([self.root, *parts]))

    def _exists(self, *parts: str) -> bool:
        return bool(self._fs.exists(self._p(*parts)))

    def _touch(self, *parts: str) -> None:
        self._fs.create(self._p(*parts), True).close()

    def _children(self, *parts: str) -> list[str]:
        path = self._p(*parts)
        if not self._fs.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(path)]

    # ------------------------------------------------------------------ versions
    def _versions(self, table: str) -> list[tuple[int, str]]:
        """(number, folder name) of every version, oldest first, finished or not."""
        return sorted((int(_VERSION.match(n).group(1)), n) for n in self._children(table) if _VERSION.match(n))

    def _current(self, table: str) -> str | None:
        """The folder of the table's last finished version, unless that is a drop."""
        for _, folder in reversed(self._versions(table)):
            if self._exists(table, folder, "_DROPPED"):
                return None
            if self._exists(table, folder, "_SUCCESS"):
                return folder
        return None

    def _next_folder(self, table: str) -> str:
        versions = self._versions(table)
        return f"v{(versions[-1][0] + 1 if versions else 1):06d}"

    def exists(self, table: str) -> bool:
        return self._current(table) is not None

    def table_names(self) -> list[str]:
        """Tables that currently exist (dropped ones excluded), in name order."""
        names = [n for n in self._children() if not n.startswith(("_", "."))]
        return sorted(n for n in names if self.exists(n))

    def location(self, table: str) -> str:
        """The folder that holds the table's rows."""
        folder = self._current(table)
        if folder is None:
            raise LookupError(f"mart table {table} does not exist under {self.root}")
        return f"{self.root}/{table}/{folder}"

    # ------------------------------------------------------------------ reads and writes
    def _read(self, table: str) -> DataFrame:
        """The table with its range column, if it has one."""
        loc = self.location(table)
        if loc not in self._schemas:
            found = self.spark.read.parquet(loc).schema
            self._schemas[loc] = T.StructType([f for f in found.fields if not _RANGES.match(f.name)])
        return self.spark.read.schema(self._schemas[loc]).parquet(loc)

    def read(self, table: str) -> DataFrame:
        stored = self._read(table)
        return stored.drop(*[c for c in stored.columns if _RANGES.match(c)])

    def row_count(self, table: str) -> int:
        """Rows of ``table``; known without a job after our own write."""
        loc = self.location(table)
        if loc not in self._rows:
            self._rows[loc] = int(self.read(table).count())
        return self._rows[loc]

    def last_metrics(self, table: str) -> dict:
        """The ``metrics`` values observed while this store last wrote ``table``."""
        return dict(self._metrics.get(table, {}))

    def describe(self, table: str) -> list[tuple[str, str, bool]]:
        """(column, Spark type, nullable) as stored, nullability from the declared contract."""
        out = []
        for f in self.read(table).schema.fields:
            required = bool(f.metadata.get(META_REQUIRED, False))
            out.append((f.name, f.dataType.simpleString(), not required))
        return out

    def write(
        self,
        table: str,
        df: DataFrame,
        schema: T.StructType | None = None,
        cluster_by: Sequence[str] = (),
        metrics: Mapping[str, Column] | None = None,
        append: bool = False,
        id_ranges: str | None = None,
        in_place: bool = False,
        keep_ranges: bool = False,
    ) -> DataFrame:
        """Replace ``table`` whole with ``df`` and return the committed table read back.

        ``schema`` carries declared types and nullability into the file metadata; without
        it the columns of ``df`` are written as they are.  With ``cluster_by`` the rows are
        range-partitioned and sorted on those keys (nulls first), so every file covers a
        narrow key range and Parquet min/max statistics let range reads skip files.
        ``id_ranges`` names the id whose ranges can later be replaced by :meth:`replace_ranges`.
        With ``in_place`` rows that are already dealt out by neighbouring ids are sorted where they
        are: each file then covers a narrow range of ids, not of the other keys.  With ``keep_ranges``
        the ranges stay as wide as those stored, and ``df`` is not read for the span of its ids.

        The row count, and any ``metrics`` (named aggregates over ``df``'s own columns,
        e.g. counts per change kind), are observed while the write runs, in the same pass;
        read them with :meth:`row_count` and :meth:`last_metrics`.

        With ``append`` the rows of ``df`` join those stored, and only they are written.
        """
        append = append and self.exists(table)
        kept, before = None, 0
        if append:
            kept, before = self.location(table), self.row_count(table)
        ranges = []
        if id_ranges:
            width = self._stored_width(table) if keep_ranges else self._range_width(df, id_ranges)
            ranges = [f"ids_by_{width}"]
            df = df.withColumn(ranges[0], F.floor(F.col(id_ranges) / width).cast("int"))
        df = _clustered(df, [*ranges, *cluster_by], in_place)
        # Observed above the range exchange, so its sampling pass is not counted.
        obs = Observation(f"pm_write_{uuid.uuid4().hex}")
        extra = dict(metrics or {})
        df = df.observe(obs, F.count(F.lit(1)).alias("_pm_rows"), *[c.alias(n) for n, c in extra.items()])
        if schema is not None:
            df = df.select(*_declared(schema), *ranges)
        loc = kept or f"{self.root}/{table}/{self._next_folder(table)}"
        df.write.mode("append" if append else "errorifexists").partitionBy(*ranges).parquet(loc, compression=COMPRESSION)
        seen = obs.get
        rows = int(seen["_pm_rows"])
        if ranges and not rows:  # no range, no file: an empty table is stored plainly to keep its schema
            self.write(table, self.spark.createDataFrame([], df.drop(*ranges).schema))
            loc = self.location(table)
        self._metrics[table] = {n: seen[n] for n in extra}
        self._rows[loc] = before + rows
        # Parquet reads every column back as nullable; metadata travels in the footer.
        self._schemas[loc] = T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in df.schema.fields if f.name not in ranges])
        return self.read(table)

    # ------------------------------------------------------------------ ranges of ids
    def _range_width(self, df: DataFrame, key: str) -> int:
        """Ids per range: the store's own number, or more where the ids span too many such ranges."""
        low, high = df.agg(F.min(key), F.max(key)).first()
        return self.ids_per_range if low is None else max(self.ids_per_range, -(-(int(high) - int(low)) // (MAX_RANGES - 1)))

    def id_range(self, table: str, key: str) -> Column | None:
        """The range that an id of ``table`` falls into; None for a table that is stored whole."""
        width = self._stored_width(table)
        return F.floor(F.col(key) / width).cast("int") if width else None

    def _stored_width(self, table: str) -> int | None:
        return next((int(_RANGES.match(c).group(1)) for c in self._read(table).columns if _RANGES.match(c)), None)

    def covered_by(self, table: str, ranges: Sequence[int]) -> bool:
        """Whether a table stored by ranges of ids has no others than these."""
        column = f"ids_by_{self._stored_width(table)}="
        held = {n.removeprefix(column) for n in self._children(table, self._current(table)) if n.startswith(column)}
        return held <= {str(r) for r in ranges}

    def read_ranges(self, table: str, ranges: Sequence[int]) -> DataFrame:
        """The rows of some id ranges; files of other ranges are not opened."""
        stored = self._read(table)
        column = next(c for c in stored.columns if _RANGES.match(c))
        return stored.where(F.col(column).isin(*ranges)).drop(column)

    def replace_ranges(self, table: str, rows: DataFrame, key: str, schema: T.StructType, cluster_by: Sequence[str] = ()) -> int:
        """Replace the id ranges that ``rows`` fall into by exactly these rows; returns their number.

        Rows that are dealt out by neighbouring ids, as blocks of ids are, make few files per range.
        """
        column = next(c for c in self._read(table).columns if _RANGES.match(c))
        self.write(f"_pending_{table}", rows.select(*_declared(schema), self.id_range(table, key).alias(column)))
        written = self.row_count(f"_pending_{table}")
        self.finish_replacement(table, cluster_by)
        return written

    def finish_replacement(self, table: str, cluster_by: Sequence[str] = ()) -> None:
        """Put rows that were stored aside in their place; repeating it changes nothing.

        Loads call this first, in case an earlier one was stopped in between.
        """
        aside = f"_pending_{table}"
        if not self.exists(aside):
            return
        loc = self.location(aside)
        rows = self.spark.read.parquet(loc)
        column = next(c for c in rows.columns if _RANGES.match(c))
        target = self.location(table)
        ordered = _clustered(rows, [column, *cluster_by], in_place=True)
        ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(target, compression=COMPRESSION)
        self._rows.pop(target, None)
        self.drop(aside)

    def create_if_absent(self, table: str, schema: T.StructType) -> bool:
        """Create an empty table with ``schema`` unless it exists; True when created."""
        if self.exists(table):
            return False
        empty = self.spark.createDataFrame([], schema)
        self.write(table, empty, schema=schema)
        return True

    def drop(self, table: str) -> bool:
        """Drop ``table`` if it exists (a committed tombstone version); True when dropped."""
        if not self.exists(table):
            return False
        folder = self._next_folder(table)
        self._fs.mkdirs(self._p(table, folder))
        self._touch(table, folder, "_DROPPED")
        return True

    # ------------------------------------------------------------------ refresh journal
    def open_run(self, name: str) -> str:
        """The stopped run of this name that is to be resumed, or else a new one."""
        attempt = 1
        while self.step_done(f"{name}-{attempt}", FINISHED):
            attempt += 1
        return f"{name}-{attempt}"

    def finish_run(self, run: str) -> None:
        self.mark_step(run, FINISHED)

    def step_done(self, run: str, step: str) -> bool:
        return self._exists("_journal", run, step)

    def mark_step(self, run: str, step: str) -> None:
        self._fs.mkdirs(self._p("_journal", run))
        self._touch("_journal", run, step)

    def steps_done(self, run: str) -> list[str]:
        return sorted(step for step in self._children("_journal", run) if step != FINISHED)

    # ------------------------------------------------------------------ quarantine
    def quarantine_location(self, table: str) -> str:
        return f"_quarantine_{table}"

    def write_quarantine(self, table: str, rows: DataFrame) -> None:
        """Replace the quarantine of ``table`` with the rows its last load set aside, if they differ."""
        stored = self.read_quarantine(table)
        if stored is None or _digest(stored) != _digest(rows.select(*stored.columns)):
            self.write(self.quarantine_location(table), rows)

    def rejected_rows(self, table: str) -> int:
        """Rows set aside by the last load of ``table``; a row breaking two rules counts once."""
        rows = self.read_quarantine(table)
        return 0 if rows is None else int(rows.where("rule_no = 1").count())

    def read_quarantine(self, table: str) -> DataFrame | None:
        name = self.quarantine_location(table)
        return self.read(name) if self.exists(name) else None


def _clustered(df: DataFrame, keys: Sequence[str], in_place: bool = False) -> DataFrame:
    """Rows range-partitioned (unless they stay in place) and sorted on ``keys``, nulls first."""
    if not keys:
        return df
    order = [F.col(k).asc_nulls_first() for k in keys]
    return (df if in_place else df.repartitionByRange(*order)).sortWithinPartitions(*order)


def _declared(schema: T.StructType) -> list[Column]:
    return [F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema.fields]


def _digest(rows: DataFrame) -> tuple:
    """Equal for two frames with the same rows in any order."""
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first())


def declared_schema(fields: Iterable[tuple[str, T.DataType, bool, str]]) -> T.StructType:
    """Build a StructType whose field metadata keeps the declared type and requiredness."""
    out = []
    for name, dtype, required, declared in fields:
        meta = {META_TYPE: declared, META_REQUIRED: bool(required)}
        out.append(T.StructField(name, dtype, not required, meta))
    return T.StructType(out)
