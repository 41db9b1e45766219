"""Session helpers: scratch space under the cluster's checkpoint folder and load clocks."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    It is where lineage is cut and where scratch marts live, so it must be visible to every
    executor.  A session without one is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one job's own tables."""
    return f"{checkpoint_root(spark)}/paymart-{label}-{uuid.uuid4().hex[:12]}"


def load_clock(now: _dt.datetime | str | None = None) -> _dt.datetime:
    """The zone-less load time of one job, in whole seconds.

    ``None`` reads the local wall clock once, as a database's ``GETDATE()`` would; callers that
    need repeatable stamps (tests, restarts of a stopped refresh) pass ``now`` explicitly.
    """
    if now is None:
        now = _dt.datetime.now()
    if isinstance(now, str):
        now = _dt.datetime.fromisoformat(now)
    return now.replace(microsecond=0, tzinfo=None)


def ts_literal(now: _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal that never passes through the session time zone."""
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
