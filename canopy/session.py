"""Session settings the jobs rely on, and the shared work folder.

Jobs set the session time zone to UTC because every stored instant is UTC
and bucket boundaries are defined in UTC. Intermediate and output tables go
to the shared folder named by ``spark.checkpoint.dir``; only when that is
unset on a local master (tests, a laptop) is a private folder created.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Paths stored by ``materialize`` within the innermost open ``temporary_tables`` block.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary_tables", default=None)


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session; on a local master with none set, a fresh private
    folder is created and registered. On a cluster an unset value is an
    error, since a machine-local folder would not survive losing an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="canopy-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder in the shared checkpoint area and read it back.

    This cuts the lineage like ``checkpoint()``, but computes the rows once:
    a reliable checkpoint of rows that are not cached computes them twice.
    Within a ``temporary_tables`` block the folder is removed at its end.
    """
    path = scratch_path(df.sparkSession, label)
    mine = _temporary.get()
    if mine is not None:
        mine.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Remove every table that ``materialize`` stores within the block when the block ends.

    Yields a function like ``materialize`` whose table outlives the block. A
    result that is still lazy must be stored with it before the block ends.
    """
    outer, mine = _temporary.get(), []
    token = _temporary.set(mine)

    def keep(df: DataFrame, label: str) -> DataFrame:
        inner = _temporary.set(outer)
        try:
            return materialize(df, label)
        finally:
            _temporary.reset(inner)

    try:
        yield keep
    finally:
        _temporary.reset(token)
        for path in mine:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
