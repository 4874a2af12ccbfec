"""A table that a stream adds to, in parts that are merged as they grow in number.

Every micro-batch adds one part. As soon as ``FAN`` parts of one size exist,
they are merged into one of the next size, so their number grows with the
logarithm of the number of micro-batches, and each row is rewritten as seldom.
A manifest per micro-batch names the parts that count. It is written last, so a
reader sees the table before or after a micro-batch and never in between, and
a micro-batch that is replayed takes the place of its first attempt.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts of one size that are merged into one of the next.
FAN = 8


class PartStore:
    """The table in the folder ``path``.

    ``merge`` reduces the rows of several parts to those that still matter, in
    any grouping: distinct rows, or the newest per key. Readers apply it too.
    Merged parts are removed one micro-batch later if this object wrote them.
    Those of an earlier, interrupted process stay, and no manifest names them.
    """

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], partition_by: tuple[str, ...] = (), fan: int = FAN):
        self.spark, self.path, self.merge, self.partition_by, self.fan = spark, path, merge, partition_by, fan
        self.written: set[str] = set()

    def _live(self, last: int | None = None) -> list[tuple[str, int]]:
        """Names and sizes of the parts in the newest manifest, up to that of micro-batch ``last``."""
        try:
            manifests = self.spark.read.schema("name string, size int, epoch long").parquet(f"{self.path}/manifest")
        except AnalysisException:
            return []
        if last is not None:
            manifests = manifests.where(F.col("epoch") <= last)
        newest = manifests.agg(F.max("epoch")).first()[0]
        return sorted((r["name"], r["size"]) for r in manifests.where(F.col("epoch") == newest).collect()) if newest is not None else []

    def _rows(self, names: list[str]) -> DataFrame:
        return self.spark.read.option("basePath", f"{self.path}/parts").parquet(*(f"{self.path}/parts/part={name}" for name in names)).drop("part")

    def _write(self, rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(f"{self.path}/parts/part={name}")
        self.written.add(name)

    def add(self, rows: DataFrame, epoch: int) -> DataFrame:
        """Add the rows of micro-batch ``epoch``; returns them as stored."""
        before = self._live(epoch - 1)
        name = f"e{epoch}"
        self._write(self.merge(rows), name)
        live, size = [*before, (name, 0)], 0
        while len(full := [n for n, s in live if s == size]) >= self.fan:
            merged = f"e{epoch}-{size + 1}"
            self._write(self.merge(self._rows(full)), merged)
            live, size = [*((n, s) for n, s in live if s != size), (merged, size + 1)], size + 1
        self.spark.createDataFrame(live, "name string, size int").coalesce(1).write.mode("overwrite").parquet(f"{self.path}/manifest/epoch={epoch}")
        self._remove({n for n, _ in [*before, *live]} | {name})
        return self._rows([name])

    @cached_property
    def _files(self):
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _remove(self, needed: set[str]) -> None:
        """Remove parts that this object wrote and that neither the last two manifests nor the caller need."""
        for name in self.written - needed:
            self._files.delete(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/parts/part={name}"), True)
            self.written.discard(name)

    def read(self, epoch: int | None = None) -> DataFrame | None:
        """The table after micro-batch ``epoch``, or as it is now, before ``merge``; None if it has no parts yet."""
        live = self._live(epoch)
        return self._rows([name for name, _ in live]) if live else None

    def current(self) -> DataFrame | None:
        """The table as it is now, reduced to the rows that matter."""
        rows = self.read()
        return None if rows is None else self.merge(rows)


def newest_per_key(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """A merge that keeps each key's row of the newest micro-batch (column ``epoch``)."""

    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys]
        picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_row"))
        return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in values])

    return merge
