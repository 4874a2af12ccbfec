"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_CHARS = 2_000_000
#: Most bytes of rows that Spark hands to a Python worker at a time. Its own limit counts rows, and texts can be long.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Keep the session's Arrow batches small, so that a Python worker's memory does not follow the length of texts."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(name).rstrip("b")) > BATCH_BYTES:
        spark.conf.set(name, f"{BATCH_BYTES}b")


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``tables``, on any store that Spark reads."""
    bound_batches(spark)
    return spark.read.parquet(f"{tables}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: crc32 of its id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def slices(texts: list, limit: int = SLICE_CHARS) -> Iterator[slice]:
    """Cut a batch into runs of rows of about ``limit`` characters, so that memory follows the text and not the rows."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text) if text else 0
        if size >= limit:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
