"""Look ahead in ordered rows: for every row, the next one of its key that meets a condition.

A window over a whole key would put a busy sensor or site in one task. Rows are
therefore cut into chunks of time. What a row finds in its own chunk comes from
a window over the chunk; what lies further ahead comes from a summary with one
row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.cleaning import floor_time, interval_micros

#: Time that a chunk spans.
CHUNK = "1 day"


def next_match(rows: DataFrame, keys: list[str], time: str, found: Column, chunk=CHUNK, name: str = "next", ties: list[Column] | None = None) -> DataFrame:
    """Add ``name``: ``found`` of the first row, from the row itself on, where it is not null; null if there is none.

    ``found`` is null for rows that do not match, and otherwise a struct whose
    fields order the rows: the column ``time`` first, then what decides between
    equal times. Rows are ordered by ``time`` and then by ``ties``. Keys are
    never null.
    """
    part = [*keys, "_chunk"]
    cut = rows.withColumns({"_chunk": floor_time(time, interval_micros(chunk)), "_found": found})
    # From the last row back, so that the frame only grows.
    back = Window.partitionBy(*part).orderBy(F.col(time).desc(), *[t.desc() for t in ties or []])
    cut = cut.withColumn("_here", F.last("_found", True).over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    later = Window.partitionBy(*keys).orderBy(F.col("_chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    heads = cut.groupBy(*part).agg(F.min("_found").alias("_first")).select(*part, F.last("_first", True).over(later).alias("_later"))
    # The rows are already dealt out and sorted by chunk, so only the summary moves.
    joined = cut.join(heads.hint("merge"), part)
    return joined.withColumn(name, F.coalesce("_here", "_later")).drop("_chunk", "_found", "_here", "_later")


def mirrored(time: str | Column) -> Column:
    """The instant mirrored at 1970, so that looking ahead finds the last earlier row."""
    return F.timestamp_micros(-F.unix_micros(time))


def stretches(rows: DataFrame, keys: list[str], time: str, on: Column, *measures: Column, chunk=CHUNK) -> DataFrame:
    """Unbroken runs of successive rows where ``on`` is true, as long as possible.

    One row per run: keys, ``started_at``, ``ended_at`` (the time of the key's
    first row after it, or null), ``n_rows`` and the aggregates ``measures``.
    Times are unique within a key.
    """
    state = F.coalesce(on, F.lit(False))
    marked = next_match(rows.withColumn("_on", state), keys, time, F.when(~F.col("_on"), F.struct(F.col(time).alias("at"))), chunk, "_end")
    runs = marked.where("_on").groupBy(*keys, F.col("_end.at").alias("ended_at"))
    return runs.agg(F.min(time).alias("started_at"), F.count("*").alias("n_rows"), *measures)
