"""Streaming aligned series with the bounded forward fill carried across micro-batches.

A late reading can revise the fill of rows after it, so filled values are not
kept as state. The stream keeps the unfilled buckets, which merge in any order,
and each result fills them with the same chunked steps as the batch job. A busy
site spreads over as many tasks as it has chunks, and no reading is too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators.timeseries import forward_fill, pivot_buckets
from canopy.streaming.buckets import collect_buckets


def stream_forward_fill(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the streaming alignment over ``root``'s readings; the current aligned rows."""
    return forward_fill(pivot_buckets(collect_buckets(spark, root, "stream-forward-fill", out, max_files_per_trigger)))
