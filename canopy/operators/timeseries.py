"""Alignment of irregular readings into a wide, bucketed, forward-filled series.

The steps are:

1. ``bucket_last``: per key, channel and time bucket, the last non-null value
   (latest ``ts``, then higher ``id``).
2. ``wide_buckets``: one row per key and bucket with a column per channel.
   Steps 1 and 2 fuse into one hash aggregate with one conditional
   ``max_by`` per channel, so readings are combined map-side before the only
   shuffle of the raw rows.
3. ``forward_fill``: a null takes the channel's original value from the
   nearest earlier row, at most ``limit`` rows back.

The fill counts rows, not time, so it needs each key's rows in order. Rather
than one window over a whole key (one task per site, however long its
history), rows are cut into chunks of consecutive buckets. Each chunk is
filled on its own, and what crosses a chunk boundary (the row offset and
each channel's last original value with its position) comes from a small
per-chunk summary with running totals. The result equals one window over
the whole key, and a site with years of history spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.channels import DEFAULT_BUCKET, DEFAULT_FILL_LIMIT, FEATURES
from canopy.functions.cleaning import floor_time, interval_micros
from canopy.functions.ordering import latest_key

# Consecutive buckets per fill chunk: a day of 30-second buckets.
ROWS_PER_CHUNK = 2880


def bucket_last(readings: DataFrame, bucket=DEFAULT_BUCKET, keys: list[str] = ["site_id"]) -> DataFrame:
    """Per key, channel and bucket, the value of the latest non-null reading.

    ``readings`` needs keys, channel, value, ts and id. Buckets are ``ts``
    floored to a multiple of the bucket length since the epoch.
    """
    us = interval_micros(bucket)
    return (
        readings.where(F.col("value").isNotNull())
        .withColumn("bucket", floor_time("ts", us))
        .groupBy(*keys, "channel", "bucket")
        .agg(F.max_by("value", latest_key("ts", "id")).alias("value"))
    )


def wide_buckets(
    readings: DataFrame,
    channels: list[str] = FEATURES,
    bucket=DEFAULT_BUCKET,
    keys: list[str] = ["site_id"],
) -> DataFrame:
    """One row per key and bucket holding a non-null value of some channel.

    Each channel column is the last non-null value of that channel in the
    bucket, or null. Rows of other channels are ignored.
    """
    us = interval_micros(bucket)
    rows = (
        readings.where(F.col("value").isNotNull() & F.col("channel").isin(channels))
        .select(*keys, "channel", "value", floor_time("ts", us).alias("bucket"), latest_key("ts", "id").alias("_k"))
    )
    aggs = [F.max_by("value", F.when(F.col("channel") == c, F.col("_k"))).alias(c) for c in channels]
    return rows.groupBy(*keys, "bucket").agg(*aggs)


def pivot_buckets(long: DataFrame, channels: list[str] = FEATURES, keys: list[str] = ["site_id"]) -> DataFrame:
    """Pivot ``bucket_last`` output to one row per key and bucket."""
    aggs = [F.max(F.when(F.col("channel") == c, F.col("value"))).alias(c) for c in channels]
    return long.where(F.col("channel").isin(channels)).groupBy(*keys, "bucket").agg(*aggs)


def forward_fill(
    wide: DataFrame,
    channels: list[str] = FEATURES,
    limit: int = DEFAULT_FILL_LIMIT,
    keys: list[str] = ["site_id"],
    order: str = "bucket",
    chunk_us: int | None = None,
) -> DataFrame:
    """Fill each null from the nearest earlier row, at most ``limit`` rows back.

    Only original values are carried, so filled values never renew the
    limit; leading nulls stay; keys never share values. ``chunk_us`` is the
    time span of a fill chunk (default: ``ROWS_PER_CHUNK`` buckets of one
    day's 30-second grid).
    """
    span = chunk_us or ROWS_PER_CHUNK * interval_micros(DEFAULT_BUCKET)
    other = [c for c in wide.columns if c not in keys and c != order and c not in channels]
    t = F.unix_micros(F.col(order))
    rows = wide.withColumn("_chunk", t - F.pmod(t, F.lit(span)))
    part = [*keys, "_chunk"]
    in_chunk = Window.partitionBy(*part).orderBy(order)
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_rn", F.row_number().over(in_chunk))
    lasts = [
        F.last(F.when(F.col(c).isNotNull(), F.struct(F.col("_rn").alias("i"), F.col(c).alias("v"))), True)
        .over(running)
        .alias(f"_last_{c}")
        for c in channels
    ]
    rows = rows.select("*", *lasts)

    # One row per chunk: its size and each channel's last original value.
    summary = rows.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("_rn").alias("i"), F.col(c).alias("v")))).alias(f"_tail_{c}") for c in channels],
    )
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    carry_cols = []
    for c in channels:
        tail = F.col(f"_tail_{c}")
        glob = F.when(tail.isNotNull(), F.struct((F.col("_base") + tail["i"]).alias("i"), tail["v"].alias("v")))
        carry_cols.append(F.last(glob, True).over(before).alias(f"_carry_{c}"))
    summary = summary.select(*part, "_base", *carry_cols)

    # The rows are already hash-partitioned and sorted by (keys, chunk), so a
    # merge join moves only the small summary; it also keeps the planner from
    # broadcasting the rows side when that side happens to finish first.
    joined = rows.join(summary.hint("merge"), part, "inner")
    idx = F.col("_base") + F.col("_rn")
    out = []
    for c in channels:
        last_in = F.col(f"_last_{c}")
        src = F.when(
            last_in.isNotNull(), F.struct((F.col("_base") + last_in["i"]).alias("i"), last_in["v"].alias("v"))
        ).otherwise(F.col(f"_carry_{c}"))
        out.append(F.when(src.isNotNull() & (idx - src["i"] <= F.lit(limit)), src["v"]).alias(c))
    return joined.select(*keys, order, *out, *other)


def align(
    readings: DataFrame,
    channels: list[str] = FEATURES,
    bucket=DEFAULT_BUCKET,
    limit: int = DEFAULT_FILL_LIMIT,
    keys: list[str] = ["site_id"],
) -> DataFrame:
    """Bucket, pivot and forward-fill readings: one row per key and observed bucket.

    ``readings`` needs keys, channel, value, ts and id; rows of channels not
    listed are ignored. Empty input gives empty output.
    """
    wide = wide_buckets(readings, channels, bucket, keys)
    chunk_us = ROWS_PER_CHUNK * interval_micros(bucket)
    return forward_fill(wide, channels, limit, keys, "bucket", chunk_us)
