"""Streaming last value per site, channel and bucket.

"The latest reading wins" can be merged in any order. So every micro-batch
adds only its own latest value per (site, channel, bucket), with the key that
orders readings, and the result takes the greatest key over all stored parts.
There is no streaming state and no lateness limit: a reading counts however late
it arrives, and a clock that runs ahead harms no other reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.channels import DEFAULT_BUCKET, FEATURES
from canopy.functions.cleaning import floor_time, interval_micros, nan_to_null
from canopy.functions.ordering import latest_key
from canopy.operators.joins import join_catalog
from canopy.operators.readings import sensor_catalog
from canopy.sources.tables import read_table
from canopy.streaming.common import run_until_done, stream_folders, table_stream
from canopy.streaming.parts import PartStore

KEYS = ["site_id", "channel", "bucket"]


def channel_rows(stream: DataFrame, catalog: DataFrame, channels: list[str] = FEATURES) -> DataFrame:
    """Readings of the listed channels with a non-null value, joined to the static catalogue."""
    rows = stream.select("id", "sensor_id", nan_to_null("value").alias("value"), "ts").where(F.col("value").isNotNull())
    return join_catalog(rows, catalog.select("sensor_id", "site_id", "channel"), "sensor_id", "inner").where(F.col("channel").isin(channels))


def latest_values(rows: DataFrame) -> DataFrame:
    """The value with the greatest ``latest`` of every bucket."""
    return rows.groupBy(*KEYS).agg(F.max_by("value", "latest").alias("value"), F.max("latest").alias("latest"))


def batch_buckets(store: PartStore, bucket=DEFAULT_BUCKET):
    """A ``foreachBatch`` function adding a micro-batch's latest value per (site, channel, bucket) to ``store``."""
    us = interval_micros(bucket)

    def reduce_and_add(batch: DataFrame, epoch_id: int) -> None:
        store.add(batch.select("site_id", "channel", floor_time("ts", us).alias("bucket"), "value", latest_key("ts", "id").alias("latest")), epoch_id)

    return reduce_and_add


def collect_buckets(
    spark: SparkSession, root: str, label: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ``root``'s readings into stored buckets; the current value of every bucket."""
    sink, checkpoint = stream_folders(spark, label, out)
    catalog = sensor_catalog(read_table(spark, root, "sensors"), read_table(spark, root, "sensor_types"))
    rows = channel_rows(table_stream(spark, root, "readings", max_files_per_trigger), catalog)
    store = PartStore(spark, sink, latest_values)
    run_until_done(rows.writeStream.foreachBatch(batch_buckets(store)), checkpoint, label)
    current = store.current()
    if current is None:
        return spark.createDataFrame([], "site_id bigint, channel string, bucket timestamp, value double")
    return current.drop("latest")


def stream_bucket_last(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the streaming bucket job over ``root``'s readings; the final buckets."""
    return collect_buckets(spark, root, "stream-bucket-last", out, max_files_per_trigger)

