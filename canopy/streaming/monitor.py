"""Continuously refreshed site monitor.

Readings arrive as a stream. Each micro-batch is cleaned and stored (one
``epoch=<id>`` folder per micro-batch, partitioned by day), then the whole
dashboard report is recomputed over the stored readings of the trailing
window, so late rows always count. Day partitions keep each refresh reading
only the days its window touches. Each micro-batch also stores its newest
reading time per site, so a site's freshness is a max over one small row per
site and micro-batch rather than a scan of every stored reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.channels import LABEL_THRESHOLD
from canopy.operators.readings import clean_readings
from canopy.plans.common import DEFAULT_AS_OF
from canopy.plans.monitoring import site_report
from canopy.sources.tables import read_table
from canopy.streaming.common import run_until_done, stream_folders, table_stream


def refresh_monitor(spark: SparkSession, sensors, sensor_types, model, store: str, reports: str, as_of, minutes: int, threshold: float):
    """A ``foreachBatch`` function: store the micro-batch, then recompute the report."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        path = f"{store}/readings/epoch={epoch_id}"
        clean_readings(batch, sensors, sensor_types).write.mode("overwrite").partitionBy("day").parquet(path)
        added = spark.read.parquet(path)
        added.where(F.col("site_id").isNotNull()).groupBy("site_id").agg(F.max("ts").alias("last_ts")).write.mode(
            "overwrite"
        ).parquet(f"{store}/newest/epoch={epoch_id}")
        stored = spark.read.parquet(f"{store}/readings").drop("epoch")
        newest = spark.read.parquet(f"{store}/newest")
        at = as_of if as_of is not None else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        report = site_report(stored, model, at, minutes, threshold, newest=newest)
        report.withColumn("refreshed_at", F.lit(at).cast("timestamp")).write.mode("overwrite").parquet(f"{reports}/epoch={epoch_id}")

    return write


def stream_site_monitor(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    as_of: str | None = DEFAULT_AS_OF,
    minutes: int = 60,
    threshold: float = LABEL_THRESHOLD,
    model=None,
) -> DataFrame:
    """Run the streaming monitor over ``root``'s readings; the report of the last refresh.

    ``as_of=None`` refreshes at the wall-clock time of each trigger. Without
    a ``model``, the irrigation model is trained from ``root``'s readings.
    """
    from canopy.plans.training import training_run

    base, checkpoint = stream_folders(spark, "stream-site-monitor", out)
    model = model or training_run(spark, root).model
    sensors, types = read_table(spark, root, "sensors"), read_table(spark, root, "sensor_types")
    store, reports = f"{base}/store", f"{base}/reports"
    stream = table_stream(spark, root, "readings", max_files_per_trigger)
    run_until_done(
        stream.writeStream.foreachBatch(refresh_monitor(spark, sensors, types, model, store, reports, as_of, minutes, threshold)),
        checkpoint,
        "stream_site_monitor",
    )
    try:
        versions = spark.read.parquet(reports)
    except AnalysisException as error:
        raise RuntimeError("the monitor stream produced no refresh") from error
    last = versions.agg(F.max("epoch")).first()[0]
    return versions.where(F.col("epoch") == last).drop("epoch", "refreshed_at")
