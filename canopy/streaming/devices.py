"""Streaming device control: decide each cycle, and store what it posts, as its samples arrive.

Every micro-batch stores its distinct samples, by day, and then works out the
cycles that it touched again from all their stored samples, with the code of
the batch jobs. The newest outcome of a cycle replaces earlier ones. There is
no streaming state and no lateness limit: samples may arrive in any order, and
a late one can revise or withdraw what is stored.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import devices as D
from canopy.plans.devices import DECISION_COLUMNS, cycles_of, decide
from canopy.sources.tables import read_table
from canopy.streaming.common import run_until_done, stream_folders, table_stream
from canopy.streaming.parts import PartStore, newest_per_key

SAMPLE_COLUMNS = ["site_id", "cycle_ts", "channel", "sample_no", "adc"]
CYCLE = ("site_id", "cycle_ts")


def revise_cycles(outcomes: Callable[[DataFrame], DataFrame], samples: PartStore, cycles: PartStore):
    """A ``foreachBatch`` function adding a micro-batch to ``samples``, and to ``cycles`` the outcomes of the cycles it touches."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        added = samples.add(batch.select(*SAMPLE_COLUMNS, F.to_date("cycle_ts").alias("day")), epoch_id)
        touched = added.select("day", *CYCLE).distinct()
        # The equality of days lets Spark skip the folders of all other days.
        known = samples.read(epoch_id).join(touched, ["day", *CYCLE], "left_semi").select(*SAMPLE_COLUMNS)
        cycles.add(outcomes(known.distinct()).withColumn("epoch", F.lit(epoch_id).cast("long")), epoch_id)

    return run


def _run(spark: SparkSession, root: str, label: str, outcomes, out: str | None, max_files_per_trigger: int | None) -> DataFrame | None:
    """Stream ``root``'s samples; the newest outcome of every cycle, or None before the first sample."""
    sink, checkpoint = stream_folders(spark, label, out)
    samples = PartStore(spark, os.path.join(os.path.dirname(sink), "samples"), lambda rows: rows.distinct(), ("day",))
    cycles = PartStore(spark, sink, newest_per_key(*CYCLE))
    stream = table_stream(spark, root, "adc_samples", max_files_per_trigger)
    run_until_done(stream.writeStream.foreachBatch(revise_cycles(outcomes, samples, cycles)), checkpoint, label)
    return cycles.current()


def stream_device_control(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run streaming device control over ``root``'s samples; the final decision per cycle."""
    permits = read_table(spark, root, "irrigation_permits")
    found = _run(spark, root, "stream-device-control", lambda samples: decide(samples, permits), out, max_files_per_trigger)
    if found is None:
        values, flags = (DECISION_COLUMNS[2:8], "double"), (DECISION_COLUMNS[8:], "boolean")
        return spark.createDataFrame([], ", ".join(["site_id bigint", "cycle_ts timestamp"] + [f"{c} {kind}" for names, kind in (values, flags) for c in names]))
    return found.select(*DECISION_COLUMNS)


def post_cycles(samples: DataFrame, sensors: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Every cycle's outcome: what it posts (``items`` and the JSON ``body``), and why its batch is not stored (``reason``, else null).

    A cycle whose air or soil-temperature reads failed is ``not_posted``. A
    batch is stored whole or not at all: one ``missing_value`` or
    ``missing_sensor`` rejects it.
    """
    cycles = cycles_of(samples)
    rows = D.batch_items(cycles.withColumn("_posted", D.published(cycles)), sensors, sensor_types)
    reason = (
        F.when(~F.coalesce("_posted", F.lit(False)), "not_posted")
        .when(F.exists("items", lambda x: x["value"].isNull()), "missing_value")
        .when(F.exists("items", lambda x: x["sensor_id"].isNull()), "missing_sensor")
    )
    return rows.select(*CYCLE, reason.alias("reason"), "items", F.when(F.col("_posted"), D.batch_body()).alias("body"))


def stream_store_cycles(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the flow from device samples to stored readings over ``root``'s samples; one row per stored cycle and channel.

    The store under ``out`` holds one current outcome per cycle, with its posted
    body. When the run ends, the readings of stored cycles and the rejected
    batches are written from it as the tables ``readings`` and ``rejected``,
    as a new version each.
    """
    sensors, types = read_table(spark, root, "sensors"), read_table(spark, root, "sensor_types")
    target = os.path.dirname(stream_folders(spark, "stream-store-cycles", out)[0])
    found = _run(spark, root, "stream-store-cycles", lambda samples: post_cycles(samples, sensors, types), target, max_files_per_trigger)
    if found is None:
        return spark.createDataFrame([], "site_id bigint, ts timestamp, channel string, sensor_id bigint, value double")
    version = f"version={found.agg(F.max('epoch')).first()[0]}"
    items = found.where("reason IS NULL").select("site_id", F.col("cycle_ts").alias("ts"), F.inline("items"))
    items.select("site_id", "ts", "channel", "sensor_id", "value").write.mode("overwrite").parquet(f"{target}/readings/{version}")
    found.where("reason IN ('missing_value', 'missing_sensor')").select(*CYCLE, "reason", "body").write.mode("overwrite").parquet(f"{target}/rejected/{version}")
    return spark.read.parquet(f"{target}/readings/{version}")
