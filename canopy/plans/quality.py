"""Data-quality reports over stored readings and the aligned series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.channels import FEATURES
from canopy.operators.latest import series
from canopy.operators.readings import sensor_catalog
from canopy.plans.common import prepare
from canopy.plans.timeseries import aligned_readings
from canopy.sources.tables import read_table

# A reading stored more than this long after its measurement time counts as late.
LATE_AFTER_SECONDS = 3600


def sensor_health_of(readings: DataFrame, sensors: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per sensor id seen in readings: volume, gaps in quality and delivery problems.

    Repeated deliveries are rows beyond the first with the same (ts, value).
    They are counted as rows minus distinct (ts, value) pairs, which Spark
    computes as a two-level aggregate, so a hot sensor is not one task.
    """
    v = F.col("value")
    bad = v.isNull() | F.isnan(v)
    lag = F.unix_micros("created_at") - F.unix_micros("ts")
    per = readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(bad).alias("null_values"),
        F.count_if(F.col("status") == "suspect").alias("suspect"),
        F.count_if(F.col("status") == "calibrating").alias("calibrating"),
        F.count_if(F.col("status").isNull()).alias("no_status"),
        F.count_if(lag > F.lit(late_after_seconds * 1_000_000)).alias("late"),
        F.count_if(lag < 0).alias("clock_ahead"),
        F.count_distinct(F.struct("ts", F.when(~F.isnan(v), v))).alias("_distinct"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    cat = sensor_catalog(sensors).select("sensor_id", "site_id", "sensor_code")
    return per.join(cat, "sensor_id", "left").select(
        "sensor_id",
        "site_id",
        F.coalesce("sensor_code", F.concat(F.lit("sensor_"), F.col("sensor_id").cast("string"))).alias("sensor_code"),
        (F.col("site_id").isNotNull()).alias("registered"),
        "readings",
        "null_values",
        "suspect",
        "calibrating",
        "no_status",
        (F.col("readings") - F.col("_distinct")).alias("repeated"),
        "late",
        "clock_ahead",
        "first_ts",
        "last_ts",
    )


def sensor_health(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: readings, null or NaN values, suspect and calibrating rows, repeats, late and clock-ahead rows."""
    prepare(spark)
    return sensor_health_of(read_table(spark, root, "readings"), read_table(spark, root, "sensors"))


def site_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per site, UTC day and channel: buckets with a value, and min, max and mean of the filled series."""
    points = series(aligned_readings(spark, root), FEATURES)
    return points.groupBy("site_id", F.to_date("bucket").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("buckets"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
    )


# A sensor silent for longer than this between two readings counts as an outage.
SILENCE_MINUTES = 30
# Span of the time chunks that split each sensor's readings across tasks.
SILENCE_CHUNK_US = 3_600_000_000


def silences(readings: DataFrame, min_gap_minutes: int = SILENCE_MINUTES, chunk_us: int = SILENCE_CHUNK_US) -> DataFrame:
    """Gaps between consecutive readings of a sensor longer than ``min_gap_minutes``.

    Consecutive means in ``ts`` order. A window over a whole sensor would put a
    busy sensor in one task, so readings are cut into time chunks: gaps inside
    a chunk come from a window per (sensor, chunk), and gaps across chunk
    edges from a per-chunk summary (first and last time), ordered per sensor.
    """
    t = F.unix_micros("ts")
    rows = readings.where(F.col("ts").isNotNull()).select("sensor_id", "ts", (t - F.pmod(t, F.lit(chunk_us))).alias("_chunk"))
    inside = (
        rows.withColumn("_prev", F.lag("ts").over(Window.partitionBy("sensor_id", "_chunk").orderBy("ts")))
        .where(F.col("_prev").isNotNull())
        .select("sensor_id", F.col("_prev").alias("gap_start"), F.col("ts").alias("gap_end"))
    )
    chunks = rows.groupBy("sensor_id", "_chunk").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    edges = (
        chunks.withColumn("_prev", F.lag("_last").over(Window.partitionBy("sensor_id").orderBy("_chunk")))
        .where(F.col("_prev").isNotNull())
        .select("sensor_id", F.col("_prev").alias("gap_start"), F.col("_first").alias("gap_end"))
    )
    gap = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1_000_000.0)
    return (
        inside.unionByName(edges)
        .withColumn("gap_seconds", gap.cast("double"))
        .where(F.col("gap_seconds") > F.lit(min_gap_minutes * 60.0))
    )


def sensor_silence(spark: SparkSession, root: str, min_gap_minutes: int = SILENCE_MINUTES) -> DataFrame:
    """Per sensor, every silence longer than ``min_gap_minutes`` between consecutive readings."""
    prepare(spark)
    return silences(read_table(spark, root, "readings"), min_gap_minutes).select("sensor_id", "gap_start", "gap_end", "gap_seconds")
