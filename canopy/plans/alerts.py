"""Alert jobs over the stored readings: raise alerts, resolve them, list dry spells, and expire old readings."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.channels import LABEL_THRESHOLD
from canopy.functions.cleaning import as_instant
from canopy.operators import alerts as A
from canopy.operators.ahead import stretches
from canopy.plans.common import prepare
from canopy.plans.timeseries import aligned_readings
from canopy.session import scratch_path
from canopy.sources.tables import read_table

#: Used where the settings table has no whole number for them.
ALERTS_PER_HOUR, RETENTION_DAYS = 10, 365


def whole_setting(settings: DataFrame, key: str, default: int, least: int = 0) -> int:
    """The setting ``key`` if it is a whole number of at least ``least``, else ``default``."""
    row = settings.where(F.col("key") == key).select("value").first()
    text = (row["value"] or "").strip() if row else ""
    return int(text) if text.isascii() and text.isdigit() and int(text) >= least else default


def _judged(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return A.judge_readings(*(read_table(spark, root, name) for name in ("readings", "sensors", "sensor_types")))


def raise_reading_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the alerts table: one row per reading outside its sensor's range or with dry soil.

    ``notify`` marks each sensor's first alerts of an hour, as many as the
    setting ``max_alerts_per_hour`` allows.
    """
    alerts = _judged(spark, root).where("alert_type IS NOT NULL")
    limit = whole_setting(read_table(spark, root, "system_settings"), "max_alerts_per_hour", ALERTS_PER_HOUR)
    path = os.path.join(out or scratch_path(spark, "alerts"), "alerts")
    A.limit_notifications(alerts, limit).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("reading_id", "sensor_id", "ts", "alert_type", "value", "expected_min", "expected_max", "notify")


def resolve_reading_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the alerts table with resolution: the sensor's next reading that raises none, null while an alert is open."""
    path = os.path.join(out or scratch_path(spark, "resolved-alerts"), "alerts")
    A.resolve_alerts(_judged(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("reading_id", "sensor_id", "ts", "resolved_by", "resolved_at")


def dry_spells(spark: SparkSession, root: str, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Per site, every period of soil moisture below ``threshold``: start, recovery, lowest value and number of aligned rows."""
    rows = aligned_readings(spark, root).where("soil_moisture IS NOT NULL").select("site_id", "bucket", "soil_moisture")
    spells = stretches(rows, ["site_id"], "bucket", F.col("soil_moisture") < float(threshold), F.min("soil_moisture").alias("lowest"))
    return spells.select("site_id", "started_at", "ended_at", "lowest", "n_rows")


def _last_version(spark: SparkSession, out: str) -> int:
    """The last complete expiry in ``out``, or 0."""
    try:
        return spark.read.parquet(f"{out}/complete").agg(F.max("version")).first()[0] or 0
    except AnalysisException:
        return 0


def expire_readings(spark: SparkSession, root: str, as_of: str = "2026-07-07 12:00:00", out: str | None = None) -> DataFrame:
    """Archive and remove readings older than the setting ``reading_retention_days``; those with an alert stay.

    Returns the removed readings. ``out`` keeps versions: ``stored/version=N``
    holds all remaining readings after the Nth expiry, and ``archive/version=N``
    what it removed. A version counts once it is marked as complete, so one that
    was interrupted is written anew. The next run starts from the last complete
    version, and the first from the table ``readings``.
    """
    prepare(spark)
    out = out or scratch_path(spark, "expiry")
    done = _last_version(spark, out)
    source = spark.read.parquet(f"{out}/stored/version={done}") if done else read_table(spark, root, "readings")
    days = whole_setting(read_table(spark, root, "system_settings"), "reading_retention_days", RETENTION_DAYS, least=1)
    old = F.col("ts") < as_instant(as_of) - F.make_dt_interval(F.lit(days))
    alerts = A.judge_readings(source.where(old), read_table(spark, root, "sensors"), read_table(spark, root, "sensor_types"))
    kept = alerts.where("alert_type IS NOT NULL").select(F.col("reading_id").alias("id"))
    removed, archive = source.where(old).join(kept, "id", "left_anti"), f"{out}/archive/version={done + 1}"
    removed.select(*source.columns).write.mode("overwrite").parquet(archive)
    left = source.where(~old).unionByName(source.where(old).join(kept, "id", "left_semi").select(*source.columns))
    left.write.mode("overwrite").parquet(f"{out}/stored/version={done + 1}")
    spark.range(done + 1, done + 2, 1, 1).select(F.col("id").alias("version")).write.mode("append").parquet(f"{out}/complete")
    return spark.read.schema(source.schema).parquet(archive).select("id", "sensor_id", "ts")
