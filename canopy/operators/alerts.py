"""Alerts on stored readings: what raises one, which of them notify somebody, and what resolves them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.channels import LABEL_THRESHOLD
from canopy.functions.cleaning import strip_ws
from canopy.functions.ordering import latest_key
from canopy.operators.ahead import next_match
from canopy.operators.joins import join_catalog

ALERT_COLUMNS = ["reading_id", "sensor_id", "ts", "alert_type", "value", "expected_min", "expected_max"]


def judge_readings(readings: DataFrame, sensors: DataFrame, sensor_types: DataFrame, dry_below: float = LABEL_THRESHOLD) -> DataFrame:
    """Every reading with the alert that it raises: ``out_of_range``, ``low_moisture`` or null.

    A value is out of range strictly outside the bounds of its sensor's type; a
    null bound is not checked. Null and NaN values, and readings of sensors
    without a registration or a type, raise no alert.
    """
    types = sensor_types.select(
        F.col("id").alias("sensor_type_id"),
        (F.upper(strip_ws("code")) == "SOIL_MOISTURE").alias("_soil"),
        F.col("min_value").cast("double").alias("_min"),
        F.col("max_value").cast("double").alias("expected_max"),
    )
    ranges = sensors.select(F.col("id").alias("sensor_id"), "sensor_type_id").join(types, "sensor_type_id").drop("sensor_type_id")
    rows = join_catalog(readings.select(F.col("id").alias("reading_id"), "sensor_id", "ts", "value"), ranges, "sensor_id", "left")
    value, dry = F.col("value"), F.lit(float(dry_below))
    outside = (value < F.col("_min")) | (value > F.col("expected_max"))
    kind = F.when(value.isNull() | F.isnan(value), None).when(outside, "out_of_range").when(F.col("_soil") & (value < dry), "low_moisture")
    rows = rows.withColumn("alert_type", kind)
    return rows.withColumn("expected_min", F.when(F.col("alert_type") == "low_moisture", dry).otherwise(F.col("_min"))).select(*ALERT_COLUMNS)


def limit_notifications(alerts: DataFrame, per_hour: int) -> DataFrame:
    """Add ``notify``: whether an alert is among its sensor's first ``per_hour`` in its clock hour (UTC), by time and then id.

    Only the first alerts of an hour are sorted: each task passes on no more
    than it could need. They give the last alert that notifies in each hour
    with too many, and all alerts are compared with that one.
    """
    if per_hour < 1:
        return alerts.withColumn("notify", F.lit(False))
    keyed = alerts.withColumns({"_hour": F.date_trunc("hour", "ts"), "_at": latest_key("ts", "reading_id")})
    place = F.row_number().over(Window.partitionBy("sensor_id", "_hour").orderBy("_at"))
    last = keyed.select("sensor_id", "_hour", "_at").withColumn("_place", place).where(F.col("_place") <= per_hour)
    last = last.where(F.col("_place") == per_hour).select("sensor_id", "_hour", F.col("_at").alias("_last"))
    limited = join_catalog(keyed, last, ["sensor_id", "_hour"], "left")
    return limited.withColumn("notify", F.coalesce(F.col("_at") <= F.col("_last"), F.lit(True))).drop("_hour", "_at", "_last")


def resolve_alerts(judged: DataFrame, chunk: str = "1 hour") -> DataFrame:
    """Each alert with the sensor's next reading, by time and then id, whose value raises none: ``resolved_by`` and ``resolved_at``.

    Both are null for an alert that is still open. ``judged`` holds all readings.
    """
    rows = judged.where("value IS NOT NULL AND NOT isnan(value)")
    fine = F.when(F.col("alert_type").isNull(), F.struct(F.col("ts").alias("at"), F.col("reading_id").alias("by")))
    found = next_match(rows, ["sensor_id"], "ts", fine, chunk, "_next", [F.col("reading_id")]).where("alert_type IS NOT NULL")
    return found.select(*ALERT_COLUMNS, F.col("_next.by").alias("resolved_by"), F.col("_next.at").alias("resolved_at"))
