"""Declared schemas of the telemetry tables and a reader that applies them.

Reading with a declared schema skips inference and pins the types the jobs
rely on; Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _TS, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "sites": _schema(
        ("id", _L), ("name", _S), ("location", _S), ("latitude", T.DecimalType(10, 8)),
        ("longitude", T.DecimalType(11, 8)), ("area_m2", T.DecimalType(10, 2)), ("crop", _S),
        ("installed_at", _TS), ("status", _S), ("notes", _S), ("created_at", _TS), ("updated_at", _TS),
    ),
    "sensor_types": _schema(
        ("id", _L), ("code", _S), ("name", _S), ("unit", _S), ("min_value", T.DecimalType(10, 2)),
        ("max_value", T.DecimalType(10, 2)), ("precision", T.DecimalType(5, 2)), ("description", _S),
    ),
    "system_settings": _schema(
        ("key", _S), ("value", _S), ("value_type", _S), ("description", _S), ("category", _S),
        ("editable", _S), ("updated_at", _TS),
    ),
    "sensors": _schema(
        ("id", _L), ("site_id", _L), ("sensor_type_id", _L), ("sensor_code", _S), ("gpio_pin", _I),
        ("location", _S), ("installed_at", _TS), ("calibrated_at", _TS), ("read_interval_s", _I),
        ("status", _S), ("calibration_params", _S),
    ),
    "readings": _schema(
        ("id", _L), ("sensor_id", _L), ("value", _D), ("ts", _TS), ("signal_quality", _I),
        ("status", _S), ("raw_data", _S), ("created_at", _TS),
    ),
    "reading_batches": _schema(("batch_id", _L), ("received_at", _TS), ("body", _S)),
    "adc_samples": _schema(
        ("site_id", _L), ("cycle_ts", _TS), ("channel", _S), ("sample_no", _I), ("adc", _I),
    ),
    "irrigation_permits": _schema(("site_id", _L), ("requested_at", _TS), ("allow", _B)),
    "score_requests": _schema(("request_id", _L), ("received_at", _TS), ("body", _S)),
    "site_updates": _schema(
        ("update_id", _L), ("site_id", _L), ("name", _S), ("location", _S), ("status", _S),
        ("installed_at", _TS), ("sent_at", _TS),
    ),
    "sensor_registrations": _schema(
        ("registration_id", _L), ("sensor_id", _L), ("site_id", _L), ("type_code", _S),
        ("sensor_code", _S), ("gpio_pin", _I), ("location", _S), ("sent_at", _TS),
    ),
    # Declared by the schema but filled by no job; kept so stored copies read with their types.
    "alerts": _schema(
        ("id", _L), ("reading_id", _L), ("alert_type", _S), ("severity", _S), ("value_read", T.DecimalType(10, 4)),
        ("expected_min", T.DecimalType(10, 4)), ("expected_max", T.DecimalType(10, 4)), ("message", _S),
        ("alert_ts", _TS), ("resolved_ts", _TS), ("resolved", _S), ("action_taken", _S), ("responsible_user", _S),
    ),
    "control_actions": _schema(
        ("id", _L), ("site_id", _L), ("alert_id", _L), ("action_type", _S), ("command_sent", _S),
        ("command_params", _S), ("executed_at", _TS), ("duration_s", _I), ("execution_status", _S), ("result", _S),
    ),
    "maintenance": _schema(
        ("id", _L), ("sensor_id", _L), ("maintenance_type", _S), ("maintenance_date", _TS), ("start_time", _S),
        ("end_time", _S), ("description", _S), ("parts_replaced", _S), ("cost", T.DecimalType(10, 2)),
        ("technician", _S), ("status", _S), ("notes", _S),
    ),
    "crop_ranges": _schema(
        ("id", _L), ("crop", _S), ("sensor_type_id", _L), ("ideal_min", T.DecimalType(10, 2)),
        ("ideal_max", T.DecimalType(10, 2)), ("critical_min", T.DecimalType(10, 2)),
        ("critical_max", T.DecimalType(10, 2)), ("period", _S), ("season", _S),
    ),
    "predictions": _schema(
        ("id", _L), ("site_id", _L), ("prediction_type", _S), ("predicted_at", _TS), ("horizon_hours", _I),
        ("predicted_value", _S), ("confidence", T.DecimalType(5, 2)), ("features_used", _S),
        ("model_version", _S), ("model_accuracy", T.DecimalType(5, 2)),
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<name>.parquet``, or a folder ``<name>`` of files."""
    single = os.path.join(root, f"{name}.parquet")
    folder = os.path.join(root, name)
    if not os.path.exists(single) and os.path.isdir(folder):
        return folder
    return single


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
