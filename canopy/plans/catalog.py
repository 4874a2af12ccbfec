"""Catalog jobs: applying change feeds and checking declared constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import catalog as C
from canopy.plans.common import prepare
from canopy.session import scratch_path, temporary_tables
from canopy.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, name)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def upsert_sites(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The sites snapshot after the change feed, written with all columns; bad new ids quarantined."""
    snapshot, quarantined = C.upsert_sites(_t(spark, root, "sites"), _t(spark, root, "site_updates"))
    path = out or scratch_path(spark, "sites-snapshot")
    snapshot.write.mode("overwrite").parquet(f"{path}/sites")
    quarantined.write.mode("overwrite").parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/sites").select("id", "name", "location", "status", "installed_at", "source")


def resolve_sensor_types(spark: SparkSession, root: str) -> DataFrame:
    """Each registration's sensor type id, or null."""
    regs = C.resolve_types(_t(spark, root, "sensor_registrations"), _t(spark, root, "sensor_types"))
    return regs.select("registration_id", "type_code", "sensor_type_id")


def register_sensors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Outcome of each registration; the new sensors snapshot and the rejects are written.

    A registration delivered several times as the same row counts once.
    """
    sensors = _t(spark, root, "sensors")
    regs = _t(spark, root, "sensor_registrations").distinct()
    path = out or scratch_path(spark, "sensors-snapshot")
    with temporary_tables(spark):
        C.register_sensors(sensors, regs, _t(spark, root, "sensor_types")).write.mode("overwrite").parquet(f"{path}/outcomes")
    outcomes = spark.read.parquet(f"{path}/outcomes")
    sensors.unionByName(C.inserted_sensors(regs, outcomes)).write.mode("overwrite").parquet(f"{path}/sensors")
    regs.join(outcomes.where(F.col("outcome") != "inserted").select("registration_id", "outcome"), "registration_id").write.mode(
        "overwrite"
    ).parquet(f"{path}/quarantine")
    return outcomes


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child values that match no parent, per declared foreign key."""
    frames = [
        C.orphans(_t(spark, root, child), col, _t(spark, root, parent), pcol, f"{child}.{col}")
        for child, col, parent, pcol in C.FOREIGN_KEYS
    ]
    return _union(frames)


def restricted_parent_changes(spark: SparkSession, root: str) -> DataFrame:
    """Parents that a restricting foreign key protects, with their child counts."""
    frames = [
        C.referenced_parents(_t(spark, root, child), col, _t(spark, root, parent), pcol, f"{child}.{col}", parent)
        for child, col, parent, pcol in C.FOREIGN_KEYS
    ]
    return _union(frames)


# Primary and unique keys: (table, column, compared as text).
UNIQUE_KEYS = [
    ("sites", "id", False),
    ("sensor_types", "id", False),
    ("sensor_types", "code", True),
    ("system_settings", "key", True),
    ("sensors", "id", False),
    ("sensors", "sensor_code", True),
    ("readings", "id", False),
]


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Values of primary and unique keys held by more than one row."""
    return _union([C.duplicates(_t(spark, root, t), c, f"{t}.{c}", text) for t, c, text in UNIQUE_KEYS])


def check_column_constraints(spark: SparkSession, root: str) -> DataFrame:
    """NOT NULL, length and decimal-range violations of stored rows."""
    readings = _t(spark, root, "readings")
    v = F.col("value")
    out_of_range = v.isNotNull() & (F.isnan(v) | (F.abs(v) >= F.lit(1_000_000.0)))
    r = C.violations(
        readings,
        "readings",
        [C.not_null("sensor_id"), C.not_null("ts"), C.not_null("value"), ("value", "decimal_range", out_of_range), C.too_long("status", 20)],
    )
    s = C.violations(
        _t(spark, root, "sites"),
        "sites",
        [C.not_null("name"), C.not_null("location"), C.too_long("name", 200), C.too_long("location", 200), C.too_long("crop", 50), C.too_long("status", 20)],
    )
    n = C.violations(
        _t(spark, root, "sensors"),
        "sensors",
        [C.not_null("sensor_code"), C.too_long("sensor_code", 50), C.too_long("location", 100), C.too_long("status", 20)],
    )
    return _union([r, s, n])
