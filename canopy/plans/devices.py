"""Device control jobs over raw ADC samples and permit answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.channels import FEATURES
from canopy.operators import devices as D
from canopy.operators.ahead import stretches
from canopy.plans.common import prepare
from canopy.session import scratch_path
from canopy.sources.tables import read_table

DECISION_COLUMNS = [
    "site_id", "cycle_ts", *FEATURES, "air_ok", "soil_temp_ok", "vent_open", "dry", "permit", "irrigate", "published",
]


def _samples(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "adc_samples")


def cycles_of(samples: DataFrame) -> DataFrame:
    """Averaged cycles from raw samples (repeats removed, calibrated)."""
    return D.average_cycles(D.calibrate(D.distinct_samples(samples)))


def decide(samples: DataFrame, permits: DataFrame) -> DataFrame:
    """Every cycle with its values, validity flags, vent and pump decisions and publish flag."""
    cycles = D.irrigation(D.ventilation(cycles_of(samples)), permits)
    return cycles.withColumn("published", D.published(cycles)).select(*DECISION_COLUMNS)


# ---- queries ----


def calibrate_samples(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw sample with its calibrated value."""
    return D.calibrate(D.distinct_samples(_samples(spark, root))).select(
        "site_id", "cycle_ts", "channel", "sample_no", "adc", "value"
    )


def average_cycles(spark: SparkSession, root: str) -> DataFrame:
    """One row of six channel values and validity flags per device cycle."""
    return cycles_of(_samples(spark, root))


def ventilation_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Whether the vent opens in each cycle, and its angle."""
    return D.ventilation(cycles_of(_samples(spark, root))).select("site_id", "cycle_ts", "vent_open", "vent_angle")


def irrigation_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Whether the pump runs in each cycle."""
    permits = read_table(spark, root, "irrigation_permits")
    return D.irrigation(cycles_of(_samples(spark, root)), permits).select("site_id", "cycle_ts", "dry", "permit", "irrigate")


def valid_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Cycles whose air and soil-temperature reads both succeeded."""
    cycles = cycles_of(_samples(spark, root))
    return cycles.where(D.published(cycles)).select("site_id", "cycle_ts", *FEATURES)


def encode_cycle_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The JSON batch body each published cycle posts."""
    cycles = valid_cycles(spark, root)
    return D.encode_payloads(cycles, read_table(spark, root, "sensors"), read_table(spark, root, "sensor_types"))


def device_control_cycles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole control job: decisions per cycle, written with the payloads of published cycles."""
    samples = _samples(spark, root)
    decisions = decide(samples, read_table(spark, root, "irrigation_permits"))
    path = out or scratch_path(spark, "device-control")
    decisions.write.mode("overwrite").parquet(f"{path}/decisions")
    table = spark.read.parquet(f"{path}/decisions")
    sent = table.where(F.col("published")).select("site_id", "cycle_ts", *FEATURES)
    D.encode_payloads(sent, read_table(spark, root, "sensors"), read_table(spark, root, "sensor_types")).write.mode(
        "overwrite"
    ).parquet(f"{path}/payloads")
    return table


def log_control_actions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the control action log: when each site's pump and vent were switched on, for how long and for how many cycles.

    An actuator keeps its state until the site's next cycle, published or not.
    """
    cycles = decide(_samples(spark, root), read_table(spark, root, "irrigation_permits"))
    states = F.array(*[F.struct(F.lit(name).alias("actuator"), F.col(on).alias("on")) for name, on in (("pump", "irrigate"), ("vent", "vent_open"))])
    runs = stretches(cycles.select("site_id", "cycle_ts", F.inline(states)), ["site_id", "actuator"], "cycle_ts", F.col("on"))
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    path = f"{out or scratch_path(spark, 'control-actions')}/control_actions"
    runs.select("site_id", "actuator", "started_at", "ended_at", seconds.alias("duration_s"), F.col("n_rows").alias("n_cycles")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
