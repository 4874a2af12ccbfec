"""Device control: raw ADC counts to calibrated cycles, vent and pump decisions, payloads.

A device cycle is (site_id, cycle_ts). Samples are hash-partitioned by cycle
once; de-duplication, the per-sample-number pairing of air readings and the
per-cycle means are then aggregates on supersets of that key, so Spark adds
no further exchange for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.operators.joins import join_catalog
from canopy.functions.channels import (
    DEVICE_DRY_THRESHOLD,
    DEVICE_ORDER,
    FEATURES,
    VENT_AIR_TEMP,
    VENT_CLOSED_ANGLE,
    VENT_CO2,
    VENT_OPEN_ANGLE,
)

# Full scale of the 12-bit converter.
ADC_MAX = 4095

_CYCLE = ["site_id", "cycle_ts"]


def _clamp(x: Column, lo: float, hi: float) -> Column:
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(float(lo))), F.lit(float(hi))))


def _trunc_div(a: Column, mul: int) -> Column:
    """``trunc(a * mul / 4095)`` in integer arithmetic (rounds toward zero)."""
    return F.try_divide(a.cast("long") * F.lit(mul), F.lit(ADC_MAX)).cast("long")


def calibrated_value(channel: Column, adc: Column) -> Column:
    """Physical value of a raw count for its channel; a null count gives null."""
    a = adc.cast("double")
    soil_t = a / F.lit(float(ADC_MAX)) * F.lit(330.0)
    soil_t = F.when(soil_t > 50, F.lit(20.0) + F.lit(0.3) * (soil_t - F.lit(50.0))).otherwise(soil_t)
    pct = _clamp(a / F.lit(float(ADC_MAX)) * F.lit(100.0), 0, 100)
    value = (
        F.when(channel == "co2", F.lit(350) + _trunc_div(adc, 1650))
        .when(channel.isin("soil_moisture", "light"), pct)
        .when(channel == "soil_temp", _clamp(soil_t, 15, 35))
        .when(channel == "air_temp", _clamp(F.lit(15) + _trunc_div(adc, 25), 15, 40))
        .when(channel == "air_humidity", _clamp(F.lit(20) + _trunc_div(adc, 70), 20, 90))
    )
    return F.when(adc.isNotNull(), value.cast("double"))


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Samples with exact repeats removed, hash-partitioned by cycle."""
    return samples.repartition(*_CYCLE).dropDuplicates(["site_id", "cycle_ts", "channel", "sample_no", "adc"])


def calibrate(samples: DataFrame) -> DataFrame:
    """Add ``value``, the calibrated reading of each sample."""
    return samples.withColumn("value", calibrated_value(F.col("channel"), F.col("adc")))


def _in_range(adc: Column) -> Column:
    return adc.isNotNull() & (adc >= 0) & (adc <= ADC_MAX)


def average_cycles(calibrated: DataFrame) -> DataFrame:
    """One row per cycle: six channel values with air and soil-temperature validity flags.

    Air pairs are the air_temp and air_humidity samples of one sample number;
    a pair counts only when both exist with counts in range. Soil temperature
    averages its in-range samples. Moisture, light and CO2 take sample 0.
    """
    ch, v, a = F.col("channel"), F.col("value"), F.col("adc")
    per_no = calibrated.groupBy(*_CYCLE, "sample_no").agg(
        F.max(F.when(ch == "air_temp", v)).alias("t"),
        F.max(F.when(ch == "air_humidity", v)).alias("h"),
        F.bool_or(F.when(ch == "air_temp", _in_range(a))).alias("t_ok"),
        F.bool_or(F.when(ch == "air_humidity", _in_range(a))).alias("h_ok"),
        F.sum(F.when((ch == "soil_temp") & _in_range(a), v)).alias("st_sum"),
        F.count(F.when((ch == "soil_temp") & _in_range(a), F.lit(1))).alias("st_n"),
        *[F.max(F.when(ch == c, v)).alias(c) for c in ("soil_moisture", "light", "co2")],
    )
    pair = F.coalesce(F.col("t_ok"), F.lit(False)) & F.coalesce(F.col("h_ok"), F.lit(False))
    s0 = F.col("sample_no") == 0
    cycles = per_no.groupBy(*_CYCLE).agg(
        F.avg(F.when(pair, F.col("t"))).alias("air_temp"),
        F.avg(F.when(pair, F.col("h"))).alias("air_humidity"),
        F.count_if(pair).alias("_pairs"),
        F.sum("st_sum").alias("_st_sum"),
        F.sum("st_n").alias("_st_n"),
        *[F.max(F.when(s0, F.col(c))).alias(c) for c in ("soil_moisture", "light", "co2")],
    )
    return cycles.select(
        *_CYCLE,
        F.when(F.col("_st_n") > 0, F.col("_st_sum") / F.col("_st_n")).alias("soil_temp"),
        "co2",
        "air_temp",
        "air_humidity",
        "soil_moisture",
        "light",
        (F.col("_pairs") > 0).alias("air_ok"),
        (F.col("_st_n") > 0).alias("soil_temp_ok"),
    )


def ventilation(cycles: DataFrame) -> DataFrame:
    """Add ``vent_open`` and ``vent_angle``: hot air with a valid read, or high CO2."""
    hot = F.coalesce(F.col("air_ok") & (F.col("air_temp") > F.lit(VENT_AIR_TEMP)), F.lit(False))
    stale = F.coalesce(F.col("co2") > F.lit(VENT_CO2), F.lit(False))
    open_ = hot | stale
    return cycles.withColumn("vent_open", open_).withColumn(
        "vent_angle", F.when(open_, F.lit(VENT_OPEN_ANGLE)).otherwise(F.lit(VENT_CLOSED_ANGLE)).cast("int")
    )


def refused_permits(permits: DataFrame) -> DataFrame:
    """Per (site, asking cycle), whether any answer refused irrigation."""
    return permits.groupBy("site_id", F.col("requested_at").alias("cycle_ts")).agg(
        F.bool_or(F.coalesce(F.col("allow") == F.lit(False), F.lit(False))).alias("_refused")
    )


def irrigation(cycles: DataFrame, permits: DataFrame | None = None, dry_below: float = DEVICE_DRY_THRESHOLD) -> DataFrame:
    """Add ``dry``, ``permit`` and ``irrigate``; an unanswered or missing permit allows."""
    rows = cycles if permits is None else cycles.join(refused_permits(permits), _CYCLE, "left")
    refused = F.coalesce(F.col("_refused"), F.lit(False)) if permits is not None else F.lit(False)
    dry = F.coalesce(F.col("soil_moisture") < F.lit(float(dry_below)), F.lit(False))
    out = rows.withColumn("dry", dry).withColumn("permit", ~refused)
    out = out.withColumn("irrigate", F.col("dry") & F.col("permit") & F.col("air_ok") & F.col("soil_temp_ok"))
    return out.drop("_refused") if permits is not None else out


def published(cycles: DataFrame) -> Column:
    """A cycle is published when both the air and the soil-temperature reads succeeded."""
    return F.col("air_ok") & F.col("soil_temp_ok")


def site_sensors(sensors: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Per site, one column for each channel with the ``id`` and ``code`` of its sensor: the latest installed, then the highest id."""
    types = sensor_types.select(F.col("id").alias("sensor_type_id"), F.lower(F.trim("code")).alias("channel"))
    rows = sensors.join(types, "sensor_type_id", "inner").where(F.col("channel").isin(DEVICE_ORDER))
    newest = rows.groupBy("site_id", "channel").agg(F.max(F.struct("installed_at", "id", "sensor_code")).alias("s"))
    own = F.struct(F.col("s.id").alias("id"), F.col("s.sensor_code").alias("code"))
    return newest.groupBy("site_id").agg(*[F.max(F.when(F.col("channel") == c, own)).alias(f"_{c}") for c in DEVICE_ORDER])


def batch_items(cycles: DataFrame, sensors: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Add ``items``, the readings of each cycle in device order: channel, sensor_id, code, value and unit."""
    # The sensor-type catalogue has a fixed, small size, so its units travel as literals.
    units = {r["channel"]: r["unit"] for r in sensor_types.select(F.lower(F.trim("code")).alias("channel"), "unit").collect()}
    rows = join_catalog(cycles, site_sensors(sensors, sensor_types), "site_id", "left")
    items = [
        F.struct(
            F.lit(c).alias("channel"),
            F.col(f"_{c}.id").alias("sensor_id"),
            F.col(f"_{c}.code").alias("code"),
            F.col(c).alias("value"),
            F.lit(units.get(c)).cast("string").alias("unit"),
        )
        for c in DEVICE_ORDER
    ]
    return rows.withColumn("items", F.array(*items)).select(*cycles.columns, "items")


def batch_body(items: Column | str = "items") -> Column:
    """The JSON body that posts these readings: no timestamp, nulls kept."""
    item = lambda x: F.struct(x["code"].alias("codigo_sensor"), x["value"].alias("valor"), F.struct(x["unit"].alias("unit")).alias("raw_data"))
    return F.to_json(F.transform(items, item), {"ignoreNullFields": "false"})


def encode_payloads(cycles: DataFrame, sensors: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """The JSON batch body of each cycle: six items in device order, no timestamp."""
    return batch_items(cycles, sensors, sensor_types).select("site_id", "cycle_ts", batch_body().alias("body"))
