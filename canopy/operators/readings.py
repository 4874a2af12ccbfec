"""Loading, cleaning and windowing stored readings.

``clean_readings`` is the common first step: it attaches each reading's
sensor code, site and channel through the (small) sensor catalogue and turns
NaN values into null. The catalogue join broadcasts the catalogue only when
its row count is under a bound (``canopy.operators.joins``) and is a shuffle
join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.channels import FALLBACK_MINUTES, FEATURES
from canopy.functions.cleaning import as_instant, comma_decimal_number, nan_to_null, parse_instant, strip_ws
from canopy.operators.joins import join_catalog
from canopy.session import materialize


def sensor_catalog(sensors: DataFrame, sensor_types: DataFrame | None = None) -> DataFrame:
    """One row per sensor: id, site, trimmed code and channel (lower-cased type code)."""
    cat = sensors.select(
        F.col("id").alias("sensor_id"),
        "site_id",
        "sensor_type_id",
        strip_ws("sensor_code").alias("sensor_code"),
    )
    if sensor_types is None:
        return cat.drop("sensor_type_id")
    types = sensor_types.select(
        F.col("id").alias("sensor_type_id"), F.lower(strip_ws("code")).alias("channel")
    )
    return cat.join(types, "sensor_type_id", "left").drop("sensor_type_id")


def enrich_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Attach each reading's sensor code; unregistered sensors get ``sensor_<id>``.

    All readings are kept. Columns: id, sensor_id, sensor_code, value, ts.
    """
    cat = sensor_catalog(sensors)
    return (
        join_catalog(readings.select("id", "sensor_id", "value", "ts"), cat.select("sensor_id", "sensor_code"), "sensor_id", "left")
        .select(
            "id",
            "sensor_id",
            F.coalesce("sensor_code", F.concat(F.lit("sensor_"), F.col("sensor_id").cast("string"))).alias(
                "sensor_code"
            ),
            nan_to_null("value").alias("value"),
            "ts",
        )
    )


def clean_readings(readings: DataFrame, sensors: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Readings with declared types, cleaned values and their sensor, site and channel.

    One row per reading; repeated deliveries and timestamp ties are kept.
    Orphan readings keep a fallback code and have null site and channel.
    Columns: id, sensor_id, site_id, sensor_code, channel, value, ts, day.
    """
    cat = sensor_catalog(sensors, sensor_types)
    return (
        join_catalog(readings.select("id", "sensor_id", "value", "ts").where(F.col("ts").isNotNull()), cat, "sensor_id", "left")
        .select(
            "id",
            "sensor_id",
            "site_id",
            F.coalesce("sensor_code", F.concat(F.lit("sensor_"), F.col("sensor_id").cast("string"))).alias(
                "sensor_code"
            ),
            "channel",
            nan_to_null("value").alias("value"),
            "ts",
            F.to_date("ts").alias("day"),
        )
    )


def coerce_readings(df: DataFrame) -> DataFrame:
    """Clean readings whose columns may arrive as text (CSV exports, text-typed sources).

    value: stripped, a decimal comma read as a point, parsed, else null; NaN
    becomes null. sensor_code: stripped. ts: parsed as an instant; rows whose
    ts does not parse are dropped. Null values are kept.
    """
    types = dict(df.dtypes)
    out = df
    if "value" in types:
        v = comma_decimal_number("value") if types["value"] == "string" else F.col("value").cast("double")
        out = out.withColumn("value", nan_to_null(v))
    if "sensor_code" in types:
        out = out.withColumn("sensor_code", strip_ws("sensor_code"))
    if "ts" in types:
        t = parse_instant("ts") if types["ts"] == "string" else F.col("ts").cast("timestamp")
        out = out.withColumn("ts", t).where(F.col("ts").isNotNull())
    return out


def select_channels(cleaned: DataFrame, channels: list[str] = FEATURES) -> DataFrame:
    """Readings of the given channels (default: the six modelled ones); null values kept."""
    return cleaned.where(F.col("channel").isin(channels)).select("id", "site_id", "sensor_id", "channel", "value", "ts")


def window_minutes(minutes: int | None, default: int = 60) -> int:
    """A non-positive or missing window length means the default."""
    return default if minutes is None or minutes <= 0 else int(minutes)


def trailing_window(df: DataFrame, as_of, minutes: int, ts_col: str = "ts") -> DataFrame:
    """Rows with ``as_of - minutes <= ts <= as_of``, both ends included.

    Rows after ``as_of`` (clocks running ahead) are excluded. The range is a
    plain comparison on the stored column, so it reaches the Parquet scan as
    a pushed filter and prunes day partitions when the table has them.
    """
    hi = as_instant(as_of)
    lo = hi - F.make_dt_interval(mins=F.lit(int(minutes)))
    cond = (F.col(ts_col) >= lo) & (F.col(ts_col) <= hi)
    if "day" in df.columns:
        cond = cond & (F.col("day") >= F.to_date(lo)) & (F.col("day") <= F.to_date(hi))
    return df.where(cond)


def fallback_window(
    df: DataFrame,
    as_of,
    minutes: int = 60,
    keys: list[str] = ["site_id"],
    tiers: list[int] = FALLBACK_MINUTES,
) -> DataFrame:
    """Per key, the first of ``minutes``, then each tier, whose trailing window holds a row.

    One scan of the widest window finds each key's newest row; a key's
    window is the first candidate that reaches back to it. The per-key
    choice is one row per key, written once and joined back on the key
    (broadcast when its row count is small). Rows without a key
    are left out; keys with no row in the widest window give no rows.
    Adds ``window_minutes``.
    """
    minutes = window_minutes(minutes)
    candidates = [minutes] + [t for t in tiers]
    widest = max(candidates)
    hi = as_instant(as_of)
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    scoped = trailing_window(df.where(has_key), as_of, widest)
    newest = scoped.groupBy(*keys).agg(F.max("ts").alias("_newest"))
    choice = None
    for m in reversed(candidates):
        reach = F.col("_newest") >= hi - F.make_dt_interval(mins=F.lit(int(m)))
        choice = F.when(reach, F.lit(m)) if choice is None else F.when(reach, F.lit(m)).otherwise(choice)
    # One row per key: materialised once, then broadcast when proven small.
    tiers_df = materialize(newest.select(*keys, choice.cast("int").alias("window_minutes")), "window-tiers")
    return join_catalog(scoped, tiers_df, keys, "inner").where(
        F.col("ts") >= hi - F.make_dt_interval(mins=F.col("window_minutes"))
    )
