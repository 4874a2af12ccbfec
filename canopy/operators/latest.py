"""Latest rows, tails and long views of aligned series and raw readings.

Per-key "latest" picks use ``max_by`` in a grouped aggregate, which combines
map-side, so a hot key never sends all its rows to one task. Tails use a
ranked window; Spark plans it with a per-partition group limit before the
shuffle, so only ``n`` rows per key and map task cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.channels import FEATURES
from canopy.functions.ordering import latest_key


def latest_row(aligned: DataFrame, keys: list[str] = ["site_id"], order: str = "bucket") -> DataFrame:
    """Per key, the row with the greatest ``order`` value, all columns as they are."""
    others = [c for c in aligned.columns if c not in keys]
    picked = aligned.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def complete_rows(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Rows where every listed feature is non-null."""
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def latest_complete_row(aligned: DataFrame, features: list[str] = FEATURES, keys: list[str] = ["site_id"]) -> DataFrame:
    """Per key, the latest row with every feature; keys without one give no row."""
    return latest_row(complete_rows(aligned, features), keys)


def tail(aligned: DataFrame, n: int = 200, keys: list[str] = ["site_id"], order: str = "bucket") -> DataFrame:
    """Per key, the ``n`` rows with the greatest ``order``; ``rn`` counts up from the oldest kept."""
    newest_first = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    kept = aligned.withColumn("_rd", F.row_number().over(newest_first)).where(F.col("_rd") <= n)
    size = Window.partitionBy(*keys)
    rn = (F.count(F.lit(1)).over(size) - F.col("_rd") + 1).cast("int")
    cols = [c for c in aligned.columns if c not in keys and c != order]
    return kept.select(*keys, order, rn.alias("rn"), *cols)


def series(aligned: DataFrame, channels: list[str] = FEATURES, keys: list[str] = ["site_id"]) -> DataFrame:
    """Long view: one row per key, channel and bucket with a non-null value."""
    long = aligned.unpivot([*keys, "bucket"], channels, "channel", "value")
    return long.where(F.col("value").isNotNull()).select(*keys, "channel", "bucket", "value")


def latest_per_sensor(readings: DataFrame, sensor_ids: list[int] | None = None) -> DataFrame:
    """Every reading carrying its sensor's newest ``ts``; ties all survive.

    The newest ``ts`` per sensor is a grouped max (one row per sensor), then
    readings are semi-joined to it on (sensor_id, ts).
    """
    rows = readings if sensor_ids is None else readings.where(F.col("sensor_id").isin(sensor_ids))
    newest = rows.groupBy("sensor_id").agg(F.max("ts").alias("ts"))
    return rows.join(newest, ["sensor_id", "ts"], "left_semi")


def snapshot(selected: DataFrame, channels: list[str] = FEATURES, keys: list[str] = ["site_id"]) -> DataFrame:
    """Per key, the value of the latest reading of each channel, null values included.

    ``latest_ts`` is the greatest ``ts`` among the chosen readings, which is
    the key's newest reading of any listed channel.
    """
    rows = selected.where(F.col("channel").isin(channels)).withColumn("_k", latest_key("ts", "id"))
    aggs = [F.max_by("value", F.when(F.col("channel") == c, F.col("_k"))).alias(c) for c in channels]
    return rows.groupBy(*keys).agg(*aggs, F.max("ts").alias("latest_ts"))


def freshness(readings: DataFrame, as_of, keys: list[str] = ["site_id"]) -> DataFrame:
    """Per key, the newest reading time, the reference instant and the age in seconds."""
    from canopy.functions.cleaning import as_instant

    ref = as_instant(as_of)
    newest = readings.groupBy(*keys).agg(F.max("ts").alias("last_ts"))
    age = (F.unix_micros(ref) - F.unix_micros(F.col("last_ts"))) / F.lit(1_000_000.0)
    return newest.select(*keys, "last_ts", ref.alias("as_of"), age.cast("double").alias("age_seconds"))
