"""Jobs over stored readings: loading, windows, alignment and latest views.

Each public function takes a session and the folder holding the tables and
returns a DataFrame; parameters have the dashboard's and trainer's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.channels import ALL_CHANNELS, DEFAULT_BUCKET, DEFAULT_FILL_LIMIT, FEATURES
from canopy.operators import latest as L
from canopy.operators.readings import enrich_readings as _enrich
from canopy.operators.readings import fallback_window, select_channels as _select
from canopy.operators.readings import trailing_window, window_minutes
from canopy.operators.timeseries import align, bucket_last, wide_buckets
from canopy.plans.common import DEFAULT_AS_OF, cleaned, modelled, prepare
from canopy.session import scratch_path
from canopy.sources.tables import read_table


def write_readings_by_day(df: DataFrame, path: str) -> None:
    """Write cleaned readings as Parquet partitioned by UTC day.

    Rows are clustered by day, a large day over several files, and sorted by (sensor_id, ts) inside each file,
    so day predicates prune folders and sensor/time predicates skip row groups.
    """
    (
        df.hint("rebalance", "day")
        .sortWithinPartitions("day", "sensor_id", "ts")
        .write.mode("overwrite")
        .partitionBy("day")
        .parquet(path)
    )


def load_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load stored readings with declared types, clean them, and write them by day.

    Returns the written table, read back (which also cuts the lineage).
    """
    df = cleaned(spark, root)
    path = out or scratch_path(spark, "readings-by-day")
    write_readings_by_day(df, path)
    return spark.read.parquet(path).select(
        "id", "sensor_id", "site_id", "sensor_code", "channel", "value", "ts", "day"
    )


def enrich_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its sensor's trimmed code, or ``sensor_<id>`` when unregistered."""
    prepare(spark)
    return _enrich(read_table(spark, root, "readings"), read_table(spark, root, "sensors"))


def trailing_window_readings(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, minutes: int = 60
) -> DataFrame:
    """Cleaned readings with ``as_of - minutes <= ts <= as_of``."""
    df = trailing_window(cleaned(spark, root), as_of, window_minutes(minutes))
    return df.drop("day")


def fallback_window_readings(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, minutes: int = 60
) -> DataFrame:
    """Per site, the readings of the first non-empty window of ``minutes``, 360 and 1440."""
    df = fallback_window(cleaned(spark, root), as_of, minutes)
    return df.select("site_id", "window_minutes", "id", "sensor_id", "channel", "value", "ts")


def select_channels(spark: SparkSession, root: str) -> DataFrame:
    """Readings of the six modelled channels, named by channel."""
    return _select(cleaned(spark, root))


def bucket_last_values(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Per site, channel and bucket, the last non-null value."""
    return bucket_last(modelled(spark, root), bucket).select("site_id", "channel", "bucket", "value")


def unfilled_wide_buckets(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """One row per site and bucket with a value, a column per channel, before any fill."""
    return wide_buckets(modelled(spark, root), FEATURES, bucket).select("site_id", "bucket", *FEATURES)


def aligned_readings(
    spark: SparkSession,
    root: str,
    bucket: str = DEFAULT_BUCKET,
    limit: int = DEFAULT_FILL_LIMIT,
    as_of: str | None = None,
    minutes: int | None = None,
    channels: list[str] = FEATURES,
) -> DataFrame:
    """The aligned series of every site, optionally over a trailing window of readings."""
    rows = cleaned(spark, root).where(F.col("channel").isin(channels))
    if as_of is not None and minutes is not None:
        rows = trailing_window(rows, as_of, window_minutes(minutes))
    return align(rows, channels, bucket, limit).select("site_id", "bucket", *channels)


def align_readings(spark: SparkSession, root: str) -> DataFrame:
    """Aligned series: 30-second buckets, last value per channel, fill of at most 10 rows."""
    return aligned_readings(spark, root)


def align_readings_all_channels(spark: SparkSession, root: str) -> DataFrame:
    """Aligned series keeping every channel, ph and leaf wetness included."""
    return aligned_readings(spark, root, channels=ALL_CHANNELS)


def align_readings_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily aligned series: last value per UTC day, fill of at most 10 earlier days with data."""
    return aligned_readings(spark, root, bucket="1 day")


def latest_aligned_row(spark: SparkSession, root: str) -> DataFrame:
    """Per site, its last aligned row, complete or not."""
    return L.latest_row(aligned_readings(spark, root)).select("site_id", "bucket", *FEATURES)


def latest_complete_row(spark: SparkSession, root: str) -> DataFrame:
    """Per site, its last aligned row with every feature."""
    return L.latest_complete_row(aligned_readings(spark, root)).select("site_id", "bucket", *FEATURES)


def channel_series(spark: SparkSession, root: str) -> DataFrame:
    """Points per site and channel of the aligned series, filled points included."""
    return L.series(aligned_readings(spark, root))


def recent_aligned_tail(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    """Per site, its newest ``n`` aligned rows; ``rn`` counts up from the oldest of them."""
    return L.tail(aligned_readings(spark, root), n).select("site_id", "bucket", "rn", *FEATURES)


def latest_readings_per_sensor(spark: SparkSession, root: str, sensor_ids: list[int] | None = None) -> DataFrame:
    """Every reading with its sensor's newest timestamp, ties kept."""
    prepare(spark)
    rows = read_table(spark, root, "readings").select(
        "id", "sensor_id", F.when(~F.isnan("value"), F.col("value")).alias("value"), "ts"
    )
    return L.latest_per_sensor(rows, sensor_ids).select("id", "sensor_id", "value", "ts")


def latest_sensor_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per site, the newest raw value of each modelled channel, whatever its age."""
    return L.snapshot(modelled(spark, root)).select("site_id", *FEATURES, "latest_ts")


def data_freshness(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per site, its newest reading time next to the reference instant."""
    rows = cleaned(spark, root).where(F.col("site_id").isNotNull())
    return L.freshness(rows, as_of)
