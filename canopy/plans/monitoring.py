"""The dashboard refresh for every site: window, alignment, KPIs, alert and prediction.

Each site gets the first non-empty window of the requested length, 360 and
1440 minutes. Its readings are aligned as in training; ``window_minutes`` is
carried as a grouping key (it is fixed per site), so no join is needed to
bring it back after alignment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.channels import FEATURES, LABEL_THRESHOLD
from canopy.operators import latest as L
from canopy.operators.model import score_complete
from canopy.operators.monitor import kpis, missing_features, threshold_alert
from canopy.operators.readings import fallback_window
from canopy.operators.timeseries import align
from canopy.plans.common import DEFAULT_AS_OF, cleaned
from canopy.session import materialize, scratch_path

_KEYS = ["site_id", "window_minutes"]


def monitor_window(readings: DataFrame, as_of=DEFAULT_AS_OF, minutes: int = 60) -> DataFrame:
    """Per site, the readings of its fallback window, with ``window_minutes``.

    The window is a pushed-down range on the stored time.
    """
    return fallback_window(readings, as_of, minutes)


def monitor_aligned(window: DataFrame) -> DataFrame:
    """The aligned series of each site's window."""
    return align(window.where(F.col("channel").isin(FEATURES)), FEATURES, keys=_KEYS)


def channel_kpis_of(aligned: DataFrame) -> DataFrame:
    """Latest and mean per site and modelled channel with a value in the window."""
    return kpis(aligned, FEATURES, _KEYS).select(
        "site_id", "channel", F.col("window_minutes").cast("int"), "latest", "mean"
    )


def last_rows(aligned: DataFrame) -> DataFrame:
    """Each site's last aligned row, with the names of its null features."""
    return L.latest_row(aligned, _KEYS).withColumn("missing", missing_features(FEATURES))


def predict_rows(model, rows: DataFrame, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Score rows with no missing feature; others keep null prediction, probability and confidence."""
    return score_complete(model, rows, threshold).drop("rule")


def site_report(
    readings: DataFrame,
    model,
    as_of=DEFAULT_AS_OF,
    minutes: int = 60,
    threshold: float = LABEL_THRESHOLD,
    out: str | None = None,
    newest: DataFrame | None = None,
) -> DataFrame:
    """One row per site with data in its fallback window: KPI, alert, prediction, freshness.

    When ``out`` is given, the per-channel KPIs, the series and the 200-row
    tail of each site's window are written under it. ``newest`` may give
    each site's newest reading time (site_id, last_ts) when a caller keeps
    it up to date; otherwise it is computed from ``readings``.
    """
    window = monitor_window(readings, as_of, minutes)
    aligned = monitor_aligned(window)
    if out:
        # Several tables read the aligned window; it holds at most a day of
        # buckets per site, so it is written once instead of recomputed.
        aligned = materialize(aligned, "monitor-aligned")
    last = predict_rows(model, last_rows(aligned), threshold)
    kpi = channel_kpis_of(aligned).where(F.col("channel") == "soil_moisture").select(
        "site_id", F.col("mean").alias("soil_moisture_mean")
    )
    if newest is None:
        fresh = L.freshness(readings.where(F.col("site_id").isNotNull()), as_of).select("site_id", "last_ts")
    else:
        fresh = newest.groupBy("site_id").agg(F.max("last_ts").alias("last_ts"))
    report = (
        last.join(kpi, "site_id", "left")
        .join(fresh, "site_id", "left")
        .select(
            "site_id",
            F.col("window_minutes").cast("int"),
            "bucket",
            "soil_moisture",
            "soil_moisture_mean",
            threshold_alert("soil_moisture", threshold).alias("alert"),
            "missing",
            "prediction",
            "confidence",
            "last_ts",
        )
    )
    if out:
        channel_kpis_of(aligned).write.mode("overwrite").parquet(f"{out}/channel_kpis")
        L.series(aligned, FEATURES, _KEYS).write.mode("overwrite").parquet(f"{out}/series")
        L.tail(aligned, 200, _KEYS).write.mode("overwrite").parquet(f"{out}/tail")
    return report


# ---- queries ----


def channel_kpis(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, minutes: int = 60) -> DataFrame:
    """Dashboard KPIs per site and channel over the fallback window."""
    window = monitor_window(cleaned(spark, root), as_of, minutes)
    return channel_kpis_of(monitor_aligned(window))


def moisture_alert(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, minutes: int = 60, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Low soil-moisture alert per site from its last aligned row."""
    if not 5 <= threshold <= 100:
        raise ValueError("the alert threshold must lie between 5 and 100")
    aligned = monitor_aligned(monitor_window(cleaned(spark, root), as_of, minutes))
    last = L.latest_row(aligned, _KEYS)
    return last.select("site_id", "bucket", "soil_moisture", threshold_alert("soil_moisture", threshold).alias("alert"))


def missing_features_latest(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, minutes: int = 60) -> DataFrame:
    """Per site, the null features of its last aligned row in the window."""
    aligned = monitor_aligned(monitor_window(cleaned(spark, root), as_of, minutes))
    return last_rows(aligned).select("site_id", "bucket", "missing")


def predict_last_aligned(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, minutes: int = 60) -> DataFrame:
    """Dashboard prediction per site: score its last aligned row, or list what it lacks."""
    from canopy.plans.training import training_run

    run = training_run(spark, root)
    aligned = monitor_aligned(monitor_window(cleaned(spark, root), as_of, minutes))
    rows = predict_rows(run.model, last_rows(aligned), run.threshold)
    return rows.select(
        "site_id",
        F.col("bucket").alias("ts"),
        F.lit("last_aligned").alias("source"),
        F.col("window_minutes").cast("int"),
        "missing",
        "prediction",
        "confidence",
    )


def site_monitor_report(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, minutes: int = 60, threshold: float = LABEL_THRESHOLD
) -> DataFrame:
    """Whole dashboard refresh for all sites, writing KPIs, series and tails beside it."""
    from canopy.plans.training import training_run

    run = training_run(spark, root)
    out = scratch_path(spark, "site-monitor")
    report = site_report(cleaned(spark, root), run.model, as_of, minutes, threshold, out)
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")
