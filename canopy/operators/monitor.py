"""Dashboard figures over an aligned window: KPIs, alerts and missing features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.channels import FEATURES, LABEL_THRESHOLD


def kpis(aligned: DataFrame, channels: list[str] = FEATURES, keys: list[str] = ["site_id"]) -> DataFrame:
    """Per key and channel: the value in the key's last aligned row and the mean of the filled column.

    A channel without any value in the window has no row. The mean skips nulls
    and is null when the latest value is null. Values are unrounded.
    """
    long = aligned.unpivot([*keys, "bucket"], channels, "channel", "value")
    per = long.groupBy(*keys, "channel").agg(
        F.max_by("value", F.col("bucket")).alias("latest"),
        F.avg("value").alias("_mean"),
    )
    per = per.where(F.col("_mean").isNotNull())
    return per.select(*keys, "channel", "latest", F.when(F.col("latest").isNotNull(), F.col("_mean")).alias("mean"))


def threshold_alert(value: str | F.Column = "soil_moisture", threshold: float = LABEL_THRESHOLD) -> F.Column:
    """'low' strictly below the threshold, 'ok' at or above, null when the value is null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v < F.lit(float(threshold)), F.lit("low")).when(v >= F.lit(float(threshold)), F.lit("ok"))


def missing_features(features: list[str] = FEATURES) -> F.Column:
    """Names of the null features of a row, in the given order; empty when none is null."""
    return F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in features]),
        lambda x: x.isNotNull(),
    )


def label_rule(value: str | F.Column = "soil_moisture", threshold: float = LABEL_THRESHOLD) -> F.Column:
    """1 when the value is strictly below the threshold, 0 at or above, null when null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.isNotNull(), (v < F.lit(float(threshold))).cast("int"))
