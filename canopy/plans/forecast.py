"""Forecast whether a site's soil will be too dry an hour ahead, learned from its past."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.channels import FEATURES, LABEL_THRESHOLD
from canopy.functions.cleaning import as_instant
from canopy.operators.ahead import next_match
from canopy.operators.latest import complete_rows
from canopy.operators.model import load_model, save_model, score, train_classifier
from canopy.operators.monitor import label_rule
from canopy.plans.timeseries import aligned_readings
from canopy.session import materialize, scratch_path

#: The outcome of a row is its site's first row at least this much later, and less than twice as much.
AHEAD = timedelta(hours=1)
#: Smaller than the irrigation forest: moisture and its neighbours decide, and the rest is noise.
TREES, DEPTH = 60, 8


def with_outcomes(aligned: DataFrame, threshold: float = LABEL_THRESHOLD, ahead: timedelta = AHEAD) -> DataFrame:
    """Complete rows with ``outcome_at``, ``label`` (too dry there) and ``dry_now`` (too dry already).

    Every row stands once at its own time, where it can be an outcome, and
    complete ones once more at the time from which theirs is looked for. Rows
    without an outcome, or with unknown moisture there, are left out.
    """
    places = F.array(F.struct(F.lit(1).alias("_row"), F.col("bucket").alias("_at")), F.struct(F.lit(0).alias("_row"), (F.col("bucket") + F.lit(ahead)).alias("_at")))
    rows = aligned.select("*", F.inline(places))
    rows = rows.where("_row = 1").unionByName(complete_rows(rows.where("_row = 0"), FEATURES))
    own = F.when(F.col("_row") == 1, F.struct(F.col("_at").alias("at"), F.col("soil_moisture").alias("moisture")))
    found = next_match(rows, ["site_id"], "_at", own, name="_next", ties=[F.col("_row")]).where(F.col("_row") == 0)
    found = found.where((F.col("_next.at") < F.col("_at") + F.lit(ahead)) & F.col("_next.moisture").isNotNull())
    return found.select(
        "site_id", "bucket", *FEATURES, F.col("_next.at").alias("outcome_at"), label_rule("_next.moisture", threshold).alias("label"), label_rule("soil_moisture", threshold).alias("dry_now")
    )


def forecast_dry_soil(spark: SparkSession, root: str, split_at: str = "2025-06-03 00:00:00", out: str | None = None) -> DataFrame:
    """Train on rows whose outcome was known before ``split_at``, then forecast every row from then on.

    Writes the model, the forecasts and the accuracy of the forecast and of
    assuming that nothing changes. Past rows of one class only are an error.
    """
    rows = materialize(with_outcomes(aligned_readings(spark, root)), "forecast-rows")
    split, path = as_instant(split_at), out or scratch_path(spark, "dry-soil-forecast")
    past = rows.where(F.col("outcome_at") < split)
    if past.select("label").distinct().count() < 2:
        raise ValueError("the forecast needs past rows with both outcomes")
    save_model(train_classifier(past, num_trees=TREES, max_depth=DEPTH), os.path.join(path, "model"))
    scored = score(load_model(os.path.join(path, "model")), rows.where(F.col("bucket") >= split))
    scored.select("site_id", "bucket", "label", "dry_now", "probability", "prediction").write.mode("overwrite").parquet(f"{path}/forecasts")
    forecasts = spark.read.parquet(f"{path}/forecasts")
    hit = lambda name: F.avg((F.col(name) == F.col("label")).cast("double"))
    forecasts.agg(F.count("*").alias("n_rows"), hit("prediction").alias("accuracy"), hit("dry_now").alias("accuracy_unchanged")).write.mode("overwrite").json(f"{path}/accuracy")
    return forecasts
