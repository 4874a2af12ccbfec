"""Scoring jobs: the three meanings of "predict now", and posted feature records.

- ``predict_last_complete``: the last aligned row with every feature in a
  30-minute window (the command-line predictor).
- ``predict_last_aligned``: the last aligned row of the dashboard's fallback
  window, or the features it lacks (in ``canopy.plans.monitoring``).
- ``predict_latest_snapshot``: the newest raw value of each channel, with no
  time bound and no alignment (the API's "now").
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.channels import DEFAULT_BUCKET, FEATURES, LABEL_THRESHOLD
from canopy.functions.cleaning import interval_micros
from canopy.operators import latest as L
from canopy.operators.ahead import mirrored, next_match
from canopy.operators.model import load_model, score, score_complete
from canopy.operators.monitor import missing_features
from canopy.operators.readings import trailing_window, window_minutes
from canopy.operators.timeseries import align
from canopy.plans.common import DEFAULT_AS_OF, cleaned, modelled, prepare
from canopy.plans.timeseries import aligned_readings
from canopy.session import materialize, scratch_path
from canopy.sources.files import read_feature_file
from canopy.sources.payloads import parse_score_requests as _parse_requests
from canopy.sources.tables import read_table

#: Age up to which an aligned row tells a site's current state, and how sure the model must be to refuse (%).
STATE_MINUTES, LEAST_CONFIDENCE = 30, 75.0


def _features_struct():
    return F.struct(*[F.col(c) for c in FEATURES]).alias("features")


def _model(spark: SparkSession, root: str):
    from canopy.plans.training import training_run

    run = training_run(spark, root)
    return load_model(run.model_path), run.threshold


def score_or_report(model, rows: DataFrame, threshold: float) -> DataFrame:
    """Add ``missing``; score rows that have every feature, leave the others unscored."""
    return score_complete(model, rows.withColumn("missing", missing_features(FEATURES)), threshold)


def write_predictions(df: DataFrame, path: str) -> None:
    """Write prediction records as JSON, keeping null fields."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def predict_last_complete(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, minutes: int = 30, out: str | None = None) -> DataFrame:
    """Per site, the score of its last complete aligned row in the trailing window."""
    model, threshold = _model(spark, root)
    rows = trailing_window(cleaned(spark, root).where(F.col("channel").isin(FEATURES)), as_of, window_minutes(minutes, 30))
    last = L.latest_complete_row(align(rows, FEATURES), FEATURES)
    scored = score(model, last, threshold).select(
        "site_id",
        F.col("bucket").alias("ts"),
        F.lit("last_complete").alias("source"),
        _features_struct(),
        "prediction",
        "probability",
        "rule",
    )
    scored = materialize(scored, "last-complete-scores")
    write_predictions(scored, out or scratch_path(spark, "predictions"))
    return scored


def predict_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per site, the score of the newest raw value of each channel, or the features missing."""
    model, threshold = _model(spark, root)
    snap = L.snapshot(modelled(spark, root))
    rows = score_or_report(model, snap, threshold)
    return rows.select(
        "site_id", F.col("latest_ts").alias("ts"), F.lit("snapshot").alias("source"), _features_struct(), "missing", "prediction", "probability"
    )


def parse_score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Typed feature rows of every scoring request body; invalid bodies flagged."""
    prepare(spark)
    return _parse_requests(read_table(spark, root, "score_requests"))


def score_feature_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score every valid posted feature record; invalid bodies are written apart."""
    model, threshold = _model(spark, root)
    parsed = parse_score_requests(spark, root)
    path = out or scratch_path(spark, "score-requests")
    parsed.where(~F.col("valid")).select("request_id").write.mode("overwrite").parquet(f"{path}/invalid")
    rows = score_or_report(model, parsed.where(F.col("valid")), threshold)
    return rows.select("request_id", "idx", "missing", "prediction", "probability", "rule")


def score_feature_file(spark: SparkSession, path: str, model_path: str, threshold: float = LABEL_THRESHOLD, out: str | None = None) -> DataFrame:
    """Score the feature records of the CSV file ``path`` with the model saved in ``model_path``; a missing model is an error.

    Records that lack a feature name it in ``missing`` and stay unscored.
    """
    prepare(spark)
    scored = score_or_report(load_model(model_path), read_feature_file(spark, path), threshold)
    scored = materialize(scored.select("site_id", "cycle_ts", "missing", "prediction", "probability", "rule"), "file-scores")
    write_predictions(scored, out or scratch_path(spark, "file-predictions"))
    return scored


def state_at(requests: DataFrame, aligned: DataFrame, bucket: str = DEFAULT_BUCKET, minutes: int = STATE_MINUTES) -> DataFrame:
    """``requests`` (site_id, requested_at) with the site's newest complete aligned row that had ended by then.

    ``bucket`` and the features are null where there is none that began at most ``minutes`` earlier.
    """
    length, state = interval_micros(bucket), ["bucket", *FEATURES]
    ended = F.timestamp_micros(F.unix_micros("bucket") + length)
    rows = L.complete_rows(aligned).select("site_id", *state, mirrored(ended).alias("_at"), F.lit(1).alias("_row"))
    both = rows.unionByName(requests.select("site_id", "requested_at", mirrored("requested_at").alias("_at"), F.lit(0).alias("_row")), allowMissingColumns=True)
    own = F.when(F.col("_row") == 1, F.struct("_at", *state))
    found = next_match(both, ["site_id"], "_at", own, name="_state", ties=[F.col("_row")]).where(F.col("_row") == 0)
    recent = F.unix_micros("_state.bucket") >= F.unix_micros("requested_at") - minutes * 60_000_000
    return found.select("site_id", "requested_at", *[F.when(recent, F.col(f"_state.{c}")).alias(c) for c in state])


def answer_permit_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Answer every request to irrigate from what its site had measured by then.

    Only a confident model refuses: its confidence must reach the setting
    ``min_model_confidence``. Without a recent complete row the answer is yes.
    """
    model, threshold = _model(spark, root)
    asked = read_table(spark, root, "irrigation_permits").select("site_id", "requested_at").distinct()
    scored = score(model, state_at(asked, aligned_readings(spark, root)), threshold)
    row = read_table(spark, root, "system_settings").where("key = 'min_model_confidence'").select(F.col("value").try_cast("double").alias("value")).first()
    least = row["value"] if row and row["value"] is not None else LEAST_CONFIDENCE
    known = F.col("bucket").isNotNull()
    refused = known & (F.col("probability") <= 0.5) & (100 * (1 - F.col("probability")) >= least)
    answers = scored.select("site_id", "requested_at", "bucket", F.when(known, F.col("rule")).alias("rule"), F.when(known, F.col("probability")).alias("probability"), (~refused).alias("allow"))
    path = f"{out or scratch_path(spark, 'permit-answers')}/answers"
    answers.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
