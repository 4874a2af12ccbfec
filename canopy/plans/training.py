"""The training job and the queries that read its dataset, split or model.

A training run is: a 24-hour trailing window of readings, alignment, the
labelled dataset of complete rows, an exact stratified split, the forest fit
on the train part, evaluation on the test part, and a saved model with its
metrics. Within one process a run is kept per input and parameters, so the
queries that evaluate or apply the same model do not refit it until the
input changes.
"""

from __future__ import annotations

import json
import os
import time
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.channels import DEVICE_DRY_THRESHOLD, FEATURES, LABEL_THRESHOLD
from canopy.functions.cleaning import as_instant
from canopy.operators import evaluation as E
from canopy.operators.drift import feature_distances
from canopy.operators.latest import complete_rows
from canopy.operators.model import (
    feature_importances as _importances,
    load_model,
    load_model_info,
    model_info_frame,
    save_model,
    score,
    train_classifier,
)
from canopy.operators.monitor import label_rule
from canopy.operators.readings import trailing_window, window_minutes
from canopy.operators.timeseries import align
from canopy.plans.common import DEFAULT_AS_OF, cleaned
from canopy.session import materialize as materialize_table
from canopy.session import scratch_path
from canopy.sources.tables import read_table


def training_frame(
    spark: SparkSession,
    root: str,
    as_of: str = DEFAULT_AS_OF,
    minutes: int = 1440,
    threshold: float = LABEL_THRESHOLD,
    materialize: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Window rows, aligned rows and the labelled dataset of one training run.

    With ``materialize``, the window rows and the aligned rows are
    written once to the shared folder as they are built, so counting them and building the
    dataset and the split reuse them instead of recomputing the alignment.
    """
    raw = trailing_window(cleaned(spark, root), as_of, window_minutes(minutes, 1440))
    if materialize:
        raw = materialize_table(raw, "training-window")
    aligned = align(raw.where(F.col("channel").isin(FEATURES)), FEATURES)
    if materialize:
        aligned = materialize_table(aligned, "training-aligned")
    dataset = complete_rows(aligned, FEATURES).select(
        "site_id", "bucket", *FEATURES, label_rule("soil_moisture", threshold).alias("label")
    )
    return raw, aligned, dataset


@dataclass
class TrainingRun:
    model: PipelineModel
    model_path: str
    dataset: DataFrame
    split: DataFrame
    counts: dict
    threshold: float


_RUNS: dict[tuple, TrainingRun] = {}


def _split_table(spark: SparkSession, split: DataFrame) -> DataFrame:
    """Write the split once so that fitting and evaluation read the same rows."""
    path = scratch_path(spark, "training-split")
    split.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _input_state(spark: SparkSession, root: str) -> tuple:
    """Row count and newest file time of each table that a training run reads."""
    newest = F.max("_metadata.file_modification_time")
    return tuple(tuple(read_table(spark, root, t).agg(F.count("*"), newest).first()) for t in ("readings", "sensors", "sensor_types"))


def training_run(
    spark: SparkSession,
    root: str,
    as_of: str = DEFAULT_AS_OF,
    minutes: int = 1440,
    threshold: float = LABEL_THRESHOLD,
    test_size: float = 0.25,
    seed: int = 42,
    num_trees: int = 200,
    out: str | None = None,
) -> TrainingRun:
    """Run (or reuse) the whole training job and return its model and tables."""
    key = (spark.sparkContext.applicationId, root, _input_state(spark, root), as_of, minutes, threshold, test_size, seed, num_trees, out)
    if key in _RUNS:
        return _RUNS[key]
    started = time.time()
    raw, aligned, dataset = training_frame(spark, root, as_of, minutes, threshold, materialize=True)
    counts = {
        "raw": raw.count(),
        "aligned": aligned.count(),
    }
    split = _split_table(spark, E.stratified_split(dataset, seed=seed, test_size=test_size))
    counts["dataset"] = split.count()
    if counts["dataset"] == 0:
        raise ValueError("empty training dataset: no complete aligned rows in the window")
    train = split.where(F.col("part") == "train")
    model = train_classifier(train, FEATURES, num_trees=num_trees, seed=seed)
    base = out or scratch_path(spark, "irrigation-model")
    model_path = os.path.join(base, "model")
    save_model(model, model_path, threshold)
    run = TrainingRun(model, model_path, dataset, split, counts, threshold)
    _write_reports(spark, run, base, time.time() - started)
    _RUNS[key] = run
    return run


def test_scored(run: TrainingRun) -> DataFrame:
    """The test rows scored by the run's model, with their true label."""
    return score(run.model, run.split.where(F.col("part") == "test"), run.threshold)


def _write_reports(spark: SparkSession, run: TrainingRun, base: str, seconds: float) -> None:
    """Metrics record, confusion matrix, importances and histograms beside the model."""
    scored = test_scored(run)
    matrix = E.confusion_matrix(scored).cache()
    report = E.classification_report(matrix, with_accuracy=True)
    dist = {str(r["label"]): r["n"] for r in E.class_distribution(run.split).collect()}
    test_classes = scored.select("label").distinct().count()
    rep_rows = [r.asDict() for r in report.collect()]
    record = {
        "trained_at": time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime()),
        "training_seconds": round(seconds, 3),
        "class_distribution": dist,
        "accuracy": rep_rows[0]["accuracy"] if rep_rows else None,
        "report": [{k: v for k, v in r.items() if k != "accuracy"} for r in rep_rows],
        "single_class_test": test_classes < 2,
    }
    spark.createDataFrame([(json.dumps(record),)], "metrics string").coalesce(1).write.mode("overwrite").text(
        os.path.join(base, "metrics")
    )
    matrix.write.mode("overwrite").parquet(os.path.join(base, "confusion_matrix"))
    _importances(spark, run.model).write.mode("overwrite").parquet(os.path.join(base, "feature_importances"))
    E.feature_histograms(run.split, FEATURES).write.mode("overwrite").parquet(os.path.join(base, "feature_histograms"))
    matrix.unpersist()


# ---- queries over the dataset (no model) ----


def training_dataset(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, minutes: int = 1440, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Complete aligned rows of the trailing window, labelled by the moisture rule."""
    return training_frame(spark, root, as_of, minutes, threshold)[2]


def irrigation_labels(spark: SparkSession, root: str, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """The irrigate rule on every aligned row of the whole table."""
    from canopy.plans.timeseries import aligned_readings

    return aligned_readings(spark, root).select("site_id", "bucket", "soil_moisture", label_rule("soil_moisture", threshold).alias("label"))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per label in the training dataset, with the total."""
    return E.class_distribution(training_dataset(spark, root))


def feature_histograms(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Equal-width histograms of each feature of the training dataset."""
    return E.feature_histograms(training_dataset(spark, root), FEATURES, bins)


def stage_counts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, minutes: int = 1440) -> DataFrame:
    """Rows after loading, alignment and filtering of a training run."""
    raw, aligned, dataset = training_frame(spark, root, as_of, minutes)
    counts = [
        raw.agg(F.count(F.lit(1)).alias("n")).select(F.lit("raw").alias("stage"), "n"),
        aligned.agg(F.count(F.lit(1)).alias("n")).select(F.lit("aligned").alias("stage"), "n"),
        dataset.agg(F.count(F.lit(1)).alias("n")).select(F.lit("dataset").alias("stage"), "n"),
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def stratified_split(spark: SparkSession, root: str, test_size: float = 0.25, seed: int = 42) -> DataFrame:
    """Train/test assignment of every dataset row, stratified by label."""
    return E.stratified_split(training_dataset(spark, root), test_size=test_size, seed=seed).select("site_id", "bucket", "label", "part")


def _stand_in(spark: SparkSession, root: str) -> DataFrame:
    """Dataset rows with a stand-in score, air temperature over 50."""
    return training_dataset(spark, root).select("label", (F.col("air_temp") / F.lit(50.0)).alias("score"))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points of the stand-in score against the training label."""
    return E.roc_curve(_stand_in(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Trapezoid ROC area of the stand-in score."""
    return E.roc_auc(_stand_in(spark, root))


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall points of the stand-in score."""
    return E.pr_curve(_stand_in(spark, root))


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Average precision of the stand-in score."""
    return E.average_precision(_stand_in(spark, root))


def _rule_scored(spark: SparkSession, root: str) -> DataFrame:
    return training_dataset(spark, root).select(
        "label", (F.col("soil_moisture") < F.lit(DEVICE_DRY_THRESHOLD)).cast("int").alias("prediction")
    )


def rule_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The device's dryness rule against the training label."""
    return E.confusion_matrix(_rule_scored(spark, root))


def rule_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Report of the device's dryness rule against the training label, with accuracy."""
    return E.classification_report(E.confusion_matrix(_rule_scored(spark, root)), with_accuracy=True)


# ---- queries over the trained model ----


def train_irrigation_model(spark: SparkSession, root: str) -> DataFrame:
    """Run the training job; one row of stage counts, split sizes and test accuracy."""
    run = training_run(spark, root)
    scored = test_scored(run)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum((F.col("label") == 1).cast("long")).alias("n_test_positive"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
    )
    c = run.counts
    return stats.select(
        F.lit(c["raw"]).cast("long").alias("n_raw"),
        F.lit(c["aligned"]).cast("long").alias("n_aligned"),
        F.lit(c["dataset"]).cast("long").alias("n_dataset"),
        (F.lit(c["dataset"]) - F.col("n_test")).cast("long").alias("n_train"),
        F.col("n_test").cast("long"),
        F.coalesce("n_test_positive", F.lit(0)).cast("long").alias("n_test_positive"),
        F.col("accuracy").cast("double"),
    )


def model_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Test rows by actual and predicted class for the trained forest."""
    return E.confusion_matrix(test_scored(training_run(spark, root)))


def evaluate_irrigation_model(spark: SparkSession, root: str) -> DataFrame:
    """Classification report of the forest on its test rows."""
    return E.classification_report(model_confusion_matrix(spark, root))


def model_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC area and average precision of the forest's probability on the test rows."""
    scored = test_scored(training_run(spark, root)).select("label", F.col("probability").alias("score"))
    return E.ranking_summary(scored)


def model_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC and precision-recall points of the forest on its test rows, as one table.

    Columns: curve ('roc' or 'pr'), step, threshold, x (fpr or recall), y (tpr or precision).
    """
    scored = test_scored(training_run(spark, root)).select("label", F.col("probability").alias("score"))
    roc = E.roc_curve(scored).select(F.lit("roc").alias("curve"), "step", "threshold", F.col("fpr").alias("x"), F.col("tpr").alias("y"))
    pr = E.pr_curve(scored).select(F.lit("pr").alias("curve"), "step", "threshold", F.col("recall").alias("x"), F.col("precision").alias("y"))
    return roc.unionByName(pr)


def feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """Ranked impurity importance of each feature in the trained forest."""
    return _importances(spark, training_run(spark, root).model)


def model_info(spark: SparkSession, root: str) -> DataFrame:
    """Feature order and label threshold, read back from the saved model."""
    run = training_run(spark, root)
    load_model(run.model_path)
    return model_info_frame(spark, load_model_info(spark, run.model_path))


def score_aligned_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every complete aligned row scored by the trained forest."""
    from canopy.plans.timeseries import aligned_readings

    run = training_run(spark, root)
    rows = complete_rows(aligned_readings(spark, root), FEATURES)
    return score(run.model, rows, run.threshold).select("site_id", "bucket", "prediction", "probability", "confidence", "rule")


def feature_drift(spark: SparkSession, root: str, as_of: str = "2025-06-02 00:00:00") -> DataFrame:
    """How far each day's features have moved from the dataset of a model trained at ``as_of``.

    A distance near 1 on a feature that the model relies on calls for retraining.
    """
    from canopy.plans.timeseries import aligned_readings

    _, _, dataset = training_frame(spark, root, as_of)
    rows = complete_rows(aligned_readings(spark, root), FEATURES).where(F.col("bucket") >= as_instant(as_of))
    later = materialize_table(rows.select(F.to_date("bucket").alias("day"), *FEATURES), "drift-rows")
    return feature_distances(materialize_table(dataset.select(*FEATURES), "drift-baseline"), later, "day", FEATURES)
