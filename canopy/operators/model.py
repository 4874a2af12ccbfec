"""The irrigation classifier: a Spark ML random forest over the six channels.

The pipeline is a ``VectorAssembler`` (which fixes the feature order by
name) and a ``RandomForestClassifier``. Fitting is distributed MLlib
training. Scoring is ``transform`` plus column expressions, so it runs in
the executors like any other projection.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.channels import FEATURES, LABEL_THRESHOLD

# Forest settings: 200 trees, as deep as Spark allows, two candidate features per split, seed 42.
NUM_TREES = 200
MAX_DEPTH = 30
FEATURES_PER_SPLIT = "2"
SEED = 42
# Candidate thresholds per feature; many, so splits land close to the label threshold.
MAX_BINS = 256
# Memory for node statistics per pass: more nodes split per pass over the data.
MAX_MEMORY_MB = 1024

_INFO = "canopy_model_info"


def build_pipeline(
    features: list[str] = FEATURES,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
    max_bins: int = MAX_BINS,
    label: str = "label",
) -> Pipeline:
    """An unfitted assembler + forest pipeline over ``features`` in that order."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features_vec", handleInvalid="keep")
    forest = RandomForestClassifier(
        featuresCol="features_vec",
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy=FEATURES_PER_SPLIT,
        impurity="gini",
        bootstrap=True,
        maxBins=max_bins,
        maxMemoryInMB=MAX_MEMORY_MB,
        cacheNodeIds=True,
        seed=seed,
    )
    return Pipeline(stages=[assembler, forest])


def train_classifier(train: DataFrame, features: list[str] = FEATURES, **params) -> PipelineModel:
    """Fit the forest on the train rows (label column ``label``)."""
    data = train.select(*features, F.col("label").cast("double").alias("label"))
    return build_pipeline(features, **params).fit(data)


def conform_features(df: DataFrame, features: list[str] = FEATURES, keep: list[str] | None = None) -> DataFrame:
    """The feature columns in model order: absent ones null, extras dropped.

    ``keep`` lists columns to carry in front of the features (keys, labels).
    """
    present = set(df.columns)
    cols = [F.col(c) for c in (keep or [])]
    cols += [(F.col(c).cast("double") if c in present else F.lit(None).cast("double")).alias(c) for c in features]
    return df.select(*cols)


def model_features(model: PipelineModel) -> list[str]:
    """The feature names in trained order; an empty list is an error."""
    cols = list(model.stages[0].getInputCols())
    if not cols:
        raise ValueError("the saved model has no feature list")
    return cols


def score(model: PipelineModel, rows: DataFrame, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Add probability of class 1, prediction (probability above 0.5), confidence and rule.

    Rows need every feature non-null; callers report missing features
    instead of scoring such rows.
    """
    feats = model_features(model)
    scored = model.transform(rows)
    if "probability" in scored.columns:
        p1 = vector_to_array(F.col("probability"))[1]
    else:
        # A classifier without probabilities: the logistic of its class-1 margin.
        p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-vector_to_array(F.col("rawPrediction"))[1]))
    out = scored.withColumn("probability", p1.cast("double"))
    out = out.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    out = out.withColumn("confidence", F.greatest(F.col("probability"), 1 - F.col("probability")))
    rule = (F.col("soil_moisture") < F.lit(float(threshold))).cast("int") if "soil_moisture" in feats else F.lit(None).cast("int")
    out = out.withColumn("rule", rule)
    return out.drop("features_vec", "rawPrediction")


def score_complete(model: PipelineModel, rows: DataFrame, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Score rows in one pass; those whose ``missing`` names a feature get null outputs."""
    scored = score(model, rows, threshold)
    complete = F.size("missing") == 0
    return scored.withColumns({c: F.when(complete, F.col(c)) for c in ("prediction", "probability", "confidence", "rule")})


def save_model(model: PipelineModel, path: str, threshold: float = LABEL_THRESHOLD) -> None:
    """Save the pipeline and, beside it, its feature order and label threshold."""
    model.write().overwrite().save(path)
    spark = SparkSession.getActiveSession()
    info = spark.createDataFrame(
        [(json.dumps({"features": model_features(model), "label_threshold": float(threshold)}),)], "info string"
    )
    info.coalesce(1).write.mode("overwrite").text(os.path.join(path, _INFO))


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline; a missing model is an error."""
    try:
        return PipelineModel.load(path)
    except Exception as exc:
        raise FileNotFoundError(f"no saved model at {path}") from exc


def load_model_info(spark: SparkSession, path: str) -> dict:
    """Feature order and label threshold saved with a model."""
    rows = spark.read.text(os.path.join(path, _INFO)).collect()
    if not rows:
        raise ValueError("the saved model has no feature list")
    info = json.loads(rows[0][0])
    if not info.get("features"):
        raise ValueError("the saved model has no feature list")
    return info


def model_info_frame(spark: SparkSession, info: dict) -> DataFrame:
    """One row per feature: position, name and the label threshold."""
    rows = [(i, f, float(info["label_threshold"])) for i, f in enumerate(info["features"])]
    return spark.createDataFrame(rows, "position int, feature string, label_threshold double")


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Impurity importance per feature, normalised to sum 1, ranked (ties by trained order)."""
    feats = model_features(model)
    imp = model.stages[-1].featureImportances.toArray().tolist()
    total = sum(imp) or 1.0
    rows = [(f, float(v / total), i) for i, (f, v) in enumerate(zip(feats, imp))]
    df = spark.createDataFrame(rows, "feature string, importance double, position int")
    from pyspark.sql import Window

    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("position")))
    return df.select("feature", "importance", rank.cast("int").alias("rank"))
