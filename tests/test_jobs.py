"""Ingest, catalog, payload and model jobs on rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from canopy.functions.channels import FEATURES
from canopy.operators import catalog as C
from canopy.operators import devices as D
from canopy.operators.model import feature_importances, load_model, save_model, score, train_classifier

T0 = dt.datetime(2025, 6, 1, 12, 0, 0)


@pytest.fixture()
def sensors(spark):
    rows = [(1, 10, 4, "MS-1"), (2, 10, 1, "TA-1"), (3, 11, 1, "ta-2 ")]
    return spark.createDataFrame(rows, "id long, site_id long, sensor_type_id long, sensor_code string")


def batches_df(spark, bodies):
    return spark.createDataFrame([(i, T0, b) for i, b in enumerate(bodies)], "batch_id long, received_at timestamp, body string")


def test_upsert_sites(spark):
    sites = spark.createDataFrame(
        [(1, "A", "north", "active", T0), (2, "B", "south", "active", T0)], "id long, name string, location string, status string, installed_at timestamp"
    )
    updates = spark.createDataFrame(
        [
            (1, 1, "A2", None, "MAINTENANCE", T0, T0),
            (2, 1, None, "east", "inactive", T0, T0),
            (3, 9, "New", None, "active", T0, T0),
            (4, 9, None, "west", "inactive", T0, T0 + dt.timedelta(seconds=1)),
            (5, 8, "Lonely", None, "active", T0, T0),
        ],
        "update_id long, site_id long, name string, location string, status string, installed_at timestamp, sent_at timestamp",
    )
    snap, quarantined = C.upsert_sites(sites, updates)
    got = {r["id"]: (r["name"], r["location"], r["status"], r["source"]) for r in snap.collect()}
    assert got == {1: ("A2", "east", "active", "updated"), 2: ("B", "south", "active", "kept"), 9: ("New", "west", "active", "inserted")}
    assert [r["update_id"] for r in quarantined.collect()] == [5]
    again, _ = C.upsert_sites(snap.drop("source"), updates)
    assert {r["id"]: (r["name"], r["location"], r["status"]) for r in again.collect()} == {k: v[:3] for k, v in got.items()}


def test_register_sensors_in_feed_order(spark, sensors):
    types = spark.createDataFrame([(1, "AIR_TEMP"), (4, "SOIL_MOISTURE")], "id long, code string")
    regs = spark.createDataFrame(
        [
            (1, 50, 10, "air_temp ", "NEW-X", T0),
            (2, 51, 10, "AIR_TEMP", "new-x", T0 + dt.timedelta(seconds=1)),
            (3, 51, 10, "AIR_TEMP", "NEW-Y", T0 + dt.timedelta(seconds=2)),
            (4, 1, 10, "AIR_TEMP", "OTHER", T0),
            (5, 60, 10, "AIR_TEMP", " ms-1", T0),
            (6, 61, 10, "PH", "PH-1", T0),
        ],
        "registration_id long, sensor_id long, site_id long, type_code string, sensor_code string, sent_at timestamp",
    )
    got = {r["registration_id"]: (r["outcome"], r["new_type_id"]) for r in C.register_sensors(sensors, regs, types).collect()}
    assert got == {
        1: ("inserted", 1),
        2: ("code_conflict", None),
        3: ("inserted", 1),
        4: ("id_conflict", None),
        5: ("code_conflict", None),
        6: ("unknown_type", None),
    }


def test_model_round_trip(spark):
    import random

    rnd = random.Random(5)
    rows = []
    for i in range(600):
        m = rnd.uniform(5, 60)
        rows.append((i, rnd.uniform(15, 35), rnd.uniform(350, 2000), rnd.uniform(15, 40), rnd.uniform(20, 90), m, rnd.uniform(0, 100), int(m < 30)))
    df = spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} double" for c in FEATURES) + ", label int")
    model = train_classifier(df, FEATURES, num_trees=20)
    path = os.path.join(tempfile.mkdtemp(prefix="canopy-model-"), "model")
    save_model(model, path)
    again = load_model(path)
    a = {r["id"]: r["probability"] for r in score(model, df).collect()}
    b = {r["id"]: r["probability"] for r in score(again, df).collect()}
    assert a == b
    scored = score(again, df)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.95
    ranked = {r["feature"]: r["rank"] for r in feature_importances(spark, again).collect()}
    assert ranked["soil_moisture"] == 1
    with pytest.raises(FileNotFoundError):
        load_model(os.path.join(path, "missing"))


def test_coerce_text_readings(spark):
    from canopy.operators.readings import coerce_readings

    df = spark.createDataFrame(
        [(" 12,5 ", " AB ", "2025-06-01T00:00:00Z"), ("1e3", "C", "2025-06-01T00:00:00-03:00"), ("1.234,5", "D", "2025-06-01 00:00:00"),
         ("1d", "E", "2025-06-01T00:00:00Z"), ("NaN", "F", "2025-06-01T00:00:00Z"), ("7", "G", "not a time")],
        "value string, sensor_code string, ts string",
    )
    got = {r["sensor_code"]: (r["value"], r["ts"]) for r in coerce_readings(df).collect()}
    assert got["AB"] == (12.5, dt.datetime(2025, 6, 1))
    assert got["C"] == (1000.0, dt.datetime(2025, 6, 1, 3))
    assert got["D"][0] is None and got["E"][0] is None and got["F"][0] is None
    assert "G" not in got


def test_conform_features(spark):
    from canopy.operators.model import conform_features

    df = spark.createDataFrame([(1, 2.0, 3.0, 9.0)], "site_id long, light double, co2 double, extra double")
    out = conform_features(df, keep=["site_id"])
    assert out.columns == ["site_id", *FEATURES]
    r = out.first()
    assert r["co2"] == 3.0 and r["light"] == 2.0 and r["soil_temp"] is None


def test_feature_file_is_matched_by_header(spark, tmp_path):
    from canopy.sources.files import read_feature_file

    (tmp_path / "sample.csv").write_text("extra,umidade_solo,cycle_ts,qualidade_ar_ppm,luminosidade,site_id,temperatura_ar,umidade_ar\nx,18.5,2025-06-01T00:00:00.000001Z,450,,3,28,word\n")
    r = read_feature_file(spark, str(tmp_path / "sample.csv")).first()
    assert r["soil_moisture"] == 18.5 and r["co2"] == 450.0 and r["light"] is r["soil_temp"] is r["air_humidity"] is None
    assert (r["site_id"], r["cycle_ts"]) == (3, dt.datetime(2025, 6, 1, 0, 0, 0, 1))


def test_jdbc_columns_are_renamed_and_cast(spark):
    from canopy.sources.jdbc import conform_columns

    raw = spark.createDataFrame(
        [(1, 10, 4, " MS-1", 12, "bed 1", "2024-01-01 00:00:00")],
        "id long, estufa_id long, tipo_sensor_id long, codigo_sesnor string, pino_gpio int, localizacao_sensor string, data_instalacao string",
    )
    r = conform_columns(raw, "sensors").first()
    assert r["site_id"] == 10 and r["sensor_code"] == " MS-1" and r["installed_at"] == dt.datetime(2024, 1, 1) and r["status"] is None


def test_silences_cross_chunk_edges(spark):
    from canopy.plans.quality import silences

    h = dt.timedelta(hours=1)
    base = dt.datetime(2025, 6, 1, 0, 50)
    rows = [
        (1, base), (1, base), (1, base + dt.timedelta(minutes=5)),  # a repeat and a short gap
        (1, base + 3 * h), (1, base + 3 * h),  # a gap over two empty hours, with a tie at its end
        (1, base + 3 * h + dt.timedelta(minutes=45)),  # a 45-minute gap across an hour edge
        (2, base), (2, base + dt.timedelta(minutes=31)),  # sensor 2: just over the limit, across an hour edge
        (3, base),  # a single reading has no gap
        (999, base), (999, base + dt.timedelta(minutes=29)),  # an unregistered sensor, under the limit
    ]
    df = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(rows)], "id long, sensor_id long, ts timestamp")
    got = sorted((r["sensor_id"], r["gap_start"], r["gap_end"], r["gap_seconds"]) for r in silences(df, 30, 3_600_000_000).collect())
    want = [
        (1, base + dt.timedelta(minutes=5), base + 3 * h, 3 * 3600.0 - 300),
        (1, base + 3 * h, base + 3 * h + dt.timedelta(minutes=45), 2700.0),
        (2, base, base + dt.timedelta(minutes=31), 1860.0),
    ]
    assert got == want


def test_score_uses_logistic_margin_without_probabilities(spark):
    import math
    import random

    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LinearSVC
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rnd = random.Random(9)
    rows = [(i, *[rnd.uniform(0, 1) for _ in range(5)], m, int(m < 30)) for i, m in ((i, rnd.uniform(5, 60)) for i in range(200))]
    df = spark.createDataFrame(rows, "id long, soil_temp double, co2 double, air_temp double, air_humidity double, light double, soil_moisture double, label int")
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features_vec"), LinearSVC(featuresCol="features_vec", labelCol="label", maxIter=20)]).fit(
        df.withColumn("label", F.col("label").cast("double"))
    )
    scored = score(model, df)
    raw = {r["id"]: r["m"] for r in model.transform(df).select("id", vector_to_array("rawPrediction")[1].alias("m")).collect()}
    for r in scored.select("id", "probability", "prediction", "confidence").collect():
        p = 1 / (1 + math.exp(-raw[r["id"]]))
        assert r["probability"] == pytest.approx(p)
        assert r["prediction"] == int(p > 0.5) and r["confidence"] == pytest.approx(max(p, 1 - p))
