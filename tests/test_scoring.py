"""One-pass scoring, refitting on new input, and catalogue sizes. All values are made up for the tests."""

import datetime as dt

from canopy.functions.channels import FEATURES
from canopy.operators.joins import join_catalog
from canopy.operators.model import train_classifier
from canopy.plans.predictions import score_or_report
from canopy.plans.training import _input_state


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rows_with_missing_features_stay_unscored_without_a_join(spark):
    columns = ", ".join(f"{c} double" for c in FEATURES)
    rows = [(i, *[float(i % 60)] * len(FEATURES), int(i % 60 < 30)) for i in range(240)]
    model = train_classifier(spark.createDataFrame(rows, f"id long, {columns}, label int"), num_trees=5)
    asked = spark.createDataFrame([(1, *[10.0] * 6), (1, *[50.0] * 6), (2, None, *[10.0] * 5)], f"id long, {columns}")
    scored = score_or_report(model, asked, 30.0)
    assert "Join" not in plan(scored)
    got = sorted(((r["id"], r["prediction"], r["rule"], r["missing"]) for r in scored.collect()), key=str)
    assert got == [(1, 0, 0, []), (1, 1, 1, []), (2, None, None, [FEATURES[0]])]
    assert [r["probability"] is None for r in scored.orderBy("id").collect()] == [False, False, True]


def test_new_readings_change_the_state_of_the_training_input(spark, tmp_path):
    reading = spark.createDataFrame([(1, 1, 5.0, dt.datetime(2025, 6, 1))], "id long, sensor_id long, value double, ts timestamp")
    for name in ("readings", "sensors", "sensor_types"):
        reading.write.parquet(str(tmp_path / name))
    before = _input_state(spark, str(tmp_path))
    assert _input_state(spark, str(tmp_path)) == before
    reading.write.mode("append").parquet(str(tmp_path / "readings"))
    assert _input_state(spark, str(tmp_path)) != before


def test_a_grown_catalogue_is_no_longer_broadcast(spark, tmp_path):
    path = str(tmp_path / "catalogue")
    facts = spark.range(5)
    spark.range(10).write.parquet(path)
    assert "broadcast" in plan(join_catalog(facts, spark.read.parquet(path), "id", max_rows=100))
    spark.range(10, 510).write.mode("append").parquet(path)
    assert "broadcast" not in plan(join_catalog(facts, spark.read.parquet(path), "id", max_rows=100))
