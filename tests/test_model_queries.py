"""The queries on the trained forest, each against figures worked out from its rows in plain Python."""

import datetime as dt
import json
import os

import pytest

from canopy.functions.channels import FEATURES
from canopy.plans import forecast, monitoring, predictions, training
from canopy.plans.timeseries import align_readings


@pytest.fixture(scope="module")
def run(spark, medium):
    return training.training_run(spark, medium)


@pytest.fixture(scope="module")
def tested(run):
    """Label, probability and prediction of every test row."""
    return [(r["label"], r["probability"], r["prediction"]) for r in training.test_scored(run).collect()]


@pytest.fixture(scope="module")
def aligned(spark, medium):
    rows = {}
    for r in align_readings(spark, medium).collect():
        rows.setdefault(r["site_id"], []).append(r)
    return {site: sorted(own, key=lambda r: r["bucket"]) for site, own in rows.items()}


def test_training_reports_its_counts_and_files(spark, medium, run, tested):
    r = training.train_irrigation_model(spark, medium).first()
    assert r["n_test"] == len(tested) and r["n_train"] + r["n_test"] == r["n_dataset"] <= r["n_aligned"] <= r["n_raw"]
    assert r["n_test_positive"] == sum(t[0] for t in tested)
    assert r["accuracy"] == pytest.approx(sum(t[0] == t[2] for t in tested) / len(tested)) and r["accuracy"] > 0.95
    metrics = json.loads(spark.read.text(os.path.join(os.path.dirname(run.model_path), "metrics")).first()[0])
    assert metrics["accuracy"] == pytest.approx(r["accuracy"]) and sum(metrics["class_distribution"].values()) == r["n_dataset"]


def test_confusion_matrix_and_report(spark, medium, tested):
    cells = {(r[0], r[1]): r[2] for r in training.model_confusion_matrix(spark, medium).collect()}
    assert cells == {(a, b): sum(t[0] == a and t[2] == b for t in tested) for a in (0, 1) for b in (0, 1)}
    report = {str(r[0]): r for r in training.evaluate_irrigation_model(spark, medium).collect()}
    hits, found = cells[1, 1], cells[1, 1] + cells[0, 1]
    assert report["1"]["precision"] == pytest.approx(hits / found) and report["1"]["recall"] == pytest.approx(hits / (hits + cells[1, 0]))


def test_ranking_curves(spark, medium, tested):
    good, bad = [t[1] for t in tested if t[0]], [t[1] for t in tested if not t[0]]
    area = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    assert area in [pytest.approx(v) for v in training.model_roc_auc(spark, medium).first() if isinstance(v, float)]
    curve = [(r["x"], r["y"]) for r in training.model_roc_curve(spark, medium).where("curve = 'roc'").orderBy("step").collect()]
    assert sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(curve, curve[1:])) == pytest.approx(area)


def test_model_info_is_read_from_the_saved_model(spark, medium):
    rows = training.model_info(spark, medium).orderBy("position").collect()
    assert [r["feature"] for r in rows] == FEATURES and {r["label_threshold"] for r in rows} == {30.0}


def test_every_complete_row_is_scored(spark, medium, aligned):
    want = {(site, r["bucket"]): r for site, own in aligned.items() for r in own if None not in [r[c] for c in FEATURES]}
    found = training.score_aligned_rows(spark, medium).collect()
    assert {(r["site_id"], r["bucket"]) for r in found} == set(want) and len(found) == len(want)
    for r in found:
        assert r["prediction"] == (r["probability"] > 0.5) and r["confidence"] == max(r["probability"], 1 - r["probability"])
        assert r["rule"] == (want[r["site_id"], r["bucket"]]["soil_moisture"] < 30)


def test_last_complete_rows_are_scored_and_recorded(spark, medium, tmp_path):
    rows = predictions.predict_last_complete(spark, medium, out=f"{tmp_path}/p").collect()
    end = dt.datetime(2025, 6, 4)
    assert rows and all(end - dt.timedelta(minutes=31) <= r["ts"] <= end and None not in r["features"] for r in rows)
    stored = {r["site_id"]: r["probability"] for r in spark.read.json(f"{tmp_path}/p").collect()}
    assert stored == {r["site_id"]: r["probability"] for r in rows}


def test_dashboard_and_snapshot_predictions_name_what_they_lack(spark, medium):
    lacking = {r["site_id"]: r["missing"] for r in monitoring.missing_features_latest(spark, medium).collect()}
    for r in monitoring.predict_last_aligned(spark, medium).collect():
        assert r["missing"] == lacking.pop(r["site_id"]) and (r["prediction"] is None) == bool(r["missing"])
    assert not lacking
    for r in predictions.predict_latest_snapshot(spark, medium).collect():
        assert r["missing"] == [c for c in FEATURES if r["features"][c] is None] and (r["probability"] is None) == bool(r["missing"])


def test_posted_records_are_scored_alike(spark, medium):
    posted = {(r["request_id"], r["idx"]): r for r in predictions.parse_score_requests(spark, medium).where("valid").collect()}
    rows, same = predictions.score_feature_requests(spark, medium).collect(), {}
    assert {(r["request_id"], r["idx"]) for r in rows} == set(posted)
    for r in rows:
        own = tuple(posted[r["request_id"], r["idx"]][c] for c in FEATURES)
        assert r["missing"] == [c for c, v in zip(FEATURES, own) if v is None]
        assert same.setdefault(own, r["probability"]) == r["probability"]


def test_permit_requests_use_only_what_was_known(spark, medium, aligned):
    rows = predictions.answer_permit_requests(spark, medium).collect()
    asked = {(r["site_id"], r["requested_at"]) for r in spark.read.parquet(f"{medium}/irrigation_permits.parquet").collect()}
    assert {(r["site_id"], r["requested_at"]) for r in rows} == asked and len(rows) == len(asked)
    for r in rows:
        at, found = r["requested_at"], None
        for own in aligned.get(r["site_id"], []):
            if own["bucket"] + dt.timedelta(seconds=30) <= at and own["bucket"] >= at - dt.timedelta(minutes=30) and None not in [own[c] for c in FEATURES]:
                found = own
        assert r["bucket"] == (found and found["bucket"])
        p = r["probability"]
        assert r["allow"] == (p is None or p > 0.5 or 100 * (1 - p) < 70) and r["rule"] == (None if p is None else int(found["soil_moisture"] < 30))
    assert any(r["bucket"] for r in rows) and any(not r["allow"] for r in rows)


def test_forecast_sees_the_first_row_an_hour_ahead(spark, medium, aligned):
    hour, split = dt.timedelta(hours=1), dt.datetime(2025, 6, 3)
    want = {}
    for site, own in aligned.items():
        for i, r in enumerate(own):
            if r["bucket"] >= split and None not in [r[c] for c in FEATURES]:
                later = next((o for o in own[i:] if o["bucket"] >= r["bucket"] + hour), None)
                if later and later["bucket"] < r["bucket"] + 2 * hour and later["soil_moisture"] is not None:
                    want[site, r["bucket"]] = (int(later["soil_moisture"] < 30), int(r["soil_moisture"] < 30))
    rows = forecast.forecast_dry_soil(spark, medium).collect()
    assert {(r["site_id"], r["bucket"]): (r["label"], r["dry_now"]) for r in rows} == want and len(rows) == len(want)
    share = lambda name: sum(r[name] == r["label"] for r in rows) / len(rows)
    assert share("prediction") > max(0.8, share("dry_now"))
