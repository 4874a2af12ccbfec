"""Edge cases of the operators on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from canopy.functions.channels import FEATURES
from canopy.operators import devices as D
from canopy.operators import evaluation as E
from canopy.operators import latest as L
from canopy.operators.monitor import kpis, label_rule, missing_features, threshold_alert
from canopy.operators.readings import enrich_readings, fallback_window, trailing_window
from canopy.operators.timeseries import align, bucket_last, forward_fill, wide_buckets

T0 = dt.datetime(2025, 6, 1, 0, 0, 0)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def readings_df(spark, rows):
    """Rows of (id, site_id, channel, value, ts)."""
    return spark.createDataFrame(rows, "id long, site_id long, channel string, value double, ts timestamp")


# ---- calibration ----

CALIBRATION = [
    # adc, co2, soil_moisture/light, soil_temp, air_temp, air_humidity
    (0, 350, 0.0, 15.0, 15, 20),
    (310, 474, 7.5702, 24.9817, 16, 25),
    (620, 599, 15.1404, 35.0, 18, 30),
    (621, 600, 15.1648, 20.0132, 18, 30),
    (1585, 988, 38.7057, 35.0, 24, 47),
    (1810, 1079, 44.2002, 35.0, 26, 50),
    (2105, 1198, 51.4042, 35.0, 27, 55),
    (4095, 2000, 100.0, 35.0, 40, 90),
]


def test_calibration_curves(spark):
    rows = []
    for a, *_ in CALIBRATION:
        for ch in ["co2", "soil_moisture", "light", "soil_temp", "air_temp", "air_humidity"]:
            rows.append((1, T0, ch, 0, a))
    df = D.calibrate(spark.createDataFrame(rows, "site_id long, cycle_ts timestamp, channel string, sample_no int, adc int"))
    got = {(r["adc"], r["channel"]): r["value"] for r in df.collect()}
    for a, co2, pct, st, at, ah in CALIBRATION:
        assert got[(a, "co2")] == co2
        assert got[(a, "soil_moisture")] == pytest.approx(pct, abs=1e-4)
        assert got[(a, "light")] == pytest.approx(pct, abs=1e-4)
        assert got[(a, "soil_temp")] == pytest.approx(st, abs=1e-4)
        assert got[(a, "air_temp")] == at
        assert got[(a, "air_humidity")] == ah


def test_calibration_every_count_matches_the_formulas(spark):
    counts = list(range(-2, 4100))
    rows = [(1, T0, ch, 0, a) for a in counts for ch in ["co2", "soil_temp", "air_temp", "air_humidity", "light"]]
    rows.append((1, T0, "co2", 1, None))
    df = D.calibrate(spark.createDataFrame(rows, "site_id long, cycle_ts timestamp, channel string, sample_no int, adc int"))
    got = {(r["adc"], r["channel"]): r["value"] for r in df.collect()}
    assert got[(None, "co2")] is None

    def trunc_div(a, m):
        q = abs(a * m) // 4095
        return q if a * m >= 0 else -q

    for a in counts:
        t = a / 4095 * 330
        t = 20 + 0.3 * (t - 50) if t > 50 else t
        assert got[(a, "co2")] == 350 + trunc_div(a, 1650)
        assert got[(a, "soil_temp")] == pytest.approx(min(max(t, 15), 35))
        assert got[(a, "air_temp")] == min(max(15 + trunc_div(a, 25), 15), 40)
        assert got[(a, "air_humidity")] == min(max(20 + trunc_div(a, 70), 20), 90)
        assert got[(a, "light")] == pytest.approx(min(max(a / 4095 * 100, 0), 100))


def test_air_pair_with_one_bad_count_is_ignored(spark):
    rows = [
        (1, T0, "air_temp", 0, 2000), (1, T0, "air_humidity", 0, 4096),
        (1, T0, "air_temp", 1, 1000), (1, T0, "air_humidity", 1, 1000),
        (1, T0, "air_temp", 1, 1000),  # an exact repeat counts once
        (1, T0, "soil_temp", 0, -1), (1, T0, "soil_temp", 1, 310),
        (1, T0, "soil_moisture", 0, 2000), (1, T0, "co2", 0, 5000),
    ]
    samples = spark.createDataFrame(rows, "site_id long, cycle_ts timestamp, channel string, sample_no int, adc int")
    c = D.average_cycles(D.calibrate(D.distinct_samples(samples))).first()
    assert c["air_temp"] == 15 + 1000 * 25 // 4095
    assert c["air_humidity"] == 20 + 1000 * 70 // 4095
    assert c["air_ok"] and c["soil_temp_ok"]
    assert c["soil_temp"] == pytest.approx(24.9817, abs=1e-4)
    assert c["light"] is None
    assert c["co2"] == 350 + 5000 * 1650 // 4095


def test_failed_air_sensor_clears_air_values(spark):
    rows = [(1, T0, "air_temp", i, 4096) for i in range(5)] + [(1, T0, "air_humidity", i, 100) for i in range(5)]
    samples = spark.createDataFrame(rows, "site_id long, cycle_ts timestamp, channel string, sample_no int, adc int")
    c = D.average_cycles(D.calibrate(samples)).first()
    assert c["air_ok"] is False and c["air_temp"] is None and c["air_humidity"] is None
    assert c["soil_temp_ok"] is False and c["soil_temp"] is None


def _cycles(spark, rows):
    return spark.createDataFrame(
        rows, "site_id long, cycle_ts timestamp, air_temp double, co2 double, soil_moisture double, air_ok boolean, soil_temp_ok boolean"
    )


def test_ventilation_rule(spark):
    cyc = _cycles(spark, [(1, ts(0), 30.0, 1200.0, 50.0, True, True), (1, ts(5), 31.0, 400.0, 50.0, True, True),
                          (1, ts(10), 25.0, 1201.0, 50.0, True, True), (1, ts(15), 35.0, None, 50.0, False, True)])
    got = {r["cycle_ts"]: (r["vent_open"], r["vent_angle"]) for r in D.ventilation(cyc).collect()}
    assert got[ts(0)] == (False, 0)
    assert got[ts(5)] == (True, 90)
    assert got[ts(10)] == (True, 90)
    assert got[ts(15)] == (False, 0)


def test_irrigation_rule(spark):
    cyc = _cycles(spark, [(1, ts(0), 20.0, 400.0, 54.9, True, True), (1, ts(5), 20.0, 400.0, 54.9, True, True),
                          (1, ts(10), 20.0, 400.0, 55.0, True, True), (1, ts(15), 20.0, 400.0, None, True, True),
                          (1, ts(20), 20.0, 400.0, 10.0, True, True)])
    permits = spark.createDataFrame(
        [(1, ts(5), False), (1, ts(5), True), (1, ts(20), None)], "site_id long, requested_at timestamp, allow boolean"
    )
    got = {r["cycle_ts"]: (r["dry"], r["permit"], r["irrigate"]) for r in D.irrigation(cyc, permits).collect()}
    assert got[ts(0)] == (True, True, True)
    assert got[ts(5)] == (True, False, False)
    assert got[ts(10)] == (False, True, False)
    assert got[ts(15)] == (False, True, False)
    assert got[ts(20)] == (True, True, True)


# ---- windows and enrichment ----


def test_trailing_window_keeps_both_ends(spark):
    as_of = dt.datetime(2025, 6, 4)
    lo = as_of - dt.timedelta(minutes=60)
    us = dt.timedelta(microseconds=1)
    df = readings_df(spark, [(1, 1, "co2", 1.0, lo), (2, 1, "co2", 1.0, as_of), (3, 1, "co2", 1.0, lo - us), (4, 1, "co2", 1.0, as_of + us)])
    assert sorted(r["id"] for r in trailing_window(df, as_of, 60).collect()) == [1, 2]


def test_fallback_window_tiers(spark):
    as_of = dt.datetime(2025, 6, 4)
    rows = [
        (1, 1, "co2", 1.0, as_of - dt.timedelta(minutes=10)),
        (2, 2, "co2", None, as_of - dt.timedelta(hours=2)),
        (3, 3, "co2", 1.0, as_of - dt.timedelta(hours=7)),
        (4, 4, "co2", 1.0, as_of - dt.timedelta(hours=25)),
        (5, None, "co2", 1.0, as_of - dt.timedelta(minutes=1)),
    ]
    got = {r["site_id"]: r["window_minutes"] for r in fallback_window(readings_df(spark, rows), as_of, 60).collect()}
    assert got == {1: 60, 2: 360, 3: 1440}


def test_orphan_reading_gets_fallback_code(spark):
    readings = spark.createDataFrame([(1, 999, 1.0, T0), (2, 5, float("nan"), T0)], "id long, sensor_id long, value double, ts timestamp")
    sensors = spark.createDataFrame([(5, 1, 1, "  AB-1\t")], "id long, site_id long, sensor_type_id long, sensor_code string")
    got = {r["id"]: (r["sensor_code"], r["value"]) for r in enrich_readings(readings, sensors).collect()}
    assert got == {1: ("sensor_999", 1.0), 2: ("AB-1", None)}


# ---- bucketing and fill ----


def test_bucket_last_skips_nulls_and_breaks_ties_by_id(spark):
    rows = [(1, 1, "co2", 1.0, ts(0)), (2, 1, "co2", 2.0, ts(10)), (3, 1, "co2", None, ts(29)), (4, 1, "co2", 3.0, ts(30)),
            (6, 1, "light", 7.0, ts(40)), (5, 1, "light", 8.0, ts(40))]
    got = {(r["channel"], r["bucket"]): r["value"] for r in bucket_last(readings_df(spark, rows)).collect()}
    assert got == {("co2", ts(0)): 2.0, ("co2", ts(30)): 3.0, ("light", ts(30)): 7.0}


def test_bucket_with_only_nulls_gives_no_row(spark):
    rows = [(1, 1, "co2", None, ts(0)), (2, 1, "co2", 5.0, ts(60))]
    assert wide_buckets(readings_df(spark, rows)).count() == 1


def _thirteen_rows(spark):
    rows = []
    for i in range(13):
        rows.append((100 + i, 1, "co2", 400.0 + i, ts(30 * i)))
    rows.append((1, 1, "soil_temp", 20.0, ts(0)))
    for c in ["air_temp", "air_humidity", "soil_moisture", "light"]:
        rows += [(200 + i + 20 * FEATURES.index(c), 1, c, 1.0, ts(30 * i)) for i in range(11)]
    return readings_df(spark, rows)


def test_fill_limit_counts_rows(spark):
    got = sorted(align(_thirteen_rows(spark)).collect(), key=lambda r: r["bucket"])
    assert [r["soil_temp"] for r in got] == [20.0] * 11 + [None, None]
    assert [r["co2"] for r in got] == [400.0 + i for i in range(13)]


def test_latest_and_latest_complete_rows(spark):
    aligned = align(_thirteen_rows(spark))
    assert L.latest_row(aligned).first()["bucket"] == ts(30 * 12)
    assert L.latest_complete_row(aligned).first()["bucket"] == ts(30 * 10)


def test_fill_crosses_long_gaps(spark):
    rows = [(1, 1, "co2", 400.0, ts(0)), (2, 1, "light", 5.0, ts(0)), (3, 1, "light", 6.0, ts(6 * 3600))]
    got = sorted(align(readings_df(spark, rows)).collect(), key=lambda r: r["bucket"])
    assert got[1]["co2"] == 400.0


def test_kpi_mean_uses_filled_values(spark):
    rows = [(1, 1, "co2", 10.0, ts(0)), (2, 1, "light", 1.0, ts(30)), (3, 1, "light", 1.0, ts(60)), (4, 1, "co2", 40.0, ts(90))]
    aligned = align(readings_df(spark, rows))
    r = kpis(aligned, ["co2"]).first()
    assert r["latest"] == 40.0 and r["mean"] == pytest.approx(17.5)


def test_label_rule_and_alert(spark):
    df = spark.createDataFrame([(29.9999,), (30.0,), (None,)], "soil_moisture double")
    got = [(r[0], r[1]) for r in df.select(label_rule("soil_moisture"), threshold_alert("soil_moisture")).collect()]
    assert got == [(1, "low"), (0, "ok"), (None, None)]


def test_missing_features_in_order(spark):
    df = spark.createDataFrame([(None, 1.0, 1.0, None, 1.0, 1.0), (1.0,) * 6], ", ".join(f"{c} double" for c in FEATURES))
    got = [r[0] for r in df.select(missing_features()).collect()]
    assert got == [["soil_temp", "air_humidity"], []]


def test_tail_numbers_from_oldest(spark):
    aligned = align(_thirteen_rows(spark))
    got = sorted((r["bucket"], r["rn"]) for r in L.tail(aligned, 3).collect())
    assert got == [(ts(300), 1), (ts(330), 2), (ts(360), 3)]


# ---- evaluation ----


def test_roc_and_average_precision(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "label int, score double")
    assert E.roc_auc(df).first()["auc"] == pytest.approx(0.75)
    assert E.average_precision(df).first()["ap"] == pytest.approx(5 / 6)
    curve = sorted((r["step"], r["fpr"], r["tpr"]) for r in E.roc_curve(df).collect())
    assert curve == [(0, 0.0, 0.0), (1, 0.0, 0.5), (2, 0.5, 0.5), (3, 0.5, 1.0), (4, 1.0, 1.0)]


def test_curves_need_both_classes(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4)], "label int, score double")
    with pytest.raises(ValueError):
        E.roc_curve(df)
    with pytest.raises(ValueError):
        E.pr_curve(df)


def test_constant_feature_histogram(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "x double")
    rows = {r["bin"]: r for r in E.feature_histograms(df, ["x"]).collect()}
    assert len(rows) == 20 and rows[10]["n"] == 3 and sum(r["n"] for r in rows.values()) == 3
    assert rows[0]["lo"] == pytest.approx(4.5) and rows[19]["hi"] == pytest.approx(5.5)


def test_histogram_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(float(i),) for i in range(101)], "x double")
    rows = {r["bin"]: r["n"] for r in E.feature_histograms(df, ["x"]).collect()}
    assert rows[19] == 6 and sum(rows.values()) == 101


def _matrix(spark, cells):
    return spark.createDataFrame(cells, "actual int, predicted int, n long")


def test_classification_report_run_a(spark):
    rep = {r["class"]: r for r in E.classification_report(_matrix(spark, [(0, 0, 27), (0, 1, 0), (1, 0, 1), (1, 1, 0)]), True).collect()}
    assert rep["0"]["precision"] == pytest.approx(0.9643, abs=1e-4)
    assert rep["0"]["f1"] == pytest.approx(0.9818, abs=1e-4)
    assert rep["1"]["precision"] == 0 and rep["1"]["recall"] == 0 and rep["1"]["f1"] == 0
    assert rep["macro avg"]["precision"] == pytest.approx(0.4821, abs=1e-4)
    assert rep["macro avg"]["f1"] == pytest.approx(0.4909, abs=1e-4)
    assert rep["weighted avg"]["precision"] == pytest.approx(0.9298, abs=1e-4)
    assert rep["weighted avg"]["f1"] == pytest.approx(0.9468, abs=1e-4)
    assert rep["0"]["accuracy"] == pytest.approx(0.9643, abs=1e-4)
    assert rep["weighted avg"]["support"] == 28


def test_classification_report_run_b(spark):
    rep = E.classification_report(_matrix(spark, [(0, 0, 24), (0, 1, 0), (1, 0, 0), (1, 1, 2)])).collect()
    assert all(r["precision"] == 1 and r["recall"] == 1 and r["f1"] == 1 for r in rep)


def test_confusion_matrix_fills_empty_cells(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    got = {(r["actual"], r["predicted"]): r["n"] for r in E.confusion_matrix(df).collect()}
    assert got == {(0, 0): 2, (0, 1): 0, (1, 0): 0, (1, 1): 0}


def test_split_quotas():
    assert E.split_quotas({0: 107, 1: 2}) == ({0: 27, 1: 1}, 28)
    assert E.split_quotas({0: 10, 1: 1}) == (None, 3)
    with pytest.raises(ValueError):
        E.split_quotas({0: 10})
    with pytest.raises(ValueError):
        E.split_quotas({})


def _dataset(spark, n0, n1, partitions):
    rows = [(s, ts(30 * i), 1 if i % (n0 + n1) < n1 else 0) for s in (1, 2) for i in range((n0 + n1) // 2)]
    return spark.createDataFrame(rows, "site_id long, bucket timestamp, label int").repartition(partitions)


def test_split_is_exact_disjoint_and_stable(spark):
    a = E.stratified_split(_dataset(spark, 107, 2, 3))
    b = E.stratified_split(_dataset(spark, 107, 2, 7))
    ra = {(r["site_id"], r["bucket"]): (r["label"], r["part"]) for r in a.collect()}
    rb = {(r["site_id"], r["bucket"]): (r["label"], r["part"]) for r in b.collect()}
    assert ra == rb
    counts = {}
    for label, part in ra.values():
        counts[(label, part)] = counts.get((label, part), 0) + 1
    total = len(ra)
    n1 = sum(v for (lab, _), v in counts.items() if lab == 1)
    quotas, t = E.split_quotas({0: total - n1, 1: n1})
    assert counts.get((0, "test"), 0) == quotas[0] and counts.get((1, "test"), 0) == quotas[1]
    assert sum(v for (_, p), v in counts.items() if p == "test") == t


def test_split_rejects_a_single_class(spark):
    df = spark.createDataFrame([(1, T0, 0), (1, ts(30), 0)], "site_id long, bucket timestamp, label int")
    with pytest.raises(ValueError):
        E.stratified_split(df)


def test_forward_fill_with_tiny_chunks_equals_one_window(spark):
    """Chunks of one bucket force every carried value through the chunk summaries."""
    import random

    rnd = random.Random(3)
    rows = []
    for i in range(400):
        for c in FEATURES:
            if rnd.random() < 0.15:
                rows.append((len(rows), rnd.choice([1, 2]), c, float(rnd.randint(0, 9)), ts(30 * (i + rnd.randint(0, 40)))))
    df = readings_df(spark, rows)
    wide = wide_buckets(df)
    chunked = forward_fill(wide, chunk_us=30_000_000)
    whole = forward_fill(wide, chunk_us=30_000_000 * 10**6)
    cols = ["site_id", "bucket", *FEATURES]
    assert sorted(tuple(r) for r in chunked.select(*cols).collect()) == sorted(tuple(r) for r in whole.select(*cols).collect())

    # an independent model of the fill, in plain Python
    pdf = wide.toPandas().sort_values(["site_id", "bucket"])
    expect = []
    for site, g in pdf.groupby("site_id"):
        g = g.reset_index(drop=True)
        for i in range(len(g)):
            row = [site, g.loc[i, "bucket"].to_pydatetime()]
            for c in FEATURES:
                v = None
                for j in range(i, max(-1, i - 11), -1):
                    x = g.loc[j, c]
                    if x == x and x is not None:
                        v = float(x)
                        break
                row.append(v)
            expect.append(tuple(row))
    assert sorted(tuple(r) for r in chunked.select(*cols).collect()) == sorted(expect)


def test_latest_per_sensor_keeps_ties(spark):
    df = spark.createDataFrame([(1, 7, 1.0, ts(5)), (2, 7, 2.0, ts(5)), (3, 7, 3.0, ts(1)), (4, 8, 4.0, ts(9))], "id long, sensor_id long, value double, ts timestamp")
    assert sorted(r["id"] for r in L.latest_per_sensor(df).collect()) == [1, 2, 4]
    assert sorted(r["id"] for r in L.latest_per_sensor(df, [7]).collect()) == [1, 2]


def test_snapshot_takes_latest_even_if_null(spark):
    rows = [(1, 1, "co2", 400.0, ts(0)), (2, 1, "co2", None, ts(10)), (3, 1, "light", 5.0, ts(3))]
    r = L.snapshot(readings_df(spark, rows)).first()
    assert r["co2"] is None and r["light"] == 5.0 and r["soil_temp"] is None and r["latest_ts"] == ts(10)


def test_alignment_does_not_depend_on_partitioning(spark, small):
    """The same readings, shuffled into different partitionings, align to the same rows."""
    from canopy.plans.common import modelled

    rows = modelled(spark, small)
    cols = ["site_id", "bucket", *FEATURES]
    one = sorted(tuple(r) for r in align(rows.coalesce(1)).select(*cols).collect())
    many = sorted(tuple(r) for r in align(rows.repartition(7, F.rand(11))).select(*cols).collect())
    reversed_order = sorted(tuple(r) for r in align(rows.orderBy(F.col("id").desc()).repartition(3)).select(*cols).collect())
    assert one == many == reversed_order


def test_display_formats(spark):
    from canopy.functions.formats import alert_text, iso_instant, kpi_text

    df = spark.createDataFrame([(T0, 29.456), (T0, None)], "ts timestamp, v double")
    got = [(r[0], r[1], r[2]) for r in df.select(iso_instant("ts"), kpi_text("v"), alert_text("v", 30)).collect()]
    assert got[0] == ("2025-06-01T00:00:00.000000Z", "29.46", "low soil moisture: 29.5% (below 30.0%)")
    assert got[1][1] is None and got[1][2] is None
