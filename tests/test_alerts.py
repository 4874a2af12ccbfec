"""Look-ahead, runs, notification limits, resolution and expiry against plain loops, with chunks far smaller than in use."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from canopy.operators.ahead import stretches
from canopy.operators.alerts import limit_notifications, resolve_alerts
from canopy.plans import alerts

START = dt.datetime(2025, 6, 1)


@pytest.mark.parametrize("chunk", ["1 second", "1 minute", "1 day"])
def test_stretches_equal_a_plain_loop(spark, chunk):
    rng = random.Random(1)
    rows, want = [], set()
    for key in range(6):
        at, run = START, None
        for _ in range(120):
            at += dt.timedelta(seconds=rng.choice([1, 5, 50, 4000]))
            on = None if rng.random() < 0.1 else rng.random() < (key + 1) / 7
            rows.append((key, at, on))
            if on:
                run = (run[0], run[1] + 1) if run else (at, 1)
            elif run:
                want.add((key, run[0], at, run[1]))
                run = None
        if run:
            want.add((key, run[0], None, run[1]))
    rng.shuffle(rows)
    found = stretches(spark.createDataFrame(rows, "k int, t timestamp, state boolean"), ["k"], "t", F.col("state"), chunk=chunk).collect()
    assert {(r["k"], r["started_at"], r["ended_at"], r["n_rows"]) for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("limit", [0, 1, 3, 1000])
def test_notifications_are_limited_per_sensor_and_hour(spark, limit):
    rng = random.Random(2)
    rows = [(i, rng.choice([1, 1, 2]), START + dt.timedelta(minutes=rng.randrange(150))) for i in range(200)]
    found = limit_notifications(spark.createDataFrame(rows, "reading_id long, sensor_id long, ts timestamp"), limit).collect()
    seen, want = {}, set()
    for i, sensor, ts in sorted(rows, key=lambda r: (r[2], r[0])):
        seen[sensor, ts.hour] = seen.get((sensor, ts.hour), 0) + 1
        if seen[sensor, ts.hour] <= limit:
            want.add(i)
    assert len(found) == 200 and {r["reading_id"] for r in found if r["notify"]} == want


@pytest.mark.parametrize("chunk", ["1 minute", "1 hour"])
def test_alerts_are_resolved_by_the_next_good_value(spark, chunk):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        value = rng.choice([None, float("nan"), 1.0, 1.0, 1.0, 50.0])
        kind = "low_moisture" if value == 1.0 else None
        rows.append((i, rng.choice([1, 2]), START + dt.timedelta(minutes=rng.randrange(200)), kind, value, None, None))
    table = spark.createDataFrame(rows, "reading_id long, sensor_id long, ts timestamp, alert_type string, value double, expected_min double, expected_max double")
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    want = {}
    for at, row in enumerate(ordered):
        if row[3]:
            want[row[0]] = next((r[0] for r in ordered[at:] if r[1] == row[1] and r[4] == 50.0), None)
    assert {r["reading_id"]: r["resolved_by"] for r in resolve_alerts(table, chunk).collect()} == want


def test_expiry_loses_nothing_and_repeats_nothing(spark, small, tmp_path):
    before = {r["id"] for r in spark.read.parquet(f"{small}/readings.parquet").select("id").collect()}
    gone = [r["id"] for r in alerts.expire_readings(spark, small, out=f"{tmp_path}/e").collect()]
    # An interrupted run leaves a version that is not marked as complete.
    spark.range(5).write.parquet(f"{tmp_path}/e/stored/version=2")
    assert gone and alerts.expire_readings(spark, small, out=f"{tmp_path}/e").count() == 0
    left = [r["id"] for r in spark.read.parquet(f"{tmp_path}/e/stored/version=2").collect()]
    assert len(gone) + len(left) == len(before) and {*gone, *left} == before


def test_settings_that_are_not_whole_numbers_count_as_absent(spark):
    rows = [("a", "12"), ("b", "12.5"), ("c", "-3"), ("d", None), ("e", " 7 "), ("f", "0")]
    table = spark.createDataFrame(rows, "key string, value string")
    assert [alerts.whole_setting(table, k, 10) for k in "abcdefg"] == [12, 10, 10, 10, 7, 0, 10]
    assert alerts.whole_setting(table, "f", 365, least=1) == 365
