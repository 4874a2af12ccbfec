"""Cases that once gave wrong results."""

import datetime as dt

from pyspark.sql import functions as F

from canopy.functions.cleaning import parse_instant
from canopy.operators.monitor import kpis
from canopy.plans.timeseries import write_readings_by_day


def test_offset_without_seconds(spark):
    texts = ["2025-06-01T00:00Z", "2025-06-01T00:00-03:00", "2025-06-01T00:00:00+00:00", "2025-06-01T00:00", "2025-06-01"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_timestamp(parse_instant("t")).alias("s")).collect()
    assert [r["s"] and r["s"] - 1748736000 for r in rows] == [0, 10800, 0, 0, None]


def test_a_channel_whose_window_holds_only_nulls_has_no_kpi(spark):
    at = dt.datetime(2025, 6, 1)
    aligned = spark.createDataFrame([(7, at, None, 1.0), (7, at + dt.timedelta(minutes=1), None, None)], "site_id long, bucket timestamp, co2 double, light double")
    assert [tuple(r) for r in kpis(aligned, ["co2", "light"]).collect()] == [(7, "light", None, None)]


def test_a_large_day_is_written_in_several_files(spark, tmp_path):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(50_000).selectExpr("id", "id % 7 AS sensor_id", "timestamp_seconds(1748736000 + id) AS ts", "date'2025-06-01' AS day")
        write_readings_by_day(rows, f"{tmp_path}/r")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len([*(tmp_path / "r" / "day=2025-06-01").glob("*.parquet")]) > 1
    assert spark.read.parquet(f"{tmp_path}/r").count() == 50_000
