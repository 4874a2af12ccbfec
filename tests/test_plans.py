"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import os

from canopy.plans import timeseries


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_trailing_window_reaches_the_scan(spark, data_dir):
    plan = _plan(timeseries.trailing_window_readings(spark, os.path.join(data_dir, "sf0.01")))
    scan = plan[plan.index("Scan parquet"):]
    assert "GreaterThanOrEqual(ts" in scan and "LessThanOrEqual(ts" in scan
    readings_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<id:bigint,sensor_id")]
    assert readings_schema and "raw_data" not in readings_schema[0] and "created_at" not in readings_schema[0]


def test_only_the_catalogue_is_broadcast(spark, data_dir):
    plan = _plan(timeseries.align_readings(spark, os.path.join(data_dir, "sf0.01")))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line and line.lstrip().startswith(("+-", ":-")):
            below = "\n".join(lines[i + 1 : i + 4])
            assert "readings.parquet" not in below


def test_bucket_aggregate_is_hash_based(spark, data_dir):
    plan = _plan(timeseries.unfilled_wide_buckets(spark, os.path.join(data_dir, "sf0.01")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    shuffles = [line for line in plan.splitlines() if line.startswith("(") and line.split(") ", 1)[-1].strip() == "Exchange"]
    assert len(shuffles) == 1
