"""Streaming jobs equal their batch counterparts across micro-batch splits and a restart.

The input tables are copied from the small data set; the streamed table is
cut into several files (so the stream sees several micro-batches), and the
stream runs twice on one checkpoint: first over some files, then again after
the rest arrive.
"""

from __future__ import annotations

import datetime
import os
import shutil
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from canopy.plans import devices, monitoring, timeseries
from canopy.functions.channels import FEATURES
from canopy.streaming import buckets, devices as sdevices, fill, monitor
from canopy.streaming.parts import PartStore, newest_per_key
from conftest import assert_same_rows, rows_of_spark

TABLES = [
    "readings", "sensors", "sensor_types", "sites", "reading_batches", "adc_samples", "irrigation_permits",
]


def _split_root(src: str, table: str, order: str | None, parts: int, shuffle: bool = False) -> tuple[str, list]:
    """A folder with every table of ``src``; ``table`` becomes a folder of ``parts`` files."""
    root = tempfile.mkdtemp(prefix="canopy-stream-src-")
    for t in TABLES:
        if t != table:
            shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    if order:
        data = data.sort_by(order)
    if shuffle:
        data = data.take(np.random.default_rng(7).permutation(data.num_rows))
    bounds = np.linspace(0, data.num_rows, parts + 1).astype(int)
    chunks = [data.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    os.makedirs(os.path.join(root, table))
    return root, chunks


def _add(root: str, table: str, chunks, start: int, stop: int) -> None:
    for i in range(start, stop):
        pq.write_table(chunks[i], os.path.join(root, table, f"part-{i:03d}.parquet"))


def _run_twice(job, spark, root, table, chunks, **kw):
    out = tempfile.mkdtemp(prefix="canopy-stream-out-")
    _add(root, table, chunks, 0, 2)
    job(spark, root, out=out, max_files_per_trigger=1, **kw)
    _add(root, table, chunks, 2, len(chunks))
    return job(spark, root, out=out, max_files_per_trigger=1, **kw)


def test_stream_bucket_last(spark, small):
    root, chunks = _split_root(small, "readings", "id", 4)
    got = _run_twice(buckets.stream_bucket_last, spark, root, "readings", chunks)
    want = timeseries.bucket_last_values(spark, small)
    cols = want.columns
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(want, cols))


def test_streams_read_a_folder_named_like_a_file(spark, small):
    root, chunks = _split_root(small, "readings", "id", 3)
    os.makedirs(os.path.join(root, "readings.parquet"))
    _add(root, "readings.parquet", chunks, 0, 3)
    got, want = buckets.stream_bucket_last(spark, root), timeseries.bucket_last_values(spark, small)
    assert_same_rows(rows_of_spark(got, want.columns), rows_of_spark(want, want.columns))


def test_stream_forward_fill(spark, small):
    root, chunks = _split_root(small, "readings", "id", 4)
    got = _run_twice(fill.stream_forward_fill, spark, root, "readings", chunks)
    want = timeseries.align_readings(spark, small)
    cols = want.columns
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(want, cols))


def test_fill_counts_late_readings_after_a_clock_far_ahead(spark, small):
    """Readings arrive newest first, after one from a clock that is a year ahead."""
    root, chunks = _split_root(small, "readings", None, 1)
    data = chunks[0].sort_by([("ts", "descending")])
    ts = data.column("ts")
    ahead = data.slice(0, 1).set_column(data.schema.get_field_index("ts"), data.schema.field("ts"), pa.array([ts[0].as_py() + datetime.timedelta(days=365)], ts.type))
    half = data.num_rows // 2
    _add(root, "readings", [ahead, data.slice(0, half), data.slice(half)], 0, 3)
    got = fill.stream_forward_fill(spark, root, max_files_per_trigger=1)
    whole = tempfile.mkdtemp(prefix="canopy-stream-src-")
    for t in TABLES:
        shutil.copy(os.path.join(small, f"{t}.parquet"), os.path.join(whole, f"{t}.parquet"))
    os.chmod(os.path.join(whole, "readings.parquet"), 0o644)
    pq.write_table(pa.concat_tables([ahead, data]), os.path.join(whole, "readings.parquet"))
    want = timeseries.align_readings(spark, whole)
    assert_same_rows(rows_of_spark(got, want.columns), rows_of_spark(want, want.columns))


def test_stream_device_control(spark, medium):
    """Samples of every cycle are spread over all files, days apart from their neighbours."""
    root, chunks = _split_root(medium, "adc_samples", None, 4, shuffle=True)
    got = _run_twice(sdevices.stream_device_control, spark, root, "adc_samples", chunks)
    want = devices.device_control_cycles(spark, medium)
    cols = want.columns
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(want, cols))


def test_cycles_are_stored_once_in_any_order(spark, medium):
    """Late samples revise and withdraw stored cycles; a site without a light sensor has its batches rejected."""
    root, chunks = _split_root(medium, "adc_samples", None, 4, shuffle=True)
    sensors = pq.read_table(os.path.join(medium, "sensors.parquet"))
    types = {r["id"]: r["code"].lower() for r in pq.read_table(os.path.join(medium, "sensor_types.parquet")).to_pylist()}
    kept = [not (r["site_id"] == 2 and types[r["sensor_type_id"]] == "light") for r in sensors.to_pylist()]
    os.chmod(os.path.join(root, "sensors.parquet"), 0o644)
    pq.write_table(sensors.filter(pa.array(kept)), os.path.join(root, "sensors.parquet"))
    got = _run_twice(sdevices.stream_store_cycles, spark, root, "adc_samples", chunks)
    newest = {}
    for r in sorted(sensors.filter(pa.array(kept)).to_pylist(), key=lambda r: (r["installed_at"], r["id"])):
        newest[r["site_id"], types[r["sensor_type_id"]]] = r["id"]
    want = []
    for r in devices.valid_cycles(spark, medium).collect():
        items = [(r["site_id"], r["cycle_ts"], c, newest.get((r["site_id"], c)), r[c]) for c in FEATURES]
        if all(v is not None for item in items for v in item):
            want += items
    assert {r[0] for r in want} and 2 not in {r[0] for r in want}
    found = [tuple(r) for r in got.select("site_id", "ts", "channel", "sensor_id", "value").collect()]
    assert_same_rows(sorted(found), sorted(want))


def test_parts_stay_few_over_many_micro_batches(spark, tmp_path):
    store = PartStore(spark, f"{tmp_path}/s", newest_per_key("k"), fan=3)
    for epoch in range(30):
        rows = spark.createDataFrame([(epoch % 7, epoch, epoch), (100 + epoch, 0, epoch)], "k int, v int, epoch long").coalesce(1)
        store.add(rows, epoch)
        if epoch == 11:
            store = PartStore(spark, f"{tmp_path}/s", newest_per_key("k"), fan=3)
            store.add(rows, epoch)  # replayed after a restart
    want = {e % 7: e for e in range(30)} | {100 + e: 0 for e in range(30)}
    found = store.current().collect()
    assert {r["k"]: r["v"] for r in found} == want and len(found) == len(want)
    assert len(store._live()) <= 8 and len([*(tmp_path / "s" / "parts").glob("part=*")]) <= 20


def test_stream_site_monitor(spark, small):
    root, chunks = _split_root(small, "readings", "id", 3)
    from canopy.plans.training import training_run

    model = training_run(spark, small).model
    got = _run_twice(monitor.stream_site_monitor, spark, root, "readings", chunks, model=model)
    want = monitoring.site_monitor_report(spark, small)
    cols = want.columns
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(want, cols))
