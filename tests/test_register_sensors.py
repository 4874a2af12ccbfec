"""Sensor registrations against a plain in-order loop. All registrations are made up for the tests."""

import datetime as dt
import random

import pytest

from canopy.operators.catalog import register_sensors

T0 = dt.datetime(2025, 6, 1)


def in_order(registrations):
    """Outcome per registration when each is tried after all earlier ones."""
    ids, codes, outcomes = {1}, {"old"}, {}
    for key, sensor_id, _, kind, code, _ in sorted(registrations, key=lambda r: (r[5], r[0])):
        code = code and code.strip().lower()
        if kind != "CO2":
            outcomes[key] = "unknown_type"
        elif sensor_id is not None and sensor_id in ids:
            outcomes[key] = "id_conflict"
        elif code is not None and code in codes:
            outcomes[key] = "code_conflict"
        else:
            outcomes[key] = "inserted"
            ids.add(sensor_id)
            codes.add(code)
    return outcomes


def outcomes(spark, registrations, **options):
    sensors = spark.createDataFrame([(1, "OLD")], "id long, sensor_code string")
    types = spark.createDataFrame([(6, "CO2")], "id long, code string")
    regs = spark.createDataFrame(registrations, "registration_id long, sensor_id long, site_id long, type_code string, sensor_code string, sent_at timestamp")
    rows = register_sensors(sensors, regs, types, **options).collect()
    assert len(rows) == len(registrations)
    assert all((r["new_type_id"] == 6) == (r["outcome"] == "inserted") for r in rows)
    return {r["registration_id"]: r["outcome"] for r in rows}


def test_long_chain_of_clashes(spark):
    """Each registration shares its code with the one before and its id with the one after."""
    chain = [(i, 100 + (i + 1) // 2, 10, "CO2", f"c{i // 2}", T0 + dt.timedelta(seconds=i)) for i in range(200)]
    assert outcomes(spark, chain) == in_order(chain)


@pytest.mark.parametrize("in_order_rows", [0, 20, 1000])
def test_random_clashes(spark, in_order_rows):
    rng = random.Random(7)
    regs = [
        (i, rng.choice([None, *range(1, 40)]), 10, rng.choice(["CO2"] * 9 + ["PH"]), rng.choice([None, "Old ", *(f" C{n}" for n in range(40))]), T0 + dt.timedelta(seconds=rng.randrange(50)))
        for i in range(150)
    ]
    assert outcomes(spark, regs, in_order_rows=in_order_rows) == in_order(regs)


def test_no_registrations(spark):
    assert outcomes(spark, []) == {}
