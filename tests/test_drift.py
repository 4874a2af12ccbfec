"""Distances between distributions, and running totals in groups, against plain Python."""

import random

import pytest

from canopy.operators.drift import feature_distances


def test_distances_equal_a_plain_count_in_ranges_of_any_size(spark):
    rng = random.Random(11)
    old = [(float(rng.randrange(30)), rng.gauss(0, 1)) for _ in range(200)]
    new = [(day, float(rng.randrange(day, 30 + day)), rng.gauss(day, 1)) for day in (1, 2, 9) for _ in range(50 * day)]
    tables = spark.createDataFrame(old, "a double, b double"), spark.createDataFrame(new, "day int, a double, b double")
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    for range_rows in (7, 10**6):
        found = {(r["day"], r["feature"]): r for r in feature_distances(*tables, "day", ["a", "b"], range_rows).collect()}
        assert len(found) == 6
        for (day, feature), r in found.items():
            at = "ab".index(feature)
            x, y = [row[at] for row in old], [row[at + 1] for row in new if row[0] == day]
            assert r["n_rows"] == len(y) and r["day_mean"] == pytest.approx(sum(y) / len(y)) and r["baseline_mean"] == pytest.approx(sum(x) / len(x))
            assert r["distance"] == pytest.approx(max(abs(share(x, v) - share(y, v)) for v in {*x, *y}))


def test_equal_and_separate_distributions(spark):
    old = spark.createDataFrame([(1.0,), (2.0,), (2.0,)], "a double")
    new = spark.createDataFrame([(1, 2.0), (1, 1.0), (1, 2.0), (2, 3.0)], "day int, a double")
    assert {r["day"]: r["distance"] for r in feature_distances(old, new, "day", ["a"]).collect()} == {1: 0.0, 2: 1.0}
    with pytest.raises(ValueError, match="baseline"):
        feature_distances(old.limit(0), new, "day", ["a"])
    assert feature_distances(old, new.limit(0), "day", ["a"]).count() == 0
