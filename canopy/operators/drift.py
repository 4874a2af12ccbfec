"""How far the distribution of features has moved from a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.operators.prefix import RANGE_ROWS, running_totals
from canopy.session import materialize


def feature_distances(baseline: DataFrame, later: DataFrame, group: str, features: list[str], range_rows: int = RANGE_ROWS) -> DataFrame:
    """Per ``group`` of ``later`` and feature: row count, both means, and the exact distance of the distributions.

    The distance is the largest difference between the two cumulative shares
    (the two-sample Kolmogorov-Smirnov statistic). Rows are first counted by
    value. The baseline's counts are repeated for each group, and both run
    along the values together, in ranges that spread over tasks. Features hold
    no nulls; an empty baseline is an error.
    """
    means = [F.avg(f).alias(f) for f in features]
    size, *centre = baseline.agg(F.count(F.lit(1)), *means).first()
    if not size:
        raise ValueError("there are no baseline rows to compare with")
    groups = materialize(later.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows"), *means), "drift-groups")
    centres = F.create_map(*[F.lit(x) for pair in zip(features, centre) for x in pair])
    summary = groups.unpivot([group, "n_rows"], features, "feature", "day_mean").withColumn("baseline_mean", centres[F.col("feature")])

    old = baseline.unpivot([], features, "feature", "value").groupBy("feature", "value").agg(F.count(F.lit(1)).alias("old"))
    new = later.unpivot([group], features, "feature", "value").groupBy(group, "feature", "value").agg(F.count(F.lit(1)).alias("new"))
    repeated = old.join(groups.select(group, F.explode(F.array(*map(F.lit, features))).alias("feature")), "feature")
    counts = repeated.select(group, "feature", "value", "old", F.lit(0).alias("new")).unionByName(new.withColumn("old", F.lit(0)))
    counts = materialize(counts.groupBy(group, "feature", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new")), "drift-values")
    along = running_totals(counts, "value", ["old", "new"], range_rows=range_rows, by=[group, "feature"])
    apart = F.abs(F.col("cum_old") / F.lit(float(size)) - F.col("cum_new") / F.col("n_rows"))
    # One row per group and feature: a day's figures, not its data.
    furthest = along.join(summary.select(group, "feature", "n_rows"), [group, "feature"]).groupBy(group, "feature").agg(F.max(apart).alias("distance"))
    return summary.join(furthest, [group, "feature"]).select(group, "feature", "n_rows", "baseline_mean", "day_mean", "distance")
