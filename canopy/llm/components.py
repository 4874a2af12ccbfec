"""Connected components of a graph given by its links, in few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour, or to itself if that is smaller."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_b")).select("_a", F.least("_a", "_b").alias("_least"))
    return both.where("b > a").join(least, F.col("a") == F.col("_a")).select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_least"))
    moved = links.join(least, F.col("a") == F.col("_a")).select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return moved.unionByName(least.select(F.col("_a").alias("a"), F.col("_least").alias("b"))).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """For every node with a link (columns ``a``, ``b``): ``node`` and ``root``, the smallest node it can reach.

    Large-star and small-star steps alternate until nothing changes. No node's
    neighbours are gathered in one place, and each round is stored.
    """
    sum_of = lambda t: tuple(t.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).collect()[0])
    current = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = sum_of(current)
    while before[0]:
        current = materialize(_small_star(_large_star(current)), "links")
        after = sum_of(current)
        if after == before:
            break
        before = after
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
