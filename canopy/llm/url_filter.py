"""Decide which page addresses to crawl or keep: by rules, and elsewhere by the reputation of their host.

Pages with a known outcome are few on most hosts, so a host's share of good
pages is shrunk towards that of its registered domain, the domain's towards
that of its suffix, and the suffix's towards the overall share. Each level is
a beta-binomial model whose strength is estimated from how much its members
differ (empirical Bayes). A host is blocked only when even the upper bound of
its posterior share is too low; a host without outcomes keeps the benefit of
the doubt.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.operators.joins import join_catalog
from canopy.session import materialize

#: Hosts whose share of good pages lies below this, by a bound of so many standard deviations, are blocked.
LEAST_GOOD, DEVIATIONS = 0.5, 1.645


class Rule(NamedTuple):
    """A verdict for the pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"), Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both are empty where it is null or lacks ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.concat(F.lit("|"), url), "://", 1))
    rest = F.coalesce(F.substring(url, F.length(rest) + 3, F.length(url)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as (size, host_size, rule, verdict), or null. Of equally long ones, that with the longer host."""
    found = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(len(r.host)).alias("host_size"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<size:int,host_size:int,rule:string,verdict:string>")


def _strength(units: DataFrame) -> float:
    """How many outcomes the prior mean ``prior`` is worth, from the spread of ``good`` of ``n`` around it (method of moments)."""
    p = F.col("prior")
    spread = F.sum(F.pow(F.col("good") - F.col("n") * p, 2) / (F.col("n") * p * (1 - p)))
    row = units.where("n > 0").agg(spread.alias("spread"), F.count("*").alias("units"), F.sum("n").alias("n")).first()
    if not row["n"] or row["n"] == row["units"]:
        return 1.0
    alike = min(0.999, max(0.001, (row["spread"] - row["units"]) / (row["n"] - row["units"])))
    return 1 / alike - 1


def host_reputation(hosts: DataFrame) -> DataFrame:
    """For ``hosts`` (host, n, good: outcomes and good ones): host, and the ``mean`` and upper ``bound`` of its share of good pages."""
    named = hosts.withColumns({"suffix": F.substring_index("host", ".", -1), "domain": F.substring_index("host", ".", -2)})
    total = named.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    prior = ((total["good"] or 0) + 1) / ((total["n"] or 0) + 2)
    units = None
    for level, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        below = named.groupBy(level, *([parent] if parent else [])).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        units = below.withColumn("prior", F.lit(prior)) if parent is None else join_catalog(below, units.select(parent, F.col("mean").alias("prior")), parent, "inner")
        strength = F.lit(_strength(units))
        units = units.withColumn("weight", F.col("n") + strength).withColumn("mean", (F.col("good") + strength * F.col("prior")) / F.col("weight"))
    bound = F.col("mean") + DEVIATIONS * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return units.select("host", "mean", bound.alias("bound"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, outcomes: DataFrame | None = None) -> DataFrame:
    """For every page (page_id, url): page_id, host, path, the ``rule`` that decides it or null, ``verdict`` and ``good_share``.

    ``outcomes`` (url, good as boolean) are pages known to be good or bad. By
    default they are the pages that a rule decides. Repeated pages each give a
    row and count as often as they occur. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    read = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    if outcomes is None:
        known = read.select("host", (F.col("found.verdict") == "allow").alias("good"))
    else:
        known = outcomes.select(host_and_path(F.col("url").cast("string"))[0].alias("host"), "good").unionByName(read.select("host", F.lit(None).cast("boolean").alias("good")))
    hosts = materialize(known.groupBy("host").agg(F.count("good").alias("n"), F.count_if("good").alias("good")), "host-outcomes")
    judged = join_catalog(read, materialize(host_reputation(hosts), "host-reputation"), "host", "left")
    own = F.when(F.col("bound") < LEAST_GOOD, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", own).alias("verdict"), F.col("mean").alias("good_share"))
