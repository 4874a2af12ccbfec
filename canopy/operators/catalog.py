"""Catalog maintenance: site upserts, sensor registration and integrity checks.

Change feeds are applied as new snapshots (there is no table format with
MERGE here): the feed is folded per key with ordered aggregates, then joined
to the current snapshot. Integrity checks are anti- and semi-joins and
grouped counts, so they scale with the fact tables.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.cleaning import strip_ws
from canopy.functions.ordering import latest_key
from canopy.session import materialize

#: Undecided registrations that a single task may take one after the other.
IN_ORDER_ROWS = 100_000


def fold_site_updates(updates: DataFrame) -> DataFrame:
    """Per site id, its latest non-null name and location, and its earliest status and install time."""
    k = latest_key("sent_at", "update_id")
    return updates.groupBy("site_id").agg(
        F.max_by("name", F.when(F.col("name").isNotNull(), k)).alias("u_name"),
        F.max_by("location", F.when(F.col("location").isNotNull(), k)).alias("u_location"),
        F.min_by("status", k).alias("u_status"),
        F.min_by("installed_at", k).alias("u_installed_at"),
    )


def upsert_sites(sites: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the site feed: (new snapshot with a ``source`` column, quarantined new ids).

    Existing sites take the latest non-null name and location of their
    updates; status and install time never change. A new id is inserted
    when its updates give both a name and a location; otherwise its updates
    are quarantined.
    """
    folded = fold_site_updates(updates)
    cur = sites.alias("s")
    joined = cur.join(folded.alias("u"), F.col("s.id") == F.col("u.site_id"), "full_outer")
    is_new = F.col("s.id").isNull()
    has_upd = F.col("u.site_id").isNotNull()
    insertable = F.col("u_name").isNotNull() & F.col("u_location").isNotNull()
    source = F.when(is_new, F.lit("inserted")).when(has_upd, F.lit("updated")).otherwise(F.lit("kept"))
    cols = []
    for c in sites.columns:
        if c == "id":
            cols.append(F.coalesce(F.col("s.id"), F.col("u.site_id")).alias("id"))
        elif c in ("name", "location"):
            cols.append(F.when(is_new, F.col(f"u_{c}")).otherwise(F.coalesce(F.col(f"u_{c}"), F.col(f"s.{c}"))).alias(c))
        elif c in ("status", "installed_at"):
            cols.append(F.when(is_new, F.col(f"u_{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            cols.append(F.when(is_new, F.lit(None)).otherwise(F.col(f"s.{c}")).cast(sites.schema[c].dataType).alias(c))
    snapshot = joined.where(~is_new | insertable).select(*cols, source.alias("source"))
    bad_ids = joined.where(is_new & ~insertable).select(F.col("u.site_id").alias("site_id"))
    quarantined = updates.join(bad_ids, "site_id", "left_semi")
    return snapshot, quarantined


def resolve_types(registrations: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Each registration's type id, matching the trimmed code ignoring case; null when none."""
    types = sensor_types.select(F.lower(strip_ws("code")).alias("_t"), F.col("id").alias("sensor_type_id"))
    return registrations.withColumn("_t", F.lower(strip_ws("type_code"))).join(types, "_t", "left").drop("_t")


def _free_in_order(rows: pd.DataFrame) -> pd.DataFrame:
    """The registrations that find both their id and their code free when taken one after the other."""
    ids, codes, free = set(), set(), []
    for row in rows.sort_values(["sent_at", "registration_id", "feed_row"], na_position="first").itertuples():
        if row.id_key not in ids and row.code_key not in codes:
            ids.add(row.id_key)
            codes.add(row.code_key)
            free.append(row.Index)
    return rows.loc[free]


def _free_registrations(undecided: DataFrame, in_order_rows: int) -> DataFrame:
    """The registrations to insert, out of those that clash with no existing sensor.

    While many are undecided, each round inserts those that come first for
    both their id and their code, and drops all that clash with them. At most
    ``in_order_rows`` are left to a single task, because a chain of clashes
    would take a round for every other link.
    """
    order = F.struct("sent_at", "registration_id", "feed_row")
    inserted = undecided.limit(0)
    while undecided.count() > in_order_rows:
        by_id = undecided.groupBy("id_key").agg(F.min(order)["feed_row"].alias("_first_id"))
        by_code = undecided.groupBy("code_key").agg(F.min(order)["feed_row"].alias("_first_code"))
        first = undecided.join(by_id, "id_key").join(by_code, "code_key").where("feed_row = _first_id AND feed_row = _first_code")
        first = materialize(first.select(*undecided.columns), "registrations-inserted")
        rest = undecided.join(first.select("id_key"), "id_key", "left_anti").join(first.select("code_key"), "code_key", "left_anti")
        undecided = materialize(rest.select(*undecided.columns), "registrations-undecided")
        inserted = inserted.unionByName(first)
    return inserted.unionByName(undecided.groupBy().applyInPandas(_free_in_order, undecided.schema))


def register_sensors(sensors: DataFrame, registrations: DataFrame, sensor_types: DataFrame, in_order_rows: int = IN_ORDER_ROWS) -> DataFrame:
    """Outcome of each registration, taken in (sent_at, registration_id) order.

    The first that applies: unknown_type, id_conflict (an existing sensor or
    one inserted earlier has the id), code_conflict (same code, trimmed and
    ignoring case), else inserted. A missing id or code clashes with nothing.
    ``in_order_rows`` does not change the outcome.
    """
    existing_ids = sensors.select(F.col("id").alias("sensor_id"), F.lit(True).alias("taken_id")).distinct()
    existing_codes = sensors.select(F.lower(strip_ws("sensor_code")).alias("code_key"), F.lit(True).alias("taken_code")).distinct()
    regs = resolve_types(registrations, sensor_types).withColumn("code_key", F.lower(strip_ws("sensor_code")))
    regs = regs.join(existing_ids, "sensor_id", "left").join(existing_codes, "code_key", "left")
    row = F.monotonically_increasing_id()
    regs = regs.select("registration_id", "sensor_id", "code_key", "sent_at", "sensor_type_id", "taken_id", "taken_code", row.alias("feed_row"))
    regs = materialize(regs, "registrations")
    # Trimmed codes never start with a tab, so a missing key gets a value of its own.
    own = F.concat(F.lit("\t"), F.col("feed_row"))
    regs = regs.withColumn("id_key", F.coalesce(F.col("sensor_id").cast("string"), own)).withColumn("code_key", F.coalesce("code_key", own))

    undecided = regs.where("sensor_type_id IS NOT NULL AND taken_id IS NULL AND taken_code IS NULL")
    keys = ["registration_id", "sent_at", "feed_row", "id_key", "code_key"]
    inserted = materialize(_free_registrations(undecided.select(*keys), in_order_rows), "registrations-free")
    order = F.struct("sent_at", "registration_id", "feed_row")
    outcome = (
        F.when(F.col("sensor_type_id").isNull(), "unknown_type")
        .when(F.col("taken_id").isNotNull() | (F.col("_id_since") < order), "id_conflict")
        .when(F.col("taken_code").isNotNull() | (F.col("_code_since") < order), "code_conflict")
        .otherwise("inserted")
    )
    decided = regs.join(inserted.select("id_key", order.alias("_id_since")), "id_key", "left").join(
        inserted.select("code_key", order.alias("_code_since")), "code_key", "left"
    )
    decided = decided.select("registration_id", "sensor_id", outcome.alias("outcome"), "sensor_type_id")
    return decided.select("registration_id", "sensor_id", "outcome", F.when(F.col("outcome") == "inserted", F.col("sensor_type_id")).alias("new_type_id"))


def inserted_sensors(registrations: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Sensor rows to append for the inserted registrations."""
    ok = outcomes.where(F.col("outcome") == "inserted").select("registration_id", F.col("new_type_id").alias("sensor_type_id"))
    return registrations.join(ok, "registration_id").select(
        F.col("sensor_id").alias("id"),
        "site_id",
        "sensor_type_id",
        strip_ws("sensor_code").alias("sensor_code"),
        "gpio_pin",
        "location",
        F.col("sent_at").alias("installed_at"),
        F.lit(None).cast("timestamp").alias("calibrated_at"),
        F.lit(60).alias("read_interval_s"),
        F.lit("active").alias("status"),
        F.lit(None).cast("string").alias("calibration_params"),
    )


# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("sensors", "site_id", "sites", "id"),
    ("sensors", "sensor_type_id", "sensor_types", "id"),
    ("readings", "sensor_id", "sensors", "id"),
]


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str, fk: str) -> DataFrame:
    """Distinct non-null child values with no parent, and how many child rows hold each."""
    per = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_column).alias("value"))
    return per.join(keys, "value", "left_anti").select(F.lit(fk).alias("fk"), F.col("value").cast("long"), "n")


def referenced_parents(child: DataFrame, column: str, parent: DataFrame, parent_column: str, fk: str, parent_table: str) -> DataFrame:
    """Parents with at least one referencing child row, and the number of such rows."""
    per = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("parent_id")).agg(F.count(F.lit(1)).alias("n_children"))
    keys = parent.select(F.col(parent_column).alias("parent_id"))
    return per.join(keys, "parent_id", "left_semi").select(
        F.lit(parent_table).alias("parent_table"), F.col("parent_id").cast("long"), F.lit(fk).alias("fk"), "n_children"
    )


def duplicates(df: DataFrame, column: str, key_name: str, text: bool) -> DataFrame:
    """Values of a key held by more than one row; text keys ignore case and trailing blanks."""
    v = F.lower(F.rtrim(F.col(column))) if text else F.col(column).cast("string")
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(v.alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(key_name).alias("key"), "value", "n")
    )


def violations(df: DataFrame, table: str, rules: list[tuple[str, str, F.Column]]) -> DataFrame:
    """One row per (row, column, rule) broken; ``rules`` are (column, rule, broken-condition)."""
    checks = F.array(*[F.when(cond, F.struct(F.lit(col).alias("column"), F.lit(rule).alias("rule"))) for col, rule, cond in rules])
    return (
        df.select(F.col("id").alias("row_id"), F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("v"))
        .select(F.lit(table).alias("table"), "row_id", F.col("v.column").alias("column"), F.col("v.rule").alias("rule"))
    )


def too_long(col: str, n: int) -> tuple[str, str, F.Column]:
    return (col, "max_length", F.coalesce(F.length(col) > n, F.lit(False)))


def not_null(col: str) -> tuple[str, str, F.Column]:
    return (col, "not_null", F.col(col).isNull())
