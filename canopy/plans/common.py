"""Shared inputs of the jobs: the session setup and the cleaned readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators.readings import clean_readings, select_channels
from canopy.session import ensure_utc
from canopy.sources.tables import read_table

# Reporting instant of the jobs when none is given: the end of the stored period.
DEFAULT_AS_OF = "2025-06-04 00:00:00"


def prepare(spark: SparkSession) -> None:
    """Session settings every job relies on."""
    ensure_utc(spark)


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    """All stored readings, cleaned, with sensor, site and channel."""
    prepare(spark)
    return clean_readings(
        read_table(spark, root, "readings"),
        read_table(spark, root, "sensors"),
        read_table(spark, root, "sensor_types"),
    )


def modelled(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned readings of the six modelled channels."""
    return select_channels(cleaned(spark, root))
