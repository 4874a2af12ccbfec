"""Joining fact rows to a catalogue table.

Left to itself, the planner picks a broadcast side from size estimates, and
for Parquet those come from compressed file sizes. A fact table whose files
are small but whose rows are many can then be broadcast instead of the
catalogue. Here the catalogue side is counted: under ``BROADCAST_ROWS`` it is
broadcast, so the fact rows stream through without a shuffle; above it, the
join is a plain shuffle join, with AQE splitting skewed keys such as a very
busy sensor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Catalogue rows above which the catalogue is joined by shuffle instead of broadcast.
BROADCAST_ROWS = 1_000_000


def join_catalog(facts: DataFrame, catalog: DataFrame, on, how: str = "left", max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``facts`` to ``catalog``, broadcasting the catalogue only when it is proven small."""
    small = catalog.count() <= max_rows
    return facts.join(F.broadcast(catalog) if small else catalog, on, how)
