"""Display formats of the dashboard and prediction records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_instant(ts: Column | str) -> Column:
    """An instant as ISO-8601 text in UTC, with microseconds and a Z suffix."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def kpi_text(value: Column | str) -> Column:
    """A KPI value with two decimals; null stays null."""
    c = F.col(value) if isinstance(value, str) else value
    return F.when(c.isNotNull(), F.format_string("%.2f", c))


def alert_text(value: Column | str, threshold: float) -> Column:
    """The alert line: the value with one decimal and whether it is below the threshold."""
    c = F.col(value) if isinstance(value, str) else value
    low = F.format_string("low soil moisture: %.1f%% (below %.1f%%)", c, F.lit(float(threshold)))
    ok = F.format_string("soil moisture ok: %.1f%%", c)
    return F.when(c < F.lit(float(threshold)), low).when(c.isNotNull(), ok)
