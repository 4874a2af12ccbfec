"""Greenhouse telemetry analytics on Spark.

The package turns raw sensor telemetry into aligned time series, dashboard
KPIs, device control decisions and an irrigation classifier. Every function
takes and returns Spark DataFrames, so the work is planned by Catalyst and
runs distributed; nothing is collected to the driver except bounded
aggregates (class counts, quantile boundaries).

Layout:

- ``canopy.sources``: declared table schemas, readers, payload parsers, sinks.
- ``canopy.functions``: column expressions (cleaning, calibration curves,
  ordering keys) and the channel catalogue.
- ``canopy.operators``: DataFrame -> DataFrame building blocks.
- ``canopy.plans``: whole jobs over a folder of tables, one per named query.
- ``canopy.streaming``: Structured Streaming versions of the jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
