"""Ordering keys for "the latest row wins" aggregates.

"Latest" means the greatest ``ts`` and, on a tie, the higher ``id``. Packing
both into one decimal(38,0) lets ``max_by`` keep a fixed-width aggregation
buffer, so Spark plans a hash aggregate with map-side combine instead of a
sort-based one. The packing is ``unix_micros(ts) * 2^64 + (id + 2^63)``,
which orders exactly as the pair (ts, id) for every 64-bit id and every
timestamp Spark can hold (|micros| < 2.6e17, so the key stays below 1e38).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEY_TYPE = "decimal(38,0)"
_TWO_64 = "18446744073709551616"
_TWO_63 = "9223372036854775808"


def latest_key(ts: Column | str = "ts", row_id: Column | str = "id") -> Column:
    """A single sortable value ordering rows by (ts, id)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    i = F.col(row_id) if isinstance(row_id, str) else row_id
    hi = F.unix_micros(t).cast(_KEY_TYPE) * F.lit(_TWO_64).cast(_KEY_TYPE)
    lo = i.cast(_KEY_TYPE) + F.lit(_TWO_63).cast(_KEY_TYPE)
    return (hi + lo).cast(_KEY_TYPE)
