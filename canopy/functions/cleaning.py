"""Column expressions for cleaning text, numbers and timestamps.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. ANSI mode makes bad casts throw, hence ``try_*`` throughout.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, tabs and newlines included (``trim`` only strips blanks).
_EDGE_WS = r"^\s+|\s+$"

# A decimal number with optional sign, fraction and exponent, and nothing else.
NUMERIC_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An ISO-8601 date-time: date, 'T' or blank, time, optional fraction and offset.
ISO_TS_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)

_UNIT_SECONDS = {
    "microsecond": 1e-6,
    "millisecond": 1e-3,
    "second": 1,
    "minute": 60,
    "hour": 3600,
    "day": 86400,
    "week": 7 * 86400,
}


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WS, "")


def nan_to_null(col: Column | str) -> Column:
    """Turn NaN into null; other doubles pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)



def comma_decimal_number(text: Column | str) -> Column:
    """Parse text where a single decimal comma stands for the point ('12,5')."""
    s = F.regexp_replace(strip_ws(text), ",", ".")
    return F.when(s.rlike(NUMERIC_PATTERN), s.try_cast("double"))


def parse_instant(text: Column | str) -> Column:
    """Read ISO-8601 text as an instant: its offset applied, none meaning UTC.

    Returns null for text that is not an ISO-8601 date-time. The session
    time zone must be UTC for offset-less text to mean UTC.
    """
    s = strip_ws(text)
    # Spark reads an offset only after seconds.
    full = F.regexp_replace(F.regexp_replace(s, "z$", "Z"), r"([T ][0-9]{2}:[0-9]{2})(Z|[+-][0-9:]+)$", "$1:00$2")
    return F.when(s.rlike(ISO_TS_PATTERN), F.try_to_timestamp(full))


def interval_micros(spec: str | int | float) -> int:
    """Length of an interval such as '30 seconds' or '1 day', in microseconds.

    A number is taken as seconds.
    """
    if isinstance(spec, (int, float)):
        return int(round(spec * 1_000_000))
    m = re.fullmatch(r"\s*([0-9]+(?:\.[0-9]+)?)\s*([a-zA-Z]+?)s?\s*", spec)
    if not m or m.group(2).lower() not in _UNIT_SECONDS:
        raise ValueError(f"not an interval: {spec!r}")
    return int(round(float(m.group(1)) * _UNIT_SECONDS[m.group(2).lower()] * 1_000_000))


def floor_time(ts: Column | str, length_us: int) -> Column:
    """Floor a timestamp to a multiple of ``length_us`` since 1970-01-01 UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(c)
    return F.timestamp_micros(us - F.pmod(us, F.lit(length_us)))


def as_instant(value) -> Column:
    """A literal timestamp from a string, datetime or Column."""
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)
