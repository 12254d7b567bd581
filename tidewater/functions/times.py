"""Conversions between wall-clock timestamps (`timestamp_ntz`) and instants (`timestamp`) that do
not depend on the session time zone: the wall-clock value is read as UTC and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_hour(ntz: Column) -> Column:
    """The start of a wall-clock hour, taken from the fields of the value itself."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), zero, zero)


def wall_clock_as_instant(ntz: Column) -> Column:
    """The instant whose UTC wall-clock time is `ntz` (for watermarks and event-time windows)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), ntz))


def instant_as_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as `timestamp_ntz` (inverse of the above)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch())
