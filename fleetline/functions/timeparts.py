"""Time arithmetic on time-zone-free timestamps.

All event times are ``timestamp_ntz``.  Whole-second arithmetic goes through
microseconds since the epoch computed with ``timestamp_diff`` so that it does
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a timestamp_ntz."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _c(ts))


def floor_div(x: Column, d: int) -> Column:
    """Integer division rounding toward negative infinity.

    ``x - pmod(x, d)`` is an exact multiple of ``d``, so the division is exact.
    """
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def epoch_seconds(ts) -> Column:
    """Whole seconds since the epoch: the timestamp truncated to its second."""
    return floor_div(epoch_micros(ts), 1_000_000)


def elapsed_seconds(start, end) -> Column:
    """Second boundaries crossed from ``start`` to ``end`` (00.9 to 01.1 is 1)."""
    return epoch_seconds(end) - epoch_seconds(start)


def date_key(ts) -> Column:
    """The calendar date of a timestamp as a yyyymmdd integer."""
    t = _c(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def day_of_week_monday0(ts) -> Column:
    """Weekday numbered Monday 0 to Saturday 5, with Sunday as -1."""
    return (F.dayofweek(_c(ts)) - 2).cast("long")


def iso_week_start(ts) -> Column:
    """The Monday of the ISO week that holds the timestamp's date."""
    d = F.to_date(_c(ts))
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))
