"""Driving-state flags of a ping.

Ignition text is matched exactly: 'on', ' ON' and null are neither ON nor OFF.
Every flag is a non-null boolean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ignition_is(value: str) -> Column:
    return F.coalesce(F.col("ignition_status") == F.lit(value), F.lit(False))


def _speed_is_zero() -> Column:
    return F.coalesce(F.col("speed_kmph") == F.lit(0.0), F.lit(False))


def is_running() -> Column:
    """Engine on: ignition exactly 'ON'."""
    return _ignition_is("ON")


def is_idle() -> Column:
    """Engine on and not moving: ignition 'ON' and reported speed 0."""
    return _ignition_is("ON") & _speed_is_zero()


def is_stopped() -> Column:
    """Engine off and not moving: ignition 'OFF' and reported speed 0."""
    return _ignition_is("OFF") & _speed_is_zero()


def on_trip() -> Column:
    """The ping carries a trip id."""
    return F.col("trip_id").isNotNull()
