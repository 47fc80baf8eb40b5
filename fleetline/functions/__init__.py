"""Column expressions shared by the fleet operators.

Every function here returns a native Spark ``Column`` so that it stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from fleetline.functions.geo import haversine_km, implied_speed_kmph
from fleetline.functions.measures import round_half_up, zero_if_null
from fleetline.functions.states import (
    is_idle,
    is_running,
    is_stopped,
    on_trip,
)
from fleetline.functions.timeparts import (
    date_key,
    day_of_week_monday0,
    elapsed_seconds,
    epoch_seconds,
    epoch_micros,
    iso_week_start,
)

__all__ = [
    "haversine_km",
    "implied_speed_kmph",
    "round_half_up",
    "zero_if_null",
    "is_idle",
    "is_running",
    "is_stopped",
    "on_trip",
    "date_key",
    "day_of_week_monday0",
    "elapsed_seconds",
    "epoch_seconds",
    "epoch_micros",
    "iso_week_start",
]
