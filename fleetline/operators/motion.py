"""Per-ping motion metrics: previous ping, distance, gap and implied speed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.config import DEFAULT_CONFIG, FleetConfig
from fleetline.functions.geo import haversine_km, implied_speed_kmph
from fleetline.functions.states import is_stopped
from fleetline.functions.timeparts import elapsed_seconds
from fleetline.operators.sequence import (
    FIRST_IN_SLICE,
    LAST_IN_SLICE,
    SLICE,
    add_time_slice,
    previous_in_slice,
    previous_of_first,
    previous_values,
)
from fleetline.schemas import METRIC_COLUMNS

PING_ORDER = ["event_timestamp", "event_id"]
# Internal column of the sliced metrics: the previous ping's trip id when that
# ping was stopped on a trip, else null.  Carried in the same window pass so
# that stop episodes need no second pass over the pings.
PREV_STOP_TRIP = "_prev_stop_trip"


def with_metrics_sliced(clean: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Metrics plus the internal ``_slice`` and ``_prev_stop_trip`` columns.

    The result stays hash-partitioned on (vehicle_id, _slice), so the idle
    session windows downstream reuse that partitioning without a new shuffle.
    """
    sliced = add_time_slice(clean, "event_timestamp", cfg.sequence_bucket_secs).withColumn(
        "_stop_trip", F.when(is_stopped() & F.col("trip_id").isNotNull(), F.col("trip_id"))
    )
    lagged = previous_values(
        sliced,
        key="vehicle_id",
        order=PING_ORDER,
        values=["latitude", "longitude", "event_timestamp", "_stop_trip"],
        prefix="_p_",
        key_may_be_null=False,  # clean pings always carry a vehicle id
    )
    measured = _measured(lagged.withColumnRenamed("_p__stop_trip", PREV_STOP_TRIP), cfg)
    return measured.select(*METRIC_COLUMNS, PREV_STOP_TRIP, SLICE)


def written_metrics(
    clean: DataFrame, columns: list[str], keep: Callable[[DataFrame, str], DataFrame], cfg: FleetConfig = DEFAULT_CONFIG
) -> DataFrame:
    """``columns`` of the metrics and of ``clean``, for callers that write them anyway.

    ``keep`` writes a table under a name and reads it back.  The pings are read and
    sorted once; only the first ping of each time slice is measured afterwards,
    from the written ones.
    """
    position = ["latitude", "longitude", "event_timestamp"]
    sliced = add_time_slice(clean, "event_timestamp", cfg.sequence_bucket_secs)
    within = previous_in_slice(sliced, "vehicle_id", PING_ORDER, position, "_p_")
    marked = keep(_measured(within, cfg).select(*columns, SLICE, FIRST_IN_SLICE, LAST_IN_SLICE), "metrics_in_slices")
    first = previous_of_first(marked, "vehicle_id", position, "_p_")
    first = keep(_measured(first, cfg).select(columns), "metrics_of_first")
    return marked.where(~F.col(FIRST_IN_SLICE)).select(columns).unionByName(first)


def _measured(lagged: DataFrame, cfg: FleetConfig) -> DataFrame:
    """Distance, gap and speed of each ping from the previous position, given in the ``_p_`` columns."""
    raw_dist = F.when(
        F.col("prev_lat").isNotNull(),
        haversine_km(
            F.col("prev_lat"),
            F.col("prev_lon"),
            F.col("latitude"),
            F.col("longitude"),
            cfg.earth_radius_km,
        ),
    )
    out = (
        lagged.withColumnRenamed("_p_latitude", "prev_lat")
        .withColumnRenamed("_p_longitude", "prev_lon")
        .withColumnRenamed("_p_event_timestamp", "prev_ts")
        .withColumn("raw_dist_km", raw_dist)
        .withColumn(
            "time_to_prev_secs",
            F.when(
                F.col("prev_ts").isNotNull(),
                elapsed_seconds(F.col("prev_ts"), F.col("event_timestamp")),
            ).cast("long"),
        )
    )
    return out.withColumn(
        "calc_speed_kmph",
        implied_speed_kmph(F.col("raw_dist_km"), F.col("time_to_prev_secs")),
    ).withColumn(
        "dist_to_prev_km",
        F.when(F.col("calc_speed_kmph") > cfg.jump_speed_kmph, F.lit(0.0)).otherwise(
            F.col("raw_dist_km")
        ),
    )


def telemetry_with_metrics(clean: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean pings with the previous ping of the same vehicle and derived metrics.

    The previous ping is the one before in (event_timestamp, event_id) order
    of the same vehicle, even across trips and midnights.  Distances of pings
    whose implied speed is above the jump threshold (NaN included) become 0.
    """
    return with_metrics_sliced(clean, cfg).drop(PREV_STOP_TRIP, SLICE)


def ping_states(clean: DataFrame) -> DataFrame:
    """Driving-state flags of each clean ping; ignition text is matched exactly."""
    from fleetline.functions.states import is_idle, is_running, is_stopped, on_trip

    return clean.select(
        "event_id",
        "vehicle_id",
        "event_timestamp",
        is_running().alias("is_running"),
        is_idle().alias("is_idle"),
        is_stopped().alias("is_stopped"),
        on_trip().alias("on_trip"),
    )
