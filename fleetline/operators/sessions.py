"""Runs of pings that belong together: stops within trips and driver shifts.

Both are gaps-and-islands problems over an ordered per-key sequence.  They
use the time-sliced helpers of :mod:`fleetline.operators.sequence`, so a
vehicle or driver that sends a third of all pings is still spread over many
tasks, and the episode totals are plain partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.config import DEFAULT_CONFIG, FleetConfig
from fleetline.functions.measures import round_half_up, zero_if_null
from fleetline.functions.states import is_running, is_stopped
from fleetline.functions.timeparts import elapsed_seconds
from fleetline.operators.motion import PREV_STOP_TRIP
from fleetline.operators.sequence import SLICE, add_time_slice, previous_values, running_sum

_PING_ORDER = ["event_timestamp", "event_id"]


def _sliced(metrics: DataFrame, cfg: FleetConfig) -> DataFrame:
    if SLICE in metrics.columns:
        return metrics
    return add_time_slice(metrics, "event_timestamp", cfg.sequence_bucket_secs)


def trip_stop_episodes(metrics_sliced: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stops inside trips: runs of consecutive stopped pings with one trip id.

    Each vehicle's clean pings are taken in (event_timestamp, event_id)
    order.  A ping is a trip stop when it is stopped (ignition exactly 'OFF',
    speed 0) and carries a trip id.  An episode is a maximal run of trip-stop
    pings with the same trip id; any other ping in between, or a change of
    trip, ends it.  Episodes are numbered 1, 2, ... per vehicle in time order.

    The sliced metrics carry the previous ping's stop trip from their own
    window pass, so only the episode counter runs here: one shuffle of the
    narrow ping columns on (vehicle_id, _slice), plus per-slice totals that
    are pre-aggregated on the map side.  Given plain metrics, the previous
    ping is looked up first.
    """
    stop = (is_stopped() & F.col("trip_id").isNotNull()).alias("_in_stop")
    cols = [
        "vehicle_id", "event_id", "event_timestamp", "trip_id", "driver_id", "latitude", "longitude", SLICE
    ]
    if PREV_STOP_TRIP in metrics_sliced.columns:
        # The metrics pass already carried the previous ping's stop trip.
        pings = metrics_sliced.select(*cols, PREV_STOP_TRIP, stop)
    else:
        pings = previous_values(
            _sliced(metrics_sliced, cfg).select(*cols, stop),
            "vehicle_id",
            _PING_ORDER,
            ["trip_id", "_in_stop"],
            prefix="_p_",
            key_may_be_null=False,
        ).withColumn(PREV_STOP_TRIP, F.when(F.col("_p__in_stop"), F.col("_p_trip_id")))
    starts = F.col("_in_stop") & ~F.coalesce(F.col(PREV_STOP_TRIP) == F.col("trip_id"), F.lit(False))
    pings = running_sum(
        pings, "vehicle_id", _PING_ORDER, starts.cast("long"), "episode_num", key_may_be_null=False
    )
    first = F.min(F.struct("event_timestamp", "event_id", "driver_id", "latitude", "longitude"))
    episodes = (
        pings.where(F.col("_in_stop"))
        .groupBy("vehicle_id", "episode_num", "trip_id")
        .agg(
            F.min("event_timestamp").alias("start_time"),
            F.max("event_timestamp").alias("end_time"),
            F.count(F.lit(1)).alias("stopped_pings"),
            first.alias("_first"),
        )
    )
    return episodes.select(
        "vehicle_id",
        "trip_id",
        F.col("episode_num").cast("long").alias("episode_num"),
        "start_time",
        "end_time",
        elapsed_seconds(F.col("start_time"), F.col("end_time")).cast("long").alias("duration_secs"),
        F.col("stopped_pings").cast("long"),
        F.col("_first.driver_id").alias("driver_id"),
        F.col("_first.latitude").alias("latitude"),
        F.col("_first.longitude").alias("longitude"),
    )


def driver_shift_sessions(metrics: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Engine-on sessions of each driver, split where the driver pauses.

    A driver's engine-on pings (ignition exactly 'ON', any vehicle) are taken
    in (event_timestamp, event_id, vehicle_id) order.  A ping opens a new
    session when it is the driver's first or comes more than
    ``shift_gap_secs`` whole seconds after the previous one.  Per session:
    start, end, whole-second duration, pings, vehicles driven, and the
    jump-suppressed distance of every ping but the first (the first ping's
    distance was covered before the session began).
    """
    order = ["event_timestamp", "event_id", "vehicle_id"]
    running = add_time_slice(
        metrics.where(is_running() & F.col("driver_id").isNotNull()).select(
            "driver_id", "vehicle_id", "event_id", "event_timestamp", "dist_to_prev_km"
        ),
        "event_timestamp",
        cfg.sequence_bucket_secs,
    )
    running = previous_values(
        running, "driver_id", order, ["event_timestamp"], prefix="_pr_", key_may_be_null=False
    )
    opens = F.col("_pr_event_timestamp").isNull() | (
        elapsed_seconds(F.col("_pr_event_timestamp"), F.col("event_timestamp")) > cfg.shift_gap_secs
    )
    running = running.withColumn("_opens", opens)
    running = running_sum(
        running, "driver_id", order, F.col("_opens").cast("long"), "session_num", key_may_be_null=False
    )
    sessions = running.groupBy("driver_id", "session_num").agg(
        F.min("event_timestamp").alias("start_time"),
        F.max("event_timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("running_pings"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.sum(F.when(~F.col("_opens"), zero_if_null(F.col("dist_to_prev_km"))).otherwise(0.0)).alias("_d"),
    )
    return sessions.select(
        "driver_id",
        F.col("session_num").cast("long").alias("session_num"),
        "start_time",
        "end_time",
        elapsed_seconds(F.col("start_time"), F.col("end_time")).cast("long").alias("duration_secs"),
        F.col("running_pings").cast("long"),
        F.col("vehicles").cast("long"),
        round_half_up(F.col("_d"), 3).alias("distance_km"),
    )
