"""Periods in which a running vehicle's tracker was silent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.config import DEFAULT_CONFIG, FleetConfig
from fleetline.functions.geo import haversine_km
from fleetline.functions.timeparts import elapsed_seconds
from fleetline.operators.motion import PING_ORDER
from fleetline.operators.sequence import add_time_slice, previous_values

LAST_SEEN = ["event_timestamp", "latitude", "longitude", "driver_id", "trip_id", "ignition_status"]


def tracker_blackouts(clean: DataFrame, silent_after_secs: int = 900, cfg: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per ping with the engine on that more than ``silent_after_secs`` of silence follow.

    The silence ends with the vehicle's next ping; ``moved_km`` is the distance to
    it.  After a vehicle's last ping it lasts until the latest ping of the fleet,
    and ``silent_to`` and ``moved_km`` are null.
    """
    sliced = add_time_slice(clean, "event_timestamp", cfg.sequence_bucket_secs)
    pings = previous_values(sliced, "vehicle_id", PING_ORDER, LAST_SEEN, "from_", key_may_be_null=False)
    moved = haversine_km("from_latitude", "from_longitude", "latitude", "longitude", cfg.earth_radius_km)
    ended = pings.select(
        "vehicle_id", *(f"from_{c}" for c in LAST_SEEN), F.col("event_timestamp").alias("silent_to"), moved.alias("moved_km")
    )
    newest = F.max(F.struct(*PING_ORDER, *LAST_SEEN[1:]))
    last = clean.groupBy("vehicle_id").agg(newest.alias("last"))
    fleet_latest = clean.agg(F.max("event_timestamp")).first()[0]
    lasting = last.select(
        "vehicle_id",
        *(F.col(f"last.{c}").alias(f"from_{c}") for c in LAST_SEEN),
        F.lit(None).cast("timestamp_ntz").alias("silent_to"),
        F.lit(None).cast("double").alias("moved_km"),
    )
    until = F.coalesce("silent_to", F.lit(fleet_latest).cast("timestamp_ntz"))
    return (
        ended.union(lasting)
        .withColumn("silent_secs", elapsed_seconds(F.col("from_event_timestamp"), until))
        .where((F.col("from_ignition_status") == "ON") & (F.col("silent_secs") > silent_after_secs))
        .select(
            "vehicle_id",
            F.col("from_event_timestamp").alias("silent_from"),
            "silent_to",
            "silent_secs",
            F.col("from_driver_id").alias("driver_id"),
            F.col("from_trip_id").alias("trip_id"),
            F.col("from_latitude").alias("last_lat"),
            F.col("from_longitude").alias("last_lon"),
            "moved_km",
        )
    )
