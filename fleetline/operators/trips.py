"""Trip and driver reports: schedule adherence, coverage, detours, driver totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.config import DEFAULT_CONFIG, FleetConfig
from fleetline.functions.geo import haversine_km
from fleetline.functions.measures import round_half_up, zero_if_null
from fleetline.functions.states import is_running
from fleetline.functions.timeparts import date_key, elapsed_seconds


def trip_schedule_adherence(trip_fact: DataFrame) -> DataFrame:
    """Start and end delay of each planned trip, in whole seconds (negative if early)."""
    return trip_fact.where(F.col("planned_start").isNotNull()).select(
        "trip_id",
        "vehicle_id",
        "status",
        elapsed_seconds(F.col("planned_start"), F.col("actual_start")).alias("start_delay_secs"),
        elapsed_seconds(F.col("planned_end"), F.col("actual_end")).alias("end_delay_secs"),
        elapsed_seconds(F.col("planned_start"), F.col("planned_end")).alias("planned_duration_secs"),
        elapsed_seconds(F.col("actual_start"), F.col("actual_end")).alias("actual_duration_secs"),
    )


def planned_trips_without_telemetry(clean_trips: DataFrame, clean: DataFrame) -> DataFrame:
    """Plan rows whose trip id no clean ping carries; repeats kept."""
    seen = clean.select("trip_id").where(F.col("trip_id").isNotNull()).distinct()
    return clean_trips.join(seen, "trip_id", "left_anti")


def unplanned_trip_telemetry(trip_stats: DataFrame, clean_trips: DataFrame) -> DataFrame:
    """Trips seen in clean pings with no usable plan row."""
    return trip_stats.join(clean_trips.select("trip_id"), "trip_id", "left_anti").select(
        "trip_id",
        "vehicle_id",
        "driver_id",
        "actual_start",
        "actual_end",
        "actual_distance_km",
        F.col("pings").cast("long"),
    )


def trip_detour_ratio(metrics: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Driven distance against the straight line from first to last ping."""
    pos = F.struct("event_timestamp", "event_id", "latitude", "longitude")
    per_trip = (
        metrics.where(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(
            F.min(pos).alias("_a"),
            F.max(pos).alias("_b"),
            F.sum(zero_if_null(F.col("dist_to_prev_km"))).alias("driven_km"),
        )
    )
    straight = haversine_km(
        F.col("_a.latitude"),
        F.col("_a.longitude"),
        F.col("_b.latitude"),
        F.col("_b.longitude"),
        cfg.earth_radius_km,
    )
    return per_trip.withColumn("straight_km", straight).select(
        "trip_id",
        "straight_km",
        "driven_km",
        F.when(F.col("straight_km") != 0, F.col("driven_km") / F.col("straight_km")).alias(
            "detour_ratio"
        ),
    )


def driver_trip_totals(trip_stats: DataFrame) -> DataFrame:
    """Per driver of a trip's first ping: trips, vehicles, distance, idle, top speed."""
    return (
        trip_stats.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("trips"),
            F.count_distinct("vehicle_id").cast("long").alias("vehicles"),
            round_half_up(F.sum("actual_distance_km"), 3).alias("total_distance_km"),
            round_half_up(F.sum("idle_time_mins"), 2).alias("total_idle_mins"),
            F.max("max_speed").alias("max_speed"),
        )
    )


def driver_daily_hours(metrics: DataFrame) -> DataFrame:
    """Per driver and day: engine-on hours and distance of the driver's pings."""
    gap = zero_if_null(F.col("time_to_prev_secs"), "long")
    return (
        metrics.where(F.col("driver_id").isNotNull())
        .groupBy(date_key(F.col("event_timestamp")).alias("date_id"), "driver_id")
        .agg(
            F.sum(F.when(is_running(), gap).otherwise(0)).alias("_r"),
            F.sum(zero_if_null(F.col("dist_to_prev_km"))).alias("_d"),
            F.count_distinct("vehicle_id").cast("long").alias("vehicles"),
        )
        .select(
            "date_id",
            "driver_id",
            round_half_up(F.col("_r") / 3600.0, 3).alias("running_hours"),
            round_half_up(F.col("_d"), 3).alias("distance_km"),
            "vehicles",
        )
    )
