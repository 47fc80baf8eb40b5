"""Vehicle, customer and anomaly reports over the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetline.config import DEFAULT_CONFIG, FleetConfig
from fleetline.functions.measures import round_half_up, zero_if_null
from fleetline.functions.states import is_idle, is_running
from fleetline.functions.timeparts import date_key, day_of_week_monday0, iso_week_start
from fleetline.operators.joins import bounded_broadcast


def _is_jump(cfg: FleetConfig):
    return F.coalesce(F.col("calc_speed_kmph") > cfg.jump_speed_kmph, F.lit(False))


def vehicle_types(dim_vehicle: DataFrame) -> DataFrame:
    """Distinct (vehicle_id, vehicle_type) pairs of the dimension, types as written."""
    return dim_vehicle.select("vehicle_id", "vehicle_type").distinct()


def customer_vehicles(dim_vehicle: DataFrame) -> DataFrame:
    """Distinct (customer_id, vehicle_id) pairs with a non-null customer."""
    return (
        dim_vehicle.where(F.col("customer_id").isNotNull())
        .select("customer_id", "vehicle_id")
        .distinct()
    )


def vehicle_daily_distance(metrics: DataFrame) -> DataFrame:
    """Jump-suppressed distance and ping count per vehicle and calendar day."""
    return (
        metrics.withColumn("date_id", date_key(F.col("event_timestamp")))
        .groupBy("date_id", "vehicle_id")
        .agg(
            F.sum(zero_if_null(F.col("dist_to_prev_km"))).alias("_d"),
            F.count(F.lit(1)).alias("pings"),
        )
        .select(
            "date_id",
            "vehicle_id",
            round_half_up(F.col("_d"), 3).alias("total_distance_km"),
            F.col("pings").cast("long"),
        )
    )


def gps_jump_rate_by_vehicle(metrics: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per vehicle: share of clean pings that are jumps and the distance suppressed."""
    jump = _is_jump(cfg)
    return (
        metrics.groupBy("vehicle_id")
        .agg(
            F.count(F.lit(1)).alias("pings"),
            F.count_if(jump).alias("jumps"),
            F.sum(F.when(jump, F.col("raw_dist_km"))).alias("_s"),
        )
        .select(
            "vehicle_id",
            F.col("pings").cast("long"),
            F.col("jumps").cast("long"),
            (F.col("jumps") / F.col("pings")).alias("jump_rate"),
            round_half_up(zero_if_null(F.col("_s")), 3).alias("suppressed_km"),
        )
    )


def speed_histogram_by_type(
    clean: DataFrame, dim_vehicle: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Pings per vehicle type and 10 km/h speed bin."""
    types = bounded_broadcast(vehicle_types(dim_vehicle), cfg.broadcast_row_limit)
    return (
        clean.select("vehicle_id", "speed_kmph")
        .join(types, "vehicle_id", "inner")
        .withColumn("speed_bin", (F.floor(F.col("speed_kmph") / 10.0) * 10).cast("long"))
        .groupBy("vehicle_type", "speed_bin")
        .agg(F.count(F.lit(1)).cast("long").alias("pings"))
    )


def vehicle_type_overspeed_rate(
    clean: DataFrame, dim_vehicle: DataFrame, limits: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Share of clean pings above the limit, per limited vehicle type."""
    typed = vehicle_types(dim_vehicle).join(F.broadcast(limits), "vehicle_type", "inner")
    typed = bounded_broadcast(typed, cfg.broadcast_row_limit)
    return (
        clean.select("vehicle_id", "speed_kmph")
        .join(typed, "vehicle_id", "inner")
        .groupBy("vehicle_type")
        .agg(
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.count(F.lit(1)).alias("pings"),
            F.count_if(F.col("speed_kmph") > F.col("threshold")).alias("overspeed_pings"),
        )
        .select(
            "vehicle_type",
            F.col("vehicles").cast("long"),
            F.col("pings").cast("long"),
            F.col("overspeed_pings").cast("long"),
            (F.col("overspeed_pings") / F.col("pings")).alias("overspeed_rate"),
        )
    )


def customer_daily_summary(daily_fact: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """Per customer and day: active vehicles, distance, hours and anomalies."""
    pairs = customer_vehicles(dim_vehicle)
    return (
        daily_fact.join(pairs, "vehicle_id", "inner")
        .groupBy("customer_id", "date_id")
        .agg(
            F.count(F.lit(1)).alias("vehicles"),
            F.sum("total_distance_km").alias("_d"),
            F.sum("running_hours").alias("_r"),
            F.sum("idle_hours").alias("_i"),
            F.sum("anomaly_count").alias("anomaly_count"),
        )
        .select(
            "customer_id",
            "date_id",
            F.col("vehicles").cast("long"),
            round_half_up(F.col("_d"), 3).alias("total_distance_km"),
            round_half_up(F.col("_r"), 3).alias("running_hours"),
            round_half_up(F.col("_i"), 3).alias("idle_hours"),
            F.col("anomaly_count").cast("long"),
        )
    )


def customer_overspeed_rate(
    daily_fact: DataFrame, anomalies: DataFrame, dim_vehicle: DataFrame
) -> DataFrame:
    """Per customer: overspeeding records per thousand km driven by its vehicles."""
    pairs = customer_vehicles(dim_vehicle)
    distance = (
        daily_fact.join(pairs, "vehicle_id", "inner")
        .groupBy("customer_id")
        .agg(round_half_up(F.sum("total_distance_km"), 3).alias("distance_km"))
    )
    per_vehicle = (
        anomalies.where(F.col("anomaly_type") == "OVERSPEEDING")
        .groupBy("vehicle_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    events = (
        per_vehicle.join(pairs, "vehicle_id", "inner")
        .groupBy("customer_id")
        .agg(F.sum("_n").alias("overspeed_events"))
    )
    return distance.join(events, "customer_id", "left").select(
        "customer_id",
        "distance_km",
        zero_if_null(F.col("overspeed_events"), "long").alias("overspeed_events"),
        F.when(
            F.col("distance_km") != 0,
            zero_if_null(F.col("overspeed_events"), "long") * 1000.0 / F.col("distance_km"),
        ).alias("events_per_1000_km"),
    )


def _by_type(t: str):
    return F.count_if(F.col("anomaly_type") == t).cast("long")


def driver_anomaly_scorecard(anomalies: DataFrame) -> DataFrame:
    """Per driver: anomaly counts by type and severity."""
    return (
        anomalies.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            _by_type("OVERSPEEDING").alias("overspeeding"),
            _by_type("GPS_JUMP").alias("gps_jumps"),
            _by_type("EXCESSIVE_IDLING").alias("excessive_idling"),
            F.count_if(F.col("severity") == "HIGH").cast("long").alias("high_severity"),
            F.count_distinct("vehicle_id").cast("long").alias("vehicles"),
        )
        .select(
            "driver_id",
            "overspeeding",
            "gps_jumps",
            "excessive_idling",
            (F.col("overspeeding") + F.col("gps_jumps") + F.col("excessive_idling")).alias(
                "total_anomalies"
            ),
            "high_severity",
            "vehicles",
        )
    )


def anomaly_hour_weekday_matrix(anomalies: DataFrame) -> DataFrame:
    """Anomaly counts by type, weekday and hour of the start time."""
    st = F.col("start_time")
    return (
        anomalies.groupBy(
            "anomaly_type",
            day_of_week_monday0(st).alias("day_of_week"),
            F.hour(st).cast("long").alias("hour_of_day"),
        )
        .agg(
            F.count(F.lit(1)).cast("long").alias("anomalies"),
            F.count_distinct("vehicle_id").cast("long").alias("vehicles"),
        )
    )


def anomaly_severity_daily(anomalies: DataFrame) -> DataFrame:
    """Daily anomaly counts by type and severity, vehicles affected and duration."""
    return (
        anomalies.groupBy(
            date_key(F.col("start_time")).alias("date_id"), "anomaly_type", "severity"
        )
        .agg(
            F.count(F.lit(1)).cast("long").alias("anomalies"),
            F.count_distinct("vehicle_id").cast("long").alias("vehicles"),
            F.sum("duration_secs").cast("long").alias("total_duration_secs"),
        )
    )


def top_overspeeding_vehicles(anomalies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vehicles with the most overspeeding records on each day.

    Ranks are never shared: ties go to the smaller vehicle id.  Spark applies
    the rank limit before the shuffle (a window group limit), so at most
    ``k`` rows per day leave each task.
    """
    counts = (
        anomalies.where(F.col("anomaly_type") == "OVERSPEEDING")
        .groupBy(date_key(F.col("start_time")).alias("date_id"), "vehicle_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("overspeed_count"),
            F.count_if(F.col("severity") == "HIGH").cast("long").alias("high_count"),
        )
    )
    w = Window.partitionBy("date_id").orderBy(F.col("overspeed_count").desc(), F.col("vehicle_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("date_id", "rank", "vehicle_id", "overspeed_count", "high_count")
    )


def idle_hotspots(idling: DataFrame) -> DataFrame:
    """Map cells of 0.01 degree with excessive idling episodes and total idle time."""
    return (
        idling.groupBy(
            F.floor(F.col("lat") * 100.0).cast("long").alias("lat_cell"),
            F.floor(F.col("long") * 100.0).cast("long").alias("lon_cell"),
        )
        .agg(
            F.count(F.lit(1)).cast("long").alias("episodes"),
            F.sum("duration_secs").cast("long").alias("total_idle_secs"),
            F.count_distinct("vehicle_id").cast("long").alias("vehicles"),
        )
    )


def fleet_utilization_daily(daily_fact: DataFrame) -> DataFrame:
    """Fleet-wide daily totals and the idle share of running time."""
    return (
        daily_fact.groupBy("date_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("active_vehicles"),
            F.sum("total_distance_km").alias("_d"),
            F.sum("running_hours").alias("_r"),
            F.sum("idle_hours").alias("_i"),
            F.count_if(F.col("anomaly_count") > 0).cast("long").alias("vehicles_with_anomalies"),
        )
        .select(
            "date_id",
            "active_vehicles",
            round_half_up(F.col("_d"), 3).alias("total_distance_km"),
            round_half_up(F.col("_r"), 3).alias("total_running_hours"),
            round_half_up(F.col("_i"), 3).alias("total_idle_hours"),
            F.when(F.col("_r") != 0, F.col("_i") / F.col("_r")).alias("idle_share"),
            "vehicles_with_anomalies",
        )
    )


def vehicle_weekly_summary(metrics: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Per vehicle and ISO week: active days, distance, hours, trips, anomalies.

    Days and trips are two different distinct counts; each is computed by
    its own pre-aggregation instead of expanding every ping three times.
    """
    gap = zero_if_null(F.col("time_to_prev_secs"), "long")
    weekly = metrics.withColumn("week_start", iso_week_start(F.col("event_timestamp")))
    per_day = weekly.groupBy("week_start", "vehicle_id", F.to_date("event_timestamp").alias("d")).agg(
        F.sum(zero_if_null(F.col("dist_to_prev_km"))).alias("_d"),
        F.sum(F.when(is_running(), gap).otherwise(0)).alias("_r"),
        F.sum(F.when(is_idle(), gap).otherwise(0)).alias("_i"),
    )
    base = per_day.groupBy("week_start", "vehicle_id").agg(
        F.count(F.lit(1)).cast("long").alias("days_active"),
        F.sum("_d").alias("_d"),
        F.sum("_r").alias("_r"),
        F.sum("_i").alias("_i"),
    )
    trips = (
        weekly.where(F.col("trip_id").isNotNull())
        .groupBy("week_start", "vehicle_id")
        .agg(F.count_distinct("trip_id").cast("long").alias("trips"))
    )
    anomaly_counts = anomalies.groupBy(
        iso_week_start(F.col("start_time")).alias("week_start"), "vehicle_id"
    ).agg(F.count(F.lit(1)).cast("long").alias("anomalies"))
    return (
        base.join(trips, ["week_start", "vehicle_id"], "left")
        .join(anomaly_counts, ["week_start", "vehicle_id"], "left")
        .select(
            "week_start",
            "vehicle_id",
            "days_active",
            round_half_up(F.col("_d"), 3).alias("total_distance_km"),
            round_half_up(F.col("_r") / 3600.0, 3).alias("running_hours"),
            round_half_up(F.col("_i") / 3600.0, 3).alias("idle_hours"),
            zero_if_null(F.col("trips"), "long").alias("trips"),
            zero_if_null(F.col("anomalies"), "long").alias("anomalies"),
        )
    )


def vehicle_cumulative_distance(daily_fact: DataFrame) -> DataFrame:
    """Running odometer per vehicle over its days with telemetry.

    The window holds one row per vehicle-day, so its partitions are bounded
    by the number of days, not by ping volume.
    """
    w = Window.partitionBy("vehicle_id").orderBy("date_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_fact.select(
        "vehicle_id",
        "date_id",
        F.col("total_distance_km").alias("day_distance_km"),
        round_half_up(F.sum("total_distance_km").over(w), 3).alias("cumulative_km"),
        F.count(F.lit(1)).over(w).cast("long").alias("days_so_far"),
    )


def vehicle_last_known_position(clean: DataFrame) -> DataFrame:
    """Latest clean ping of each vehicle (ties to the largest event id)."""
    latest = F.max(
        F.struct(
            "event_timestamp",
            "event_id",
            "latitude",
            "longitude",
            "speed_kmph",
            "ignition_status",
            "driver_id",
            "trip_id",
        )
    )
    return (
        clean.groupBy("vehicle_id")
        .agg(latest.alias("_l"))
        .select(
            "vehicle_id",
            F.col("_l.event_id").alias("event_id"),
            F.col("_l.event_timestamp").alias("event_timestamp"),
            F.col("_l.latitude").alias("latitude"),
            F.col("_l.longitude").alias("longitude"),
            F.col("_l.speed_kmph").alias("speed_kmph"),
            F.col("_l.ignition_status").alias("ignition_status"),
            F.col("_l.driver_id").alias("driver_id"),
            F.col("_l.trip_id").alias("trip_id"),
        )
    )


def anomalies_per_trip(anomalies: DataFrame) -> DataFrame:
    """Per trip: anomaly counts by type, first anomaly time and vehicles."""
    return (
        anomalies.where(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(
            _by_type("OVERSPEEDING").alias("overspeeding"),
            _by_type("GPS_JUMP").alias("gps_jumps"),
            _by_type("EXCESSIVE_IDLING").alias("excessive_idling"),
            F.min("start_time").alias("first_anomaly_at"),
            F.count_distinct("vehicle_id").cast("long").alias("vehicles"),
        )
    )


def vehicle_hourly_speed_profile(clean: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per vehicle and hour of day: pings, mean, maximum and high-percentile speed.

    Shows the hours in which a vehicle habitually speeds.  Only pings with a
    reported speed count.  The percentile comes from a mergeable quantile
    sketch, so each group is summarised in bounded memory on the map side
    instead of collecting a busy vehicle's speeds into one task; its rank
    error is about 1 / ``percentile_accuracy`` of the group's pings.
    """
    return (
        clean.where(F.col("speed_kmph").isNotNull())
        .groupBy("vehicle_id", F.hour("event_timestamp").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("pings"),
            F.avg("speed_kmph").alias("_m"),
            F.max("speed_kmph").alias("max_speed_kmph"),
            F.percentile_approx(
                "speed_kmph", cfg.speed_profile_percentile, cfg.percentile_accuracy
            ).alias("p95_speed_kmph"),
        )
        .select(
            "vehicle_id",
            "hour_of_day",
            "pings",
            round_half_up(F.col("_m"), 3).alias("avg_speed_kmph"),
            "max_speed_kmph",
            "p95_speed_kmph",
        )
    )


def customer_weekly_summary(weekly: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """Per customer and ISO week: the vehicle weekly summary rolled up.

    ``weekly`` is :func:`vehicle_weekly_summary` output; a vehicle listed
    under several customers counts for each of them.
    """
    pairs = customer_vehicles(dim_vehicle)
    return (
        weekly.join(pairs, "vehicle_id", "inner")
        .groupBy("customer_id", "week_start")
        .agg(
            F.count(F.lit(1)).cast("long").alias("active_vehicles"),
            F.sum("days_active").cast("long").alias("vehicle_days"),
            F.sum("total_distance_km").alias("_d"),
            F.sum("running_hours").alias("_r"),
            F.sum("idle_hours").alias("_i"),
            F.sum("trips").cast("long").alias("trips"),
            F.sum("anomalies").cast("long").alias("anomalies"),
        )
        .select(
            "customer_id",
            "week_start",
            "active_vehicles",
            "vehicle_days",
            round_half_up(F.col("_d"), 3).alias("total_distance_km"),
            round_half_up(F.col("_r"), 3).alias("running_hours"),
            round_half_up(F.col("_i"), 3).alias("idle_hours"),
            "trips",
            "anomalies",
        )
    )
