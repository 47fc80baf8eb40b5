"""Trip and daily vehicle facts.

Each fact is one fused ``groupBy().agg()`` of conditional aggregates over the
metrics (instead of one aggregate per measure joined back together), followed
by at most one join with a smaller table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.config import DEFAULT_CONFIG, FleetConfig
from fleetline.functions.measures import round_half_up, zero_if_null
from fleetline.functions.states import is_idle, is_running, is_stopped
from fleetline.functions.timeparts import date_key
from fleetline.schemas import DAILY_FACT_COLUMNS, TRIP_FACT_COLUMNS

#: Columns of the metrics that the facts and the anomaly detectors read.
FACT_INPUTS = [
    "event_id",
    "vehicle_id",
    "driver_id",
    "trip_id",
    "event_timestamp",
    "latitude",
    "longitude",
    "speed_kmph",
    "ignition_status",
    "time_to_prev_secs",
    "calc_speed_kmph",
    "dist_to_prev_km",
]


def _gap_where(flag):
    return F.sum(F.when(flag, zero_if_null(F.col("time_to_prev_secs"), "long")).otherwise(0))


def trip_motion_stats(metrics: DataFrame) -> DataFrame:
    """Per non-null trip id: first ping's vehicle and driver, times and measures.

    Unrounded sums are kept (``_dist_sum``) for reports that need them.
    """
    first = F.min(F.struct("event_timestamp", "event_id", "vehicle_id", "driver_id"))
    return _trip_columns(
        metrics.where(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(
            first.alias("_first"),
            F.min("event_timestamp").alias("actual_start"),
            F.max("event_timestamp").alias("actual_end"),
            F.sum(zero_if_null(F.col("dist_to_prev_km"))).alias("_dist_sum"),
            F.avg("speed_kmph").alias("_avg_speed"),
            F.max("speed_kmph").alias("_max_speed"),
            _gap_where(is_idle()).alias("_idle_secs"),
            F.count_if(is_stopped()).alias("stoppage_count"),
            F.count(F.lit(1)).alias("pings"),
        )
    )


def _trip_columns(measured: DataFrame) -> DataFrame:
    return measured.select(
        "trip_id",
        F.col("_first.vehicle_id").alias("vehicle_id"),
        F.col("_first.driver_id").alias("driver_id"),
        "actual_start",
        "actual_end",
        round_half_up(F.col("_dist_sum"), 3).alias("actual_distance_km"),
        round_half_up(F.col("_avg_speed"), 2).alias("avg_speed"),
        round_half_up(F.col("_max_speed"), 2).alias("max_speed"),
        round_half_up(F.col("_idle_secs") / 60.0, 2).alias("idle_time_mins"),
        F.col("stoppage_count").cast("long").alias("stoppage_count"),
        "pings",
        "_dist_sum",
    )


def fact_trip_summary(trip_stats: DataFrame, clean_trips: DataFrame) -> DataFrame:
    """Trip measures beside the plan; repeated plans multiply, no plan gives nulls."""
    plans = clean_trips.select(
        "trip_id", "origin_city", "destination_city", "status", "planned_start", "planned_end"
    )
    return trip_stats.join(plans, "trip_id", "left").select(TRIP_FACT_COLUMNS)


def daily_motion_stats(metrics: DataFrame) -> DataFrame:
    """Per date_id and vehicle: distance, running and idle hours, speeds, trips.

    Each ping's whole gap and distance count on the ping's own day.  The
    distinct trip count is the only distinct aggregate, so Spark plans it
    without expanding the rows.
    """
    return _daily_columns(
        metrics.withColumn("date_id", date_key(F.col("event_timestamp")))
        .groupBy("date_id", "vehicle_id")
        .agg(
            F.sum(zero_if_null(F.col("dist_to_prev_km"))).alias("_dist"),
            _gap_where(is_running()).alias("_run_secs"),
            _gap_where(is_idle()).alias("_idle_secs"),
            F.avg("speed_kmph").alias("_avg"),
            F.max("speed_kmph").alias("_max"),
            F.count_distinct("trip_id").alias("trip_count"),
            F.count(F.lit(1)).alias("pings"),
        )
    )


def _daily_columns(measured: DataFrame) -> DataFrame:
    return measured.select(
        "date_id",
        "vehicle_id",
        round_half_up(F.col("_dist"), 3).alias("total_distance_km"),
        round_half_up(F.col("_run_secs") / 3600.0, 3).alias("running_hours"),
        round_half_up(F.col("_idle_secs") / 3600.0, 3).alias("idle_hours"),
        round_half_up(F.col("_avg"), 2).alias("avg_speed"),
        round_half_up(F.col("_max"), 2).alias("max_speed"),
        F.col("trip_count").cast("long").alias("trip_count"),
        "pings",
    )


def day_trip_totals(metrics: DataFrame) -> DataFrame:
    """Totals per vehicle, day and trip (null included), from which both facts can be put together.

    A day or trip that changes in part is then summed from a few stored rows
    instead of all its pings.
    """
    return metrics.groupBy("vehicle_id", date_key("event_timestamp").alias("date_id"), "trip_id").agg(
        F.min(F.struct("event_timestamp", "event_id", "vehicle_id", "driver_id")).alias("first_ping"),
        F.max("event_timestamp").alias("last_time"),
        F.sum(zero_if_null(F.col("dist_to_prev_km"))).alias("distance_km"),
        _gap_where(is_running()).alias("running_secs"),
        _gap_where(is_idle()).alias("idle_secs"),
        F.sum("speed_kmph").alias("speed_sum"),
        F.max("speed_kmph").alias("max_speed"),
        F.count_if(is_stopped()).alias("stops"),
        F.count(F.lit(1)).alias("pings"),
    )


def trip_stats_of_totals(totals: DataFrame) -> DataFrame:
    """What :func:`trip_motion_stats` gives, from all :func:`day_trip_totals` of the trips."""
    return _trip_columns(
        totals.where(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(
            F.min("first_ping").alias("_first"),
            F.min("first_ping.event_timestamp").alias("actual_start"),
            F.max("last_time").alias("actual_end"),
            F.sum("distance_km").alias("_dist_sum"),
            (F.sum("speed_sum") / F.sum("pings")).alias("_avg_speed"),
            F.max("max_speed").alias("_max_speed"),
            F.sum("idle_secs").alias("_idle_secs"),
            F.sum("stops").alias("stoppage_count"),
            F.sum("pings").alias("pings"),
        )
    )


def daily_stats_of_totals(totals: DataFrame) -> DataFrame:
    """What :func:`daily_motion_stats` gives, from all :func:`day_trip_totals` of the days."""
    return _daily_columns(
        totals.groupBy("date_id", "vehicle_id").agg(
            F.sum("distance_km").alias("_dist"),
            F.sum("running_secs").alias("_run_secs"),
            F.sum("idle_secs").alias("_idle_secs"),
            (F.sum("speed_sum") / F.sum("pings")).alias("_avg"),
            F.max("max_speed").alias("_max"),
            F.count("trip_id").alias("trip_count"),
            F.sum("pings").alias("pings"),
        )
    )


def daily_anomaly_counts(anomalies: DataFrame) -> DataFrame:
    """Anomalies of all types per start date and vehicle."""
    return (
        anomalies.withColumn("date_id", date_key(F.col("start_time")))
        .groupBy("date_id", "vehicle_id")
        .agg(F.count(F.lit(1)).alias("anomaly_count"))
    )


def fact_daily_vehicle_summary(daily_stats: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Daily motion measures with the day's anomaly count (0 when none)."""
    counts = daily_anomaly_counts(anomalies)
    return (
        daily_stats.join(counts, ["date_id", "vehicle_id"], "left")
        .withColumn("anomaly_count", zero_if_null(F.col("anomaly_count"), "long"))
        .select(DAILY_FACT_COLUMNS)
    )
