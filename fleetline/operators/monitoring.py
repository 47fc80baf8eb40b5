"""Source monitoring: tracker health, late arrivals, orphans and driver mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.config import DEFAULT_CONFIG, FleetConfig
from fleetline.functions.timeparts import date_key, epoch_micros
from fleetline.operators.cleaning import registry_ids
from fleetline.operators.joins import bounded_broadcast


def device_health_report(raw: DataFrame) -> DataFrame:
    """Per reporting vehicle id as written: raw fault counts of its tracker."""
    lat, lon = F.col("latitude"), F.col("longitude")
    ign = F.col("ignition_status")
    return (
        raw.where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(
            F.count(F.lit(1)).alias("raw_pings"),
            F.count_if(F.col("event_timestamp").isNull()).alias("null_timestamp"),
            F.count_if(lat.isNull() | lon.isNull()).alias("null_position"),
            F.count_if((lat == 0.0) & (lon == 0.0)).alias("zero_position"),
            F.count_if(F.col("speed_kmph") < 0).alias("negative_speed"),
            F.count_if(F.col("speed_kmph").isNull()).alias("null_speed"),
            F.count_if(ign.isNull()).alias("null_ignition"),
            F.count_if(ign.isNotNull() & ~ign.isin("ON", "OFF")).alias("odd_ignition"),
            F.min("battery_level").alias("min_battery"),
            F.max("gps_accuracy").alias("max_gps_accuracy"),
        )
        .select(
            "vehicle_id",
            *[
                F.col(c).cast("long")
                for c in (
                    "raw_pings",
                    "null_timestamp",
                    "null_position",
                    "zero_position",
                    "negative_speed",
                    "null_speed",
                    "null_ignition",
                    "odd_ignition",
                )
            ],
            "min_battery",
            "max_gps_accuracy",
        )
    )


def _lag_micros():
    return epoch_micros(F.col("ingested_at")) - epoch_micros(F.col("event_timestamp"))


def late_arriving_pings(raw: DataFrame, late_after_secs: int = 600) -> DataFrame:
    """Per event day: raw pings, late ones, next-day arrivals and the largest lag."""
    lag = _lag_micros()
    return (
        raw.where(F.col("event_timestamp").isNotNull())
        .groupBy(date_key(F.col("event_timestamp")).alias("date_id"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("pings"),
            F.count_if(lag > F.lit(late_after_secs * 1_000_000)).cast("long").alias("late_pings"),
            F.count_if(F.to_date("ingested_at") > F.to_date("event_timestamp"))
            .cast("long")
            .alias("next_day_pings"),
            F.max(lag).alias("_max"),
        )
        .select(
            "date_id",
            "pings",
            "late_pings",
            "next_day_pings",
            (F.col("_max") / F.lit(1_000_000)).cast("long").alias("max_lag_secs"),
        )
    )


def ingestion_lag_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of ingestion lag per event day.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches map-side, so a busy day costs no more memory than a quiet one;
    its rank error is at most 1/``accuracy`` of the group.
    """
    lag = (_lag_micros() / 1_000_000.0).alias("lag_secs")
    return (
        raw.where(F.col("event_timestamp").isNotNull())
        .select(date_key(F.col("event_timestamp")).alias("date_id"), lag)
        .groupBy("date_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("pings"),
            F.percentile_approx("lag_secs", [0.5, 0.95, 0.99], accuracy).alias("_q"),
            F.max("lag_secs").alias("max_lag_secs"),
        )
        .select(
            "date_id",
            "pings",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
            "max_lag_secs",
        )
    )


def orphan_vehicle_pings(
    raw: DataFrame, vehicles: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reporting vehicle ids missing from the registry, with volumes and time range."""
    ids = bounded_broadcast(registry_ids(vehicles), cfg.broadcast_row_limit)
    return (
        raw.where(F.col("vehicle_id").isNotNull())
        .join(ids, "vehicle_id", "left_anti")
        .groupBy("vehicle_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("pings"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )


def driver_vehicle_mismatch(
    clean: DataFrame, drivers: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Driver and vehicle pairs seen in clean pings that the driver master does not pair.

    Pings are first reduced to one row per pair, so the joins with the master
    move only the pair table.
    """
    pairs = (
        clean.where(F.col("driver_id").isNotNull())
        .groupBy("vehicle_id", "driver_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("pings"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )
    assigned = drivers.where(
        F.col("driver_id").isNotNull() & F.col("vehicle_id").isNotNull()
    ).select("vehicle_id", "driver_id")
    known = (
        drivers.where(F.col("driver_id").isNotNull())
        .select("driver_id")
        .distinct()
        .withColumn("known_driver", F.lit(True))
    )
    return (
        pairs.join(assigned, ["vehicle_id", "driver_id"], "left_anti")
        .join(bounded_broadcast(known, cfg.broadcast_row_limit), "driver_id", "left")
        .select(
            "vehicle_id",
            "driver_id",
            "pings",
            "first_seen",
            "last_seen",
            F.coalesce(F.col("known_driver"), F.lit(False)).alias("known_driver"),
        )
    )
