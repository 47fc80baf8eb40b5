"""Approximate distinct counts and percentiles with bounded per-group memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.config import DEFAULT_CONFIG, FleetConfig
from fleetline.functions.timeparts import date_key
from fleetline.operators.joins import bounded_broadcast
from fleetline.operators.reports import vehicle_types


def approx_speed_percentiles_by_type(
    clean: DataFrame, dim_vehicle: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of moving speed per type.

    A quantile sketch per type is merged across tasks; its rank error is at
    most 1/``accuracy`` of the type's pings.
    """
    types = bounded_broadcast(vehicle_types(dim_vehicle), cfg.broadcast_row_limit)
    return (
        clean.where(F.col("speed_kmph") > 0)
        .select("vehicle_id", "speed_kmph")
        .join(types, "vehicle_id", "inner")
        .groupBy("vehicle_type")
        .agg(
            F.count(F.lit(1)).cast("long").alias("pings"),
            F.percentile_approx("speed_kmph", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
        .select(
            "vehicle_type",
            "pings",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_active_vehicles_daily(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact pings and HyperLogLog++ estimates of distinct vehicles and drivers per day."""
    return (
        clean.groupBy(date_key(F.col("event_timestamp")).alias("date_id"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("pings"),
            F.approx_count_distinct("vehicle_id", rsd).cast("long").alias("approx_vehicles"),
            F.approx_count_distinct("driver_id", rsd).cast("long").alias("approx_drivers"),
        )
    )
