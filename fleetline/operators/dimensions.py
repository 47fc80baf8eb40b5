"""Dimensions: cleaned master rows and the calendar of observed dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.functions.timeparts import date_key, day_of_week_monday0
from fleetline.schemas import (
    CUSTOMERS_SCHEMA,
    DIM_DATE_COLUMNS,
    DRIVERS_SCHEMA,
    TRIPS_SCHEMA,
    VEHICLES_SCHEMA,
)


def _require(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond).select(keep)


def dim_vehicle(vehicles: DataFrame) -> DataFrame:
    """Registry rows with both an id and a type; repeats are kept."""
    return _require(vehicles, ["vehicle_id", "vehicle_type"], VEHICLES_SCHEMA.names)


def dim_driver(drivers: DataFrame) -> DataFrame:
    """Driver rows with an id; repeats are kept."""
    return _require(drivers, ["driver_id"], DRIVERS_SCHEMA.names)


def dim_customer(customers: DataFrame) -> DataFrame:
    """Customer rows with an id; repeats are kept."""
    return _require(customers, ["customer_id"], CUSTOMERS_SCHEMA.names)


def clean_trips(trips: DataFrame) -> DataFrame:
    """Trip plans with a trip id and a vehicle id; repeats are kept."""
    return _require(trips, ["trip_id", "vehicle_id"], TRIPS_SCHEMA.names)


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per calendar date with a clean ping, with its calendar parts.

    The distinct dates are found first (a tiny aggregate), and calendar parts
    are derived from the date only; week_number is ISO-8601 while year stays
    the calendar year.
    """
    dates = clean.select(F.to_date("event_timestamp").alias("d")).distinct()
    d = F.col("d")
    return (
        dates.select(
            date_key(d).alias("date_id"),
            F.date_format(d, "yyyy-MM-dd").alias("full_date"),
            F.year(d).cast("long").alias("year"),
            F.month(d).cast("long").alias("month"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.dayofmonth(d).cast("long").alias("day"),
            day_of_week_monday0(d).alias("day_of_week"),
            F.date_format(d, "EEEE").alias("day_name"),
            F.weekofyear(d).cast("long").alias("week_number"),
            F.quarter(d).cast("long").alias("quarter"),
        )
        .orderBy("date_id")
        .select(DIM_DATE_COLUMNS)
    )
