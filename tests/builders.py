"""Small hand-built fleet inputs for tests."""

from __future__ import annotations

import datetime as dt

from fleetline.plans.model import FleetModel
from fleetline.schemas import (
    CUSTOMERS_SCHEMA,
    DRIVERS_SCHEMA,
    RAW_TELEMETRY_SCHEMA,
    TRIPS_SCHEMA,
    VEHICLES_SCHEMA,
)
from fleetline.sources.tables import FleetSources


def ts(text: str) -> dt.datetime:
    """A timestamp from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


def ping(event_id, vehicle_id, when, lat=12.0, lon=77.0, speed=0.0, ignition="ON",
         driver_id="D1", trip_id="T1", ingested=None):
    """One raw telemetry row; ``ingested`` defaults to the event time."""
    t = ts(when) if isinstance(when, str) else when
    ing = ts(ingested) if isinstance(ingested, str) else (ingested or t or ts("2025-01-01 00:00:00"))
    return (event_id, vehicle_id, driver_id, trip_id, t, lat, lon, speed, 0.0, 5.0, ignition, 90.0, ing)


def vehicle(vehicle_id, vehicle_type="BIKE", customer_id="C1"):
    return (vehicle_id, "PLATE-" + str(vehicle_id), vehicle_type, customer_id, dt.date(2024, 1, 1))


def trip(trip_id, vehicle_id="A", status="COMPLETED", start="2025-01-26 09:55:00", end="2025-01-26 11:00:00"):
    return (trip_id, vehicle_id, "Origin", "Destination", status, ts(start), ts(end) if end else None)


def sources(spark, pings, vehicles=None, drivers=None, customers=None, trips=None) -> FleetSources:
    return FleetSources(
        telemetry=spark.createDataFrame(pings, RAW_TELEMETRY_SCHEMA),
        vehicles=spark.createDataFrame(vehicles or [vehicle("A")], VEHICLES_SCHEMA),
        drivers=spark.createDataFrame(
            drivers or [("D1", "Test Driver", "+999000000001", "LIC-1", "A", dt.date(2024, 1, 1))],
            DRIVERS_SCHEMA,
        ),
        customers=spark.createDataFrame(
            customers or [("C1", "Test Customer", "City", "Logistics")], CUSTOMERS_SCHEMA
        ),
        trips=spark.createDataFrame(trips or [trip("T1")], TRIPS_SCHEMA),
    )


def model(spark, pings, **kw) -> FleetModel:
    return FleetModel(spark, sources(spark, pings, **kw), processed_at="2025-01-01T00:00:00")
