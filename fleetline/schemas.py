"""Declared schemas of the five sources and the column order of outputs."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
TS = T.TimestampNTZType()
DT = T.DateType()

TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField("event_id", S),
        T.StructField("vehicle_id", S),
        T.StructField("driver_id", S),
        T.StructField("trip_id", S),
        T.StructField("event_timestamp", TS),
        T.StructField("latitude", D),
        T.StructField("longitude", D),
        T.StructField("speed_kmph", D),
        T.StructField("heading", D),
        T.StructField("gps_accuracy", D),
        T.StructField("ignition_status", S),
        T.StructField("battery_level", D),
    ]
)

# Arrival time of a ping; not part of the declared telemetry schema but read
# when present, for lateness reports, quarantine and arrival-ordered jobs.
INGESTED_AT = T.StructField("ingested_at", TS)
RAW_TELEMETRY_SCHEMA = T.StructType(TELEMETRY_SCHEMA.fields + [INGESTED_AT])

VEHICLES_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", S),
        T.StructField("vehicle_number", S),
        T.StructField("vehicle_type", S),
        T.StructField("customer_id", S),
        T.StructField("registration_date", DT),
    ]
)

DRIVERS_SCHEMA = T.StructType(
    [
        T.StructField("driver_id", S),
        T.StructField("driver_name", S),
        T.StructField("phone", S),
        T.StructField("license_number", S),
        T.StructField("vehicle_id", S),
        T.StructField("joining_date", DT),
    ]
)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", S),
        T.StructField("customer_name", S),
        T.StructField("city", S),
        T.StructField("industry", S),
    ]
)

TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", S),
        T.StructField("vehicle_id", S),
        T.StructField("origin_city", S),
        T.StructField("destination_city", S),
        T.StructField("status", S),
        T.StructField("planned_start", TS),
        T.StructField("planned_end", TS),
    ]
)

DECLARED_SCHEMAS = {
    "telemetry_events": TELEMETRY_SCHEMA,
    "vehicles": VEHICLES_SCHEMA,
    "drivers": DRIVERS_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "trips": TRIPS_SCHEMA,
}

CLEAN_COLUMNS = [f.name for f in TELEMETRY_SCHEMA.fields]

METRIC_COLUMNS = CLEAN_COLUMNS + [
    "prev_lat",
    "prev_lon",
    "prev_ts",
    "raw_dist_km",
    "time_to_prev_secs",
    "calc_speed_kmph",
    "dist_to_prev_km",
]

ANOMALY_COLUMNS = [
    "event_id",
    "vehicle_id",
    "driver_id",
    "trip_id",
    "anomaly_type",
    "severity",
    "start_time",
    "end_time",
    "duration_secs",
    "lat",
    "long",
]

FACT_ANOMALY_COLUMNS = (
    ["anomaly_id"] + ANOMALY_COLUMNS + ["date_id", "hour_of_day", "day_of_week"]
)

TRIP_FACT_COLUMNS = [
    "trip_id",
    "vehicle_id",
    "driver_id",
    "origin_city",
    "destination_city",
    "status",
    "planned_start",
    "planned_end",
    "actual_start",
    "actual_end",
    "actual_distance_km",
    "avg_speed",
    "max_speed",
    "idle_time_mins",
    "stoppage_count",
]

DAILY_FACT_COLUMNS = [
    "date_id",
    "vehicle_id",
    "total_distance_km",
    "running_hours",
    "idle_hours",
    "avg_speed",
    "max_speed",
    "trip_count",
    "anomaly_count",
]

DIM_DATE_COLUMNS = [
    "date_id",
    "full_date",
    "year",
    "month",
    "month_name",
    "day",
    "day_of_week",
    "day_name",
    "week_number",
    "quarter",
]
