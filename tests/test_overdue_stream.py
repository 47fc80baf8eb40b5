"""Overdue trips: alerts as they fall due, later arrivals, and a stop and restart. All pings are made up."""

from __future__ import annotations

from builders import ping, trip, ts, vehicle
from fleetline.schemas import RAW_TELEMETRY_SCHEMA, TRIPS_SCHEMA, VEHICLES_SCHEMA
from fleetline.streaming.overdue import overdue_trip_alerts, start_overdue_alerts

PLANS = [trip("ON_TIME", start="2025-07-01 10:00:00"), trip("LATE", start="2025-07-01 10:00:00"), trip("LATE", start="2025-07-01 10:00:00"),
         trip("NEVER", start="2025-07-01 10:00:00"), trip("AHEAD", start="2025-07-01 20:00:00"), trip("OFF", status=" cancelled", start="2025-07-01 10:00:00"),
         trip("JUST", start="2025-07-01 12:30:00", status=None)]


def landed(when, trip_id, vehicle_id="A"):
    return ping(f"{trip_id}{when}", vehicle_id, when, trip_id=trip_id)


FILES = [
    [landed("2025-07-01 10:30:00", "ON_TIME"), landed("2025-07-01 10:20:00", "LATE", "UNKNOWN")],
    [landed("2025-07-01 11:00:00", "OTHER"), landed("2025-07-01 11:30:00", None)],
    [landed("2025-07-01 12:00:00", "LATE"), landed("2025-07-01 12:40:00", "LATE")],
    # The last arrival is not a valid ping, but moves time on to the moment when JUST falls due.
    [landed("2025-07-01 12:50:00", "OTHER"), landed("2025-07-01 13:00:00", "NEVER", None)],
]


def test_alerts_fall_due_and_survive_a_restart(spark, tmp_path):
    registry = spark.createDataFrame([vehicle("A"), vehicle("A")], VEHICLES_SCHEMA)
    spark.createDataFrame(PLANS, TRIPS_SCHEMA).write.parquet(f"{tmp_path}/plans")
    alerts = []
    for i, rows in enumerate(FILES):
        spark.createDataFrame(rows, RAW_TELEMETRY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        pings = spark.readStream.schema(RAW_TELEMETRY_SCHEMA).parquet(f"{tmp_path}/landing")
        plans = spark.readStream.schema(TRIPS_SCHEMA).parquet(f"{tmp_path}/plans")
        start_overdue_alerts(pings, plans, registry, f"{tmp_path}/alerts", f"{tmp_path}/checkpoint").awaitTermination()
        alerts.append(sorted((r.trip_id, r.first_landed_at) for r in overdue_trip_alerts(spark, f"{tmp_path}/alerts").collect()))
    arrived = ts("2025-07-01 12:00:00")
    assert alerts[0] == [("LATE", None), ("NEVER", None)]
    assert alerts[1] == alerts[0]
    assert alerts[2] == [("LATE", arrived), ("NEVER", None)]
    assert alerts[3] == [("JUST", None), ("LATE", arrived), ("NEVER", None)]
    written = spark.read.parquet(f"{tmp_path}/alerts")
    assert written.count() == 4
    row = overdue_trip_alerts(spark, f"{tmp_path}/alerts").where("trip_id = 'JUST'").first()
    assert (row.vehicle_id, row.planned_start, row.due_at) == ("A", ts("2025-07-01 12:30:00"), ts("2025-07-01 13:00:00"))
