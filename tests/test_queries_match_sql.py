"""Each job equals its independent statement on the samples.

The base tables are compared with the plain Python of ``reference``; reports run
as SQL in DuckDB over the tables that it builds.
"""

from __future__ import annotations

import functools
import os

import pytest

from fleetline import jobs
from fleetline.operators import reports_sql as rep
from fleetline.operators import sessions_sql as ses
from frames import duckdb_rows, unmatched
from reference import Fleet

BASE = {
    "clean_telemetry": "clean",
    "telemetry_with_metrics": "metrics",
    **{
        name: name
        for name in (
            "dim_vehicle dim_driver dim_customer clean_trips dim_date ping_states vehicle_speed_limits overspeeding_events "
            "gps_jump_events idle_episodes excessive_idling_events fact_anomaly_events fact_trip_summary "
            "fact_daily_vehicle_summary telemetry_reject_counts vehicle_daily_distance"
        ).split()
    },
}

REPORTS = {
    "master_reject_counts": rep.MASTER_REJECT_COUNTS_SQL,
    "duplicate_event_report": rep.DUPLICATE_EVENT_REPORT_SQL,
    "gps_jump_rate_by_vehicle": rep.GPS_JUMP_RATE_BY_VEHICLE_SQL,
    "device_health_report": rep.DEVICE_HEALTH_REPORT_SQL,
    "late_arriving_pings": rep.LATE_ARRIVING_PINGS_SQL,
    "speed_histogram_by_type": rep.SPEED_HISTOGRAM_BY_TYPE_SQL,
    "customer_daily_summary": rep.CUSTOMER_DAILY_SUMMARY_SQL,
    "driver_anomaly_scorecard": rep.DRIVER_ANOMALY_SCORECARD_SQL,
    "anomaly_hour_weekday_matrix": rep.ANOMALY_HOUR_WEEKDAY_MATRIX_SQL,
    "vehicle_type_overspeed_rate": rep.VEHICLE_TYPE_OVERSPEED_RATE_SQL,
    "anomaly_severity_daily": rep.ANOMALY_SEVERITY_DAILY_SQL,
    "top_overspeeding_vehicles": rep.TOP_OVERSPEEDING_VEHICLES_SQL,
    "idle_hotspots": rep.IDLE_HOTSPOTS_SQL,
    "customer_overspeed_rate": rep.CUSTOMER_OVERSPEED_RATE_SQL,
    "anomalies_per_trip": rep.ANOMALIES_PER_TRIP_SQL,
    "orphan_vehicle_pings": rep.ORPHAN_VEHICLE_PINGS_SQL,
    "driver_vehicle_mismatch": rep.DRIVER_VEHICLE_MISMATCH_SQL,
    "trip_schedule_adherence": rep.TRIP_SCHEDULE_ADHERENCE_SQL,
    "planned_trips_without_telemetry": rep.PLANNED_TRIPS_WITHOUT_TELEMETRY_SQL,
    "unplanned_trip_telemetry": rep.UNPLANNED_TRIP_TELEMETRY_SQL,
    "trip_detour_ratio": rep.TRIP_DETOUR_RATIO_SQL,
    "driver_trip_totals": rep.DRIVER_TRIP_TOTALS_SQL,
    "driver_daily_hours": rep.DRIVER_DAILY_HOURS_SQL,
    "fleet_utilization_daily": rep.FLEET_UTILIZATION_DAILY_SQL,
    "vehicle_weekly_summary": rep.VEHICLE_WEEKLY_SUMMARY_SQL,
    "vehicle_cumulative_distance": rep.VEHICLE_CUMULATIVE_DISTANCE_SQL,
    "vehicle_last_known_position": rep.VEHICLE_LAST_KNOWN_POSITION_SQL,
    "customer_weekly_summary": rep.CUSTOMER_WEEKLY_SUMMARY_SQL,
    "trip_stop_episodes": ses.TRIP_STOP_EPISODES_SQL,
    "driver_shift_sessions": ses.DRIVER_SHIFT_SESSIONS_SQL,
}


def sample_folder(data_root: str, sample: str) -> str:
    folder = os.path.join(data_root, sample)
    if not os.path.isdir(folder):
        pytest.skip(f"no {sample} sample")
    return folder


@functools.cache
def fleet(folder: str) -> Fleet:
    return Fleet(folder)


def without_number(rows, columns):
    """Identical records may take their numbers in any order."""
    drop = columns.index("anomaly_id") if "anomaly_id" in columns else None
    return [tuple(v for i, v in enumerate(r) if i != drop) for r in rows]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BASE))
def test_base_table_matches_plain_python(spark, data_root, sample, name):
    folder = sample_folder(data_root, sample)
    df = getattr(jobs, name)(spark, folder)
    want = getattr(fleet(folder), BASE[name])
    got = [tuple(r) for r in df.collect()]
    if "anomaly_id" in df.columns:
        assert sorted(r[0] for r in got) == list(range(1, len(want) + 1))
    only_spark, only_python = unmatched(without_number(got, df.columns), without_number([tuple(r[c] for c in df.columns) for r in want], df.columns))
    assert not only_spark and not only_python, (only_spark[:3], only_python[:3])


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, data_root, sample, name):
    folder = sample_folder(data_root, sample)
    df = getattr(jobs, name)(spark, folder)
    columns, want = duckdb_rows(folder, REPORTS[name], views=fleet(folder).views())
    assert df.columns == columns
    only_spark, only_sql = unmatched([tuple(r) for r in df.collect()], want)
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])
