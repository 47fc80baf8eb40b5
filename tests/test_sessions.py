"""Hand-worked cases for stop episodes inside trips and driver shift sessions."""

from __future__ import annotations

from fleetline.config import FleetConfig
from fleetline.operators.sessions import driver_shift_sessions, trip_stop_episodes

from builders import model, ping, trip, vehicle


def _stop_pings():
    rows = [
        ("s1", "10:00:00", 0.0, "OFF", "T1"),
        ("s2", "10:01:00", 0.0, "OFF", "T1"),
        ("m1", "10:02:00", 30.0, "ON", "T1"),  # moving: ends the stop
        ("s3", "10:03:00", 0.0, "OFF", "T1"),
        ("s4", "10:04:00", 0.0, "OFF", "T2"),  # next trip: a new stop
        ("n1", "10:05:00", 0.0, "OFF", None),  # no trip: not a trip stop
        ("s5", "10:06:00", 0.0, "OFF", "T2"),
        ("x1", "10:07:00", 0.0, "off", "T2"),  # ignition text must match exactly
        ("s6", "10:08:00", 0.0, "OFF", "T2"),
        ("s7", "10:09:00", 0.0, "OFF", "T2"),
    ]
    return [
        ping(e, "A", "2025-01-26 " + t, lat=12.0 + i * 0.0001, speed=s, ignition=ign, trip_id=tr)
        for i, (e, t, s, ign, tr) in enumerate(rows)
    ]


def _episodes(rows):
    return [(r.episode_num, r.trip_id, r.stopped_pings, r.duration_secs) for r in rows]


def test_trip_stops_split_on_motion_trip_change_and_other_states(spark):
    m = model(spark, _stop_pings(), trips=[trip("T1"), trip("T2")])
    got = trip_stop_episodes(m.metrics_sliced).orderBy("episode_num").collect()
    assert _episodes(got) == [
        (1, "T1", 2, 60),
        (2, "T1", 1, 0),
        (3, "T2", 1, 0),
        (4, "T2", 1, 0),
        (5, "T2", 2, 60),
    ]
    assert got[0].latitude == 12.0


def test_trip_stops_do_not_depend_on_slice_width(spark):
    m = model(spark, _stop_pings(), trips=[trip("T1"), trip("T2")])
    wide = trip_stop_episodes(m.telemetry_with_metrics).orderBy("episode_num").collect()
    narrow = trip_stop_episodes(m.telemetry_with_metrics, FleetConfig(sequence_bucket_secs=60))
    assert narrow.orderBy("episode_num").collect() == wide


def _shift_pings():
    return [
        ping("a1", "A", "2025-01-26 10:00:00", lat=12.00, speed=20.0),
        ping("a2", "A", "2025-01-26 10:30:00", lat=12.01, speed=20.0),  # gap 1800: same session
        ping("p1", "A", "2025-01-26 10:45:00", lat=12.01, ignition="OFF"),  # parked: not counted
        ping("a3", "A", "2025-01-26 11:00:01", lat=12.02, speed=20.0),  # gap 1801: new session
        ping("b1", "B", "2025-01-26 11:00:30", lat=12.00, speed=20.0),
        ping("z1", "B", "2025-01-26 11:01:00", lat=12.00, driver_id=None),  # no driver
    ]


def test_shift_sessions_split_by_gap_and_span_vehicles(spark):
    m = model(spark, _shift_pings(), vehicles=[vehicle("A"), vehicle("B")])
    for cfg in (FleetConfig(), FleetConfig(sequence_bucket_secs=60)):
        got = driver_shift_sessions(m.telemetry_with_metrics, cfg).orderBy("session_num").collect()
        assert [(r.session_num, r.running_pings, r.duration_secs, r.vehicles) for r in got] == [
            (1, 2, 1800, 1),
            (2, 2, 29, 2),
        ]
        # Only the in-session step a1 -> a2 (0.01 degrees of latitude) counts.
        assert [r.distance_km for r in got] == [1.112, 0.0]
