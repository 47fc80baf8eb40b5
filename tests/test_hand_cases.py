"""Hand-worked cases for every threshold and quirk of the fleet rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import model, ping, trip, ts, vehicle


def _trip_pings():
    # Vehicle A is a BIKE (limit 60) on trip T1 on Sunday 2025-01-26.
    rows = [
        ("e01", "10:00:00", 12.00, 30, "ON"),
        ("e02", "10:01:00", 12.01, 72, "ON"),
        ("e03", "10:02:00", 13.01, 73, "ON"),
        ("e04", "10:03:00", 13.01, 0, "ON"),
        ("e05", "10:08:00", 13.01, 0, "ON"),
        ("e06", "10:13:00", 13.01, 0, "ON"),
        ("e07", "10:18:00", 13.01, 0, "ON"),
        ("e08", "10:19:00", 13.01, 0, "ON"),
        ("e09", "10:20:00", 13.01, 0, "OFF"),
        ("e10", "10:21:00", 13.01, 0, "OFF"),
    ]
    return [
        ping(e, "A", "2025-01-26 " + t, lat=lat, lon=77.0, speed=float(s), ignition=ign,
             driver_id=None if e == "e01" else "D1")
        for e, t, lat, s, ign in rows
    ]


def test_one_trip_end_to_end(spark):
    m = model(spark, _trip_pings())
    anomalies = m.fact_anomaly_events.orderBy("anomaly_id").collect()
    assert [(a.anomaly_id, a.event_id, a.anomaly_type, a.severity) for a in anomalies] == [
        (1, "e02", "OVERSPEEDING", "MEDIUM"),
        (2, "e03", "GPS_JUMP", "HIGH"),
        (3, "e03", "OVERSPEEDING", "HIGH"),
        (4, "IDLE_0000001", "EXCESSIVE_IDLING", "LOW"),
    ]
    assert anomalies[1].duration_secs == 60
    assert anomalies[3].duration_secs == 960
    assert {(a.date_id, a.hour_of_day, a.day_of_week) for a in anomalies} == {(20250126, 10, -1)}

    (t,) = m.fact_trip_summary.collect()
    assert t.driver_id is None and t.vehicle_id == "A"
    assert (t.actual_distance_km, t.avg_speed, t.max_speed) == (1.112, 17.5, 73.0)
    assert (t.idle_time_mins, t.stoppage_count) == (17.0, 2)
    assert t.origin_city == "Origin"

    (d,) = m.fact_daily_vehicle_summary.collect()
    assert (d.total_distance_km, d.running_hours, d.idle_hours) == (1.112, 0.317, 0.283)
    assert (d.trip_count, d.anomaly_count) == (1, 4)


def _cleaning_pings():
    base = "2025-01-26 08:00:0"
    return [
        ping("e1", "A", base + "1"),
        ping("e1", "A", base + "2"),
        ping("e2", "A", base + "3", lat=None, speed=-1.0),
        ping("e2", "A", base + "4"),
        ping("e3", "Z", base + "5"),
        ping("e4", "A", base + "6", speed=None),
        ping("e5", "A", base + "7", speed=None),
        ping(None, "A", base + "8"),
        ping(None, "A", base + "9"),
    ]


def test_cleaning_and_audit_counts(spark):
    m = model(spark, _cleaning_pings())
    kept = {(r.event_id, r.event_timestamp) for r in m.clean_telemetry.collect()}
    assert kept == {
        ("e1", ts("2025-01-26 08:00:01")),
        ("e2", ts("2025-01-26 08:00:04")),
        (None, ts("2025-01-26 08:00:08")),
    }
    (r,) = m.telemetry_reject_counts.collect()
    assert (r.raw_records, r.clean_records, r.null_field_records) == (9, 3, 1)
    assert (r.negative_speed_records, r.orphan_records, r.reported_duplicates) == (1, 1, 3)
    assert (r.null_speed_records, r.valid_records, r.duplicates_removed) == (2, 5, 2)

    log = m.data_quality_log.collect()
    assert len(log) == 13
    assert [x.stage for x in log[:5]] == ["EXTRACT"] * 5
    assert [(x.stage, x.rejected_records) for x in log[5:9]] == [
        ("CLEAN - null fields", 1),
        ("CLEAN - negative speed", 1),
        ("CLEAN - orphan vehicles", 1),
        ("CLEAN - duplicate event_id", 3),
    ]
    assert all(x.total_records == 9 for x in log[:1] + log[5:9])
    assert len({x.processed_at for x in log}) == 1


def test_null_registry_id_hides_orphans(spark):
    m = model(spark, _cleaning_pings(), vehicles=[vehicle("A"), vehicle(None)])
    (r,) = m.telemetry_reject_counts.collect()
    assert (r.clean_records, r.orphan_records, r.reported_duplicates) == (3, 0, 4)


def test_quarantine_is_raw_minus_kept(spark):
    m = model(spark, _cleaning_pings())
    from fleetline.operators.quality import telemetry_quarantine

    q = telemetry_quarantine(m.sources.telemetry, m.sources.vehicles).collect()
    got = sorted((r.event_id or "", r.event_timestamp.second, tuple(r.reasons)) for r in q)
    assert got == [
        ("", 9, ("duplicate_event",)),
        ("e1", 2, ("duplicate_event",)),
        ("e2", 3, ("null_fields", "negative_speed")),
        ("e3", 5, ("orphan_vehicle",)),
        ("e4", 6, ("null_speed",)),
        ("e5", 7, ("null_speed",)),
    ]


def test_first_ping_and_same_second(spark):
    pings = [
        ping("a", "A", "2025-01-26 10:00:00.900", lat=12.0),
        ping("b", "A", "2025-01-26 10:00:01.100", lat=12.0),
        ping("c", "A", "2025-01-26 10:00:01.500", lat=13.0),
    ]
    rows = {r.event_id: r for r in model(spark, pings).telemetry_with_metrics.collect()}
    a, b, c = rows["a"], rows["b"], rows["c"]
    assert all(getattr(a, k) is None for k in ("prev_lat", "prev_lon", "prev_ts", "raw_dist_km",
                                               "time_to_prev_secs", "calc_speed_kmph", "dist_to_prev_km"))
    assert b.time_to_prev_secs == 1
    assert c.time_to_prev_secs == 0 and c.calc_speed_kmph is None
    assert round(c.dist_to_prev_km, 3) == 111.195


@pytest.mark.parametrize(
    "speed,expected", [(80.0, None), (81.0, "MEDIUM"), (96.0, "MEDIUM"), (97.0, "HIGH")]
)
def test_overspeed_thresholds(spark, speed, expected):
    m = model(spark, [ping("x", "A", "2025-01-26 10:00:00", speed=speed)], vehicles=[vehicle("A", "LCV")])
    got = [r.severity for r in m.overspeeding_events.collect()]
    assert got == ([] if expected is None else [expected])


def test_unlimited_or_untyped_vehicle_never_overspeeds(spark):
    pings = [ping("x", "E", "2025-01-26 10:00:00", speed=150.0), ping("y", "N", "2025-01-26 10:00:00", speed=150.0)]
    m = model(spark, pings, vehicles=[vehicle("E", "EV"), vehicle("N", None)])
    assert m.overspeeding_events.count() == 0
    assert m.clean_telemetry.count() == 2


def test_registry_repeats_multiply_overspeeding_and_trip_rows(spark):
    pings = [ping("x", "A", "2025-01-26 10:00:00", speed=150.0)]
    m = model(spark, pings, vehicles=[vehicle("A"), vehicle("A")], trips=[trip("T1"), trip("T1")])
    assert m.overspeeding_events.count() == 2
    assert m.fact_trip_summary.count() == 2
    assert m.clean_telemetry.count() == 1


def _idle_series(start, gaps):
    t = ts(start)
    out = [t]
    for g in gaps:
        t = t + __import__("datetime").timedelta(seconds=g)
        out.append(t)
    return out


def test_idle_gap_boundary(spark):
    times = _idle_series("2025-01-26 10:00:00", [300, 301])
    pings = [ping(f"i{i}", "A", t) for i, t in enumerate(times)]
    eps = model(spark, pings).idle_episodes.orderBy("episode_num").collect()
    assert [(e.episode_num, e.idle_pings, e.duration_secs) for e in eps] == [(1, 2, 300), (2, 1, 0)]


def test_moving_ping_does_not_end_episode(spark):
    t = _idle_series("2025-01-26 10:00:00", [100, 100])
    pings = [ping("a", "A", t[0]), ping("m", "A", t[1], speed=40.0), ping("b", "A", t[2])]
    eps = model(spark, pings).idle_episodes.collect()
    assert [(e.idle_pings, e.duration_secs) for e in eps] == [(2, 200)]


@pytest.mark.parametrize(
    "secs,severity",
    [(900, None), (901, "LOW"), (1799, "LOW"), (1800, "MEDIUM"), (3599, "MEDIUM"), (3600, "HIGH")],
)
def test_idle_severity(spark, secs, severity):
    n = secs // 300
    gaps = [300] * n + ([secs - 300 * n] if secs % 300 else [])
    times = _idle_series("2025-01-26 10:00:00", gaps)
    pings = [ping(f"i{i:03d}", "A", t) for i, t in enumerate(times)]
    got = [r.severity for r in model(spark, pings).excessive_idling_events.collect()]
    assert got == ([] if severity is None else [severity])


def test_long_gap_counts_on_later_day(spark):
    pings = [
        ping("a", "A", "2025-01-25 06:00:00", ignition="OFF"),
        ping("b", "A", "2025-01-26 12:00:00", speed=10.0, ignition="ON"),
    ]
    rows = {r.date_id: r for r in model(spark, pings).fact_daily_vehicle_summary.collect()}
    assert rows[20250126].running_hours == 30.0
    assert rows[20250125].running_hours == 0.0


def test_calendar_parts(spark):
    pings = [ping("a", "A", "2024-12-30 10:00:00"), ping("b", "A", "2025-06-29 10:00:00")]
    rows = {r.date_id: r for r in model(spark, pings).dim_date.collect()}
    d = rows[20241230]
    assert (d.year, d.week_number, d.day_of_week, d.day_name, d.month_name) == (2024, 1, 0, "Monday", "December")
    s = rows[20250629]
    assert (s.day_of_week, s.day_name, s.full_date, s.quarter) == (-1, "Sunday", "2025-06-29", 2)


def test_empty_telemetry(spark):
    m = model(spark, [])
    for name in ("clean_telemetry", "fact_anomaly_events", "fact_trip_summary",
                 "fact_daily_vehicle_summary", "dim_date"):
        assert getattr(m, name).count() == 0, name
    assert m.data_quality_log.count() == 13
    (r,) = m.telemetry_reject_counts.collect()
    assert tuple(r) == (0,) * 9


def test_ignition_matching_is_exact(spark):
    from fleetline.functions.states import is_idle, is_running, is_stopped

    pings = [ping(str(i), "A", "2025-01-26 10:00:0%d" % i, ignition=ign) for i, ign in
             enumerate(["ON", "on", " ON", "OFF", None])]
    df = model(spark, pings).clean_telemetry.select(
        "ignition_status", is_running().alias("r"), is_idle().alias("i"), is_stopped().alias("s")
    )
    got = {r.ignition_status: (r.r, r.i, r.s) for r in df.collect()}
    assert got == {"ON": (True, True, False), "on": (False, False, False), " ON": (False, False, False),
                   "OFF": (False, False, True), None: (False, False, False)}
