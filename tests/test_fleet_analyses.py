"""Parking sites, bookings, forecasts and other analyses against brute force; small inputs are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from builders import sources, trip, ts, vehicle
from fleetline import jobs
from fleetline.operators.bookings import vehicle_double_bookings
from fleetline.operators.forecast import trip_end_forecast
from fleetline.operators.parking import linked_cubes, parking_sites
from fleetline.plans.staging import Stager
from fleetline.schemas import TRIPS_SCHEMA
from fleetline.sources.tables import stacked_masters
from frames import unmatched
from reference import Fleet, haversine, whole_second


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(data_root, request):
    return os.path.join(data_root, request.param)


def same_rows(df, want):
    only_spark, only_python = unmatched([tuple(r) for r in df.collect()], want)
    assert not only_spark and not only_python, (only_spark[:3], only_python[:3])


def sites_by_hand(pings, link_km):
    """Grows each site from one ping until no further ping is near."""
    left, out = list(pings), []
    while left:
        site, fresh = [], [left.pop()]
        while fresh:
            site += fresh
            near = [p for p in left if any(haversine(p[1], p[2], q[1], q[2]) <= link_km for q in fresh)]
            left = [p for p in left if p not in near]
            fresh = near
        lats, lons = [p[1] for p in site], [p[2] for p in site]
        out.append((*min(zip(lats, lons, strict=True)), sum(lats) / len(site), sum(lons) / len(site), len(site), len({p[0] for p in site}),
                    sum(p[3] or 0 for p in site) / 3600, min(p[4] for p in site), max(p[4] for p in site)))
    return out


def test_parking_sites_match_brute_force(spark):
    rng = random.Random(4)
    corners = [(10.0, 20.0), (10.002, 20.0), (-45.0, 179.9999), (-45.0, -179.9999), (89.9999, 0.0), (89.9999, 180.0), (60.0, 5.0)]
    pings = [
        (f"V{rng.randrange(4)}", lat + rng.gauss(0, 4e-4), lon + rng.gauss(0, 4e-4), rng.choice([None, 30, 600]), ts("2025-07-01 00:00:00") + dt.timedelta(seconds=i))
        for i, (lat, lon) in enumerate(rng.choices(corners, k=260))
    ]
    table = spark.createDataFrame(pings, "vehicle_id string, latitude double, longitude double, time_to_prev_secs long, event_timestamp timestamp_ntz")
    parked = table.withColumns({"ignition_status": F.lit("OFF"), "speed_kmph": F.lit(0.0)})
    moving = parked.withColumn("speed_kmph", F.lit(5.0))
    same_rows(parking_sites(parked.union(moving), Stager(spark).keep, 0.05), sites_by_hand(pings, 0.05))
    assert parking_sites(moving, Stager(spark).keep).count() == 0


def test_cubes_are_linked_only_by_points_within_reach(spark):
    """Facing sides of two cubes, close together or a little too far apart, are told apart by halving."""
    reach = 3**0.5
    side = [(0, 0.95, k / 40, 0.5) for k in range(40)]
    for gap, linked in ((reach - 0.001, True), (reach + 0.001, False)):
        points = spark.createDataFrame(side + [(1, 0.95 + gap, k / 40, 0.5) for k in range(40)], "cube long, x double, y double, z double")
        assert linked_cubes(points, reach, Stager(spark).keep).count() == linked


def test_double_bookings_match_all_pairs(spark):
    rng, start = random.Random(9), ts("2025-07-01 00:00:00")
    rows = []
    for i in range(160):
        begin = start + dt.timedelta(seconds=rng.randrange(0, 400_000, 300))
        length = rng.choice([0, 1, 300, 3600, 7000, 90_000])
        rows.append((f"T{i % 150}", rng.choice("AAAAB"), "o", "d", rng.choice([None, "COMPLETED", " cancelled "]), begin, begin + dt.timedelta(seconds=length)))
    rows += rows[:20] + [("T1", "A", "o", "d", None, start, None), ("T2", "A", "o", "d", None, None, start)]
    plans = {(t, v, s, e) for t, v, _, _, status, s, e in rows if s and e and s < e and (status or "").strip().upper() != "CANCELLED"}
    want = []
    for p, q in itertools.combinations(sorted(plans), 2):
        if p[1] == q[1] and p[0] != q[0] and p[2] < q[3] and q[2] < p[3]:
            want.append((p[1], p[0], p[2], p[3], q[0], q[2], q[3], int((min(p[3], q[3]) - max(p[2], q[2])).total_seconds())))
    assert want
    same_rows(vehicle_double_bookings(spark.createDataFrame(rows, TRIPS_SCHEMA)), want)
    assert vehicle_double_bookings(spark.createDataFrame([], TRIPS_SCHEMA)).count() == 0


def test_blackouts_match_plain_python(spark, sample):
    pings = Fleet(sample).metrics
    latest, want = max(p["event_timestamp"] for p in pings), []
    for p, after in itertools.pairwise([*pings, {"vehicle_id": None}]):
        own = after["vehicle_id"] == p["vehicle_id"]
        secs = after["time_to_prev_secs"] if own else whole_second(latest) - whole_second(p["event_timestamp"])
        if p["ignition_status"] == "ON" and secs > 900:
            want.append((p["vehicle_id"], p["event_timestamp"], after["event_timestamp"] if own else None, secs, p["driver_id"], p["trip_id"],
                         p["latitude"], p["longitude"], after["raw_dist_km"] if own else None))
    same_rows(jobs.tracker_blackouts(spark, sample), want)


def test_restated_days_match_two_facts(spark, sample):
    as_of = dt.datetime(2025, 7, 1)
    facts = [{(r["date_id"], r["vehicle_id"]): list(r.values())[2:] for r in fleet.fact_daily_vehicle_summary} for fleet in (Fleet(sample, as_of), Fleet(sample))]
    want = []
    for key in facts[0].keys() | facts[1].keys():
        before, after = (f.get(key) for f in facts)
        if key[0] < 20250701 and before != after:
            change = "added" if not before else "removed" if not after else "changed"
            want.append((*key, change, *itertools.chain(*zip(before or [None] * 7, after or [None] * 7, strict=True))))
    same_rows(jobs.restated_vehicle_days(spark, sample), want)


def test_lanes_match_plain_python(spark, sample):
    fleet, lanes = Fleet(sample), defaultdict(dict)
    for plan in fleet.clean_trips:
        if plan["trip_id"] in fleet.trip_pings:
            lane = tuple(c if c is None else c.strip(" ").lower() for c in (plan["origin_city"], plan["destination_city"]))
            ends = lanes[lane].setdefault(plan["trip_id"], [])
            ends += [plan["planned_end"]] if plan["planned_end"] else []
    want = []
    for lane, trips in lanes.items():
        runs = {t: fleet.trip_pings[t] for t in trips}
        secs = [whole_second(r[-1]["event_timestamp"]) - whole_second(r[0]["event_timestamp"]) for r in runs.values()]
        km = [sum(p["dist_to_prev_km"] or 0 for p in r) for r in runs.values()]
        on_time = [runs[t][-1]["event_timestamp"] <= max(ends) for t, ends in trips.items() if ends]
        want.append((*lane, len(trips), float(statistics.median(secs)), statistics.fmean(km), statistics.fmean(on_time) if on_time else None))
    same_rows(jobs.lane_performance(spark, sample), want)


def test_links_between_published_tables(spark, sample):
    fleet, want = Fleet(sample), []
    for source, key, target in (("fact_trip_summary", "vehicle_id", "dim_vehicle"), ("fact_daily_vehicle_summary", "vehicle_id", "dim_vehicle"),
                                ("fact_anomaly_events", "vehicle_id", "dim_vehicle"), ("dim_driver", "vehicle_id", "dim_vehicle"),
                                ("fact_trip_summary", "driver_id", "dim_driver"), ("fact_anomaly_events", "driver_id", "dim_driver"),
                                ("fact_daily_vehicle_summary", "date_id", "dim_date"), ("fact_anomaly_events", "date_id", "dim_date"),
                                ("dim_vehicle", "customer_id", "dim_customer")):
        keys = [r[key] for r in getattr(fleet, source)]
        there = Counter(r[key] for r in getattr(fleet, target))
        want.append((source, key, target, len(keys), keys.count(None), sum(k is not None and not there[k] for k in keys), sum(k is not None and there[k] > 1 for k in keys)))
    for _ in range(2):
        same_rows(jobs.star_schema_link_check(spark, sample, "links"), want)


def test_forecast_beats_the_plan_and_ignores_later_pings(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = jobs.trip_end_forecast(spark, folder).join(jobs.fact_trip_summary(spark, folder).select("trip_id", "actual_end").distinct(), "trip_id")
    rows = found.where("planned_end IS NOT NULL").collect()
    errors = [statistics.median(abs((r[end] - r.actual_end).total_seconds()) for r in rows) for end in ("predicted_end", "planned_end")]
    assert len(rows) >= 100 and errors[0] < errors[1]


def test_forecast_without_past_trips_is_the_plan(spark):
    s = sources(spark, [], vehicles=[vehicle("A")], trips=[trip("T1"), trip("T2", end=None), trip("T3", start="2024-01-01 00:00:00")])
    pings = s.telemetry.where("false")
    found = {r.trip_id: r.predicted_end for r in trip_end_forecast(pings, s.trips, ts("2025-01-01 00:00:00")).collect()}
    assert found == {"T1": ts("2025-01-26 11:00:00"), "T2": ts("2025-01-26 09:55:00")}


def test_csv_masters_are_stacked_as_written(spark, tmp_path):
    """Invented rows with reordered, missing and further columns, line breaks and quotes."""
    (tmp_path / "vehicles.csv").write_text('extra,vehicle_type,vehicle_id,registration_date\n1," lcv ",V1,2024-02-03\n2,"",V1,\n')
    (tmp_path / "drivers.csv").write_text('driver_id,driver_name,phone\nD1,"Ann ""A"", B\nC",+999000000001\n,,\n')
    (tmp_path / "customers.csv").write_text("customer_id,city\nC1, Été \n")
    (tmp_path / "trips.csv").write_text("trip_id,planned_start\nT1,2025-07-01 10:05:00\n")
    rows = [{k: v for k, v in r.asDict().items() if v is not None} for r in stacked_masters(spark, str(tmp_path)).collect()]
    assert rows == [
        {"source": "vehicles", "vehicle_id": "V1", "vehicle_type": " lcv ", "registration_date": dt.date(2024, 2, 3)},
        {"source": "vehicles", "vehicle_id": "V1"},
        {"source": "drivers", "driver_id": "D1", "driver_name": 'Ann "A", B\nC', "phone": "+999000000001"},
        {"source": "drivers"},
        {"source": "customers", "customer_id": "C1", "city": " Été "},
        {"source": "trips", "trip_id": "T1", "planned_start": ts("2025-07-01 10:05:00")},
    ]
