"""The fleet tables in plain Python, built row by row from their definitions.

Slow and simple on purpose: tests compare the Spark jobs with it on the samples.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq

PING = ("event_id vehicle_id driver_id trip_id event_timestamp latitude longitude speed_kmph heading gps_accuracy "
        "ignition_status battery_level").split()
ANOMALY = "event_id vehicle_id driver_id trip_id anomaly_type severity start_time end_time duration_secs lat long".split()
LIMITS = {"BIKE": 60, "3W": 50, "LCV": 80, "HCV": 70}


def whole_second(time: dt.datetime) -> int:
    return (time - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=1)


def day_key(time: dt.datetime) -> int:
    return int(time.strftime("%Y%m%d"))


def nulls_first(*values):
    return tuple((v is not None, v) for v in values)


def haversine(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    a, b = math.radians(lat1), math.radians(lat2)
    half = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(half)) if half <= 1 else math.nan


def rounded(value: float, places: int) -> float:
    scaled = abs(value) * 10**places
    return math.copysign(math.floor(scaled + 0.5) / 10**places, value) if value else 0.0


def is_jump(ping: dict) -> bool:
    speed = ping["calc_speed_kmph"]
    return speed is not None and (math.isnan(speed) or speed > 200)


class Fleet:
    """All tables over one folder of samples, as lists of dicts."""

    def __init__(self, folder: str, landed_before: dt.datetime | None = None):
        read = {name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in
                ("telemetry_events", "vehicles", "drivers", "customers", "trips")}
        self.telemetry, self.vehicles, self.drivers, self.customers, self.trips = read.values()
        if landed_before:
            self.telemetry = [r for r in self.telemetry if r["ingested_at"] < landed_before]

    @cached_property
    def valid(self):
        known = {v["vehicle_id"] for v in self.vehicles} - {None}
        needed = ("event_timestamp", "latitude", "longitude", "speed_kmph")
        return [r for r in self.telemetry if r["vehicle_id"] in known and all(r[c] is not None for c in needed) and r["speed_kmph"] >= 0]

    @cached_property
    def clean(self):
        events = defaultdict(list)
        for row in self.valid:
            events[row["event_id"]].append({c: row[c] for c in PING})
        return [min(rows, key=lambda r: (r["event_timestamp"], nulls_first(*(r[c] for c in PING)))) for rows in events.values()]

    @cached_property
    def metrics(self):
        out, last = [], {}
        for row in sorted(self.clean, key=lambda r: (r["vehicle_id"], r["event_timestamp"], nulls_first(r["event_id"]))):
            prev = last.get(row["vehicle_id"])
            last[row["vehicle_id"]] = row
            km = secs = speed = None
            if prev:
                km = haversine(prev["latitude"], prev["longitude"], row["latitude"], row["longitude"])
                secs = whole_second(row["event_timestamp"]) - whole_second(prev["event_timestamp"])
                speed = km / (secs / 3600) if secs > 0 else None
            seen = prev or dict.fromkeys(PING)
            ping = row | {"prev_lat": seen["latitude"], "prev_lon": seen["longitude"], "prev_ts": seen["event_timestamp"],
                          "raw_dist_km": km, "time_to_prev_secs": secs, "calc_speed_kmph": speed}
            out.append(ping | {"dist_to_prev_km": 0.0 if is_jump(ping) else km})
        return out

    @cached_property
    def dim_vehicle(self):
        return [v for v in self.vehicles if v["vehicle_id"] is not None and v["vehicle_type"] is not None]

    @cached_property
    def dim_driver(self):
        return [d for d in self.drivers if d["driver_id"] is not None]

    @cached_property
    def dim_customer(self):
        return [c for c in self.customers if c["customer_id"] is not None]

    @cached_property
    def clean_trips(self):
        return [t for t in self.trips if t["trip_id"] is not None and t["vehicle_id"] is not None]

    @cached_property
    def dim_date(self):
        return [
            {"date_id": day_key(d), "full_date": d.isoformat(), "year": d.year, "month": d.month, "month_name": d.strftime("%B"),
             "day": d.day, "day_of_week": -1 if d.weekday() == 6 else d.weekday(), "day_name": d.strftime("%A"),
             "week_number": d.isocalendar().week, "quarter": (d.month + 2) // 3}
            for d in sorted({r["event_timestamp"].date() for r in self.clean})
        ]

    @cached_property
    def vehicle_speed_limits(self):
        return [
            {"vehicle_id": v["vehicle_id"], "vehicle_type": v["vehicle_type"], "threshold": LIMITS[v["vehicle_type"]],
             "high_threshold_kmph": LIMITS[v["vehicle_type"]] * 1.2}
            for v in self.dim_vehicle if v["vehicle_type"] in LIMITS
        ]

    @staticmethod
    def _alert(ping: dict, kind: str, severity: str, secs: int) -> dict:
        when = ping["event_timestamp"]
        return dict(zip(ANOMALY, (ping["event_id"], ping["vehicle_id"], ping["driver_id"], ping["trip_id"], kind, severity, when, when,
                                  secs, ping["latitude"], ping["longitude"]), strict=True))

    @cached_property
    def overspeeding_events(self):
        limits = defaultdict(list)
        for row in self.vehicle_speed_limits:
            limits[row["vehicle_id"]].append(row)
        return [
            self._alert(p, "OVERSPEEDING", "HIGH" if p["speed_kmph"] > limit["high_threshold_kmph"] else "MEDIUM", 0)
            for p in self.metrics for limit in limits[p["vehicle_id"]] if p["speed_kmph"] > limit["threshold"]
        ]

    @cached_property
    def gps_jump_events(self):
        return [self._alert(p, "GPS_JUMP", "HIGH", p["time_to_prev_secs"]) for p in self.metrics if is_jump(p)]

    @cached_property
    def _idle_runs(self):
        """Per vehicle its idle episodes, each a list of pings."""
        runs = defaultdict(list)
        for p in self.metrics:
            if p["ignition_status"] == "ON" and p["speed_kmph"] == 0:
                own = runs[p["vehicle_id"]]
                if own and whole_second(p["event_timestamp"]) - whole_second(own[-1][-1]["event_timestamp"]) <= 300:
                    own[-1].append(p)
                else:
                    own.append([p])
        return runs

    @cached_property
    def idle_episodes(self):
        out = []
        for vehicle, runs in self._idle_runs.items():
            for number, run in enumerate(runs, 1):
                start, end = run[0]["event_timestamp"], run[-1]["event_timestamp"]
                secs = whole_second(end) - whole_second(start)
                out.append({"vehicle_id": vehicle, "episode_num": number, "start_time": start, "end_time": end,
                            "duration_secs": secs, "idle_pings": len(run), "excessive": secs > 900})
        return out

    @cached_property
    def excessive_idling_events(self):
        out = []
        for episode in sorted(self.idle_episodes, key=lambda e: (e["vehicle_id"], e["start_time"])):
            if not episode["excessive"]:
                continue
            secs = episode["duration_secs"]
            severity = "LOW" if secs < 1800 else "MEDIUM" if secs < 3600 else "HIGH"
            first = self._idle_runs[episode["vehicle_id"]][episode["episode_num"] - 1][0]
            alert = self._alert(first, "EXCESSIVE_IDLING", severity, secs)
            out.append(alert | {"event_id": f"IDLE_{len(out) + 1:07d}", "end_time": episode["end_time"]})
        return out

    @cached_property
    def fact_anomaly_events(self):
        every = self.overspeeding_events + self.gps_jump_events + self.excessive_idling_events
        order = sorted(every, key=lambda a: (a["start_time"], a["anomaly_type"], nulls_first(a["vehicle_id"], a["event_id"])))
        return [
            {"anomaly_id": n} | a | {"date_id": day_key(a["start_time"]), "hour_of_day": a["start_time"].hour,
                                     "day_of_week": -1 if a["start_time"].weekday() == 6 else a["start_time"].weekday()}
            for n, a in enumerate(order, 1)
        ]

    @staticmethod
    def _measures(pings: list[dict]) -> dict:
        speeds = [p["speed_kmph"] for p in pings]
        on = [p for p in pings if p["ignition_status"] == "ON"]
        return {"km": math.fsum(p["dist_to_prev_km"] or 0 for p in pings), "running": sum(p["time_to_prev_secs"] or 0 for p in on),
                "idle": sum(p["time_to_prev_secs"] or 0 for p in on if p["speed_kmph"] == 0),
                "mean": rounded(math.fsum(speeds) / len(speeds), 2), "top": rounded(max(speeds), 2)}

    @cached_property
    def trip_pings(self):
        trips = defaultdict(list)
        for p in sorted(self.metrics, key=lambda r: (r["event_timestamp"], nulls_first(r["event_id"]))):
            if p["trip_id"] is not None:
                trips[p["trip_id"]].append(p)
        return trips

    @cached_property
    def fact_trip_summary(self):
        plans, out = defaultdict(list), []
        for plan in self.clean_trips:
            plans[plan["trip_id"]].append(plan)
        for trip, pings in self.trip_pings.items():
            m = self._measures(pings)
            for plan in plans[trip] or [{}]:
                out.append({"trip_id": trip, "vehicle_id": pings[0]["vehicle_id"], "driver_id": pings[0]["driver_id"]}
                           | {c: plan.get(c) for c in ("origin_city", "destination_city", "status", "planned_start", "planned_end")}
                           | {"actual_start": pings[0]["event_timestamp"], "actual_end": pings[-1]["event_timestamp"],
                              "actual_distance_km": rounded(m["km"], 3), "avg_speed": m["mean"], "max_speed": m["top"],
                              "idle_time_mins": rounded(m["idle"] / 60, 2),
                              "stoppage_count": sum(p["ignition_status"] == "OFF" and p["speed_kmph"] == 0 for p in pings)})
        return out

    @cached_property
    def fact_daily_vehicle_summary(self):
        days, alerts, out = defaultdict(list), defaultdict(int), []
        for p in self.metrics:
            days[day_key(p["event_timestamp"]), p["vehicle_id"]].append(p)
        for a in self.fact_anomaly_events:
            alerts[a["date_id"], a["vehicle_id"]] += 1
        for (day, vehicle), pings in days.items():
            m = self._measures(pings)
            out.append({"date_id": day, "vehicle_id": vehicle, "total_distance_km": rounded(m["km"], 3),
                        "running_hours": rounded(m["running"] / 3600, 3), "idle_hours": rounded(m["idle"] / 3600, 3),
                        "avg_speed": m["mean"], "max_speed": m["top"],
                        "trip_count": len({p["trip_id"] for p in pings} - {None}), "anomaly_count": alerts[day, vehicle]})
        return out

    @cached_property
    def ping_states(self):
        return [
            {"event_id": p["event_id"], "vehicle_id": p["vehicle_id"], "event_timestamp": p["event_timestamp"],
             "is_running": p["ignition_status"] == "ON", "is_idle": p["ignition_status"] == "ON" and p["speed_kmph"] == 0,
             "is_stopped": p["ignition_status"] == "OFF" and p["speed_kmph"] == 0, "on_trip": p["trip_id"] is not None}
            for p in self.clean
        ]

    @cached_property
    def vehicle_daily_distance(self):
        days = defaultdict(list)
        for p in self.metrics:
            days[day_key(p["event_timestamp"]), p["vehicle_id"]].append(p["dist_to_prev_km"] or 0)
        return [{"date_id": d, "vehicle_id": v, "total_distance_km": rounded(math.fsum(km), 3), "pings": len(km)} for (d, v), km in days.items()]

    @cached_property
    def telemetry_reject_counts(self):
        raw, registry = self.telemetry, {v["vehicle_id"] for v in self.vehicles}
        nulls = sum(any(r[c] is None for c in ("vehicle_id", "event_timestamp", "latitude", "longitude")) for r in raw)
        negative = sum((r["speed_kmph"] or 0) < 0 for r in raw)
        orphans = 0 if None in registry else sum(r["vehicle_id"] is not None and r["vehicle_id"] not in registry for r in raw)
        return [{"raw_records": len(raw), "null_field_records": nulls, "negative_speed_records": negative,
                 "null_speed_records": sum(r["speed_kmph"] is None for r in raw), "orphan_records": orphans,
                 "valid_records": len(self.valid), "clean_records": len(self.clean), "duplicates_removed": len(self.valid) - len(self.clean),
                 "reported_duplicates": max(len(raw) - negative - nulls - orphans - len(self.clean), 0)}]

    def views(self) -> dict[str, pa.Table]:
        """The tables that report statements read, for DuckDB."""
        limits = [{"vehicle_type": t, "threshold": limit} for t, limit in LIMITS.items()]
        trips = list({row["trip_id"]: row for row in self.fact_trip_summary}.values())
        named = {"limits": limits, "idling": self.excessive_idling_events, "trip_measures": trips}
        for name in ("clean", "metrics", "dim_vehicle", "clean_trips", "fact_anomaly_events", "fact_trip_summary", "fact_daily_vehicle_summary"):
            named[name] = getattr(self, name)
        return {name: pa.Table.from_pylist(rows) for name, rows in named.items()}
