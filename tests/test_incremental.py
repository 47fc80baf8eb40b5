"""Incremental upkeep: replaced pings, stops, later arrivals and empty results.

The pings are made up; each case compares with the batch result over all rows.
"""

from __future__ import annotations

import pytest

from builders import model, ping, sources, ts, vehicle
from fleetline import jobs
from fleetline.operators.motion import telemetry_with_metrics, written_metrics
from fleetline.plans import incremental
from fleetline.plans.incremental import IncrementalFleet
from fleetline.streaming import FleetStream, start_fleet_stream

VEHICLES = [vehicle("A"), vehicle("B"), vehicle("C")]


def first():
    """B speeds once, alone on its day and its trip."""
    return [
        ping("E1", "A", "2025-01-26 10:00:00", speed=10.0),
        ping("E2", "A", "2025-01-26 10:01:00", speed=20.0, lat=12.001),
        ping("E3", "B", "2025-01-27 10:00:00", speed=90.0, trip_id="T2"),
    ]


def second():
    """An earlier copy moves B's only ping to A and corrects its speed."""
    return [
        ping("E3", "A", "2025-01-26 10:02:00", speed=30.0, trip_id="T1", ingested="2025-01-28 00:00:00"),
        ping("E4", "C", "2025-01-28 00:00:00", speed=5.0, trip_id="T3"),
    ]


def fleet(spark, root):
    s = sources(spark, first(), vehicles=VEHICLES)
    return IncrementalFleet(spark, str(root), s.vehicles, s.drivers, s.customers, s.trips)


def rows(df):
    return sorted(map(str, (row.asDict() for row in df.collect())))


def same_as_batch(spark, inc, pings):
    m = model(spark, pings, vehicles=VEHICLES)
    assert rows(inc.clean()) == rows(m.clean_telemetry)
    assert rows(inc.daily()) == rows(m.fact_daily_vehicle_summary)
    assert rows(inc.trip_fact()) == rows(m.fact_trip_summary)
    assert rows(inc.fact_anomaly_events()) == rows(m.fact_anomaly_events)


def test_replaced_ping_withdraws_its_alert_day_and_trip(spark, tmp_path):
    inc = fleet(spark, tmp_path)
    inc.apply_batch(0, sources(spark, first()).telemetry)
    assert [r.vehicle_id for r in FleetStream(inc).overspeed_alerts().collect()] == ["B"]
    inc.apply_batch(1, sources(spark, second()).telemetry)
    assert FleetStream(inc).overspeed_alerts().count() == 0
    same_as_batch(spark, inc, first() + second())


@pytest.mark.parametrize("step", ["merge_clean", "upsert_facts", "_commit"])
def test_stop_before_the_commit_changes_nothing(spark, tmp_path, monkeypatch, step):
    inc = fleet(spark, tmp_path)
    inc.apply_batch(0, sources(spark, first()).telemetry)
    before = rows(inc.daily())
    whole = getattr(IncrementalFleet, step)

    def stop(self, *args):
        if step != "_commit":
            whole(self, *args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(IncrementalFleet, step, stop)
        with pytest.raises(RuntimeError):
            inc.apply_batch(1, sources(spark, second()).telemetry)
    assert rows(inc.daily()) == before
    for _ in range(2):
        inc.apply_batch(1, sources(spark, second()).telemetry)
    same_as_batch(spark, inc, first() + second())


def test_pings_that_land_between_runs_are_merged(spark, tmp_path):
    inc = fleet(spark, tmp_path)
    early = sources(spark, first()).telemetry
    inc.run(early, [ts("2025-01-26 10:00:30"), ts("2025-01-27 10:00:00")])
    both = sources(spark, first() + second()).telemetry
    inc.run(both, [ts("2025-01-28 00:00:00")])
    same_as_batch(spark, inc, first() + second())
    assert inc.committed().count() == 3


def test_streams_with_new_checkpoints_lose_and_repeat_nothing(spark, tmp_path):
    inc = fleet(spark, tmp_path / "tables")
    inc.run(sources(spark, first()).telemetry, [ts("2025-01-26 10:00:30"), ts("2025-01-27 10:00:00")], facts=False)
    for i, pings in enumerate((first(), second())):
        sources(spark, pings).telemetry.coalesce(1).write.parquet(f"{tmp_path}/landing-{i}/file")
        for _ in range(2):
            start_fleet_stream(spark, f"{tmp_path}/landing-{i}/*", inc, f"{tmp_path}/checkpoint-{i}", facts=False).awaitTermination()
    assert rows(inc.clean()) == rows(model(spark, first() + second(), vehicles=VEHICLES).clean_telemetry)
    assert inc.committed().groupBy("source").count().count() == 3 and inc.committed().count() == 4


def test_merge_resumes_from_its_state(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    once = rows(jobs.clean_telemetry_incremental_merge(spark, folder, str(tmp_path)))
    log = spark.read.parquet(f"{tmp_path}/commits").count()
    assert rows(jobs.clean_telemetry_incremental_merge(spark, folder, str(tmp_path))) == once == rows(jobs.clean_telemetry(spark, folder))
    assert spark.read.parquet(f"{tmp_path}/commits").count() == log


def test_fleet_without_anomalies_or_pings_has_empty_tables(spark, tmp_path):
    inc = fleet(spark, tmp_path)
    live = FleetStream(inc)
    assert live.overspeed_alerts().count() == live.daily_vehicle_summary().count() == 0
    inc.apply_batch(0, sources(spark, first()[:2]).telemetry)
    assert live.gps_jump_alerts().count() == live.idle_episodes().count() == 0
    assert live.fact_anomaly_events().count() == 0 and live.trip_summary().count() == 1


def test_late_pings_make_only_their_days_and_trips_due(spark, tmp_path):
    """A late ping lengthens an idle episode that began the day before, which then counts there."""
    inc = fleet(spark, tmp_path)
    early = [ping(f"A{d}", "A", f"2025-01-{d} 12:00:00", speed=20.0, trip_id=f"T{d}", lat=12 + d / 100) for d in range(10, 20)]
    early += [ping(f"I{m}", "B", f"2025-01-14 23:{m}:00", trip_id=None) for m in (50, 54, 58)]
    late = [ping("L1", "A", "2025-01-12 13:00:00", speed=30.0, trip_id="T12")]
    late += [ping(f"J{m}", "B", f"2025-01-15 00:0{m}:00", trip_id=None) for m in (2, 6)]
    inc.apply_batch(0, sources(spark, early).telemetry)
    assert inc.anomaly_records().count() == 0
    inc.apply_batch(1, sources(spark, late).telemetry)
    due = spark.read.parquet(f"{inc._last_commit().folder}/due_days").where("due")
    assert sorted((r.vehicle_id, r.date_id) for r in due.collect()) == [("A", 20250112), ("A", 20250113), ("B", 20250115)]
    assert inc.daily().where("vehicle_id = 'B' and date_id = 20250114").first().anomaly_count == 1
    same_as_batch(spark, inc, early + late)


def test_trip_is_put_together_from_stored_days(spark, tmp_path):
    """The late ping adds a third day to a trip; the first two days are not measured again, but still count."""
    early = [ping(f"A{d}{h}", "A", f"2025-01-{d} {h}:00:00", speed=h / 2, lat=12 + h / 100) for d in (10, 11) for h in (10, 11, 12)]
    early += [ping("S1", "A", "2025-01-11 12:05:00", speed=0.0, lat=12.12), ping("N1", "A", "2025-01-11 13:00:00", speed=7.0, trip_id=None)]
    late = [ping("L1", "A", "2025-01-13 09:00:00", speed=31.0, lat=12.5)]
    inc = fleet(spark, tmp_path)
    for batch_id, pings in enumerate((early, late)):
        inc.apply_batch(batch_id, sources(spark, pings).telemetry)
    due = spark.read.parquet(f"{inc._last_commit().folder}/due_days").where("due")
    assert [(r.vehicle_id, r.date_id) for r in due.collect()] == [("A", 20250113)]
    assert inc.trip_fact().count() == 1 and inc.daily().count() == 3
    same_as_batch(spark, inc, early + late)


def test_due_pings_are_read_in_one_pass(spark, tmp_path, monkeypatch):
    """The new day is measured from the day before, whose last three pings were sent at the same time."""
    plans = []

    def noted(pings, *args):
        plans.append(pings._jdf.queryExecution().optimizedPlan().toString())
        return written_metrics(pings, *args)

    monkeypatch.setattr(incremental, "written_metrics", noted)
    last = [ping(f"E{i}", "A", "2025-01-26 23:59:00", lat=12 + i / 100, speed=9.0) for i in (1, 3, 2)]
    early = [ping("E0", "A", "2025-01-26 10:00:00", speed=9.0), *last]
    late = [ping("E4", "A", "2025-01-27 00:09:00", lat=12.04, speed=9.0, trip_id="T2")]
    inc = fleet(spark, tmp_path)
    for batch_id, pings in enumerate((early, late)):
        inc.apply_batch(batch_id, sources(spark, pings).telemetry)
    assert all(plan.count("Relation [") == 2 and "Aggregate" not in plan for plan in plans)  # pings and due days
    same_as_batch(spark, inc, early + late)


def test_idling_past_midnight_is_joined_over_batches(spark, tmp_path):
    """The second batch changes only the second day; the episode began on the first."""
    idle = [ping(f"N{i}", "A", f"2025-01-26 23:{40 + 4 * i}:00", speed=0.0) for i in range(5)]
    later = [
        ping(f"M{i}", "A", f"2025-01-27 00:0{4 * i}:00", speed=0.0, ingested="2025-01-28 00:00:00") for i in range(3)
    ]
    inc = fleet(spark, tmp_path)
    for batch_id, pings in enumerate((idle, later)):
        inc.apply_batch(batch_id, sources(spark, pings).telemetry)
    assert [r.duration_secs for r in FleetStream(inc).idle_episodes().collect()] == [28 * 60]


def test_written_metrics_equal_the_lazy_ones(spark):
    """Slices of one, two and three pings; pings are sorted once, so no second pass looks up the last of each slice."""
    times = ["08:10", "09:00", "09:30", "11:00", "11:20", "11:40"]
    pings = [ping(f"E{i}", "A", f"2025-01-26 {t}:00", lat=12 + i / 100) for i, t in enumerate(times)]
    clean = model(spark, pings, vehicles=VEHICLES).clean_telemetry
    columns = ["event_id", "time_to_prev_secs", "calc_speed_kmph", "dist_to_prev_km"]
    kept = []

    def keep(df, name):
        kept.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df.localCheckpoint()

    assert rows(written_metrics(clean, [*columns, "vehicle_id", "event_timestamp", "latitude", "longitude"], keep).select(columns)) == rows(
        telemetry_with_metrics(clean).select(columns)
    )
    assert "Join" not in kept[0] and "Aggregate" not in kept[0]
