"""Queries with no SQL statement, checked by brute force, accuracy bounds or round trips."""

from __future__ import annotations

import math
import os
from collections import Counter

import pandas as pd
import pytest

from fleetline import jobs
from fleetline.plans.publish import read_csv_export
from fleetline.schemas import CLEAN_COLUMNS, RAW_TELEMETRY_SCHEMA
from frames import duckdb_rows, unmatched
from reference import Fleet


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.01")


def _raw(sample):
    return pd.read_parquet(os.path.join(sample, "telemetry_events.parquet"))


def _within_rank(values, got, q):
    """``got`` sits at a rank within 1% of n (at least 1) of ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_speed_percentiles_within_rank_bound(spark, sample):
    got = {r.vehicle_type: r for r in jobs.approx_speed_percentiles_by_type(spark, sample).collect()}
    clean = pd.DataFrame(Fleet(sample).clean, columns=CLEAN_COLUMNS)
    veh = pd.read_parquet(os.path.join(sample, "vehicles.parquet"))
    types = veh.dropna(subset=["vehicle_id", "vehicle_type"])[["vehicle_id", "vehicle_type"]].drop_duplicates()
    moving = clean[clean.speed_kmph > 0].merge(types, on="vehicle_id")
    assert set(got) == set(moving.vehicle_type)
    for t, grp in moving.groupby("vehicle_type"):
        r = got[t]
        assert r.pings == len(grp)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(grp.speed_kmph.tolist(), v, q), (t, q, v)


def test_active_vehicles_within_five_percent(spark, sample):
    got = {r.date_id: r for r in jobs.approx_active_vehicles_daily(spark, sample).collect()}
    clean = pd.DataFrame(Fleet(sample).clean, columns=CLEAN_COLUMNS)
    clean["date_id"] = pd.to_datetime(clean.event_timestamp).dt.strftime("%Y%m%d").astype(int)
    assert set(got) == set(clean.date_id)
    for d, grp in clean.groupby("date_id"):
        r = got[d]
        assert r.pings == len(grp)
        for est, exact in ((r.approx_vehicles, grp.vehicle_id.nunique()), (r.approx_drivers, grp.driver_id.dropna().nunique())):
            allowed = 1 if exact < 20 else 0.05 * exact
            assert abs(est - exact) <= allowed


def test_ingestion_lag_quantiles_within_rank_bound(spark, sample):
    got = {r.date_id: r for r in jobs.ingestion_lag_quantiles(spark, sample).collect()}
    raw = _raw(sample).dropna(subset=["event_timestamp"])
    raw["lag"] = (raw.ingested_at - raw.event_timestamp).dt.total_seconds()
    raw["date_id"] = raw.event_timestamp.dt.strftime("%Y%m%d").astype(int)
    for d, grp in raw.groupby("date_id"):
        r = got[d]
        assert r.pings == len(grp)
        assert abs(r.max_lag_secs - grp.lag.max()) < 1e-6
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lags = [round(x, 6) for x in grp.lag]
            assert _within_rank(lags, round(v, 6), q), (d, q)


def test_master_key_repeats_brute_force(spark, sample):
    got = {(r.source, r.key_value): (r.row_count, r.distinct_rows, r.conflicting)
           for r in jobs.master_key_repeats(spark, sample).collect()}
    want = {}
    for source, key in (("vehicles", "vehicle_id"), ("drivers", "driver_id"),
                        ("customers", "customer_id"), ("trips", "trip_id")):
        df = pd.read_parquet(os.path.join(sample, f"{source}.parquet"))
        for k, grp in df[df[key].notna()].groupby(key):
            if len(grp) >= 2:
                distinct = len({tuple("\0null" if pd.isna(v) else v for v in row) for row in grp.itertuples(index=False)})
                want[(source, k)] = (len(grp), distinct, distinct > 1)
    assert got == want


def test_quarantine_plus_clean_is_raw(spark, sample):
    q = jobs.telemetry_quarantine(spark, sample)
    cols = RAW_TELEMETRY_SCHEMA.names
    quarantined = [tuple(r[c] for c in cols) for r in q.collect()]
    reasons = [tuple(r.reasons) for r in q.collect()]
    assert all(reasons)
    clean = [tuple(r) for r in jobs.clean_telemetry(spark, sample).collect()]
    raw = [tuple(r) for r in spark.read.parquet(os.path.join(sample, "telemetry_events.parquet")).collect()]
    beside = spark.read.parquet(q.inputFiles()[0].rsplit("/", 2)[0] + "/clean_telemetry")
    assert Counter(map(tuple, beside.collect())) == Counter(clean)
    # Raw rows minus the quarantine leaves exactly one row per clean row.
    left = Counter(raw) - Counter(quarantined)
    assert sum(left.values()) == len(clean)
    assert Counter(r[:12] for r in left.elements()) == Counter(clean)


def test_audit_log_agrees_with_counts(spark, sample):
    log = jobs.data_quality_log(spark, sample).collect()
    rejects = jobs.telemetry_reject_counts(spark, sample).collect()[0]
    masters = {r.source: r for r in jobs.master_reject_counts(spark, sample).collect()}
    assert len(log) == 13 and len({r.processed_at for r in log}) == 1
    assert [(r.source_file, r.stage) for r in log[:5]] == [
        ("telemetry_events.parquet", "EXTRACT"), ("vehicles.csv", "EXTRACT"), ("drivers.csv", "EXTRACT"),
        ("customers.csv", "EXTRACT"), ("trips.csv", "EXTRACT")]
    assert [r.rejected_records for r in log[5:9]] == [
        rejects.null_field_records, rejects.negative_speed_records, rejects.orphan_records,
        rejects.reported_duplicates]
    for r, name in zip(log[9:], ("vehicles", "drivers", "customers", "trips")):
        assert (r.stage, r.total_records, r.rejected_records) == ("CLEAN", masters[name].raw_records,
                                                                   masters[name].rejected_records)
        assert r.rejection_reason == ("null key fields" if masters[name].rejected_records else "")


def test_row_counts_agree_with_queries(spark, sample):
    counts = {r.table_name: r.row_count for r in jobs.table_row_counts(spark, sample).collect()}
    for name in ("clean_telemetry", "dim_vehicle", "dim_date", "fact_anomaly_events", "fact_trip_summary",
                 "fact_daily_vehicle_summary", "gps_jump_events", "excessive_idling_events"):
        assert counts[name] == getattr(jobs, name)(spark, sample).count(), name
    assert counts["gps_jump_rows"] == counts["gps_jump_events"]
    assert counts["telemetry_events"] == len(_raw(sample))


def test_source_schema_check(spark, sample):
    rows = {(r.source, r.column_name): r.status for r in jobs.source_schema_check(spark, sample).collect()}
    assert rows[("telemetry_events", "ingested_at")] == "extra"
    assert {s for (src, _), s in rows.items() if (src, _) != ("telemetry_events", "ingested_at")} == {"ok"}


def test_csv_export_round_trips(spark, sample):
    summary = {r.table_name: r for r in jobs.bi_csv_export(spark, sample).collect()}
    from fleetline.plans.publish import default_output_root

    root = f"{default_output_root(spark)}/fleet_csv_export"
    for name in ("dim_driver", "dim_customer", "fact_trip_summary", "fact_anomaly_events"):
        want = getattr(jobs, name)(spark, sample)
        assert summary[name].header == ",".join(want.columns)
        back = read_csv_export(spark, f"{root}/{name}", want.schema)
        a, b = unmatched([tuple(r) for r in back.collect()], [tuple(r) for r in want.collect()], digits=9)
        assert not a and not b, name
        assert summary[name].data_rows == want.count()


def test_warehouse_publish_replaces(spark, sample):
    first = {r.table_name: r.row_count for r in jobs.warehouse_publish(spark, sample).collect()}
    second = {r.table_name: (r.row_count, r.column_names) for r in jobs.warehouse_publish(spark, sample).collect()}
    assert {k: v[0] for k, v in second.items()} == first
    assert second["dim_date"][1].startswith("date_id,full_date,year")


def test_hourly_speed_profile_matches_brute_force(spark, sample):
    got = {(r.vehicle_id, r.hour_of_day): r for r in jobs.vehicle_hourly_speed_profile(spark, sample).collect()}
    clean = pd.DataFrame(Fleet(sample).clean, columns=CLEAN_COLUMNS)
    clean = clean[clean.speed_kmph.notna()]
    clean["hour"] = pd.to_datetime(clean.event_timestamp).dt.hour
    groups = clean.groupby(["vehicle_id", "hour"])
    assert set(got) == set(groups.groups)
    for key, grp in groups:
        r = got[key]
        assert r.pings == len(grp)
        assert r.max_speed_kmph == grp.speed_kmph.max()
        assert abs(r.avg_speed_kmph - grp.speed_kmph.mean()) <= 0.0005 + 1e-9
        assert _within_rank(grp.speed_kmph.tolist(), r.p95_speed_kmph, 0.95), (key, r.p95_speed_kmph)
