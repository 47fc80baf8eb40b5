"""Physical-plan properties: pushed filters, no Python UDFs, no extra shuffles."""

from __future__ import annotations

import contextlib
import io
import os

from fleetline.operators import anomalies, cleaning, motion, quality
from fleetline.plans.model import FleetModel
from fleetline.sources.tables import load_sources

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_cleaning_filters_reach_the_scan(spark, data_root):
    s = load_sources(spark, os.path.join(data_root, "sf0.01"))
    plan = plan_text(cleaning.valid_pings(s.telemetry, s.vehicles))
    for f in ("IsNotNull(vehicle_id)", "IsNotNull(event_timestamp)", "IsNotNull(latitude)", "IsNotNull(longitude)"):
        assert f in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_core_plans_have_no_python(spark, data_root):
    m = FleetModel.from_dir(spark, os.path.join(data_root, "sf0.001"), stage_shared=False)
    for name in ("clean_telemetry", "telemetry_with_metrics", "fact_anomaly_events",
                 "fact_trip_summary", "fact_daily_vehicle_summary", "data_quality_log"):
        plan = plan_text(getattr(m, name))
        assert not any(node in plan for node in PYTHON_NODES), name
    m.release()


def test_metrics_join_reuses_the_window_partitioning(spark, data_root):
    s = load_sources(spark, os.path.join(data_root, "sf0.01"))
    clean = spark.read.parquet(os.path.join(data_root, "sf0.01", "telemetry_events.parquet")).select(
        *[c for c in s.telemetry.columns if c != "ingested_at"]
    )
    plan = plan_text(motion.with_metrics_sliced(clean))
    # One shuffle of the pings on (vehicle_id, _slice); the per-slice summary
    # is shuffled on its own, and the join back adds no shuffle of the pings.
    assert plan.count("hashpartitioning(vehicle_id") <= 3


def test_reject_counts_scan_the_telemetry_once(spark, data_root):
    s = load_sources(spark, os.path.join(data_root, "sf0.01"))
    clean = spark.range(5)
    plan = plan_text(quality.telemetry_reject_counts(s.telemetry, s.vehicles, clean))
    locations = [line for line in plan.splitlines() if line.startswith("Location") and "telemetry_events" in line]
    assert len(locations) == 1


def test_idle_episodes_shuffle_the_pings_once(spark, data_root):
    s = load_sources(spark, os.path.join(data_root, "sf0.01"))
    plan = plan_text(anomalies.idle_episodes_detail(s.telemetry))
    locations = [line for line in plan.splitlines() if line.startswith("Location") and "telemetry_events" in line]
    assert len(locations) == 1
    # The pings by vehicle and slice, then the runs by vehicle.
    assert plan.count("Arguments: hashpartitioning(") == 2


def test_shared_tables_are_gone_after_release(spark, data_root):
    m = FleetModel.from_dir(spark, os.path.join(data_root, "sf0.001"))
    assert m.clean_telemetry.count() > 0
    folder = spark._jvm.org.apache.hadoop.fs.Path(m.stager.run_dir)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    assert files.exists(folder)
    m.release()
    assert not files.exists(folder)
