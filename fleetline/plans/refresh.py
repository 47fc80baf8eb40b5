"""The full refresh of the fleet star schema.

Reads the five sources whole, cleans pings and masters, derives metrics and
anomalies, and replaces the eight published tables, their CSV export and the
clean and quarantined ping tables.  Shared intermediates are computed once
(see :mod:`fleetline.plans.staging`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.config import DEFAULT_CONFIG, FleetConfig
from fleetline.operators.facts import FACT_INPUTS
from fleetline.operators.motion import with_metrics_sliced
from fleetline.operators.quality import telemetry_quarantine
from fleetline.operators.sequence import SLICE
from fleetline.plans.model import FleetModel
from fleetline.plans.publish import export_csv, publish_warehouse


def write_quarantine(m: FleetModel, target: str) -> DataFrame:
    """Replace ``telemetry_quarantine`` in the folder ``target``; return it as written."""
    path = f"{target}/telemetry_quarantine"
    dropped = telemetry_quarantine(m.sources.telemetry, m.sources.vehicles, m.cfg, known=m.known_vehicle_ids)
    dropped.write.mode("overwrite").parquet(path)
    return m.spark.read.parquet(path)


def write_clean_and_quarantine(m: FleetModel, target: str) -> DataFrame:
    """Replace the clean pings and, beside them, those that cleaning dropped; return the latter."""
    m.clean_unstaged.write.mode("overwrite").parquet(f"{target}/clean_telemetry")
    return write_quarantine(m, target)


def refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    csv_dir: str | None = None,
    cfg: FleetConfig = DEFAULT_CONFIG,
    processed_at: str | None = None,
) -> DataFrame:
    """Replace all published tables; return ``table_name, row_count`` read back."""
    m = FleetModel.from_dir(spark, source_dir, cfg, processed_at=processed_at)
    # The clean pings are published first, and everything else reads that copy.
    m.clean_unstaged.write.mode("overwrite").parquet(f"{warehouse_dir}/clean_telemetry")
    m.clean_telemetry = spark.read.parquet(f"{warehouse_dir}/clean_telemetry")
    metrics = with_metrics_sliced(m.clean_telemetry, cfg).select(*FACT_INPUTS, SLICE)
    m.metrics_sliced = m.stager.stage(metrics, "telemetry_with_metrics")
    tables = m.published()
    summary = publish_warehouse(spark, tables, warehouse_dir)
    write_quarantine(m, warehouse_dir)
    if csv_dir:
        published = {
            name: spark.read.parquet(f"{warehouse_dir}/{name}") for name in tables
        }
        export_csv(spark, published, csv_dir).collect()
    m.release()
    return summary.select("table_name", "row_count")
