"""The full refresh: what it publishes, and that a second run replaces the first."""

from __future__ import annotations

import csv
import os

from frames import unmatched

from fleetline.plans.model import FleetModel
from fleetline.plans.refresh import refresh
from fleetline.plans.staging import Stager

PROCESSED_AT = "2025-07-07 00:00:00"


def test_second_refresh_replaces_every_table(spark, data_root, tmp_path):
    """All eight tables, in both forms, hold the second source's rows and none of the first's."""
    warehouse, exported = str(tmp_path / "warehouse"), str(tmp_path / "csv")
    source = os.path.join(data_root, "sf0.001")
    refresh(spark, os.path.join(data_root, "sf0.01"), warehouse, exported, processed_at=PROCESSED_AT)
    counts = {r.table_name: r.row_count for r in refresh(spark, source, warehouse, exported, processed_at=PROCESSED_AT).collect()}

    model = FleetModel.from_dir(spark, source, processed_at=PROCESSED_AT)
    expected = {name: table.collect() for name, table in model.published().items()}
    model.release()
    assert len(expected) == 8
    assert counts == {name: len(rows) for name, rows in expected.items()}
    for name, rows in expected.items():
        published = spark.read.parquet(f"{warehouse}/{name}")
        assert unmatched(published.collect(), rows) == ([], []), name
        lines = []
        for part in (tmp_path / "csv" / name).glob("*.csv"):
            with part.open(newline="") as file:
                header, *found = csv.reader(file)
            assert header == published.columns
            lines += found
        assert len(lines) == len(rows), name
    clean, quarantined = (spark.read.parquet(f"{warehouse}/{name}") for name in ("clean_telemetry", "telemetry_quarantine"))
    assert clean.count() + quarantined.count() == spark.read.parquet(f"{source}/telemetry_events.parquet").count()


def test_clean_pings_are_written_once(spark, data_root, tmp_path, monkeypatch):
    """The published copy serves the other tables, so none is staged beside it."""
    staged, stage = [], Stager.stage
    monkeypatch.setattr(Stager, "stage", lambda self, df, name: staged.append(name) or stage(self, df, name))
    refresh(spark, os.path.join(data_root, "sf0.001"), str(tmp_path))
    assert "telemetry_with_metrics" in staged and "clean_telemetry" not in staged
