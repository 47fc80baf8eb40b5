"""Readers of the five fleet sources and their schema check."""

from fleetline.sources.tables import (
    FleetSources,
    load_sources,
    read_master,
    read_telemetry,
    source_path,
)
from fleetline.sources.schema_check import source_schema_check

__all__ = [
    "FleetSources",
    "load_sources",
    "read_master",
    "read_telemetry",
    "source_path",
    "source_schema_check",
]
