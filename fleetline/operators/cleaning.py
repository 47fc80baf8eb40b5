"""Validation and deduplication of raw pings, and the rows it rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.config import DEFAULT_CONFIG, FleetConfig
from fleetline.operators.joins import bounded_broadcast
from fleetline.schemas import CLEAN_COLUMNS


def has_required_fields() -> Column:
    """Vehicle, event time and both coordinates are present."""
    return (
        F.col("vehicle_id").isNotNull()
        & F.col("event_timestamp").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )


def has_valid_speed() -> Column:
    """Reported speed is non-negative; a null speed is not valid."""
    return F.coalesce(F.col("speed_kmph") >= 0, F.lit(False))


def registry_ids(vehicles: DataFrame) -> DataFrame:
    """Non-null vehicle ids of the raw registry, one column ``vehicle_id``."""
    return vehicles.select("vehicle_id").where(F.col("vehicle_id").isNotNull())


def valid_pings(
    raw: DataFrame, vehicles: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG, ids: DataFrame | None = None
) -> DataFrame:
    """Raw rows passing every check, before deduplication.

    The null and speed checks are pushed into the Parquet scan; registration
    is a semi join on the exact id, so registry repeats never multiply pings.
    ``ids`` may carry registry ids already prepared for the join.
    """
    if ids is None:
        ids = bounded_broadcast(registry_ids(vehicles), cfg.broadcast_row_limit)
    return raw.where(has_required_fields() & has_valid_speed()).join(
        ids, "vehicle_id", "left_semi"
    )


def keep_earliest_per_event(valid: DataFrame) -> DataFrame:
    """One row per ``event_id``: the earliest event time, then the smallest row.

    Expressed as ``min`` of a struct ordered (event_timestamp, then the other
    columns in output order, nulls first), which is a decomposable aggregate:
    map-side partial aggregation collapses repeats before the shuffle, so even
    a group holding a large share of all rows (such as the null event ids,
    which form one group) costs one row per map task to move.
    """
    order = ["event_timestamp"] + [c for c in CLEAN_COLUMNS if c != "event_timestamp"]
    best = valid.groupBy("event_id").agg(
        F.min(F.struct(*[F.col(c) for c in order])).alias("_best")
    )
    return best.select([F.col("_best." + c).alias(c) for c in CLEAN_COLUMNS])


def clean_telemetry(
    raw: DataFrame, vehicles: DataFrame, cfg: FleetConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Validated, deduplicated pings with the twelve telemetry columns.

    Validation comes before deduplication, so a later valid copy of an event
    beats an earlier invalid one.
    """
    return keep_earliest_per_event(valid_pings(raw, vehicles, cfg))
