"""All tables of one fleet run, built lazily from the five sources.

``FleetModel`` wires the operators together once, so every query and the
full refresh share the same lineage.  Outputs stay lazy; the tables that
many outputs read (clean pings, metrics, idle episodes, stacked anomalies)
are computed once when first needed and kept by the model's
:class:`~fleetline.plans.staging.Stager`.  Call :meth:`FleetModel.release`
after writing the outputs to drop those shared copies.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetline.config import DEFAULT_CONFIG, FleetConfig
from fleetline.operators import anomalies as an
from fleetline.operators import cleaning, dimensions, facts, motion, quality
from fleetline.operators.sequence import SLICE
from fleetline.plans.staging import Stager
from fleetline.sources.tables import FleetSources, load_sources

PUBLISHED_TABLES = (
    "dim_vehicle",
    "dim_driver",
    "dim_customer",
    "dim_date",
    "fact_trip_summary",
    "fact_daily_vehicle_summary",
    "fact_anomaly_events",
    "data_quality_log",
)


class FleetModel:
    """Lazily built tables of one run over ``sources``."""

    def __init__(
        self,
        spark: SparkSession,
        sources: FleetSources,
        cfg: FleetConfig = DEFAULT_CONFIG,
        processed_at: str | None = None,
        stage_shared: bool = True,
        clean: DataFrame | None = None,
    ):
        """``clean`` supplies already-clean pings, as incremental jobs do."""
        if clean is not None:
            self.__dict__["clean_telemetry"] = clean
        self.spark = spark
        self.sources = sources
        self.cfg = cfg
        self.processed_at = processed_at or datetime.now().isoformat()
        self.stager = Stager(spark, enabled=stage_shared)

    @classmethod
    def from_dir(
        cls, spark: SparkSession, source_dir: str, cfg: FleetConfig = DEFAULT_CONFIG, **kw
    ) -> "FleetModel":
        return cls(spark, load_sources(spark, source_dir), cfg, **kw)

    # -- cleaning -----------------------------------------------------------
    @cached_property
    def registry(self) -> DataFrame:
        """Registry ids for the semi join, broadcast when provably small (decided once)."""
        from fleetline.operators.joins import bounded_broadcast

        return bounded_broadcast(cleaning.registry_ids(self.sources.vehicles), self.cfg.broadcast_row_limit)

    @cached_property
    def known_vehicle_ids(self) -> DataFrame:
        """Distinct registry ids flagged known, for audit counts (decided once)."""
        return quality.known_vehicle_ids(self.sources.vehicles, self.cfg)

    @cached_property
    def valid_pings(self) -> DataFrame:
        return cleaning.valid_pings(self.sources.telemetry, self.sources.vehicles, self.cfg, ids=self.registry)

    @cached_property
    def clean_unstaged(self) -> DataFrame:
        """Clean pings for a single reader, which needs no written copy."""
        return cleaning.keep_earliest_per_event(self.valid_pings)

    @cached_property
    def clean_telemetry(self) -> DataFrame:
        """Clean pings, computed once per run (see :mod:`fleetline.plans.staging`)."""
        return self.stager.stage(self.clean_unstaged, "clean_telemetry")

    @cached_property
    def dim_vehicle(self) -> DataFrame:
        return dimensions.dim_vehicle(self.sources.vehicles)

    @cached_property
    def dim_driver(self) -> DataFrame:
        return dimensions.dim_driver(self.sources.drivers)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.sources.customers)

    @cached_property
    def clean_trips(self) -> DataFrame:
        return dimensions.clean_trips(self.sources.trips)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.clean_telemetry)

    # -- motion -------------------------------------------------------------
    @cached_property
    def metrics_sliced(self) -> DataFrame:
        """Metrics with their time slice, computed once per run."""
        return self.stager.stage(
            motion.with_metrics_sliced(self.clean_telemetry, self.cfg), "telemetry_with_metrics"
        )

    @cached_property
    def telemetry_with_metrics(self) -> DataFrame:
        return self.metrics_sliced.drop(motion.PREV_STOP_TRIP, SLICE)

    # -- anomalies ----------------------------------------------------------
    @cached_property
    def speed_limits(self) -> DataFrame:
        return an.speed_limits(self.spark, self.cfg)

    @cached_property
    def vehicle_speed_limits(self) -> DataFrame:
        return an.vehicle_speed_limits(self.dim_vehicle, self.speed_limits, self.cfg)

    @cached_property
    def overspeeding_events(self) -> DataFrame:
        from fleetline.operators.joins import bounded_broadcast

        limits = bounded_broadcast(self.vehicle_speed_limits, self.cfg.broadcast_row_limit)
        return an.overspeeding_events(self.telemetry_with_metrics, limits, self.cfg, checked=True)

    @cached_property
    def gps_jump_events(self) -> DataFrame:
        return an.gps_jump_events(self.telemetry_with_metrics, self.cfg)

    @cached_property
    def idle_detail(self) -> DataFrame:
        """Idle episodes with their first ping's attributes, computed once per run."""
        return self.stager.stage(an.idle_episodes_detail(self.metrics_sliced, self.cfg), "idle_episodes")

    @cached_property
    def idle_episodes(self) -> DataFrame:
        return an.idle_episodes_from_detail(self.idle_detail, self.cfg)

    @cached_property
    def excessive_idling_events(self) -> DataFrame:
        return an.excessive_idling_from_detail(
            self.spark, self.idle_detail, self.cfg, lambda df: self.stager.stage(df, "idle_numbering")
        )

    @cached_property
    def anomalies(self) -> DataFrame:
        """The three detectors stacked, before numbering; computed once per run."""
        return self.stager.stage(
            an.all_anomalies(
                self.overspeeding_events, self.gps_jump_events, self.excessive_idling_events
            ),
            "anomalies",
        )

    @cached_property
    def fact_anomaly_events(self) -> DataFrame:
        return an.fact_anomaly_events(
            self.spark, self.anomalies, self.cfg, lambda df: self.stager.stage(df, "anomaly_numbering")
        )

    # -- facts --------------------------------------------------------------
    @cached_property
    def trip_stats(self) -> DataFrame:
        return facts.trip_motion_stats(self.telemetry_with_metrics)

    @cached_property
    def fact_trip_summary(self) -> DataFrame:
        return facts.fact_trip_summary(self.trip_stats, self.clean_trips)

    @cached_property
    def daily_stats(self) -> DataFrame:
        return facts.daily_motion_stats(self.telemetry_with_metrics)

    @cached_property
    def fact_daily_vehicle_summary(self) -> DataFrame:
        return facts.fact_daily_vehicle_summary(self.daily_stats, self.anomalies)

    # -- quality ------------------------------------------------------------
    @cached_property
    def telemetry_reject_counts(self) -> DataFrame:
        return quality.telemetry_reject_counts(
            self.sources.telemetry, self.sources.vehicles, self.clean_telemetry, self.cfg,
            known=self.known_vehicle_ids,
        )

    @cached_property
    def master_reject_counts(self) -> DataFrame:
        s = self.sources
        return quality.master_reject_counts(
            {"vehicles": s.vehicles, "drivers": s.drivers, "customers": s.customers, "trips": s.trips}
        )

    @cached_property
    def data_quality_log(self) -> DataFrame:
        return quality.data_quality_log(
            self.telemetry_reject_counts, self.master_reject_counts, self.processed_at
        )

    # -- whole run ----------------------------------------------------------
    def published(self) -> dict[str, DataFrame]:
        """The eight published tables, by name."""
        return {name: getattr(self, name) for name in PUBLISHED_TABLES}

    def release(self) -> None:
        """Drop the shared tables once the outputs that read them are written."""
        self.stager.release()

ROW_COUNT_TABLES = (
    ("telemetry_events", lambda m: m.sources.telemetry),
    ("vehicles", lambda m: m.sources.vehicles),
    ("drivers", lambda m: m.sources.drivers),
    ("customers", lambda m: m.sources.customers),
    ("trips", lambda m: m.sources.trips),
    ("clean_telemetry", lambda m: m.clean_telemetry),
    ("dim_vehicle", lambda m: m.dim_vehicle),
    ("dim_driver", lambda m: m.dim_driver),
    ("dim_customer", lambda m: m.dim_customer),
    ("clean_trips", lambda m: m.clean_trips),
    ("dim_date", lambda m: m.dim_date),
    ("telemetry_with_metrics", lambda m: m.telemetry_with_metrics),
    ("overspeeding_events", lambda m: m.overspeeding_events),
    ("gps_jump_events", lambda m: m.gps_jump_events),
    ("excessive_idling_events", lambda m: m.excessive_idling_events),
    ("fact_anomaly_events", lambda m: m.anomalies),
    ("fact_trip_summary", lambda m: m.fact_trip_summary),
    ("fact_daily_vehicle_summary", lambda m: m.fact_daily_vehicle_summary),
    ("gps_jump_rows", lambda m: m.gps_jump_events),
)


def table_row_counts(m: FleetModel) -> DataFrame:
    """Row counts of every source, intermediate and output table of one run.

    The numbered anomaly fact has exactly the rows of the stacked detectors,
    so it is counted before numbering.  Each count is a one-row aggregate;
    shared inputs are the staged tables, so each is computed once.
    """
    from pyspark.sql import functions as F

    out = None
    for name, get in ROW_COUNT_TABLES:
        row = get(m).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = row if out is None else out.unionByName(row)
    return out
