"""Entry points: one function per fleet query, each taking (spark, source_dir).

``source_dir`` is a folder holding ``telemetry_events`` and the four masters
(``vehicles``, ``drivers``, ``customers``, ``trips``) as Parquet or CSV.  Each
function returns a DataFrame.  Tables that several steps share, such as the
clean pings, are written when the function is called; the rest runs when the
result is written or collected.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.config import DEFAULT_CONFIG, FleetConfig
from fleetline.operators import (
    blackouts,
    bookings,
    dimensions,
    forecast,
    lanes,
    links,
    monitoring,
    parking,
    quality,
    reports,
    restatements,
    sessions,
    sketches,
    trips,
)
from fleetline.plans.model import FleetModel
from fleetline.sources.schema_check import source_schema_check as _schema_check


def model(spark: SparkSession, source_dir: str, cfg: FleetConfig = DEFAULT_CONFIG) -> FleetModel:
    """The tables of one run over ``source_dir``."""
    return FleetModel.from_dir(spark, source_dir, cfg)


# -- cleaning and dimensions ----------------------------------------------------


def clean_telemetry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated, deduplicated pings: the base of every later measure."""
    return model(spark, source_dir).clean_unstaged


def dim_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle dimension: registry rows with an id and a type."""
    return model(spark, source_dir).dim_vehicle


def dim_driver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver dimension: driver rows with an id."""
    return model(spark, source_dir).dim_driver


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: customer rows with an id."""
    return model(spark, source_dir).dim_customer


def clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip plans usable for the trip fact: a trip id and a vehicle id."""
    return model(spark, source_dir).clean_trips


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension: each calendar date with a clean ping, with calendar parts."""
    return dimensions.dim_date(model(spark, source_dir).clean_unstaged)


# -- motion and anomalies -------------------------------------------------------


def telemetry_with_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean pings with previous ping, distance, gap and implied speed."""
    return model(spark, source_dir).telemetry_with_metrics


def vehicle_speed_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each registered vehicle row whose type has a speed limit, with the limit."""
    return model(spark, source_dir).vehicle_speed_limits


def overspeeding_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One overspeeding record per clean ping above its type's limit."""
    return model(spark, source_dir).overspeeding_events


def gps_jump_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One GPS-jump record per ping with an impossible implied speed."""
    return model(spark, source_dir).gps_jump_events


def idle_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """All idle episodes per vehicle, before the excessive-duration filter."""
    return model(spark, source_dir).idle_episodes


def excessive_idling_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per idle episode over the excessive duration, with severity."""
    return model(spark, source_dir).excessive_idling_events


def fact_anomaly_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """All anomaly records, numbered, with date key, hour and weekday."""
    return model(spark, source_dir).fact_anomaly_events


# -- facts ----------------------------------------------------------------------


def fact_trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Motion measures of each trip seen in clean telemetry, beside its plan."""
    return model(spark, source_dir).fact_trip_summary


def fact_daily_vehicle_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance, hours, speeds, trips and anomalies per vehicle and day."""
    return model(spark, source_dir).fact_daily_vehicle_summary


# -- quality --------------------------------------------------------------------


def telemetry_reject_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row summary of raw ping faults, validity and duplicates."""
    return model(spark, source_dir).telemetry_reject_counts


def master_reject_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw, kept and rejected rows of each master after key checks."""
    return model(spark, source_dir).master_reject_counts


def data_quality_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The thirteen-row audit log of extract and cleaning counts."""
    return model(spark, source_dir).data_quality_log


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source's columns and types against the declared schemas."""
    return _schema_check(spark, source_dir)


def telemetry_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw ping the cleaning drops, with all reasons that apply.

    Replaces the clean pings and, beside them, the quarantined ones in the
    shared output folder, and returns the latter as written.
    """
    from fleetline.plans.refresh import write_clean_and_quarantine

    return write_clean_and_quarantine(model(spark, source_dir), _output_dir(spark, "fleet_pings"))


def duplicate_event_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event ids delivered more than once among valid pings."""
    return quality.duplicate_event_report(model(spark, source_dir).valid_pings)


def master_key_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master keys listed more than once, exact repeats told from conflicts."""
    s = model(spark, source_dir).sources
    return quality.master_key_repeats(
        {
            "vehicles": (s.vehicles, "vehicle_id"),
            "drivers": (s.drivers, "driver_id"),
            "customers": (s.customers, "customer_id"),
            "trips": (s.trips, "trip_id"),
        }
    )


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of every source, intermediate and output table of one run."""
    from fleetline.plans.model import table_row_counts as _counts

    return _counts(model(spark, source_dir))


# -- reports --------------------------------------------------------------------


def vehicle_daily_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each vehicle travelled each calendar day, ignoring GPS glitches."""
    return reports.vehicle_daily_distance(model(spark, source_dir).telemetry_with_metrics)


def gps_jump_rate_by_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each vehicle's clean pings that are GPS jumps, to find faulty trackers."""
    m = model(spark, source_dir)
    return reports.gps_jump_rate_by_vehicle(m.telemetry_with_metrics, m.cfg)


def speed_histogram_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported speeds per vehicle type in 10 km/h bins."""
    m = model(spark, source_dir)
    return reports.speed_histogram_by_type(m.clean_telemetry, m.dim_vehicle, m.cfg)


def vehicle_type_overspeed_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of clean pings above the limit per limited vehicle type."""
    m = model(spark, source_dir)
    return reports.vehicle_type_overspeed_rate(m.clean_telemetry, m.dim_vehicle, m.speed_limits, m.cfg)


def customer_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and day: active vehicles, distance, hours and anomalies."""
    m = model(spark, source_dir)
    return reports.customer_daily_summary(m.fact_daily_vehicle_summary, m.dim_vehicle)


def customer_overspeed_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overspeeding records per thousand km driven, per customer."""
    m = model(spark, source_dir)
    return reports.customer_overspeed_rate(m.fact_daily_vehicle_summary, m.anomalies, m.dim_vehicle)


def driver_anomaly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per driver: anomaly counts by type and severity."""
    return reports.driver_anomaly_scorecard(model(spark, source_dir).anomalies)


def anomaly_hour_weekday_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anomaly counts by type, weekday and hour, for a heat map."""
    return reports.anomaly_hour_weekday_matrix(model(spark, source_dir).anomalies)


def anomaly_severity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily anomaly counts by type and severity with vehicles and duration."""
    return reports.anomaly_severity_daily(model(spark, source_dir).anomalies)


def top_overspeeding_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vehicles with the most overspeeding records on each day."""
    return reports.top_overspeeding_vehicles(model(spark, source_dir).anomalies)


def idle_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map cells where vehicles idle excessively."""
    return reports.idle_hotspots(model(spark, source_dir).excessive_idling_events)


def fleet_utilization_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fleet-wide daily totals and idle share."""
    return reports.fleet_utilization_daily(model(spark, source_dir).fact_daily_vehicle_summary)


def vehicle_weekly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vehicle and ISO week: days, distance, hours, trips and anomalies."""
    m = model(spark, source_dir)
    return reports.vehicle_weekly_summary(m.telemetry_with_metrics, m.anomalies)


def vehicle_cumulative_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running odometer per vehicle over its days with telemetry."""
    return reports.vehicle_cumulative_distance(model(spark, source_dir).fact_daily_vehicle_summary)


def vehicle_last_known_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest clean position and state of every vehicle."""
    return reports.vehicle_last_known_position(model(spark, source_dir).clean_telemetry)


def anomalies_per_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trip: anomaly counts by type and the time of the first anomaly."""
    return reports.anomalies_per_trip(model(spark, source_dir).anomalies)


def vehicle_hourly_speed_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vehicle and hour of day: pings, mean, maximum and 95th percentile speed."""
    return reports.vehicle_hourly_speed_profile(model(spark, source_dir).clean_telemetry)


def customer_weekly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and ISO week: active vehicles, days, distance, hours, trips, anomalies."""
    m = model(spark, source_dir)
    return reports.customer_weekly_summary(
        reports.vehicle_weekly_summary(m.telemetry_with_metrics, m.anomalies), m.dim_vehicle
    )


# -- trips and drivers ----------------------------------------------------------


def trip_stop_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of stopped pings (ignition OFF, speed 0) inside each vehicle's trips."""
    return sessions.trip_stop_episodes(model(spark, source_dir).metrics_sliced)


def driver_shift_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Engine-on sessions of each driver, split by pauses longer than the shift gap."""
    return sessions.driver_shift_sessions(model(spark, source_dir).telemetry_with_metrics)


def trip_schedule_adherence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start and end delay of each planned trip against its telemetry."""
    return trips.trip_schedule_adherence(model(spark, source_dir).fact_trip_summary)


def planned_trips_without_telemetry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip plans for which no clean ping was received."""
    m = model(spark, source_dir)
    return trips.planned_trips_without_telemetry(m.clean_trips, m.clean_telemetry)


def unplanned_trip_telemetry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips seen in clean pings that have no usable plan."""
    m = model(spark, source_dir)
    return trips.unplanned_trip_telemetry(m.trip_stats, m.clean_trips)


def trip_detour_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driven distance against straight-line distance per trip."""
    m = model(spark, source_dir)
    return trips.trip_detour_ratio(m.telemetry_with_metrics, m.cfg)


def driver_trip_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per driver: trips, distance and idle time over the trips they started."""
    return trips.driver_trip_totals(model(spark, source_dir).trip_stats)


def driver_daily_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per driver and day: engine-on hours and distance."""
    return trips.driver_daily_hours(model(spark, source_dir).telemetry_with_metrics)


def vehicle_double_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of trip plans that need one vehicle at the same time."""
    return bookings.vehicle_double_bookings(model(spark, source_dir).clean_trips)


def lane_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, duration, distance and punctuality per origin and destination."""
    m = model(spark, source_dir)
    return lanes.lane_performance(m.telemetry_with_metrics, m.clean_trips)


#: The moment up to which jobs that look back know the telemetry.
AS_OF = datetime(2025, 7, 1)


def _known_by(spark: SparkSession, source_dir: str, as_of: datetime) -> FleetModel:
    """The model over the pings that had landed before ``as_of``."""
    m = model(spark, source_dir)
    landed = m.sources.telemetry.where(F.col("ingested_at") < F.lit(as_of))
    return FleetModel(spark, replace(m.sources, telemetry=landed), m.cfg)


def trip_end_forecast(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """When trips planned from ``as_of`` on will really end."""
    m = _known_by(spark, source_dir, as_of)
    return forecast.trip_end_forecast(m.clean_unstaged, m.clean_trips, as_of)


def restated_vehicle_days(spark: SparkSession, source_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Daily figures of closed days that late or corrected pings have changed since ``as_of``."""
    before, after = _known_by(spark, source_dir, as_of), model(spark, source_dir)
    today = int(as_of.strftime("%Y%m%d"))
    return restatements.restated_vehicle_days(before.fact_daily_vehicle_summary, after.fact_daily_vehicle_summary, today)


def parking_sites(spark: SparkSession, source_dir: str, link_km: float = 0.1) -> DataFrame:
    """Places where vehicles park: parked pings linked by steps of at most ``link_km``."""
    m = model(spark, source_dir)
    return parking.parking_sites(m.telemetry_with_metrics, m.stager.keep, link_km, m.cfg)


def tracker_blackouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which a running vehicle's tracker was silent."""
    return blackouts.tracker_blackouts(model(spark, source_dir).clean_telemetry)


# -- monitoring and sketches ----------------------------------------------------


def device_health_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reporting vehicle id: raw tracker fault counts before cleaning."""
    return monitoring.device_health_report(model(spark, source_dir).sources.telemetry)


def late_arriving_pings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event day: how many raw pings landed late."""
    m = model(spark, source_dir)
    return monitoring.late_arriving_pings(m.sources.telemetry, m.cfg.late_after_secs)


def ingestion_lag_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate ingestion-lag quantiles per event day."""
    return monitoring.ingestion_lag_quantiles(model(spark, source_dir).sources.telemetry)


def orphan_vehicle_pings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unregistered vehicle ids reporting pings, with volumes and time range."""
    m = model(spark, source_dir)
    return monitoring.orphan_vehicle_pings(m.sources.telemetry, m.sources.vehicles, m.cfg)


def driver_vehicle_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver and vehicle pairs in clean pings that the driver master does not pair."""
    m = model(spark, source_dir)
    return monitoring.driver_vehicle_mismatch(m.clean_telemetry, m.sources.drivers, m.cfg)


def approx_speed_percentiles_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate moving-speed percentiles per vehicle type."""
    m = model(spark, source_dir)
    return sketches.approx_speed_percentiles_by_type(m.clean_telemetry, m.dim_vehicle, m.cfg)


def approx_active_vehicles_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct active vehicles and drivers per day."""
    return sketches.approx_active_vehicles_daily(model(spark, source_dir).clean_telemetry)


# -- publishing -----------------------------------------------------------------


def _output_dir(spark: SparkSession, name: str) -> str:
    from fleetline.plans.publish import default_output_root

    return f"{default_output_root(spark)}/{name}"


def warehouse_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the eight output tables to the shared warehouse folder, replacing the last run."""
    from fleetline.plans.publish import publish_warehouse

    m = model(spark, source_dir)
    summary = publish_warehouse(spark, m.published(), _output_dir(spark, "fleet_warehouse"))
    m.release()
    return summary


def star_schema_link_check(spark: SparkSession, source_dir: str, database: str = "fleet") -> DataFrame:
    """Publish the eight tables under names of ``database`` and check the keys between them."""
    from fleetline.plans.publish import publish_warehouse

    m = model(spark, source_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    publish_warehouse(spark, m.published(), _output_dir(spark, f"fleet_tables/{database}"), database=database)
    m.release()
    return links.star_schema_link_check(spark, database)


def bi_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the eight output tables as CSV with a header, for BI import."""
    from fleetline.plans.publish import export_csv

    m = model(spark, source_dir)
    summary = export_csv(spark, m.published(), _output_dir(spark, "fleet_csv_export"))
    m.release()
    return summary


def fleet_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the fleet star schema: eight tables, CSV export and clean/quarantine tables."""
    from fleetline.plans.refresh import refresh

    return refresh(
        spark,
        source_dir,
        warehouse_dir=_output_dir(spark, "fleet_refresh"),
        csv_dir=_output_dir(spark, "fleet_refresh_csv"),
    )


# -- incremental upkeep ---------------------------------------------------------

ARRIVAL_BATCHES = 4


def _incremental(spark: SparkSession, source_dir: str, state_dir: str | None, facts: bool):
    from fleetline.plans.incremental import IncrementalFleet, arrival_cuts, incremental_root

    s = model(spark, source_dir).sources
    inc = IncrementalFleet(
        spark, state_dir or incremental_root(spark, "fleet_state"), s.vehicles, s.drivers, s.customers, s.trips
    )
    inc.run(s.telemetry, arrival_cuts(s.telemetry, ARRIVAL_BATCHES), facts=facts)
    return inc


def clean_telemetry_incremental_merge(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Clean pings kept current by merging raw pings arrival batch by batch.

    With the ``state_dir`` of an earlier run it resumes after its last committed batch.
    """
    return _incremental(spark, source_dir, state_dir, facts=False).clean()


def daily_summary_incremental_upsert(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily vehicle fact kept current by recomputing only the vehicles a batch touches; resumes like the merge."""
    return _incremental(spark, source_dir, state_dir, facts=True).daily()


def trip_summary_incremental_upsert(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Trip fact kept current by recomputing only the trips a batch touches; resumes like the merge."""
    return _incremental(spark, source_dir, state_dir, facts=True).trip_fact()


def ping_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Idle, stopped, running and on-trip flags of each clean ping."""
    from fleetline.operators.motion import ping_states as _states

    return _states(model(spark, source_dir).clean_telemetry)
