"""Thresholds and tuning knobs of the fleet jobs, in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FleetConfig:
    """Business rules and physical-plan settings.

    The business rules decide results; the plan settings only change how the
    work is split across tasks and never change a result.
    """

    # Mean Earth radius used by the haversine distance, in km.
    earth_radius_km: float = 6371.0
    # An implied speed above this (km/h) between two pings is a GPS jump.
    jump_speed_kmph: float = 200.0
    # Speed limit per vehicle type in km/h; types not listed have no limit.
    speed_limits: tuple[tuple[str, int], ...] = (
        ("BIKE", 60),
        ("3W", 50),
        ("LCV", 80),
        ("HCV", 70),
    )
    # Overspeeding above this multiple of the limit is HIGH, else MEDIUM.
    high_severity_factor: float = 1.2
    # A gap above this many whole seconds between idle pings ends an episode.
    idle_gap_secs: int = 300
    # Idle episodes longer than this many seconds are excessive.
    excessive_idle_secs: int = 900
    # Excessive idling below these durations is LOW, then MEDIUM; else HIGH.
    idle_medium_secs: int = 1800
    idle_high_secs: int = 3600
    # A gap above this many whole seconds between a driver's engine-on pings
    # ends a shift session.
    shift_gap_secs: int = 1800
    # Percentile reported by the hourly speed profile, with the relative rank
    # accuracy of its sketch (error about 1 / accuracy of the group's pings).
    speed_profile_percentile: float = 0.95
    percentile_accuracy: int = 10000
    # Pings later than this after their event time count as late arrivals.
    late_after_secs: int = 600

    # Per-vehicle sequences (previous ping, idle sessions) are computed in
    # time slices of this width so that one very busy vehicle spreads over
    # many tasks; the result does not depend on it.
    sequence_bucket_secs: int = 3600
    # A side of a join is broadcast only when it has at most this many rows;
    # larger sides fall back to a shuffle join.
    broadcast_row_limit: int = 1_000_000
    # Number of ordered range slices used for gap-free global numbering;
    # 0 means the session's spark.sql.shuffle.partitions.
    numbering_slices: int = 0


DEFAULT_CONFIG = FleetConfig()
